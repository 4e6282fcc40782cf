"""Toxicity scores from insulting terms, misspelled ones too, weighed by the words around them.

The lexicon is all terms and word stems that labelled toxic documents share and others lack; no list of insults is given. A trie of it, taken
together with the Levenshtein automata of its terms, becomes one table of states that all words of a batch walk through at once. Each
hit counts by its context: words that report or quote lower it, words that address the reader raise it. A logistic regression on the
sums, fitted to labelled documents, gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm.text import kept, parts, stored_model, texts_of
from immolake.session import ship_package

#: Words that quote or report, and words that address someone.
REPORTING = frozenset("said says called quote quoted quotes word term wrote reported according dit appelé mot sagte nannte wort dijo llamó palabra".split())
ADDRESSING = frozenset("you your youre u tu toi vous du dich ihr usted vosotros".split())
QUOTES = frozenset("\"“”„«»")
#: Words on either side of a hit that count as its context.
WINDOW = 5
#: Labelled rows from which terms are learned, at most, by label.
SAMPLE = {1: 4000, 0: 8000}
#: Terms of at least this length may be misspelled by one letter, the first one aside; stems need the second length.
FUZZY_TERM, FUZZY_STEM = 5, 7
FEATURES = ["plain", "quoted", "misspelled", "misspelled_quoted", "density"]

IS_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


class TermTable:
    """A deterministic automaton for all words that match a term, or begin with a stem (written ``stem*``), within one edit."""

    def __init__(self, terms: list[str]):
        children, ends = [{}], {}
        for term in terms:
            letters, node = term.rstrip("*").encode(), 0
            for b in letters:
                if b not in children[node]:
                    children[node][b] = len(children)
                    children.append({})
                node = children[node][b]
            stem = term.endswith("*")
            ends[node] = (stem, int(len(letters) >= (FUZZY_STEM if stem else FUZZY_TERM)))
        allowed = [0] * len(children)  # edits that some term below a node allows
        for node in reversed(range(len(children))):
            allowed[node] = max([ends.get(node, (0, 0))[1], *(allowed[c] for c in children[node].values())])
        letters = sorted({b for c in children for b in c})
        self.classes = np.zeros(256, np.int64)
        self.classes[letters] = np.arange(1, len(letters) + 1)

        def closed(pairs: set) -> frozenset:
            skipped = {(c, 1) for node, edits in pairs if node and not edits for c in children[node].values() if allowed[c]}
            return frozenset(pairs | skipped)

        def step(state: frozenset, letter: int | None) -> frozenset:
            out = set()
            for node, edits in state:
                if letter in children[node]:
                    out.add((children[node][letter], edits))
                if node and not edits and allowed[node]:
                    out |= {(node, 1), *((c, 1) for c in children[node].values() if allowed[c])}
            return closed(out)

        def best(state: frozenset, stems: bool) -> int:
            """3 less the edits of the best match that ends here, or 0."""
            return max([3 - e for node, e in state if node in ends and ends[node][0] == stems and e <= ends[node][1]], default=0)

        start = (frozenset({(0, 0)}), 0)
        number, todo, rows, self.match = {(frozenset(), 0): 0, start: 1}, [(frozenset(), 0), start], [], []
        for state, stem in todo:
            self.match.append(max(stem, best(state, False)))
            row = []
            for letter in [None, *letters]:
                after = frozenset() if stem == 3 else step(state, letter)
                after = (after, max(stem, best(after, True)))
                if after not in number:
                    number[after] = len(number)
                    todo.append(after)
                row.append(number[after])
            rows.append(row)
        self.table, self.match = np.array(rows, np.int32), np.array(self.match, np.int8)
        self.stuck = (self.table == np.arange(len(rows))[:, None]).all(axis=1)

    def matches(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Per word 3 for an exact match, 2 for one with an edit, or 0."""
        out = np.zeros(len(starts), np.int8)
        word, at, state = np.arange(len(starts)), starts, np.ones(len(starts), np.int32)
        while len(word):
            state = self.table[state, self.classes[data[at]]]
            at = at + 1
            over = self.stuck[state] | (at >= ends[word])
            out[word[over]] = self.match[state[over]]
            word, at, state = word[~over], at[~over], state[~over]
        return out


def words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of letters and digits in lower case: the joined bytes, starts, ends, and per text the number of words before it."""
    low = [t.decode("utf-8", "replace").lower().encode() for t in texts]
    data = np.frombuffer(b" ".join([*low, b""]) or b" ", np.uint8)
    edge = np.flatnonzero(np.diff(IS_WORD[data], prepend=False, append=False))
    return data, edge[::2], edge[1::2], np.searchsorted(edge[::2], np.cumsum([0, *(len(t) + 1 for t in low)]))


def context_score(before: str, after: str) -> tuple[float, bool]:
    """How much a term between these texts counts, and whether it is quoted or reported."""
    around = set(before.split()) | set(after.split())
    quoted = bool(QUOTES & set(before) and QUOTES & set(after)) or bool(REPORTING & around)
    return (2.0 if ADDRESSING & around else 1.0), quoted


def hit_features(docs: DataFrame, terms: list[str], carry: list[str]) -> DataFrame:
    """The ``carry`` columns of each row with the features of its whole text."""
    table = docs.sparkSession.sparkContext.broadcast(TermTable(terms))  # bounded by the number of terms

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            data, starts, ends, first = words(texts_of(part))
            match = table.value.matches(data, starts, ends)
            sums = np.zeros((part.num_rows, 4))
            hits = np.flatnonzero(match)
            for k, doc in zip(hits.tolist(), (np.searchsorted(first, hits, "right") - 1).tolist()):
                a, b = max(k - WINDOW, first[doc]), min(k + WINDOW, first[doc + 1] - 1)
                before = data[starts[a] : starts[k]].tobytes().decode("utf-8", "replace")
                after = data[ends[k] : ends[b]].tobytes().decode("utf-8", "replace")
                weight, quoted = context_score(before, after)
                sums[doc, 2 * int(match[k] == 2) + quoted] += weight
            density = 100 * sums.sum(1) / np.maximum(np.diff(first), 1)
            values = [*np.log1p(sums).T, np.log1p(density)]
            yield pa.RecordBatch.from_arrays([*[part[c] for c in carry], *map(pa.array, values)], [*carry, *FEATURES])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*carry).schema]
    return docs.select(*carry, "text").mapInArrow(run, ", ".join([*kinds, *(f"{f} double" for f in FEATURES)]))


def learned_terms(docs: DataFrame, labels: DataFrame) -> list[str]:
    """Words and stems that the labelled toxic documents share and the others lack, from a sample of bounded size.

    ``labels`` has doc_id and toxic, a row a document. A copied text counts once. Stems have four letters or more.
    """
    some = lambda label: labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE[label])
    sample = some(1).unionByName(some(0))  # each task keeps its first rows, so a common label doesn't fill one task
    texts = docs.join(F.broadcast(sample.select("doc_id", "toxic")), "doc_id").select("text", "toxic")  # SAMPLE rows at most

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            for text, toxic in zip(texts_of(part), part["toxic"].to_pylist()):
                data, starts, ends, _ = words([text])
                raw = data.tobytes()
                found = {raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())}
                found = {w[:k] + "*" * (k < len(w)) for w in found for k in (*range(4, 9), len(w)) if 4 <= k <= len(w) <= 40}
                yield pa.RecordBatch.from_pydict({"term": list(found), "toxic": [toxic] * len(found)}, pa.schema([("term", pa.string()), ("toxic", pa.int32())]))

    texts = texts.groupBy("text").agg(F.max("toxic").cast("int").alias("toxic"))
    size = dict(texts.groupBy("toxic").count().collect())
    counts = texts.mapInArrow(terms, "term string, toxic int").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("all"))
    least = max(5, size.get(1, 0) // 50)
    rows = counts.where(f"toxic >= {least}").where(F.col("toxic") / max(size.get(1, 0), 1) > 25 * (F.col("all") - F.col("toxic")) / max(size.get(0, 0), 1))
    worth = 11 * F.col("toxic") - 10 * F.col("all")  # a clean document with the term costs ten toxic ones
    found = {r.term: r.worth for r in rows.select("term", worth.alias("worth")).collect()}  # terms of at least ``least`` texts of the sample
    chosen = [t for t in found if not t.endswith("*")]  # whole words may be misspelled even where a stem covers them
    stems: list[str] = []
    for stem in sorted(found.keys() - set(chosen), key=lambda t: (-found[t], -len(t), t)):  # of stems in as many documents, the longest
        if not any(stem[:-1].startswith(c[:-1]) or c.startswith(stem[:-1]) for c in stems):
            stems.append(stem)
    return sorted(chosen) + stems


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of them, by the CRC-32 of the id's digits."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score(docs: DataFrame, labels: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """A toxicity score from 0 to 1 for each row of ``docs`` (doc_id, text), learned from ``labels`` (doc_id, toxic 0 or 1).

    Returns the ``carry`` columns (default: doc_id) and score. A null or empty text gets the score of a text without insults. Labels of
    held-out documents, null labels and labels without a document aren't used; where one class is missing, hits alone decide, and
    without toxic documents every score is 0.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    spark = docs.sparkSession
    ship_package(spark)
    carry = carry or ["doc_id"]
    labels = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    labels = kept(spark, labels.where("doc_id is not null and toxic is not null"), "labels")
    terms = learned_terms(docs.select("doc_id", "text"), labels)
    rows = kept(spark, hit_features(docs, terms, list(dict.fromkeys([*carry, "doc_id"]))), "toxicity")
    train = rows.select("doc_id", *FEATURES).join(labels, "doc_id").withColumnRenamed("toxic", "label")
    if train.select("label").distinct().count() < 2:
        return rows.select(*carry, (1 - F.exp(-2 * (F.col("plain") + F.col("misspelled") / 2))).alias("score"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = stored_model(spark, LogisticRegression(regParam=0.001, maxIter=30).fit(vectors.transform(train)))
    return model.transform(vectors.transform(rows)).select(*carry, vector_to_array("probability")[1].alias("score"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every one of ``documents``, learned from ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score(docs, spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
