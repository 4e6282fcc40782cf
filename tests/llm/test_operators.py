"""The text-collection operators on small made-up tables, against plain Python."""

import hashlib
import os
import re
import uuid
import zlib

import numpy as np
import pytest

import corpus_pipeline
from immolake.llm import chunks, exact, language_model, mixing, packing, personal_data, repeats, simhash, toxicity, urls

WORDS = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, source string, fingerprint string, kept int, row string"


def passage(seed, n):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, a shared passage, repeated rows, nulls, empty and long texts, and columns with clashing names."""
    shared = passage(99, 60)
    texts = [passage(1, 200), passage(1, 200), passage(1, 200).replace(" ", "\n"), passage(1, 199) + " end", passage(2, 30) + " " + shared, shared + " " + passage(3, 80)]
    texts += ["", None, " \t", "x" * 100_000, passage(4, 20_000), "idiot", "É ü 😀 a@b.org"]
    table = [(i, t, f"s{i % 3}" if i % 4 else None, "f", 1, "r") for i, t in enumerate(texts)]
    return [*table, table[0], (None, "no id", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def order(x):
    return sorted(x, key=lambda r: tuple((v is None, v) for v in r))


def test_exact_groups(docs, rows):
    plain = lambda t: "".join(WORDS.findall(t or ""))
    for digest in (exact.F.md5, lambda c: exact.F.length(c).cast("string")):  # the second one collides
        found = exact.exact_groups(docs, digest=digest).collect()
        assert order((r.doc_id, r.text_sha256) for r in found) == order((r[0], hashlib.sha256(plain(r[1]).encode()).hexdigest()) for r in rows)
        groups = {}
        for r in rows:
            groups.setdefault(plain(r[1]), []).append(r)
        assert sum(r.kept for r in found) == len(groups)
        assert {r.doc_id: r.group_size for r in found}[0] == 4


def without_repeats(rows):
    words = [(2**63 - 1 if r[0] is None else r[0], r[0], WORDS.findall(r[1] or "")) for r in rows]
    first = {}
    for key, _, w in words:
        for i in range(len(w) - 49):
            first[tuple(w[i : i + 50])] = min(key, first.get(tuple(w[i : i + 50]), key))
    expected = []
    for key, doc, w in words:
        gone = {k for i in range(len(w) - 49) if first[tuple(w[i : i + 50])] < key for k in range(i, i + 50)}
        expected.append((doc, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return order(expected)


def test_repeated_passages(docs, rows):
    assert order(tuple(r) for r in repeats.without_repeats(docs).collect()) == without_repeats(rows)


def test_a_notice_in_many_texts_is_spread_over_shards(spark, tmp_path, monkeypatch):
    notices = [passage(50, 12), passage(51, 45), passage(52, 70)]
    table = [(k, f"{passage(100 + k, 60)} {notices[k % 3]} {passage(200 + k, 60)}") for k in range(60)]
    table += [(100 + k, f"new {table[k][1]} end") for k in range(9)]
    index = repeats.first_documents

    def noted(snippets, docs):
        (tmp_path / str(uuid.uuid4())).write_text(str(sum(map(len, snippets))))
        return index(snippets, docs)

    monkeypatch.setattr(repeats, "first_documents", noted)
    monkeypatch.setattr(repeats, "SHARD_WORDS", 500)
    found = repeats.without_repeats(spark.createDataFrame(table, "doc_id long, text string")).collect()
    assert order(tuple(r) for r in found) == without_repeats(table)
    assert max(int(p.read_text()) for p in tmp_path.iterdir()) < 1500


def test_simhash_groups(docs, rows):
    found = simhash.near_duplicates(docs).collect()
    assert order((r.doc_id, r.bits) for r in found) == order((r[0], int(np.uint64(simhash.simhash((r[1] or "").encode())).astype(np.int64))) for r in rows)
    group = {r.doc_id: r.component_id for r in found}
    assert group[0] == group[1] == group[2] == 0 and group[6] == group[7] == group[8] == 6


def test_near_copies_without_an_id(spark):
    texts = {k: passage(k, 300) for k in range(20, 25)}
    table = [(None, t) for t in texts.values()] + [(None, texts[20].upper()), (7, texts[21].upper()), (8, passage(30, 300))]
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(table, "doc_id long, text string"), "").collect()
    assert sorted(r.text.lower() for r in left) == sorted([*texts.values(), passage(30, 300)])
    assert {r.doc_id for r in left if r.text.lower() == texts[21]} == {7}


def test_trie_links_all_near_keys():
    rng = np.random.default_rng(5)
    keys = np.sort(np.unique(np.concatenate([rng.integers(0, 2**63, 40, dtype=np.uint64) ^ np.uint64(1 << k) for k in range(0, 60, 9)])))
    label = simhash.trie_links(keys, np.zeros(len(keys), np.int64), 4)
    near = np.bitwise_count(keys[:, None] ^ keys[None]) <= 4
    reach = near.copy()
    for _ in range(8):
        reach = (reach.astype(int) @ reach.astype(int)) > 0
    assert (reach == (label[:, None] == label[None])).all()


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for r in rows:
        ids = tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [0]
        expected += [(r[0], k // 512, zlib.crc32(np.array(ids[k : k + 512], "<u4").tobytes())) for k in range(0, len(ids), 512)]
    found = packing.pack(docs, path, size=512).collect()
    assert order((r.doc_id, r.piece, r.ids_crc32) for r in found) == order(expected)
    used = {}
    for r in sorted(found, key=lambda r: r.offset):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 512


def test_word_tokens_equal_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    texts = ["<|endoftext|> Mixed CASE", "<|ENDOFTEXT|> a", "A<|EndOfText|>B <|startoftext|>x", "É ÉTAT état", "", "it's, end. a.b, (x), y.. 3. é, , .", "ǅ ªb ʰ ｗｉｄｅ 漢字 हिन्दी ß ŉ İx", passage(3, 50)]
    whole = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(c, "<u4").tolist() for c in encoder.encode([t.encode() for t in texts])] == whole


def test_best_fit_takes_the_tightest():
    sequence, offset = packing.best_fit(np.array([6, 5, 4, 5, 3]), 10)
    assert sequence.tolist() == [0, 1, 0, 1, 2] and offset.tolist() == [0, 0, 6, 5, 0]


def test_personal_data(spark, docs):
    text = "é😀 a@b.org, 1.2.3.4 and 1.2.3.999; +1 (555) 123-4567; 4111 1111 1111 1111"  # made up; a published test card number
    found = personal_data.find(spark.createDataFrame([(1, text), (2, None), (3, "7" * 50_000)], "doc_id long, text string")).collect()
    spans = {r.doc_id: [(personal_data.KINDS[s.place], text[s.start : s.end]) for s in r.base] for r in found}
    assert spans == {1: [("email", "a@b.org"), ("ip", "1.2.3.4"), ("phone", "+1 (555) 123-4567"), ("card", "4111 1111 1111 1111")], 2: [], 3: []}
    assert personal_data.find(docs).count() == docs.count()


def test_language_model_base_score(docs, rows):
    from collections import Counter
    from math import log10

    token = lambda t: [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORDS.findall(t or "")] + [None]
    out = lambda i: i is not None and i % 5 == 4
    counts = Counter(w for r in rows if not out(r[0]) for w in token(r[1]))
    n, v = sum(counts.values()), len(counts)
    found = language_model.score(docs, language_model.F.col("doc_id") % 5 == 4).collect()
    expected = [(r[0], len(token(r[1])), sum(log10((counts[w] + 1) / (n + v + 1)) for w in token(r[1]))) for r in rows]
    for a, b in zip(order((r.doc_id, r.n_tokens, r.base_score) for r in found), order(expected)):
        assert a[:2] == b[:2] and a[2] == pytest.approx(b[2])


def test_language_model_scores_do_not_depend_on_sizes(docs, monkeypatch):
    run = lambda: order(tuple(r) for r in language_model.score(docs, language_model.F.col("doc_id") % 5 == 4).collect())
    whole = run()
    monkeypatch.setattr(language_model, "COMMON_WORDS", 50)
    few_words = run()
    monkeypatch.setattr(language_model, "MOST_FILTER_BYTES", 0)
    monkeypatch.setattr(language_model, "FLUSH_TOKENS", 300)
    for a, b, c in zip(run(), few_words, whole, strict=True):
        assert a == pytest.approx(c) and b == pytest.approx(c)


def test_mix_reaches_targets(docs):
    sized = docs.select("doc_id", "source", mixing.word_count(mixing.F.col("text")).alias("size"))
    _, taken = mixing.mix(sized)
    sources = {r.source: r for r in mixing.source_targets(sized).collect()}
    assert sum(r.target for r in sources.values()) == pytest.approx(1.5 * sum(r.source_size for r in sources.values()))
    assert all(r.target <= 2 * r.source_size for r in sources.values())
    assert taken.agg(mixing.F.sum("words")).first()[0] == pytest.approx(sum(r.target for r in sources.values()), rel=0.05)


def test_every_source_gets_its_target(spark):
    sizes = [(k, f"s{k:02}", 5 + 3 * k) for k in range(40)] + [(100 + k, "large", 97) for k in range(300)] + [(500, "empty", 0)]
    docs = spark.createDataFrame(sizes, "doc_id long, source string, size long")
    rows, taken = mixing.mix(docs)
    words = taken.join(rows.select("row", "source"), "row").groupBy("source").agg(mixing.F.sum("words").alias("words"))
    assert {r.source: r.words for r in words.collect()} == {r.source: round(r.target) for r in mixing.source_targets(docs).collect() if r.target}
    assert taken.groupBy("slot").agg(mixing.F.sum("words").alias("words")).where("words > 64").count() == 0


def test_language_model_share_is_chosen_on_all_texts(spark, monkeypatch):
    seen = []
    best = language_model.best_share
    monkeypatch.setattr(language_model, "best_share", lambda scored: seen.append(scored.count()) or best(scored))
    docs = spark.range(4500).selectExpr("id AS doc_id", "concat('a b ', id) AS text")
    language_model.score(docs, language_model.F.col("doc_id") < 100)
    assert seen == [4400]


def test_fingerprints_survive_a_shift(spark, docs):
    text = passage(8, 500)
    a, b, c = ({r.fingerprint[i : i + 12] for i in range(0, len(r.fingerprint), 12)} for r in chunks.fingerprint(spark.createDataFrame([(1, text), (2, "new start " + text), (3, passage(9, 500))], "doc_id long, text string").coalesce(1)).collect())
    assert len(a & b) > 0.95 * len(a) and len(a & c) < 0.1 * len(a)
    assert chunks.edit_likeness(docs.select("doc_id", "text")).count() == docs.count()


def test_term_table_finds_misspelled_terms():
    table = toxicity.TermTable(["idiot", "scum", "lowei*"])
    words = "idiot idot idiiot xdiot scum scun loweichen lowe".split()
    data, starts, ends, _ = toxicity.words([" ".join(words).encode()])
    assert table.matches(data, starts, ends).tolist() == [3, 2, 2, 0, 3, 0, 3, 0]
    assert toxicity.context_score('he said "', '" again')[1] and toxicity.context_score("you ", " go") == (2.0, False)


def test_urls(spark):
    pages = [(1, "HTTP://WWW.Example.ORG/es/9?x"), (2, None), (3, "http://a.com/fr/"), (4, "https://casino-bets.example.net/en/2#t"), (5, "no url"), (6, "http://badexample.org/es/1")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(spark.createDataFrame(pages, "page_id long, url string")).collect()}
    assert found[1] == ("www.example.org", "/es/9", "example.org/es/", "block") and found[3][2:] == ("com/fr/", "allow")
    assert found[2] == found[5] == ("", "", None, "allow") and found[4][2:] == (None, "block") and found[6][2:] == ("org/", "allow")


@pytest.mark.parametrize("run", [exact.exact_groups, simhash.near_duplicates, repeats.without_repeats, personal_data.find, lambda d: language_model.score(d, language_model.F.lit(False)), lambda d: mixing.mix(d.withColumn("size", mixing.F.lit(1)))[1], lambda d: toxicity.score(d, d.selectExpr("doc_id", "1 AS toxic")), lambda d: chunks.edit_likeness(d)])
def test_empty_tables(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0
