"""Best-fit packing of tokenised documents into training sequences.

Documents become token ids with an end id; only those longer than a sequence are cut. Pieces are dealt at random into groups of
bounded size, and each group is packed by best-fit decreasing: longest piece first, each into the fullest open sequence that still
holds it. A segment tree over the room left finds that sequence in logarithmic time. A group wastes little more than its last
sequence, so the groups together stay close to the fewest sequences possible.
"""

from __future__ import annotations

import math
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm.text import parts, texts_of
from immolake.session import ship_package

#: About how many pieces are packed together in one task.
GROUP_PIECES = 8192
#: Words whose ids a worker remembers; beyond it, it starts afresh.
REMEMBERED_WORDS = 1_000_000

_ENCODERS: dict[int, "WordEncoder"] = {}


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit bytes, by a tokenizer that never joins characters across white space.

    Most words of a text have been seen before, so each word is encoded once and remembered.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a run of letters
        self.is_last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        #: What all special tokens begin with.
        self.special = os.path.commonprefix([t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]).encode()
        self.known: dict[bytes, bytes] = {}

    @classmethod
    def of(cls, definition: str) -> "WordEncoder":
        """The encoder of this process, kept from task to task."""
        key = hash(definition)
        if key not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[key] = cls(definition)
        return _ENCODERS[key]

    def words(self, text: bytes) -> list[bytes]:
        """The words of a text, in lower case unless that could turn one into a special token; only ASCII characters count."""
        low = text.lower()
        return (text if self.special in low else low).split()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        words = [self.words(t) for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = set().union(*words).difference(self.known)
        # A comma or full stop after a letter has its own ids, so such a word needs no encoding of its own.
        marked = {w: w[:-1] for w in new if w[-1] in b",." and w[-2:-1].isalpha()}
        plain = list(new.difference(marked).union(marked.values(), (b",", b".")).difference(self.known))
        names = [w.decode("utf-8", "replace") for w in plain]
        letters = [k for k, name in enumerate(names) if name.isalpha()]
        others = [k for k, name in enumerate(names) if not name.isalpha()]
        for i in range(0, len(letters), 500):  # as one text: its last ids tell where each word ends
            some = letters[i : i + 500]
            ids = np.array(self.tokenizer.encode(" ".join(names[k] for k in some), add_special_tokens=False).ids, "<u4")
            coded, at = ids.tobytes(), (4 * np.flatnonzero(self.is_last[ids]) + 4).tolist()
            if len(at) != len(some):  # in lower case, a rare letter may become several characters that part its word
                others += some
                continue
            self.known.update((plain[k], coded[x:y]) for k, x, y in zip(some, [0, *at], at))
        for i in range(0, len(others), 10_000):
            some = others[i : i + 10_000]
            coded = self.tokenizer.encode_batch_fast([names[k] for k in some], add_special_tokens=False)
            self.known.update((plain[k], array("I", c.ids).tobytes()) for k, c in zip(some, coded))
        self.known.update((w, self.known[stem] + self.known[w[-1:]]) for w, stem in marked.items())
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


class OpenSequences:
    """Sequences with room left, found by the least sufficient room: a segment tree over 0 to ``size`` free places."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.with_room: list[list[int]] = [[] for _ in range(size + 1)]

    def _add(self, room: int, n: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += n
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.with_room[room].append(sequence)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Removes and returns a sequence with the least room that is at least ``need``, and that room."""
        node = need + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.with_room[room].pop(), room


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's sequence (numbered from 0) and its place there, packed longest first."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_, used = OpenSequences(size), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        found = open_.take(need)
        if found is None:
            found, used = (used, size), used + 1
        where, room = found
        sequence[i], offset[i] = where, size - room
        if room > need:
            open_.put(where, room - need)
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``size`` ids of every document: doc_id, piece, start, length and the CRC-32 of the ids.

    A null text is empty and has the end id alone. Repeated rows are separate documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())  # a vocabulary: a few MB whatever the data
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(definition.value)
        for part in parts(batches):
            rows, ids = [], part["doc_id"].to_pylist()
            for doc, coded in zip(ids, encoder.encode(texts_of(part))):
                coded += end
                for k, at in enumerate(range(0, len(coded), 4 * size)):
                    piece = coded[at : at + 4 * size]
                    rows.append((doc, k, at // 4, len(piece) // 4, zlib.crc32(piece)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), KINDS)], names=NAMES)

    KINDS = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    NAMES = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """All documents (doc_id, text) packed into sequences of at most ``size`` token ids.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, and offset, the piece's place in its sequence.
    An empty table gives no rows; columns beside doc_id and text aren't read.
    """
    rows, octets = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    groups = max(1, math.ceil((rows + (octets or 0) / (3 * size)) / GROUP_PIECES))

    def packed(group: pa.Table) -> pa.Table:
        sequence, offset = best_fit(group["length"].to_numpy(), size)
        sequence += group["part"][0].as_py() << 40
        return group.drop_columns("part").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    pieces = token_pieces(docs, tokenizer, size, end_id)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return dealt.groupBy("part").applyInArrow(packed, schema)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` packed into sequences of 2,048 ids by the word tokenizer in the folder that TOKENIZER_DIR names."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
