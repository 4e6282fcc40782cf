"""Tokenizer alignment against whole-text tokenisation and a merge of one token at a time."""

import collections
import os

import numpy as np
import pytest

from immolake.llm import alignment

TEXTS = [
    "Two words", "Two words", " a  b\n\n c\t  d ", "it's 12,345 cafés \U0001f600", "<|endoftext|> <s>", "x" * 3000, "word " * 2000,
    "literal ▁ mark", "", None, " ", "   b", "\x1c \x1d!", "tab\tand\r\nline ",
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def expected(files):
    with open(files[0], encoding="utf-8") as f, open(files[1], "rb") as g:
        two = alignment.TwoTokenizers(f.read(), g.read())
    count, rows = collections.Counter(), []
    for text in TEXTS:
        a = two.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = two.b.encode(text) if text else []
        byte_lists = [[table[i] for i in ids] for table, ids in ((two.a_bytes, a), (two.b_bytes, b))]
        if any(b"".join(x) != b" " + (text or "").encode() for x in byte_lists):
            a, b, byte_lists = [], [], [[], []]
        ends = [np.cumsum([len(x) for x in some]).tolist() for some in byte_lists]
        links, groups, i, j = [], [([], [])], 0, 0
        while i < len(a):
            links.append((a[i], b[j]))
            x, y = ends[0][i], ends[1][j]
            if x <= y:
                groups[-1][0].append(a[i])
                i += 1
            if y <= x:
                groups[-1][1].append(b[j])
                j += 1
            if x == y:
                groups.append(([], []))
        count.update(links)
        rows.append((a, b, links, ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups[:-1])))
    most = collections.defaultdict(int)
    for (_, y), n in count.items():
        most[y] = max(most[y], n)
    return [(k, len(a), len(b), len(x), sum(count[p] == most[p[1]] for p in x), sum(count[p] for p in x), g) for k, (a, b, x, g) in enumerate(rows)]


@pytest.mark.parametrize("most", [alignment.COMMON_PAIRS, 20])
def test_aligned_tokens(spark, files, expected, most):
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(TEXTS)], "doc_id long, text string, pair int, row int")
    tokens = alignment.tokenised(docs, *files)
    counts = alignment.pair_counts(*tokens)
    found = alignment.with_rare_pairs(alignment.aligned_tokens(*tokens, alignment.common_pairs(counts, most)), counts)
    found = found.select("doc_id", "n_a", "n_b", "n_links", "n_best", "count_sum", "groups").collect()
    assert sorted(map(tuple, found)) == expected
    assert sum(r[1] > 0 for r in expected) == len(TEXTS) - 3  # null, empty, and the text with a literal U+2581


def test_pieces_give_the_same_overlaps():
    random = np.random.default_rng(3)
    for n in (1, 2, 7, 300):
        a, b = (np.unique(np.append(random.integers(1, 2 * n + 1, n), 2 * n)) for _ in range(2))
        whole = alignment.merged(a, b)
        ends = np.union1d(a, b)
        assert whole[0].tolist() == np.searchsorted(a, ends).tolist() and whole[1].tolist() == np.searchsorted(b, ends).tolist()
        assert whole[2].tolist() == (np.isin(ends, a) & np.isin(ends, b)).tolist()
        for piece in (1, 2, 3, 10):
            for x, y in zip(whole, alignment.merged(a, b, piece)):
                assert x.tolist() == y.tolist()


def test_both_encoders_of_one_vocabulary_agree(files):
    with open(files[0], encoding="utf-8") as f, open(files[1], "rb") as g:
        two = alignment.TwoTokenizers(f.read(), g.read())
    random = np.random.default_rng(6)
    characters = list("abcÉß 019.,'\"-\n\t\x85\xa0\x1c  'st ll re–’“€<|>¼²")
    texts = ["".join(random.choice(characters, n)) for n in random.integers(1, 60, 3000)] + ["y" * 500, "漢字 かな"]
    assert [two.encode_a(t) for t in texts] == [two.a.encode(" " + t, add_special_tokens=False).ids for t in texts]


def test_no_texts(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    tokens = alignment.tokenised(docs, *files)
    counts = alignment.pair_counts(*tokens)
    assert alignment.with_rare_pairs(alignment.aligned_tokens(*tokens, alignment.common_pairs(counts)), counts).count() == 0
