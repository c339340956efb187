"""Token alignments against the tokenizers themselves and a plain comparison of byte ranges."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from dispatchlens.llm.alignment import PIECES, Matrix, Tokenizers, aligned_tokens, alignment_digests, product, shared_group_links, transposed
from dispatchlens.llm.encoding import VOCABULARY

#: Odd texts made up for this test.
TEXTS = [
    "The quick brown fox", "the the the fox", " two  spaces\n\nand lines \t end ", None, "", "x", " ", "naïve café — größer", "ひらがな と 漢字 𝒳 🙂",
    "a <|endoftext|> b</s> <s>", "keeps▁this", "1234567 89,5% !!! ???", "Ünïcödé" * 40, " nbsp wide", "tab\tthe", "a\0b",
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (VOCABULARY, PIECES)]


@pytest.fixture(scope="module")
def plain(files):
    """Both tokenizations of a text as (id, first byte, end byte), straight from the libraries."""
    bpe, pieces = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    bpe.encode_special_tokens = True
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

    def spread(ids, spell):
        out, at = [], 0
        for i in ids:
            out.append((i, at, at := at + len(spell(i))))
        return out, b"".join(map(spell, ids))

    def of_piece(i):
        name = pieces.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()

    @cache
    def both(text):
        a, spelt_a = spread(bpe.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(byte_of[c] for c in bpe.id_to_token(i)))
        b, spelt_b = spread(pieces.encode(text), of_piece)
        return (a, b) if text and spelt_a == spelt_b == (" " + text).encode() else ([], [])

    return both


def links_of(a, b):
    return [(i, j, min(x[2], y[2]) - max(x[1], y[1])) for i, x in enumerate(a) for j, y in enumerate(b) if x[1] < y[2] and y[1] < x[2]]


def groups_of(a, b):
    ends = sorted({x[2] for x in a} & {y[2] for y in b})
    return [(sum(x[2] <= e for x in a), sum(y[2] <= e for y in b)) for e in ends]


def test_tokens_links_and_groups_equal_a_plain_comparison(spark, files, plain):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, links int").coalesce(2)
    rows = aligned_tokens(docs, Tokenizers(*files)).collect()
    assert {r.doc_id for r in rows} == set(range(len(TEXTS)))
    for r in rows:
        a, b = plain(TEXTS[r.doc_id] or "")
        assert (r.a_ids, r.b_ids) == ([x[0] for x in a], [y[0] for y in b]), TEXTS[r.doc_id]
        assert [tuple(x) for x in r.links] == links_of(a, b), TEXTS[r.doc_id]
        assert [tuple(x) for x in r.groups] == groups_of(a, b), TEXTS[r.doc_id]


def test_digests_equal_a_plain_count(spark, files, plain):
    docs = spark.createDataFrame(list(enumerate(TEXTS * 2)), "doc_id long, text string").repartition(3)
    rows = alignment_digests(docs, Tokenizers(*files)).collect()
    linked = {i: [(a[j][0], b[k][0]) for j, k, _ in links_of(a, b)] for i, t in enumerate(TEXTS * 2) for a, b in [plain(t or "")]}
    counts = Counter(pair for pairs in linked.values() for pair in set(pairs))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    for r in rows:
        a, b = plain((TEXTS * 2)[r.doc_id] or "")
        pairs = linked[r.doc_id]
        bounds = pairwise([(0, 0), *groups_of(a, b)])
        named = ";".join(",".join(str(x[0]) for x in a[i:k]) + "|" + ",".join(str(y[0]) for y in b[j:m]) for (i, j), (k, m) in bounds)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(groups_of(a, b)), len(pairs))
        assert (r.n_best, r.count_sum) == (sum(counts[p] == most[p[0]] for p in pairs), sum(counts[p] for p in pairs))
        assert r.groups_sha256 == (hashlib.sha256(named.encode()).hexdigest() if a else "")


def test_no_texts(spark, files):
    docs, tokenizers = spark.createDataFrame([], "doc_id long, text string"), Tokenizers(*files)
    assert alignment_digests(docs, tokenizers).count() == aligned_tokens(docs, tokenizers).count() == 0


def test_products_equal_dense_ones():
    rng = np.random.default_rng(3)
    x, y = rng.integers(0, 3, (7, 9)), rng.integers(0, 3, (9, 5))

    def sparse(m):
        rows, columns = np.nonzero(m)
        return Matrix(np.searchsorted(rows, np.arange(len(m) + 1)), columns, m[rows, columns], m.shape[1])

    def dense(m):
        out = np.zeros((len(m.starts) - 1, m.width), int)
        out[np.repeat(np.arange(len(out)), np.diff(m.starts)), m.columns] = m.values
        return out

    assert (dense(product(sparse(x), sparse(y))) == x @ y).all()
    assert (dense(transposed(sparse(x))) == x.T).all()
    # two groups: tokens 0 and 1 with 0, token 2 with 1 and 2
    assert dense(shared_group_links(np.array([[2, 1], [3, 3]]))).tolist() == [[1, 0, 0], [1, 0, 0], [0, 1, 1]]
