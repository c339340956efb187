"""Periodic runs against a search over every stretch of words."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from dispatchlens.llm import repetition
from dispatchlens.llm.repetition import collapse_repetitions, periodic_runs, repetition_digests, without_repetitions


def plain_runs(words):
    """Every maximal stretch with a period, by trying all periods and keeping the smallest of each stretch."""
    n, found = len(words), {}
    for q in range(n // 2, 0, -1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - start >= max(12, 2 * q):
                found[start, end - start] = q
            start = end - q + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up_texts():
    rng = random.Random(5)
    for _ in range(400):
        letters = "abcdefgh"[: rng.randint(1, 8)]
        block = [rng.choice(letters) for _ in range(rng.randint(1, 14))]
        yield [rng.choice(letters) for _ in range(rng.randint(0, 40))] + block * rng.randint(0, 6) + [rng.choice(letters) for _ in range(rng.randint(0, 20))]
    a, b = ["a"], ["a", "b"]
    for _ in range(9):  # a word in which every stretch repeats soon
        a, b = b, b + a
    yield from (b, ["x"] * 300, (["x"] * 40 + ["y"]) * 6)


def test_runs_equal_a_plain_search(monkeypatch):
    for words in made_up_texts():
        wanted = plain_runs(words)
        for crowded in (0, 10**9):  # lag by lag, and along the diagonals
            monkeypatch.setattr(repetition, "CROWDED", crowded)
            assert periodic_runs(words) == wanted, " ".join(words)


def test_a_very_long_text_of_one_word_takes_no_square_of_time():
    assert periodic_runs(["the"] * 200_000) == [(0, 200_000, 1)]


def test_digests_of_texts(spark):
    texts = ["a b c d " * 5 + "end", None, "", " \t\n", "one two three", "x " * 12, "r s t u v w r s t u v w . r s t u v w r s t u v w ."]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    collapsed = collapse_repetitions(docs)
    found = {r.doc_id: r for r in collapsed.collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words)
        kept = [w for k, w in enumerate(words) if not any(s + q <= k < s + n for s, n, q in runs)]
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed == " ".join(kept) == " ".join(without_repetitions(words, runs))
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    rows = {r.doc_id: r for r in repetition_digests(collapsed).collect()}
    assert tuple(rows[0])[1:] == (1, 0, 20, 4, 5000, sha("0,20,4\n"), sha("a b c d end"))
    assert tuple(rows[1])[1:] == (0, None, None, None, None, sha(""), sha(""))
    assert (rows[6].start, rows[6].period) == (0, 13)


def test_no_texts(spark):
    assert collapse_repetitions(spark.createDataFrame([], "text string")).count() == 0


def test_words_that_no_period_covers_stay():
    words = list(np.arange(30).astype(str))
    assert without_repetitions(words, periodic_runs(words)) == words
