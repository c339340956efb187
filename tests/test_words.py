"""Words of reviews against a plain count in Python."""

from __future__ import annotations

import unicodedata
from collections import Counter
from itertools import groupby

import pytest

from dispatchlens.plans.insights import complaint_words


def words_of(text):
    bare = "".join(ch for ch in unicodedata.normalize("NFKD", text) if unicodedata.category(ch) != "Mn").lower()
    return {"".join(run) for letters, run in groupby(bare, lambda ch: unicodedata.category(ch)[0] == "L") if letters}


def counted(rows):
    found = [(score <= 2, words) for score, title, message in rows if score is not None for words in [words_of(title or "") | words_of(message or "")] if words]
    every, low = (Counter(w for is_low, words in found if is_low or not only for w in words) for only in (False, True))
    usual = sum(is_low for is_low, _ in found) / len(found)
    return {w: (n, low[w], low[w] / n, low[w] / n / usual if usual else None) for w, n in every.items()}


#: Reviews made up for this test.
REVIEWS = [
    (1, "Não chegou", "NAO\r\nchegou! não"), (5, None, "Ótimo, chegou bem"), (2, "ruim", None), (None, "ruim", "ruim"), (4, " ", ""),
    (3, "x²½ ﬁm", "a-b_c1d"), (0, "fim", "ß STRASSE"), (5, "bo", "m"),
]


def test_words_of_made_up_reviews(spark):
    df = spark.createDataFrame(REVIEWS, "review_score long, review_comment_title string, review_comment_message string")
    assert {r.word: tuple(r)[1:] for r in complaint_words(df).collect()} == counted(REVIEWS)
    good = df.where("review_score > 2")
    assert {r.lift for r in complaint_words(good).collect()} == {None}
    assert complaint_words(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_words_of_all_reviews(spark, folder_of, folder):
    df = spark.read.parquet(f"{folder_of(folder)}/order_reviews.parquet")
    rows = df.select("review_score", "review_comment_title", "review_comment_message").collect()
    found = {r.word: tuple(r)[1:] for r in complaint_words(df).collect()}
    wanted = counted(rows)
    assert found.keys() == wanted.keys()
    assert all(found[w] == pytest.approx(wanted[w]) for w in wanted)
