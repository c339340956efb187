"""The whole corpus pipeline over the small tables."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline

SCHEMA = "doc_id long, lang string, source string, text string"


def stored(spark, rows):
    """The rows as a table read from files, as each stage gets them."""
    path = f"{tempfile.mkdtemp(prefix='dl-corpus-')}/docs"
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def test_pipeline_encodes_what_it_keeps(spark, folder_of):
    folder = folder_of("sf0.001")
    rows = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    assert rows
    assert {r.doc_id for r in rows} <= ids
    assert all(len(r.ids) == 4 * r.n_tokens for r in rows)


def test_missing_languages_are_filled_in(spark):
    """The texts are made up for the test."""
    texts = {"en": "the ship and the harbour with the wind", "fr": "le navire et la mer dans les ports", "ru": "корабль и море"}
    given = [(i, lang, "a", f"{text} {i}") for i, (lang, text) in enumerate([*texts.items()] * 10)]
    asked = [(100 + i, None, "a", f"{text} again") for i, text in enumerate(texts.values())]
    odd = [(200, None, "a", None), (201, "en", "a", "12 - 34"), (202, "fr", "a", "")]
    kept = corpus_pipeline.known_languages(spark, stored(spark, [*given, *asked, *odd]), "").collect()
    assert {r.doc_id: r.lang for r in kept} == {r[0]: r[1] for r in given} | {100 + i: lang for i, lang in enumerate(texts)}
    kept = corpus_pipeline.known_languages(spark, stored(spark, [*asked, *odd]), "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(100, "und"), (101, "und"), (102, "und")]


def test_each_row_gets_its_own_verdict(spark, folder_of):
    """Rows without an id, and rows that repeat one; the texts are made up for the test."""
    draw = random.Random(3)
    a, b, c = (" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(3))
    docs = stored(spark, [(None, "en", "a", a), (1, "en", "a", b), (1, "en", "a", b), (1, "en", "a", "too short"), (2, "en", "a", b), (None, "en", "a", c), (3, "en", "a", c)])
    good = corpus_pipeline.good_documents(spark, docs, folder_of("sf0.001")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in good) == sorted([(0, a), (1, b), (1, b), (2, b), (0, c), (3, c)])
    single = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in single) == sorted([(0, a), (1, b), (1, "too short"), (3, c)])
