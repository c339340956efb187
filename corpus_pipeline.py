"""Prepare a training corpus: judge, identify, deduplicate, mix and encode the documents.

Each stage reads all that the one before it kept, and its result is written before the next starts, so that a run
can go on after a stop and no plan grows over more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispatchlens.llm import encoding, language, mixing, near_duplicates, quality
from dispatchlens.session import checkpointed, new_work_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def numbered(docs: DataFrame) -> DataFrame:
    """Add ``_row``, a number that each row of stored documents has to itself and keeps whenever it is read.

    It tells rows apart that repeat a ``doc_id`` or have none.
    """
    file = F.col("_metadata.file_path")
    files = docs.select(file.alias("_file")).distinct().withColumn("_n", F.row_number().over(Window.orderBy("_file")).cast("long"))
    placed = docs.select("*", file.alias("_path"), F.col("_metadata.row_index").alias("_at"))
    return placed.join(F.broadcast(files), F.col("_path") == F.col("_file")).select(*docs.columns, (F.shiftleft("_n", 40) + F.col("_at")).alias("_row"))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs certified on the labelled ones."""
    rows = numbered(docs)
    signals = checkpointed(quality.with_signals(rows).select("_row", "doc_id", "lang", "base_failed", *quality.CUTOFFS))
    cutoffs = quality.fit_cutoffs(signals, spark.read.parquet(f"{folder}/labels.parquet"))
    kept = quality.judge(signals, cutoffs).where("kept").select("_row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their language: the given one or, where that is missing, the one identified from the text.

    NULL texts and texts without a letter go. With no language given at all there is nothing to learn from, and all are ``und``.
    """
    found = language.predict_languages(docs.where(F.col("text").rlike(r"\p{L}")), language.fit_languages(docs))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, and one row of it where rows repeat."""
    rows = numbered(docs)
    classes = near_duplicates.near_duplicates(rows, "_row").select("_row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))["_row"]
    kept = rows.select("_row", "doc_id").join(classes, "_row").groupBy("component_id").agg(first.alias("_row")).select("_row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.repeated(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, beside its id, language and source."""
    return encoding.encode(docs, encoding.vocabulary_path()).select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", good_documents),
    ("language identification", known_languages),
    ("near duplicates", one_of_each),
    ("source mix", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; their results lie in a new folder below the shared one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{out}/{i}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
