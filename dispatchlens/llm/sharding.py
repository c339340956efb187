"""Reproducible shuffle into shards: a keyed permutation of the rows' global numbers.

The permutation is a Feistel network over the numbers 0 to n - 1, so the shard and slot of a row
follow from its number alone, without sorting by a random key, and can be inverted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.operators.ranking import number_rows

SHARDS = 24
ROUNDS = 6
SEED = 20_240_229


def grid(n: int) -> tuple[int, int]:
    """Two near-equal factors whose product is n or barely more."""
    root = max(1, math.isqrt(n))
    sides = range(max(1, root - 500), root + 1)
    a = min(sides, key=lambda a: (-n % a, -a))
    return a, -(-n // a)


def permuted(number: Column, n: int, seed: int = SEED, rounds: int = ROUNDS) -> Column:
    """Where a permutation of 0 to n - 1 sends ``number``.

    The number is split into a row and a column of a grid of at least n cells; each round shifts one
    by a hash of the other. A result outside 0 to n - 1 is permuted again until it falls inside
    (cycle walking). A walk passes each cell outside at most once, which bounds its steps.
    """
    a, b = grid(n)

    def once(x: Column) -> Column:
        high, low = F.expr("0L") + F.floor(x / b), F.pmod(x, F.lit(b))
        for r in range(rounds):
            if r % 2:
                low = F.pmod(low + F.pmod(F.xxhash64(high, F.lit(seed), F.lit(r)), F.lit(b)), F.lit(b))
            else:
                high = F.pmod(high + F.pmod(F.xxhash64(low, F.lit(seed), F.lit(r)), F.lit(a)), F.lit(a))
        return high * b + low

    first, outside = once(number), a * b - n
    if not outside:
        return first
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(outside)), first, lambda x, _: F.when(x < n, x).otherwise(once(x)))
    return F.when(first < n, first).otherwise(walk)


def assign_shards(rows: DataFrame, order: list[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` to every row.

    Rows are numbered in the order of the columns ``order``, which should tell them apart, and the numbers
    shuffled. Shard sizes differ by one at most, and the slots of a shard run from 0 without a gap.
    The same rows, shard count and seed give the same result on any cluster. Equal rows and rows with
    equal or NULL order columns get places of their own, in any order among themselves. An empty table stays empty.
    """
    numbered = number_rows(rows.drop("row_number", "shard", "slot"), order, "row_number")
    n = numbered.count()
    place = permuted(F.col("row_number"), max(1, n), seed)
    return (
        numbered.withColumn("_place", place)
        .withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
        .drop("_place")
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document for a training run that reads 24 shards side by side."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(docs, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
