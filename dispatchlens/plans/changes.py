"""What changed between two versions of a table, key by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Numbers that differ by no more than this part of the larger one are equal.
TOLERANCE = 1e-9


def _same(a: Column, b: Column, fractional: bool) -> Column:
    if not fractional:
        return a.eqNullSafe(b)
    near = F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b))
    return a.eqNullSafe(b) | F.coalesce(near, F.lit(False))


def changed_keys(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``keys_added``, ``keys_removed``, ``keys_changed`` and ``keys_unchanged`` from ``old`` to ``new``.

    NULL is a key too. A key has changed if its rows differ in any column or in how often they occur; a column that only one version has
    counts as NULL in the other. The rows of a key are compared in their order, fractional columns last, so that rounding
    can't mismatch rows that differ elsewhere. Both versions are dealt by key once, and every later step stays within a key.
    """
    versions = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)), allowMissingColumns=True)
    kinds = {c: kind in ("double", "float") for c, kind in versions.dtypes if c not in (*keys, "_new")}
    values = sorted(kinds, key=kinds.get)
    rows = versions.repartition(*keys).groupBy(*keys, "_new", *values).agg(F.count(F.lit(1)).alias("_copies"))
    kinds["_copies"] = False
    place = F.row_number().over(Window.partitionBy(*keys, "_new").orderBy(*(values or ["_copies"])))
    sides = [F.max(F.when(F.col("_new") == side, F.struct(*kinds))).alias(name) for side, name in ((False, "_a"), (True, "_b"))]
    pairs = rows.withColumn("_place", place).groupBy(*keys, "_place").agg(*sides)
    equal = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    for c, fractional in kinds.items():
        equal &= _same(F.col("_a")[c], F.col("_b")[c], fractional)
    by_key = pairs.groupBy(*keys).agg(F.count("_a").alias("before"), F.count("_b").alias("after"), F.every(equal).alias("equal"))
    return by_key.agg(
        F.count_if(F.col("before") == 0).alias("keys_added"),
        F.count_if(F.col("after") == 0).alias("keys_removed"),
        F.count_if((F.col("before") > 0) & (F.col("after") > 0) & ~F.col("equal")).alias("keys_changed"),
        F.count_if("equal").alias("keys_unchanged"),
    )
