"""Ranks and sequence numbers that stay distributed however skewed the data.

A window without a partition key, or partitioned by a key that holds a third
of all rows, funnels that share into a single task.  The operators here
range-partition the rows instead, number them inside each partition and add
the sizes of the earlier partitions, which are few (one per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.session import checkpointed

# monotonically_increasing_id() puts the partition index above bit 33 and
# the row's position inside its partition below it.
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _placed(df: DataFrame, order: Sequence[Column], num_partitions: int) -> DataFrame:
    """Range-partition and sort by ``order``; add partition ``_p`` and position ``_i``.

    The result is checkpointed: the numbering must not change between the
    two reads that follow, and a lost executor must not re-sample the range
    bounds.
    """
    ordered = df.repartitionByRange(num_partitions, *order).sortWithinPartitions(*order)
    with_id = ordered.withColumn("_id", F.monotonically_increasing_id())
    return checkpointed(
        with_id.withColumn("_p", F.shiftright(F.col("_id"), _ROW_BITS))
        .withColumn("_i", F.col("_id").bitwiseAND(F.lit(_ROW_MASK)))
        .drop("_id")
    )


def number_rows(df: DataFrame, order: Sequence[str], out_col: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: 0, 1, 2, ... over all rows in ``order``, NULLs first.

    Equal rows are told apart by where they lie, so that many copies of one row spread over
    several partitions; they take neighbouring numbers in any order.
    """
    n = _partitions(df, num_partitions)
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    placed = _placed(keyed, [*(F.col(c).asc_nulls_first() for c in order), F.col("_tie")], n)
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_p").agg(F.count(F.lit(1)).alias("_c")).select(
        "_p", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off")
    )
    # one row per partition: the size of this side is bounded by ``n``
    joined = placed.join(F.broadcast(offsets), "_p")
    return joined.withColumn(out_col, F.col("_off") + F.col("_i")).drop("_p", "_i", "_off", "_tie")


def dense_rank(
    df: DataFrame,
    value: str,
    rank_col: str,
    descending: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: the dense rank of ``value`` over all rows, NULLs last.

    Equal values share a rank, ranks start at 1 and have no gaps, and NULL
    ranks after every value.  Distinct values are ranked first (one row each,
    so a value shared by many rows cannot skew the range partitions), then
    joined back to the rows.
    """
    n = _partitions(df, num_partitions)
    values = df.select(F.col(value).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    key = F.col("_v").desc() if descending else F.col("_v").asc()
    placed = _placed(values, [key], n)

    sizes = placed.groupBy("_p").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_p", "_c", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    # one row per partition: the size of this side is bounded by ``n``
    mapping = placed.join(F.broadcast(offsets.select("_p", "_off")), "_p").select(
        "_v", (F.col("_off") + F.col("_i") + 1).alias("_rank")
    )
    null_rank = offsets.agg((F.coalesce(F.sum("_c"), F.lit(0)) + 1).alias("_null_rank")).scalar()
    return _attach_rank(df, value, rank_col, mapping, null_rank)


def _attach_rank(df: DataFrame, value: str, rank_col: str, mapping: DataFrame, null_rank: Column) -> DataFrame:
    """Join each row to the rank of its value; NULL takes the scalar ``null_rank``."""
    joined = df.join(mapping, df[value].eqNullSafe(mapping["_v"]), "left")
    return joined.withColumn(
        rank_col,
        F.when(F.col(value).isNull(), null_rank).otherwise(F.col("_rank")).cast("long"),
    ).drop("_v", "_rank")


def number_within_groups(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: 1, 2, ... within each ``key`` group in ``order``.

    Equivalent to ``row_number()`` over ``Window.partitionBy(key).orderBy(*order)``,
    but a group may span several range partitions, so one customer holding a
    third of all rows is numbered by many tasks.
    """
    n = _partitions(df, num_partitions)
    cols = [F.col(key).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order]
    placed = _placed(df, cols, n)

    runs = placed.groupBy("_p", key).agg(
        F.min("_i").alias("_first"), F.count(F.lit(1)).alias("_c")
    )
    earlier = Window.partitionBy(key).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_c").over(earlier), F.lit(0)))
    r = runs.select(F.col("_p").alias("_rp"), F.col(key).alias("_rk"), "_first", "_before")

    joined = placed.join(r, (placed["_p"] == r["_rp"]) & placed[key].eqNullSafe(r["_rk"]))
    return joined.withColumn(
        out_col, (F.col("_before") + F.col("_i") - F.col("_first") + 1).cast("long")
    ).drop("_p", "_i", "_rp", "_rk", "_first", "_before")


def first_n(df: DataFrame, key: str, order: Sequence[str], n: int, out_col: str = "rn") -> DataFrame:
    """The ``n`` earliest rows of each ``key`` group, numbered in ``out_col``.

    ``row_number`` followed by ``rn <= n`` is planned as a partial
    WindowGroupLimit before the shuffle: each map task sends at most ``n``
    rows per group, so a hot group cannot flood one task.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn(out_col, F.row_number().over(w)).where(F.col(out_col) <= n)
