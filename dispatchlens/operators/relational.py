"""Filters, joins and aggregates that several models share."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Statuses of an order that has been bought and not called off; the
# retention and lifetime-value models count only these purchases.
PURCHASE_STATUSES = ("delivered", "shipped", "invoiced", "processing", "approved")

# The eight statuses an order may legitimately carry.
KNOWN_STATUSES = (
    "created",
    "approved",
    "invoiced",
    "processing",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)


def delivered(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly ``delivered`` (case and spaces count)."""
    return orders.where(F.col("order_status") == F.lit("delivered"))


def status_in(orders: DataFrame, statuses: Iterable[str]) -> DataFrame:
    """Orders whose status is exactly one of ``statuses``."""
    return orders.where(F.col("order_status").isin(list(statuses)))


def order_totals(items: DataFrame) -> DataFrame:
    """Per order: item price total, freight total and item row count.

    Partial aggregation runs before the shuffle, so each map task sends at
    most one row per order.
    """
    return items.groupBy("order_id").agg(
        F.sum("price").alias("items_price_total"),
        F.sum("freight_value").alias("freight_total"),
        F.count(F.lit(1)).alias("item_rows"),
    )


def seller_orders(items: DataFrame) -> DataFrame:
    """Distinct (seller_id, order_id) pairs: which seller took part in which order.

    An order's few sellers are gathered per order, so the pairs lie where a
    join on ``order_id`` needs them and are shuffled once.
    """
    sellers = F.collect_set(F.struct("seller_id")).alias("_sellers")  # in a struct, a NULL seller counts too
    return items.groupBy("order_id").agg(sellers).select(F.inline("_sellers"), "order_id")


def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Rows of ``child`` whose ``key`` matches no row of ``parent`` (exact match)."""
    return child.join(parent.select(key), on=key, how="left_anti")


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner", salts: int = 16) -> DataFrame:
    """Many-to-one join that stays balanced when one key holds a large share of ``big``.

    Rows of ``big`` are spread over ``salts`` buckets by a hash of all their
    columns (deterministic, so a retried task sends each row to the same
    bucket); every row of ``small`` is repeated once per bucket.  A hot key
    is then joined by ``salts`` tasks instead of one.  ``small`` is a
    dimension (unique or nearly unique on ``key``), so the repetition costs
    ``salts`` times the dimension, not the facts.  The sides are merged,
    never broadcast: Spark judges ``small`` by its size before the
    repetition, and the driver would have to hold ``salts`` times as much.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts))
    b = big.withColumn("_salt", salt)
    s = small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return b.join(s.hint("merge"), [key, "_salt"], how).drop("_salt")


def conditional_count(condition: Column) -> Column:
    """SUM(CASE WHEN condition THEN 1 ELSE 0 END): rows meeting ``condition``, NULL on empty input."""
    return F.sum(F.when(condition, 1).otherwise(0))


def pivot_nth(ranked: DataFrame, key: str, rank_col: str, value: str, names: Sequence[str]) -> DataFrame:
    """One row per ``key`` with the ``value`` of rank 1, 2, ... as columns ``names``."""
    return ranked.groupBy(key).agg(
        *[F.max(F.when(F.col(rank_col) == i + 1, F.col(value))).alias(n) for i, n in enumerate(names)]
    )
