"""Row-level views behind the marts: totals, orphans, sequences, duplicates.

These frames explain a mart's numbers or quarantine the rows a check
flags; they keep row grain and never collect anything.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.functions import (
    elapsed_days,
    is_missing,
    local_time,
    normalize_city,
    repaired_state,
    STATE_CODES,
)
from dispatchlens.operators.ranking import number_within_groups
from dispatchlens.operators.relational import order_totals as _order_totals
from dispatchlens.operators.relational import delivered, orphans, union_all
from dispatchlens.plans.marts import qualifying_purchases
from dispatchlens.session import checkpointed


def local_purchase_time(orders: DataFrame, zone: str = "America/Sao_Paulo") -> DataFrame:
    """Each staged purchase time beside its São Paulo wall-clock time."""
    return orders.select(
        "order_id",
        "order_purchase_ts_utc",
        local_time(F.col("order_purchase_ts_utc"), zone).alias("order_purchase_local"),
    )


def order_totals(items: DataFrame) -> DataFrame:
    """Per order id present in the staged items: price total, freight total, item rows."""
    return _order_totals(items)


def orphan_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Staged items whose order id is absent from the staged orders, for quarantine."""
    return orphans(items, orders.select("order_id"), "order_id")


def purchase_sequence(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every qualifying purchase of each person numbered 1, 2, ... in time order.

    Ties in time are broken by order id.  Numbering is a distributed range
    sort, so a person with a large share of all purchases is numbered by
    many tasks.
    """
    q = qualifying_purchases(orders, customers).select(
        "customer_unique_id", "order_id", "order_purchase_ts_utc"
    )
    numbered = number_within_groups(
        q, "customer_unique_id", ["order_purchase_ts_utc", "order_id"], "purchase_number"
    )
    return numbered.select("customer_unique_id", "purchase_number", "order_id", "order_purchase_ts_utc")


def duplicate_orders(orders: DataFrame) -> DataFrame:
    """Order ids present more than once in the raw orders, and whether all copies agree.

    Rows are first grouped on every column (NULLs group together, NULL and
    empty text apart), so each id carries its distinct variants and their
    counts; an id is identical when it has one variant.
    """
    variants = orders.groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = variants.groupBy("order_id").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_variants")
    )
    return per_id.where(F.col("copies") >= 2).select(
        "order_id", F.col("copies").cast("long"), (F.col("_variants") == 1).alias("identical")
    )


def customer_state_validation(customers: DataFrame) -> DataFrame:
    """Customer rows whose state is not exactly a valid code, with a repaired code if any."""
    s = F.col("customer_state")
    bad = customers.where(s.isNull() | ~s.isin(STATE_CODES))
    return bad.select("customer_id", "customer_state", repaired_state(s).alias("suggested_state"))


# Largest gap between payments and item totals still treated as a match.
MATCH_TOLERANCE = 0.01


def payments_vs_items(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per distinct raw order id: paid total against price plus freight of its raw items.

    Payments and items are each summed per order before they meet, so the
    joins are one-to-one.  NULL or NaN amounts count as 0.
    """
    ids = orders.select("order_id").distinct()
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("payment_total"))

    def amount(c):
        return F.when(is_missing(c), F.lit(0.0)).otherwise(F.col(c).cast("double"))

    billed = items.groupBy("order_id").agg(
        F.sum(amount("price") + amount("freight_value")).alias("items_total")
    )
    j = ids.join(paid, "order_id", "left").join(billed, "order_id", "left")
    matched = F.coalesce(
        F.round(F.abs(F.col("payment_total") - F.col("items_total")), 6) <= MATCH_TOLERANCE, F.lit(False)
    )
    return j.select("order_id", "payment_total", "items_total", matched.alias("matched"))


def city_name_normalization(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """One row per distinct raw city text across three tables, with its normalized name.

    Texts are counted first, so the Unicode normalizer runs once per
    distinct spelling, not once per row.
    """
    names = union_all(
        customers.select(F.col("customer_city").alias("raw_city")),
        sellers.select(F.col("seller_city").alias("raw_city")),
        geolocation.select(F.col("geolocation_city").alias("raw_city")),
    )
    counted = names.groupBy("raw_city").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("raw_city", normalize_city(F.col("raw_city")).alias("normalized_city"), "rows")


def delivery_days_histogram(orders: DataFrame) -> DataFrame:
    """Untrimmed whole delivery days of delivered orders, as (days, rows)."""
    d = delivered(orders).select(
        elapsed_days("order_purchase_ts_utc", "order_delivered_customer_ts_utc").alias("days")
    )
    return d.where(F.col("days").isNotNull()).groupBy("days").agg(F.count(F.lit(1)).alias("rows"))


def iterative_outlier_trim(spark: SparkSession, orders: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Repeat the upper sigma trim of delivery days until a pass removes nothing.

    The days are whole numbers, so the input is first reduced to a
    histogram of (days, rows) - one shuffle over the orders - and every pass
    aggregates that histogram.  Sums are exact integers, so mean and sample
    deviation carry a single rounding.  Each pass returns one row of
    statistics to the driver.  Every pass but the last removes at least one
    distinct value, so the loop ends by itself.
    """
    hist = delivery_days_histogram(orders).select(F.col("days").cast("long").alias("d"), "rows")
    hist = checkpointed(hist)
    limit = None
    out = []
    for iteration in itertools.count(1):
        current = hist if limit is None else hist.where(F.col("d") <= F.lit(limit))
        n, s1, s2 = current.agg(
            F.sum("rows"),
            F.sum(F.col("d") * F.col("rows")),
            F.sum(F.col("d") * F.col("d") * F.col("rows")),
        ).first()
        n = int(n or 0)
        if n == 0:
            break
        mean = s1 / n
        sigma = None
        if n >= 2:
            var = (n * s2 - s1 * s1) / (n * (n - 1))
            sigma = max(var, 0) ** 0.5
        if sigma is None:
            out.append((iteration, n, float(mean), None, None, 0))
            break
        cut = mean + sigmas * sigma
        kept = current.where(F.col("d") <= F.lit(cut)).agg(F.sum("rows")).first()[0] or 0
        removed = n - int(kept)
        out.append((iteration, n, float(mean), float(sigma), float(cut), removed))
        if removed == 0:
            break
        limit = cut
    schema = (
        "iteration bigint, rows_in bigint, mean_days double, stddev_days double, "
        "cutoff_days double, rows_removed bigint"
    )
    return spark.createDataFrame(out, schema)
