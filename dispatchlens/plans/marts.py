"""The six analytical marts.

Each mart is a pure function of staged frames.  Filters come first so that
Catalyst prunes columns and rows before any shuffle; per-order aggregates
are formed before they are joined, which fixes the grain and keeps joins
one-to-one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions import elapsed_days, latency_score, safe_ratio
from dispatchlens.operators.ranking import dense_rank, first_n
from dispatchlens.operators.relational import (
    PURCHASE_STATUSES,
    delivered,
    order_totals,
    pivot_nth,
    seller_orders,
    status_in,
)
from dispatchlens.operators.stats import trim_upper_outliers
from dispatchlens.session import checkpointed

LOGISTICS_COLUMNS = (
    "order_id",
    "customer_id",
    "order_purchase_ts_utc",
    "order_delivered_customer_ts_utc",
    "order_estimated_delivery_ts_utc",
    "delivery_days_actual",
    "delivery_days_estimated",
    "latency_days",
    "latency_score",
    "freight_ratio",
    "items_price_total",
    "freight_total",
)

RETENTION_COLUMNS = (
    "customer_unique_id",
    "first_purchase_ts_utc",
    "second_purchase_ts_utc",
    "days_to_second_purchase",
    "has_second_purchase",
)

# What a seller's averages are made of.
SELLER_SUMS = ("score_sum", "scores", "days_sum", "days", "delivered_orders")


def delivery_durations(orders: DataFrame) -> DataFrame:
    """Delivered orders with actual, estimated and late days (untrimmed)."""
    purchase = F.col("order_purchase_ts_utc")
    arrived = F.col("order_delivered_customer_ts_utc")
    estimate = F.col("order_estimated_delivery_ts_utc")
    return delivered(orders).select(
        "order_id",
        "customer_id",
        "order_purchase_ts_utc",
        "order_delivered_customer_ts_utc",
        "order_estimated_delivery_ts_utc",
        elapsed_days(purchase, arrived).alias("delivery_days_actual"),
        elapsed_days(purchase, estimate).alias("delivery_days_estimated"),
        elapsed_days(estimate, arrived).alias("latency_days"),
    )


def scored_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of the logistics mart before slow outliers are removed.

    Orders without surviving items stay with NULL totals.
    """
    return delivery_durations(orders).join(order_totals(items).drop("item_rows"), "order_id", "left").select(
        *LOGISTICS_COLUMNS[:8],
        latency_score(F.col("latency_days"), F.col("delivery_days_estimated")).alias("latency_score"),
        safe_ratio(F.col("freight_total"), F.col("items_price_total")).alias("freight_ratio"),
        "items_price_total",
        "freight_total",
    )


def logistics_efficiency(orders: DataFrame, items: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Per delivered order: durations, lateness, lateness score and freight ratio.

    Rows whose actual delivery days exceed mean + ``sigmas`` sample
    deviations (over all delivered rows) are removed; rows with unknown
    days, or when sigma is undefined, stay.  The statistics are taken before
    the item join, which cannot change them because the join is one-to-one.
    """
    return trim_upper_outliers(scored_orders(orders, items), "delivery_days_actual", sigmas, baseline=delivery_durations(orders))


def review_means(reviews: DataFrame) -> DataFrame:
    """Mean non-NULL review score per order, each review row counted once."""
    return reviews.groupBy("order_id").agg(
        F.avg(F.col("review_score").cast("double")).alias("review_score")
    )


def review_vs_latency(logistics: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per order kept by the logistics mart: mean review score beside lateness.

    Orders with unknown lateness are left out; unreviewed orders keep a NULL
    score.  Reviews are averaged per order before the join, so repeated
    order rows neither repeat nor reweight them.
    """
    orders = logistics.where(F.col("latency_days").isNotNull()).select("order_id", "latency_days")
    scored = orders.join(review_means(reviews), "order_id", "left").select("order_id", "review_score", "latency_days")
    # after the join the copies of an order lie together, so that they aren't shuffled once more
    return scored.distinct()


def delivered_with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders with both estimate and delivery time, joined to their customer.

    Orders whose customer row is missing drop out.  ``delay_days`` is signed:
    negative when the order arrived early.
    """
    estimate = F.col("order_estimated_delivery_ts_utc")
    arrived = F.col("order_delivered_customer_ts_utc")
    d = delivered(orders).where(estimate.isNotNull() & arrived.isNotNull())
    return d.join(customers, "customer_id", "inner").withColumn(
        "delay_days", elapsed_days(estimate, arrived)
    )


def geo_delivery_delay(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per exact customer state: mean signed delay in days and delivered orders.

    Outliers are included.  States are grouped as stored, so ``sp`` and
    ``SP`` are separate groups and NULL is a group of its own.
    """
    d = delivered_with_customer(orders, customers.select("customer_id", "customer_state"))
    return d.groupBy("customer_state").agg(
        F.avg("delay_days").alias("avg_delay_days"),
        F.count(F.lit(1)).alias("delivered_orders"),
    )


def order_status_flow(orders: DataFrame, times: Column | None = None) -> DataFrame:
    """The two-edge funnel from current status: purchased to shipped to delivered.

    One aggregate over one scan yields both counts, which ``stack`` turns into
    two rows.  On empty input both counts are NULL.  With ``times``, each row
    stands for so many orders.
    """
    status, times = F.col("order_status"), F.lit(1) if times is None else times
    counts = orders.agg(
        F.sum(F.when(status.isin("shipped", "delivered"), times).otherwise(0)).alias("_shipped"),
        F.sum(F.when(status == "delivered", times).otherwise(0)).alias("_delivered"),
    )
    return counts.selectExpr(
        "stack(2, 'purchased', 'shipped', _shipped, 'shipped', 'delivered', _delivered)"
        " AS (source_status, target_status, order_count)"
    ).select("source_status", "target_status", F.col("order_count").cast("long"))


def delivered_seller_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct seller-order pairs joined to every delivered row of the order.

    Only delivered orders with purchase and delivery times take part; a
    repeated order row repeats the pair.  ``delivery_days`` is the whole
    days from purchase to delivery, ``delay_days`` the signed whole days
    from estimate to delivery (NULL without an estimate).
    """
    purchase = F.col("order_purchase_ts_utc")
    arrived = F.col("order_delivered_customer_ts_utc")
    d = delivered(orders).where(purchase.isNotNull() & arrived.isNotNull()).select(
        "order_id",
        "customer_id",
        "order_purchase_ts_utc",
        "order_estimated_delivery_ts_utc",
        elapsed_days(purchase, arrived).alias("delivery_days"),
        elapsed_days(F.col("order_estimated_delivery_ts_utc"), arrived).alias("delay_days"),
    )
    return seller_orders(items).join(d, "order_id", "inner")


def seller_sums(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller, what its averages are made of: sums and counts that can be added up over parts of the orders.

    Every joined row counts: a second review of an order, or a repeated
    order row, counts that order twice in ``delivered_orders`` and weights
    it twice in the delivery days.
    """
    pairs = delivered_seller_orders(orders, items).select("seller_id", "order_id", "delivery_days")
    joined = pairs.join(reviews.select("order_id", F.col("review_score").cast("double")), "order_id", "left")
    return joined.groupBy("seller_id").agg(
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("scores"),
        F.sum("delivery_days").alias("days_sum"),
        F.count("delivery_days").alias("days"),
        F.count(F.lit(1)).alias("delivered_orders"),
    )


def averages_of_sums(sums: DataFrame) -> DataFrame:
    """Per seller: mean review, mean delivery days and delivered rows."""
    return sums.select(
        "seller_id",
        safe_ratio("score_sum", "scores").alias("avg_review_score"),
        safe_ratio("days_sum", "days").alias("avg_delivery_days"),
        "delivered_orders",
    )


def seller_averages(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: mean review, mean delivery days and delivered rows, each joined row counted."""
    return averages_of_sums(seller_sums(orders, items, reviews))


def seller_performance(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """:func:`seller_averages` with two dense ranks.

    Speed ranks ascending, review score descending, both with NULLs last over all
    output sellers.  The ranks are computed by a distributed range sort, not a global window.
    """
    return ranked_sellers(seller_averages(orders, items, reviews))


def ranked_sellers(per_seller: DataFrame) -> DataFrame:
    """Add the two ranks to one row per seller."""
    # both ranks and the output read the per-seller rows; cut the lineage once
    per_seller = checkpointed(per_seller)
    ranked = dense_rank(per_seller, "avg_delivery_days", "fulfillment_speed_rank")
    ranked = dense_rank(ranked, "avg_review_score", "review_score_rank", descending=True)
    return ranked.select(
        "seller_id",
        "avg_review_score",
        "avg_delivery_days",
        "fulfillment_speed_rank",
        "review_score_rank",
        "delivered_orders",
    )


def qualifying_purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchases that count for retention, with the person who made them.

    Non-NULL purchase time and a status of delivered, shipped, invoiced,
    processing or approved; orders whose customer row is missing drop out.
    """
    q = status_in(orders, PURCHASE_STATUSES).where(F.col("order_purchase_ts_utc").isNotNull())
    return q.join(customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")


def customer_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person: first and second purchase, the gap in whole days, and a repeat flag.

    Every qualifying row counts, so a repeated row or two orders at the same
    instant make a second purchase with a gap of 0.
    """
    return first_two_purchases(qualifying_purchases(orders, customers).select("customer_unique_id", "order_purchase_ts_utc"))


def first_two_purchases(purchases: DataFrame) -> DataFrame:
    """The retention mart of purchases whose person is known."""
    two = first_n(purchases, "customer_unique_id", ["order_purchase_ts_utc"], 2)
    per_person = pivot_nth(
        two,
        "customer_unique_id",
        "rn",
        "order_purchase_ts_utc",
        ["first_purchase_ts_utc", "second_purchase_ts_utc"],
    )
    first, second = F.col("first_purchase_ts_utc"), F.col("second_purchase_ts_utc")
    return per_person.select(
        "customer_unique_id",
        "first_purchase_ts_utc",
        "second_purchase_ts_utc",
        elapsed_days(first, second).alias("days_to_second_purchase"),
        second.isNotNull().alias("has_second_purchase"),
    )
