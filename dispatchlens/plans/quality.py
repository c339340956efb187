"""Declared data-quality checks, evaluated as Spark aggregations.

Every check yields report rows ``(table_name, check_name, column_name,
violations, passed)``.  Column checks of one table share a single aggregate
over that table, which is then unpivoted, so the report scans each model
once however many checks it declares.  A failing check is a row with
``passed`` false, never an exception; the caller decides whether to stop.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.functions import elapsed_days
from dispatchlens.operators.relational import KNOWN_STATUSES, delivered, orphans, union_all
from dispatchlens.operators.stats import cutoff_value

REPORT_SCHEMA = (
    "table_name string, check_name string, column_name string, violations bigint, passed boolean"
)

# Declared not-null checks (23), by model.
NOT_NULL = {
    "staging.orders": ("order_id", "order_status", "order_purchase_ts_utc"),
    "staging.order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
    ),
    "staging.products": ("product_id",),
    "mart.logistics_efficiency": ("order_id",),
    "mart.review_vs_latency": ("order_id", "latency_days"),
    "mart.geo_delivery_delay": ("customer_state", "avg_delay_days", "delivered_orders"),
    "mart.order_status_flow": ("source_status", "target_status", "order_count"),
    "mart.seller_performance": ("seller_id",),
    "mart.customer_retention": ("customer_unique_id", "first_purchase_ts_utc", "has_second_purchase"),
}

# Declared uniqueness checks (6), by model.
UNIQUE = {
    "staging.orders": ("order_id",),
    "staging.products": ("product_id",),
    "mart.logistics_efficiency": ("order_id",),
    "mart.review_vs_latency": ("order_id",),
    "mart.seller_performance": ("seller_id",),
    "mart.customer_retention": ("customer_unique_id",),
}

# Declared positivity checks (8), by model.
POSITIVE = {
    "staging.order_items": ("order_item_id", "price", "freight_value"),
    "mart.logistics_efficiency": (
        "delivery_days_actual",
        "delivery_days_estimated",
        "freight_ratio",
    ),
    "mart.geo_delivery_delay": ("delivered_orders",),
    "mart.order_status_flow": ("order_count",),
}

MODEL_NAMES = tuple(NOT_NULL)

# Check names of the single-row checks, as they appear in the report.
DELIVERED_HAS_TS = "delivered orders must have delivered timestamp"
FREIGHT_LE_PRICE = "freight cannot exceed 100% of item price"
ITEMS_HAVE_ORDERS = "all order_item rows map to orders"
NO_OUTLIERS = "delivery_time outliers (3 sigma) must be absent"
TABLE_EXISTS = "raw orders exist"


def _row(table: str, check: str, column: str | None, violations: Column) -> Column:
    v = F.coalesce(violations.cast("long"), F.lit(0).cast("long"))
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        F.lit(column).cast("string").alias("column_name"),
        v.alias("violations"),
        (v == 0).alias("passed"),
    )


def _report(one_row: DataFrame, rows: Sequence[Column]) -> DataFrame:
    """Unpivot one aggregate row into report rows."""
    return one_row.select(F.inline(F.array(*rows)))


def column_checks(
    table: str,
    df: DataFrame,
    not_null: Sequence[str] = (),
    unique: Sequence[str] = (),
    positive: Sequence[str] = (),
) -> DataFrame:
    """Not-null, unique and positive checks of one table in a single aggregate.

    not_null counts NULLs (NaN is a value); unique counts surplus repeats
    of non-NULL values; positive counts values <= 0, ignoring NULLs.  An
    empty table gives 0 violations everywhere.
    """
    metrics, rows = [], []
    for i, c in enumerate(not_null):
        metrics.append(F.count_if(F.col(c).isNull()).alias(f"_nn{i}"))
        rows.append(_row(table, "not_null", c, F.col(f"_nn{i}")))
    for i, c in enumerate(unique):
        metrics.append((F.count(c) - F.count_distinct(c)).alias(f"_un{i}"))
        rows.append(_row(table, "unique", c, F.col(f"_un{i}")))
    for i, c in enumerate(positive):
        metrics.append(F.count_if(F.col(c) <= 0).alias(f"_po{i}"))
        rows.append(_row(table, "positive", c, F.col(f"_po{i}")))
    return _report(df.agg(*metrics), rows)


def _by_kind(models: Mapping[str, DataFrame], spec: Mapping[str, Sequence[str]], kind: str) -> DataFrame:
    parts = [column_checks(t, models[t], **{kind: cols}) for t, cols in spec.items()]
    return union_all(*parts)


def not_null_checks(models: Mapping[str, DataFrame]) -> DataFrame:
    """The 23 declared not-null checks, one report row each."""
    return _by_kind(models, NOT_NULL, "not_null")


def unique_checks(models: Mapping[str, DataFrame]) -> DataFrame:
    """The six declared uniqueness checks, one report row each."""
    return _by_kind(models, UNIQUE, "unique")


def positive_checks(models: Mapping[str, DataFrame]) -> DataFrame:
    """The eight declared positivity checks, one report row each."""
    return _by_kind(models, POSITIVE, "positive")


def accepted_values(orders: DataFrame, values: Sequence[str] = KNOWN_STATUSES) -> DataFrame:
    """Staged statuses outside the known list (exact match; NULL not counted)."""
    s = F.col("order_status")
    return _report(
        orders.agg(F.count_if(s.isNotNull() & ~s.isin(list(values))).alias("_v")),
        [_row("staging.orders", "accepted_values", "order_status", F.col("_v"))],
    )


def delivered_has_ts(orders: DataFrame) -> DataFrame:
    """Delivered orders that still lack a delivery time after the estimate fill."""
    missing = (F.col("order_status") == "delivered") & F.col("order_delivered_customer_ts_utc").isNull()
    return _report(
        orders.agg(F.count_if(missing).alias("_v")),
        [_row("staging.orders", DELIVERED_HAS_TS, None, F.col("_v"))],
    )


def freight_le_price(items: DataFrame) -> DataFrame:
    """Items whose freight exceeds the price (rows with a NULL amount not counted)."""
    return _report(
        items.agg(F.count_if(F.col("freight_value") > F.col("price")).alias("_v")),
        [_row("staging.order_items", FREIGHT_LE_PRICE, None, F.col("_v"))],
    )


def items_have_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Staged item rows whose order_id matches no staged order."""
    lost = orphans(items.select("order_id"), orders, "order_id")
    return _report(
        lost.agg(F.count(F.lit(1)).alias("_v")),
        [_row("staging.order_items", ITEMS_HAVE_ORDERS, None, F.col("_v"))],
    )


def delivery_baseline(orders: DataFrame) -> DataFrame:
    """Untrimmed delivery days of delivered orders with both times known."""
    purchase = F.col("order_purchase_ts_utc")
    arrived = F.col("order_delivered_customer_ts_utc")
    d = delivered(orders).where(purchase.isNotNull() & arrived.isNotNull())
    return d.select(elapsed_days(purchase, arrived).alias("delivery_days_actual"))


def no_outliers(logistics: DataFrame, orders: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Logistics rows above mean + 3 sample deviations of the untrimmed baseline.

    With sigma undefined nothing counts as an outlier.
    """
    limit = cutoff_value(delivery_baseline(orders), "delivery_days_actual", sigmas)
    counted = logistics.agg(F.count_if(F.col("delivery_days_actual") > limit).alias("_v"))
    return _report(counted, [_row("mart.logistics_efficiency", NO_OUTLIERS, None, F.col("_v"))])


def table_exists(spark: SparkSession, name: str = "raw.orders") -> DataFrame:
    """One report row: 0 violations when ``name`` exists in the session catalog."""
    found = spark.catalog.tableExists(name)
    return spark.createDataFrame(
        [("raw.tables_ready", TABLE_EXISTS, None, 0 if found else 1, found)], REPORT_SCHEMA
    )


def review_score_range(reviews: DataFrame) -> DataFrame:
    """Raw review scores that are NULL or not a whole number from 1 to 5."""
    score = F.col("review_score").cast("double")
    bad = score.isNull() | ~score.isin([1.0, 2.0, 3.0, 4.0, 5.0])
    return _report(
        reviews.agg(F.count_if(bad).alias("_v")),
        [_row("raw.order_reviews", "review_score_range", "review_score", F.col("_v"))],
    )


def model_checks(model: str, df: DataFrame) -> DataFrame:
    """The declared column checks of one model in one aggregate."""
    return column_checks(model, df, not_null=NOT_NULL.get(model, ()), unique=UNIQUE.get(model, ()), positive=POSITIVE.get(model, ()))


def mart_checks(mart: str, df: DataFrame, orders: DataFrame) -> DataFrame:
    """All declared checks of one mart, which reads the staged ``orders`` for its baseline."""
    checks = model_checks(mart, df)
    return union_all(checks, no_outliers(df, orders)) if mart == "mart.logistics_efficiency" else checks


def quality_report(spark: SparkSession, models: Mapping[str, DataFrame], raw_orders: str = "raw.orders") -> DataFrame:
    """All 43 declared checks in one report.

    ``models`` maps each model name (``staging.orders``, ...,
    ``mart.customer_retention``) to its frame, stored or computed.  Column
    checks of one model share one aggregate.
    """
    per_table = [model_checks(model, models[model]) for model in MODEL_NAMES]
    orders, items = models["staging.orders"], models["staging.order_items"]
    custom = [
        accepted_values(orders),
        table_exists(spark, raw_orders),
        delivered_has_ts(orders),
        freight_le_price(items),
        items_have_orders(items, orders),
        no_outliers(models["mart.logistics_efficiency"], orders),
    ]
    return union_all(*per_table, *custom)
