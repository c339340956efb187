"""The batch job: stage, build and store the marts, check them, extract charts.

Order matters: staging is published as views, the logistics mart is stored
first and the review mart is built from the stored copy, the other marts
follow, and the quality report is computed over the stored marts so that no
mart is computed twice.  Every store replaces its table as a whole (see
:mod:`dispatchlens.sources.catalog`), so a rerun after a stop simply
rebuilds and repoints every table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.operators.relational import union_all
from dispatchlens.plans import marts, quality, reports, staging
from dispatchlens.plans.changes import changed_keys
from dispatchlens.session import use_utc
from dispatchlens.sources.catalog import (
    point_table,
    publish_view,
    read_table,
    remove_version,
    stored_version,
    table_exists,
    write_table,
    write_version,
)
from dispatchlens.sources.exports import ingest, raw_tables, row_counts

MART_NAMES = (
    "logistics_efficiency",
    "review_vs_latency",
    "geo_delivery_delay",
    "order_status_flow",
    "seller_performance",
    "customer_retention",
)

#: What tells the rows of each mart apart.
MART_KEYS = {
    "logistics_efficiency": ["order_id"],
    "review_vs_latency": ["order_id"],
    "geo_delivery_delay": ["customer_state"],
    "order_status_flow": ["source_status", "target_status"],
    "seller_performance": ["seller_id"],
    "customer_retention": ["customer_unique_id"],
}

STAGING_VIEWS = {
    "staging.orders": "staging_orders",
    "staging.order_items": "staging_order_items",
    "staging.products": "staging_products",
}


def publish_staging(spark: SparkSession, raw_layer: str = "raw") -> dict[str, DataFrame]:
    """Publish the three staging models as views of the stored raw tables; returns them by model name.

    Each read of a view sees the raw tables as they are then.
    """
    queries = {
        "staging.orders": staging.orders_query(f"{raw_layer}.orders"),
        "staging.order_items": staging.order_items_query(f"{raw_layer}.order_items"),
        "staging.products": staging.products_query(f"{raw_layer}.products", f"{raw_layer}.product_category_name_translation"),
    }
    return {model: publish_view(spark, STAGING_VIEWS[model], query) for model, query in queries.items()}


# Marts with one row per order; stored bucketed on order_id when asked.
ORDER_GRAIN_MARTS = ("logistics_efficiency", "review_vs_latency")


#: Marts that are built from another one.
BUILT_FROM = {"review_vs_latency": "logistics_efficiency"}


def mart_builders(staged: Mapping[str, DataFrame], raw: Mapping[str, DataFrame]) -> dict[str, Callable[[Mapping[str, DataFrame]], DataFrame]]:
    """How to build each mart, in order; each builder takes the marts built before it."""
    orders, items = staged["staging.orders"], staged["staging.order_items"]
    return {
        "logistics_efficiency": lambda _: marts.logistics_efficiency(orders, items),
        "review_vs_latency": lambda built: marts.review_vs_latency(built["logistics_efficiency"], raw["order_reviews"]),
        "geo_delivery_delay": lambda _: marts.geo_delivery_delay(orders, raw["customers"]),
        "order_status_flow": lambda _: marts.order_status_flow(orders),
        "seller_performance": lambda _: marts.seller_performance(orders, items, raw["order_reviews"]),
        "customer_retention": lambda _: marts.customer_retention(orders, raw["customers"]),
    }


def mart_refresh(
    spark: SparkSession,
    raw_layer: str = "raw",
    mart_layer: str = "mart",
    meta_layer: str = "meta",
    order_buckets: int | None = None,
) -> DataFrame:
    """Rebuild staging and the six marts from the stored raw tables; store marts and report.

    Failing checks are stored in ``meta.quality_report`` and do not stop
    the run.  With ``order_buckets``, the order-grain marts are stored
    bucketed on ``order_id``, like the raw order tables, so the review mart
    reads the stored logistics mart and the reviews without a shuffle.
    Returns the row count of every stored table.
    """
    use_utc(spark)
    raw = raw_tables(spark, raw_layer)
    staged = publish_staging(spark, raw_layer)
    stored: dict[str, DataFrame] = {}
    for name, build in mart_builders(staged, raw).items():
        bucketed = order_buckets and name in ORDER_GRAIN_MARTS
        write_table(build(stored), mart_layer, name, ("order_id", order_buckets) if bucketed else None)
        stored[name] = read_table(spark, mart_layer, name)

    checked = dict(staged)
    checked.update({f"mart.{n}": df for n, df in stored.items()})
    report = quality.quality_report(spark, checked, raw_orders=f"{raw_layer}.orders")
    write_table(report, meta_layer, "quality_report")
    names = [f"{mart_layer}.{n}" for n in MART_NAMES] + [f"{meta_layer}.quality_report"]
    return row_counts(spark, names)


def checked_mart_publish(spark: SparkSession, raw_layer: str = "raw", mart_layer: str = "mart") -> DataFrame:
    """Rebuild the six marts and let readers see only those that pass their own declared checks.

    Each new mart is stored where no reader looks, checked there, and then takes the place of the old one or is deleted. A refused
    mart keeps its old rows and doesn't hold up the others, but for those built from it. Returns, per mart, how many of its
    checks failed, whether it was published, and the rows that it has now.
    """
    use_utc(spark)
    raw, staged = raw_tables(spark, raw_layer), publish_staging(spark, raw_layer)
    built: dict[str, DataFrame] = {}
    refused: dict[str, str] = {}
    found = []
    for name, build in mart_builders(staged, raw).items():
        path = write_version(build(built), mart_layer, name)
        built[name] = spark.read.parquet(path)
        failed = quality.mart_checks(f"mart.{name}", built[name], staged["staging.orders"]).where(~F.col("passed")).count()
        if failed or BUILT_FROM.get(name) in refused:
            refused[name] = path
        else:
            point_table(spark, mart_layer, name, path)
        full = f"{mart_layer}.{name}"
        rows = spark.table(full).count() if table_exists(spark, full) else 0
        found.append((full, failed, name not in refused, rows))
    for path in refused.values():
        remove_version(spark, path)
    return spark.createDataFrame(found, "table_name string, failed_checks long, published boolean, row_count long")


def mart_change_report(spark: SparkSession, raw_layer: str = "raw", mart_layer: str = "mart") -> DataFrame:
    """Refresh the six marts and tell, per mart, how many keys were added, removed or changed since the version before.

    A mart that was not stored before has only added keys.
    """
    old = {n: stored_version(spark, mart_layer, n) for n in MART_NAMES if table_exists(spark, f"{mart_layer}.{n}")}
    mart_refresh(spark, raw_layer, mart_layer)
    reports = []
    for name, keys in MART_KEYS.items():
        new = read_table(spark, mart_layer, name)
        counts = changed_keys(old.get(name, new.limit(0)), new, keys)
        reports.append(counts.select(F.lit(f"{mart_layer}.{name}").alias("table_name"), *counts.columns))
    return union_all(*reports)


def dashboard_datasets(spark: SparkSession, mart_layer: str = "mart") -> dict[str, DataFrame]:
    """The three chart datasets, read from the stored marts under their asset names."""
    return {
        "sankey_data": reports.sankey_data(read_table(spark, mart_layer, "order_status_flow")),
        "geo_delay": reports.geo_delay(read_table(spark, mart_layer, "geo_delivery_delay")),
        "review_latency": reports.review_latency(read_table(spark, mart_layer, "review_vs_latency")),
    }


def dashboard_extract(spark: SparkSession, mart_layer: str = "mart", publish: bool = True) -> DataFrame:
    """Derive the three chart datasets; publish them as views and return their row counts."""
    sets = dashboard_datasets(spark, mart_layer)
    if publish:
        for name, df in sets.items():
            df.createOrReplaceTempView(name)
    return union_all(
        *[
            df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("dataset"), "row_count")
            for name, df in sets.items()
        ]
    )


def full_refresh(spark: SparkSession, raw_dir: str, order_buckets: int | None = None) -> DataFrame:
    """Ingest the nine exports, rebuild marts and report, then extract the chart datasets.

    ``order_buckets`` buckets the order-keyed raw tables on ``order_id``
    (see :func:`dispatchlens.sources.exports.ingest`).  Returns the row
    count of each of the sixteen stored tables.
    """
    raw_counts = ingest(spark, raw_dir, "raw", order_buckets)
    mart_counts = mart_refresh(spark, order_buckets=order_buckets)
    dashboard_extract(spark)
    return raw_counts.unionByName(mart_counts)
