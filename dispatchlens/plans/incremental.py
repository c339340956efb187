"""Keep the six marts current while raw rows are appended, by recomputing only what a batch touches.

The raw rows that the marts read are stored once more, in parts by a hash of the key they are joined on: orders, items and reviews
by order, orders and customers by customer, and purchases by person. A batch touches few parts. Only these are read,
joined and stored anew; everything global is a sum of small tables with a few rows for each load:

- the days that deliveries took, as a histogram, from which the cutoff for slow outliers follows;
- the orders at each status, and the delays in each state;
- the sums behind each seller's averages, one row per seller and part.

The three large marts are views over the stored parts. A refresh writes new parts beside the old ones and then replaces the view, which
names the parts it reads, so readers see the marts of before or after a batch and nothing in between.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.functions import elapsed_days
from dispatchlens.operators.relational import PURCHASE_STATUSES, delivered, status_in
from dispatchlens.operators.stats import cutoff_of_counts
from dispatchlens.plans import marts, staging
from dispatchlens.plans.refresh import MART_NAMES
from dispatchlens.session import use_utc
from dispatchlens.sources.catalog import COMPRESSION, append_table, ensure_layer, publish_view, read_table, table_exists, write_table
from dispatchlens.sources.exports import raw_tables, row_counts

#: Raw tables that the marts read.
BATCH_TABLES = ("orders", "order_items", "customers", "order_reviews")
FIRST = "first"
CURRENT = "name string, part int, load string"

#: What the marts read of an order.
ORDER_FACTS = ["order_status", "order_purchase_ts_utc", "order_delivered_customer_ts_utc", "order_estimated_delivery_ts_utc"]

#: Marts with many rows: the stored table that each one shows, and its columns.
VIEWS = {
    "logistics_efficiency": ("scored_orders", marts.LOGISTICS_COLUMNS),
    "review_vs_latency": ("reviewed_orders", ("order_id", "review_score", "latency_days")),
    "customer_retention": ("persons", marts.RETENTION_COLUMNS),
}


class Parts:
    """Tables stored by load and by part, the hash of a key."""

    def __init__(self, spark: SparkSession, layer: str, parts: int) -> None:
        self.spark, self.layer, self.parts = spark, layer, parts

    def of(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.parts)).cast("int")

    def touched(self, key: str, *frames: DataFrame) -> list[int]:
        """The parts that hold the keys of ``frames``, of which there are at most ``parts``."""
        return sorted({r[0] for df in frames for r in df.select(self.of(key)).distinct().collect()})

    def put(self, df: DataFrame, name: str, load: str, part: Column) -> DataFrame:
        """Store the rows of one load and return them; a repetition replaces them."""
        full = f"{self.layer}.{name}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        stored = f"USING parquet OPTIONS (compression '{COMPRESSION}') PARTITIONED BY (_load, _part)"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({columns}, _load string, _part int) {stored}")
        rows = df.withColumn("_part", part).hint("rebalance", "_part")
        self.spark.sql(f"INSERT OVERWRITE TABLE {full} PARTITION (_load = '{load}', _part) SELECT * FROM {{rows}}", rows=rows)
        return self.get(name).where(F.col("_load") == load)

    def get(self, name: str, parts: list[int] | None = None) -> DataFrame:
        """The rows of all loads in ``parts``; the others aren't read."""
        df = self.spark.table(f"{self.layer}.{name}")
        return df if parts is None else df.where(F.col("_part").isin(parts))


def start(spark: SparkSession, raw_layer: str = "raw", mart_layer: str = "mart", state_layer: str = "state", parts: int = 64) -> DataFrame:
    """Build the six marts from the stored raw tables in a form that :func:`apply_batch` can keep current.

    ``state_layer`` is a new layer. Choose ``parts`` so that one part of the orders is a few hundred MB. Returns the rows of each mart.
    """
    if table_exists(spark, f"{state_layer}.current"):
        raise ValueError(f"{state_layer} is in use")
    ensure_layer(spark, state_layer)
    ensure_layer(spark, mart_layer)
    return _refresh(Parts(spark, state_layer, parts), {}, raw_tables(spark, raw_layer), FIRST, mart_layer)


def apply_batch(
    spark: SparkSession, batch: Mapping[str, DataFrame], load: str, raw_layer: str = "raw", mart_layer: str = "mart", state_layer: str = "state"
) -> DataFrame:
    """Append newly exported rows to the raw tables and bring the marts up to date.

    ``load`` names the batch (letters, digits, ``-``, ``_``). A run that stopped partway is completed by running it again before
    the next batch; a batch that is already in the marts changes nothing. Returns the rows of each mart.
    """
    # one row for each large table and part, and one for each load
    current = {(r.name, r.part): r.load for r in read_table(spark, state_layer, "current").collect()}
    if load in {done for (name, _), done in current.items() if name == "loads"}:
        return _counts(spark, mart_layer)
    for table, df in batch.items():
        append_table(df, raw_layer, table, load)
    rows = {t: batch[t] if t in batch else read_table(spark, raw_layer, t).limit(0) for t in BATCH_TABLES}
    parts = next(part for name, part in current if name == "parts")
    return _refresh(Parts(spark, state_layer, parts), current, rows, load, mart_layer)


def _counts(spark: SparkSession, mart_layer: str) -> DataFrame:
    return row_counts(spark, [f"{mart_layer}.{name}" for name in MART_NAMES])


def _refresh(store: Parts, current: dict[tuple[str, int], str], batch: Mapping[str, DataFrame], load: str, mart_layer: str) -> DataFrame:
    use_utc(store.spark)
    orders, items = staging.stg_orders(batch["orders"]), staging.stg_order_items(batch["order_items"])
    by_order, by_customer = store.of("order_id"), store.of("customer_id")
    order_parts = _recompute_orders(
        store,
        load,
        store.put(orders.select("order_id", "customer_id", *ORDER_FACTS), "orders", load, by_order),
        store.put(items.select("order_id", "seller_id", "price", "freight_value"), "items", load, by_order),
        store.put(batch["order_reviews"].select("order_id", F.col("review_score").cast("double")), "reviews", load, by_order),
    )
    person_parts = _recompute_persons(
        store,
        load,
        store.put(orders.select("customer_id", *ORDER_FACTS), "customer_orders", load, by_customer),
        store.put(batch["customers"].select("customer_id", "customer_unique_id", "customer_state"), "customers", load, by_customer),
    )
    changed = {"scored_orders": order_parts, "reviewed_orders": order_parts, "sellers": order_parts, "persons": person_parts}
    current = current | {(name, part): load for name, parts in changed.items() for part in parts}
    _publish(store, current, mart_layer)
    current |= {("parts", store.parts): "", ("loads", sum(name == "loads" for name, _ in current)): load}
    write_table(store.spark.createDataFrame([(*key, of) for key, of in current.items()], CURRENT), store.layer, "current")
    return _counts(store.spark, mart_layer)


def _recompute_orders(store: Parts, load: str, orders: DataFrame, items: DataFrame, reviews: DataFrame) -> list[int]:
    """Recompute what depends on single orders, in the parts where the load has any; returns those parts."""
    days = marts.delivery_durations(orders).where("delivery_days_actual is not null")
    store.put(days.groupBy("delivery_days_actual").agg(F.count(F.lit(1)).alias("n")), "days", load, F.lit(0))
    store.put(orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("n")), "statuses", load, F.lit(0))
    parts = store.touched("order_id", orders, items, reviews)
    orders, items, reviews = (store.get(name, parts) for name in ("orders", "items", "reviews"))
    scored = store.put(marts.scored_orders(orders, items), "scored_orders", load, store.of("order_id"))
    # an order stays in the review mart if any of its rows passes the cutoff
    fastest = F.when(~F.bool_or(F.col("delivery_days_actual").isNull()), F.min("delivery_days_actual"))
    once = scored.where("latency_days is not null").groupBy("order_id", "latency_days").agg(fastest.alias("delivery_days_actual"))
    store.put(once.join(marts.review_means(reviews), "order_id", "left"), "reviewed_orders", load, store.of("order_id"))
    # a seller's sums are kept apart for each part of its orders, so that a later load can replace some of them
    apart = items.withColumn("seller_id", F.struct("_part", "seller_id"))
    sums = marts.seller_sums(orders, apart, reviews).withColumnRenamed("seller_id", "of")
    sums = sums.select(F.col("of.seller_id").alias("seller_id"), *sums.columns[1:], F.col("of._part").alias("order_part"))
    store.put(sums, "sellers", load, F.col("order_part"))
    return parts


def _recompute_persons(store: Parts, load: str, orders: DataFrame, customers: DataFrame) -> list[int]:
    """Add the purchases that the load completes, and recompute the persons who made them; returns their parts.

    A purchase is complete when both its order and its customer have arrived, in either order.
    """
    parts = store.touched("customer_id", orders, customers)
    plain = lambda df: df.drop("_load", "_part")
    earlier = store.get("customer_orders", parts).where(F.col("_load") != load)
    bought = plain(orders).join(plain(store.get("customers", parts)), "customer_id").unionByName(plain(earlier).join(plain(customers), "customer_id"))
    new = store.put(bought.drop("customer_id"), "purchases", load, store.of("customer_unique_id"))
    estimate, arrived = F.col("order_estimated_delivery_ts_utc"), F.col("order_delivered_customer_ts_utc")
    timed = delivered(new).where(estimate.isNotNull() & arrived.isNotNull())
    delays = timed.groupBy("customer_state").agg(F.sum(elapsed_days(estimate, arrived)).alias("days"), F.count(F.lit(1)).alias("n"))
    store.put(delays, "delays", load, F.lit(0))
    persons = store.touched("customer_unique_id", new)
    counted = status_in(store.get("purchases", persons), PURCHASE_STATUSES).where("order_purchase_ts_utc is not null")
    purchases = counted.select("customer_unique_id", "order_purchase_ts_utc")
    store.put(marts.first_two_purchases(purchases), "persons", load, store.of("customer_unique_id"))
    return persons


def _publish(store: Parts, current: Mapping[tuple[str, int], str], mart_layer: str) -> None:
    """Store the small marts anew from their sums, and let the views of the large ones show the current parts."""

    def shown(name: str) -> str:
        by_load: dict[str, list[str]] = {}
        for (table, part), load in current.items():
            if table == name:
                by_load.setdefault(load, []).append(str(part))
        return " OR ".join(f"(_load = '{load}' AND _part IN ({', '.join(parts)}))" for load, parts in by_load.items()) or "false"

    sums = store.get("sellers").where(shown("sellers")).groupBy("seller_id")
    sellers = marts.ranked_sellers(marts.averages_of_sums(sums.agg(*(F.sum(c).alias(c) for c in marts.SELLER_SUMS))))
    states = store.get("delays").groupBy("customer_state")
    small = {
        "geo_delivery_delay": states.agg((F.sum("days") / F.sum("n")).alias("avg_delay_days"), F.sum("n").alias("delivered_orders")),
        "order_status_flow": marts.order_status_flow(store.get("statuses"), F.col("n")),
        "seller_performance": sellers,
    }
    for name, df in small.items():
        write_table(df, mart_layer, name)
    limit = cutoff_of_counts(store.get("days"), "delivery_days_actual", "n").first()[0]
    kept = "true" if limit is None else f"(delivery_days_actual IS NULL OR delivery_days_actual <= {limit!r}D)"
    for name, (table, columns) in VIEWS.items():
        rule = "true" if table == "persons" else kept
        publish_view(store.spark, f"{mart_layer}.{name}", f"SELECT {', '.join(columns)} FROM {store.layer}.{table} WHERE ({shown(table)}) AND {rule}")
