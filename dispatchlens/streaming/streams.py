"""Streaming jobs over landing folders of order and item files.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarted with the same checkpoint resumes where it left off: the file
source remembers which files it has read, and the sinks commit each
micro-batch once.  No watermark is set, because late rows must still be
counted; the aggregations keep one state row per group (two funnel edges,
one per state, one per day), each micro-batch stores the
full result in its own folder, and the deduplicating queries keep one key per
order line, which belongs in the RocksDB state store on a cluster
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispatchlens.functions import elapsed_days, parse_ts
from dispatchlens.operators.relational import conditional_count
from dispatchlens.plans.staging import stg_orders
from dispatchlens.session import use_utc
from dispatchlens.sources.catalog import append_table, read_table, table_exists, write_table
from dispatchlens.sources.files import file_system, hadoop_path

# Fixed schema of the orders export: eight nullable text columns.
ORDERS_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType(), True)
        for c in (
            "order_id",
            "customer_id",
            "order_status",
            "order_purchase_timestamp",
            "order_approved_at",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        )
    ]
)

ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType(), True),
        T.StructField("order_item_id", T.LongType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("seller_id", T.StringType(), True),
        T.StructField("shipping_limit_date", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("freight_value", T.DoubleType(), True),
    ]
)

CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType(), True),
        T.StructField("change_sequential", T.LongType(), True),
        T.StructField("order_status", T.StringType(), True),
        T.StructField("changed_at", T.StringType(), True),
    ]
)

# Statuses in which an order may stay for good.
FINISHED = ("delivered", "canceled", "unavailable")
STALLED_SECONDS = 30 * 86_400


def parquet_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType) -> DataFrame:
    """Rows of ``<table>.parquet`` in ``folder``, which may be one file or a folder where part files land."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    if file_system(spark, path).getFileStatus(hadoop_path(spark, path)).isDirectory():
        return spark.readStream.schema(schema).parquet(path)
    return spark.readStream.schema(schema).option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def run_until_caught_up(query) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_order_files(
    spark: SparkSession,
    landing_dir: str,
    checkpoint: str,
    layer: str = "raw",
    name: str = "orders",
    null_value: str = "",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append every order CSV landing in ``landing_dir`` to the stored table ``layer.name``, which is created when missing.

    The schema is declared up front (eight nullable strings), never
    inferred.  ``checkpoint`` records each file taken, and each micro-batch is
    appended under a name of its own; a restart therefore neither skips
    nor repeats a file.  Runs until the files present now are ingested,
    then returns the table's rows.
    """
    if not table_exists(spark, f"{layer}.{name}"):
        write_table(spark.createDataFrame([], ORDERS_SCHEMA), layer, name)
    stream_name = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    reader = (
        spark.readStream.schema(ORDERS_SCHEMA)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", null_value)
        # columns go by name: a file with another header fails instead of loading into the wrong columns
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.csv(landing_dir)
        .writeStream.foreachBatch(lambda batch, i: append_table(batch, layer, name, f"stream-{stream_name}-{i}"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    spark.catalog.refreshTable(f"{layer}.{name}")
    return read_table(spark, layer, name)


def _complete_to_parquet(agg: DataFrame, result_root: str, checkpoint: str, schema: str, finish=None) -> DataFrame:
    """Run a complete-mode aggregation; each micro-batch stores its full result in a new folder.

    Micro-batch ``n`` writes ``result_root/batch-n`` (a retried batch
    rewrites only its own folder), and the latest folder is the current
    result.  A run without new files returns the result of the run before.
    Folders that this run wrote and then replaced are deleted.  Returns an
    empty frame if nothing has ever arrived.
    """
    spark = agg.sparkSession
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish is not None else batch
        out.write.mode("overwrite").parquet(f"{result_root}/batch-{batch_id:09d}")
        written.append(batch_id)

    query = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    files = file_system(spark, result_root)
    for batch_id in sorted(set(written))[:-1]:
        files.delete(hadoop_path(spark, f"{result_root}/batch-{batch_id:09d}"), True)
    stored = files.globStatus(hadoop_path(spark, f"{result_root}/batch-*/_SUCCESS"))
    if not stored:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(max(found.getPath().getParent().toString() for found in stored))


def status_flow_stream(spark: SparkSession, orders: DataFrame, output_path: str, checkpoint: str) -> DataFrame:
    """Keep the two-edge funnel of a stream of raw order rows current.

    One running aggregate holds both counts; each micro-batch rewrites the
    two result rows.  Late rows are counted like any other.
    """
    use_utc(spark)
    staged = stg_orders(orders)
    status = F.col("order_status")
    agg = staged.agg(
        conditional_count(status.isin("shipped", "delivered")).alias("_shipped"),
        conditional_count(status == "delivered").alias("_delivered"),
        F.count(F.lit(1)).alias("_rows"),
    )

    def edges(batch: DataFrame) -> DataFrame:
        return batch.selectExpr(
            "stack(2, 'purchased', 'shipped', _shipped, 'shipped', 'delivered', _delivered)"
            " AS (source_status, target_status, order_count)"
        ).select("source_status", "target_status", F.col("order_count").cast("long"))

    return _complete_to_parquet(
        agg, output_path, checkpoint, "source_status string, target_status string, order_count bigint", edges
    )


def geo_delay_stream(
    spark: SparkSession, orders: DataFrame, customers: DataFrame, output_path: str, checkpoint: str
) -> DataFrame:
    """Keep the per-state delivery delay current as order rows stream in.

    Each streamed order is joined to the customers table (read as a whole,
    re-read each micro-batch); the running aggregate keeps one row per
    exact state.
    """
    use_utc(spark)
    staged = stg_orders(orders)
    estimate = F.col("order_estimated_delivery_ts_utc")
    arrived = F.col("order_delivered_customer_ts_utc")
    d = staged.where((F.col("order_status") == "delivered") & estimate.isNotNull() & arrived.isNotNull())
    j = d.join(customers.select("customer_id", "customer_state"), "customer_id", "inner")
    agg = j.groupBy("customer_state").agg(
        F.avg(elapsed_days(estimate, arrived)).alias("avg_delay_days"),
        F.count(F.lit(1)).alias("delivered_orders"),
    )
    return _complete_to_parquet(
        agg, output_path, checkpoint, "customer_state string, avg_delay_days double, delivered_orders bigint"
    )


def daily_orders_stream(spark: SparkSession, orders: DataFrame, work_dir: str) -> DataFrame:
    """Order rows, distinct orders and delivered rows per UTC purchase day of a stream.

    Two streaming queries share the source: one counts rows per one-day
    window, the other first drops repeated (order, day) keys and counts what
    is left; the final frame joins their results by day.  No row is dropped
    for arriving late.
    """
    use_utc(spark)
    ts = parse_ts(F.col("order_purchase_timestamp"))
    rows = orders.select("order_id", "order_status", ts.alias("ts")).where(F.col("ts").isNotNull())
    day = F.window("ts", "1 day")
    counts = rows.groupBy(day.alias("w")).agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_if(F.col("order_status") == "delivered").alias("delivered_rows"),
    )
    a = _complete_to_parquet(
        counts,
        f"{work_dir}/rows",
        f"{work_dir}/rows-checkpoint",
        "window_start timestamp, order_rows bigint, delivered_rows bigint",
        lambda b: b.select(F.col("w.start").alias("window_start"), "order_rows", "delivered_rows"),
    )
    firsts = rows.select("order_id", F.window("ts", "1 day").start.alias("window_start")).dropDuplicates(
        ["order_id", "window_start"]
    )
    distinct = firsts.groupBy("window_start").agg(F.count(F.lit(1)).alias("distinct_orders"))
    b = _complete_to_parquet(
        distinct, f"{work_dir}/distinct", f"{work_dir}/distinct-checkpoint", "window_start timestamp, distinct_orders bigint"
    )
    return a.join(b, "window_start", "inner").select(
        "window_start", "order_rows", "distinct_orders", "delivered_rows"
    )


def items_stream_dedup(spark: SparkSession, items: DataFrame, output_path: str, checkpoint: str) -> DataFrame:
    """Drop re-sent item rows of a stream, keeping the first copy of each order line.

    The state keeps one key per (order_id, order_item_id) seen, with no
    watermark, so copies are caught however far apart they arrive.  Kept
    rows are appended to a Parquet table exactly once.
    """
    kept = items.dropDuplicates(["order_id", "order_item_id"])
    query = (
        kept.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return spark.read.parquet(output_path)


def stalled_order_alerts(spark: SparkSession, changes: DataFrame, output_path: str, checkpoint: str) -> DataFrame:
    """Follow a stream of status changes and return one alert per change after which an order stood still for over 30 days.

    The stream's state holds the changes of each order, copies once. A micro-batch stores those orders anew that it brings a change of, in a
    folder of its own, which a repeated batch rewrites. The alerts are read from each order's latest changes and the latest time seen, so
    a late row withdraws an alert that it refutes, and a restart neither loses nor repeats one.
    """
    use_utc(spark)
    timed = changes.withColumn("changed_ts_utc", parse_ts("changed_at")).where("changed_ts_utc is not null")
    change = F.struct("change_sequential", "order_status", "changed_ts_utc")
    orders = timed.groupBy("order_id").agg(F.collect_set(change).alias("changes"))
    query = (
        orders.writeStream.outputMode("update")
        .foreachBatch(lambda batch, i: batch.write.mode("overwrite").parquet(f"{output_path}/batch={i}"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    files = file_system(spark, output_path)
    schema = "order_id string, changes array<struct<change_sequential:bigint,order_status:string,changed_ts_utc:timestamp>>, batch long"
    empty = not files.globStatus(hadoop_path(spark, f"{output_path}/batch=*/_SUCCESS"))
    stored = spark.createDataFrame([], schema) if empty else spark.read.schema(schema).parquet(output_path)
    return alerts_of(stored.groupBy("order_id").agg(F.max_by("changes", "batch").alias("changes")).select("order_id", F.inline("changes")))


def alerts_of(changes: DataFrame) -> DataFrame:
    """The alerts of all changes known so far, each with its time and none twice.

    A change holds until the earliest time among the higher-numbered changes of its order, or else until the latest time of all.
    """
    later = Window.partitionBy("order_id").orderBy("change_sequential").rangeBetween(1, Window.unboundedFollowing)
    now = changes.agg(F.max("changed_ts_utc")).scalar()
    until = F.coalesce(F.min("changed_ts_utc").over(later), now)
    since = F.col("changed_ts_utc")
    held = changes.withColumn("until", until).where(~F.col("order_status").isin(*FINISHED))
    return held.where(F.unix_seconds("until") - F.unix_seconds(since) > STALLED_SECONDS).select(
        "order_id", "change_sequential", "order_status", since.alias("stalled_since"), F.timestamp_seconds(F.unix_seconds(since) + STALLED_SECONDS).alias("alert_at")
    )
