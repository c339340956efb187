"""The nine raw CSV exports: file names, required headers, scan and ingest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from dispatchlens.operators.relational import union_all
from dispatchlens.sources.catalog import ensure_layer, read_table, write_table
from dispatchlens.sources.files import file_system, hadoop_path, largest_file
from dispatchlens.sources.records import SPLIT_BYTES, has_broken_lines, split_records

# Export file of each raw table.
RAW_FILES = {
    "orders": "orders.csv",
    "order_items": "order_items.csv",
    "customers": "customers.csv",
    "order_reviews": "order_reviews.csv",
    "order_payments": "order_payments.csv",
    "products": "products.csv",
    "sellers": "sellers.csv",
    "geolocation": "geolocation.csv",
    "product_category_name_translation": "product_category_name_translation.csv",
}

# Headers the models read from each export; other columns may be present.
REQUIRED_COLUMNS = {
    "orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "customers": ("customer_id", "customer_unique_id", "customer_state"),
    "order_reviews": ("order_id", "review_score"),
    "products": (
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "product_category_name_translation": ("product_category_name", "product_category_name_english"),
    "order_payments": (),
    "sellers": (),
    "geolocation": (),
}


def read_csv(
    spark: SparkSession, path: str, multiline: bool = True, null_tokens: Sequence[str] = (), split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read a CSV export with a header into nullable string columns named by the header.

    Quoted fields may hold commas, doubled quotes and line breaks; with
    ``multiline`` they stay one value.  A file of more than ``split_bytes``
    is read by many tasks all the same.  An empty field is NULL; white
    space inside a value is kept.  Values equal to one of ``null_tokens``
    (for example ``NA``) become NULL too.
    """
    df = _csv_reader(spark, multiline).option("header", True).csv(path)
    if multiline and largest_file(spark, path) > split_bytes:
        if has_broken_lines(spark, path):
            df = _csv_reader(spark, False).schema(df.schema).csv(split_records(spark, path, split_bytes))
        else:
            df = _csv_reader(spark, False).option("header", True).option("lineSep", "\n").schema(df.schema).csv(path)
    if not null_tokens:
        return df
    tokens = list(null_tokens)
    return df.select([F.when(F.col(c).isin(tokens), F.lit(None)).otherwise(F.col(c)).alias(c) for c in df.columns])


def _csv_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    return (
        spark.read.option("inferSchema", False)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
    )


def missing_files(spark: SparkSession, raw_dir: str) -> list[str]:
    """Export files absent from ``raw_dir``."""
    files = file_system(spark, raw_dir)
    return [f for f in RAW_FILES.values() if not files.exists(hadoop_path(spark, f"{raw_dir.rstrip('/')}/{f}"))]


def header_of(spark: SparkSession, path: str) -> list[str]:
    """Column names in the header line of one export."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path).columns


def schema_problems(spark: SparkSession, raw_dir: str) -> list[tuple[str, str]]:
    """(raw table, column) for every required header missing from its export."""
    problems = []
    for table, file in RAW_FILES.items():
        have = set(header_of(spark, f"{raw_dir.rstrip('/')}/{file}"))
        problems += [(f"raw.{table}", c) for c in REQUIRED_COLUMNS[table] if c not in have]
    return problems


def raw_schema_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per required column missing from the nine exports; none when complete."""
    return spark.createDataFrame(schema_problems(spark, raw_dir), "table_name string, column_name string")


class MissingExports(FileNotFoundError):
    pass


class MissingColumns(ValueError):
    pass


def row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """(table_name, row_count) of stored tables, as one lazy frame."""
    parts = [
        spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    return union_all(*parts)


# Raw tables keyed by order id; bucketing them alike co-locates their joins.
ORDER_KEYED = ("orders", "order_items", "order_reviews", "order_payments")


def ingest(
    spark: SparkSession,
    raw_dir: str,
    layer: str = "raw",
    order_buckets: int | None = None,
    single_line: Sequence[str] = (),
) -> DataFrame:
    """Load the nine exports into ``layer``, replacing any earlier load.

    Nothing is written unless every file is present and carries its
    required headers.  Every column is read as a string by header name;
    staging casts.  With ``order_buckets``, the four order-keyed tables are
    stored bucketed on ``order_id`` so that the marts join and aggregate
    them per order without shuffling.  Returns the row count of each
    stored table.

    Any quoted field may hold line breaks, so large files are first searched for such fields.
    Files of the tables named in ``single_line``, which must have none, are spared that.
    """
    missing = missing_files(spark, raw_dir)
    if missing:
        raise MissingExports(f"missing raw exports in {raw_dir}: {', '.join(missing)}")
    problems = schema_problems(spark, raw_dir)
    if problems:
        text = ", ".join(f"{t}.{c}" for t, c in problems)
        raise MissingColumns(f"required columns missing from raw exports: {text}")
    ensure_layer(spark, layer)
    for table, file in RAW_FILES.items():
        df = read_csv(spark, f"{raw_dir.rstrip('/')}/{file}", multiline=table not in single_line)
        bucketed = order_buckets and table in ORDER_KEYED
        write_table(df, layer, table, ("order_id", order_buckets) if bucketed else None)
    return row_counts(spark, [f"{layer}.{t}" for t in RAW_FILES])


def raw_tables(spark: SparkSession, layer: str = "raw") -> dict[str, DataFrame]:
    """The stored raw tables, by model name."""
    return {t: read_table(spark, layer, t) for t in RAW_FILES}
