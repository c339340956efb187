"""Names of the nine raw marketplace tables and how to read them as frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw tables, keyed by the name the models use for each.  ``orders`` is
# stored under the export name ``shop_orders`` in Parquet folders.
PARQUET_NAMES = {
    "orders": "shop_orders",
    "order_items": "order_items",
    "customers": "customers",
    "order_reviews": "order_reviews",
    "order_payments": "order_payments",
    "products": "products",
    "sellers": "sellers",
    "geolocation": "geolocation",
    "product_category_name_translation": "product_category_name_translation",
}

RAW_TABLES = tuple(PARQUET_NAMES)

# Tables that come from elsewhere than the shop's exports.
FEEDS = ("order_status_changes",)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table, by its model name, from a folder of Parquet files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{PARQUET_NAMES.get(name, name)}.parquet")


class Tables:
    """Lazy access to the raw tables of one Parquet folder.

    Each attribute read builds a fresh scan, so Catalyst prunes columns and
    pushes filters into every scan separately.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in PARQUET_NAMES and name not in FEEDS:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
