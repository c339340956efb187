"""Keyed upsert of staged orders into a stored table, without a table format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispatchlens.sources.catalog import read_table, table_exists, write_table


def merge_by_key(current: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Rows of ``current`` whose key is not in ``batch``, plus one row per key of ``batch``.

    Rows sharing a key within the batch are copies, so which one stays does
    not change values.  Merging the same batch again gives the same rows.
    """
    incoming = batch.dropDuplicates([key])
    kept = current.join(incoming.select(key), key, "left_anti")
    return kept.unionByName(incoming)


def upsert(spark: SparkSession, batch: DataFrame, layer: str, name: str, key: str) -> DataFrame:
    """Merge ``batch`` into ``layer.name`` by ``key``: update matches, insert the rest.

    The merged rows go to a new version of the table, so the old version
    can be read while the new one is written.  Creates the table on first
    use.
    """
    full = f"{layer}.{name}"
    current = read_table(spark, layer, name) if table_exists(spark, full) else spark.createDataFrame([], batch.schema)
    write_table(merge_by_key(current, batch, key), layer, name)
    return read_table(spark, layer, name)
