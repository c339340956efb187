"""Catalog tables with all-or-nothing replacement.

A table is an external Parquet table whose location is one version folder
below the layer's database folder.  Replacing it writes a new version
folder completely (Spark's commit protocol publishes the files only when
every task has finished) and then points the table at it in one catalog
operation.  A reader therefore sees either the previous version or the new
one, never a partial write, and a refresh stopped midway leaves only an
unreferenced folder behind.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.session import checkpointed
from dispatchlens.sources.files import file_system, hadoop_path

#: The partition column of tables that take named loads.
LOAD = "_load"

#: How stored tables are compressed: ids in hexadecimal digits take about half the space that Spark's default leaves them.
COMPRESSION = "zstd"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_layer(spark: SparkSession, layer: str) -> None:
    """Create the layer (a catalog database) when it is missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(layer)}")


def layer_location(spark: SparkSession, layer: str) -> str:
    return spark.catalog.getDatabase(layer).locationUri.rstrip("/")


def new_version_path(spark: SparkSession, layer: str, name: str) -> str:
    """A fresh, time-ordered version folder for ``layer.name``."""
    version = f"v{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    return f"{layer_location(spark, layer)}/{name}/{version}"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def drop_view(spark: SparkSession, name: str) -> None:
    """Remove ``name`` from the catalog if it is a view."""
    if table_exists(spark, name) and spark.catalog.getTable(name).tableType == "VIEW":
        spark.sql(f"DROP VIEW {_quote(name)}")


def _details(spark: SparkSession, name: str) -> dict[str, str]:
    """What the catalog says about a table: its location, buckets and so on."""
    rows = [(r.col_name, r.data_type) for r in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()]
    return dict(rows[rows.index(("# Detailed Table Information", "")) :])


def _definition(spark: SparkSession, name: str) -> tuple:
    details = _details(spark, name)
    return spark.table(name).schema.simpleString(), *(details.get(k) for k in ("Num Buckets", "Bucket Columns", "Sort Columns"))


def point_table(spark: SparkSession, layer: str, name: str, path: str) -> None:
    """Point ``layer.name`` at the rows stored in ``path``, creating the table if needed."""
    full = f"{layer}.{name}"
    schema = spark.read.parquet(path).schema
    drop_view(spark, full)
    if table_exists(spark, full):
        plain = not any(c.isBucket or c.isPartition for c in spark.catalog.listColumns(full))
        # files without buckets or partitions need a table without them
        if plain and spark.table(full).schema.simpleString() == schema.simpleString():
            spark.sql(f"ALTER TABLE {_quote(full)} SET LOCATION '{path}'")
            spark.sql(f"REFRESH TABLE {_quote(full)}")
            return
        spark.sql(f"DROP TABLE {_quote(full)}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE {_quote(full)} ({columns}) USING parquet OPTIONS (compression '{COMPRESSION}') LOCATION '{path}'")


def write_version(df: DataFrame, layer: str, name: str) -> str:
    """Store ``df`` as a version of ``layer.name`` that no reader sees before :func:`point_table`; returns its folder."""
    ensure_layer(df.sparkSession, layer)
    path = new_version_path(df.sparkSession, layer, name)
    df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    return path


def write_table(df: DataFrame, layer: str, name: str, bucket_by: tuple[str, int] | None = None) -> str:
    """Store ``df`` as ``layer.name``, replacing any earlier table of that name.

    The layer is created when missing.  Returns the version folder written.
    Replacing never appends: the new version holds exactly the rows of
    ``df``.  The frame may read the table it replaces, because the new
    version goes to a new folder.

    ``bucket_by=(column, n)`` stores the rows hash-bucketed on ``column``
    into ``n`` buckets.  Tables bucketed alike on the same key join and
    aggregate on that key without a shuffle.
    """
    spark = df.sparkSession
    if bucket_by is None:
        path = write_version(df, layer, name)
        point_table(spark, layer, name, path)
        return path
    ensure_layer(spark, layer)
    path = new_version_path(spark, layer, name)
    column, buckets = bucket_by
    version = path.rsplit("/", 1)[-1].replace("-", "_")
    pending = f"{layer}.{name}__{version}"
    (
        df.write.mode("errorifexists")
        .format("parquet")
        .bucketBy(buckets, column)
        .sortBy(column)
        .option("path", path)
        .option("compression", COMPRESSION)
        .saveAsTable(pending)
    )
    full = f"{layer}.{name}"
    drop_view(spark, full)
    # external tables: dropping an entry keeps its files
    if table_exists(spark, full):
        if _definition(spark, full) == _definition(spark, pending):
            spark.sql(f"ALTER TABLE {_quote(full)} SET LOCATION '{path}'")
            spark.sql(f"REFRESH TABLE {_quote(full)}")
            spark.sql(f"DROP TABLE {_quote(pending)}")
            return path
        spark.sql(f"DROP TABLE {_quote(full)}")
    spark.sql(f"ALTER TABLE {_quote(pending)} RENAME TO {_quote(full)}")
    return path


def _store_by_load(spark: SparkSession, layer: str, name: str) -> None:
    """Store a table anew with its rows in one partition, so that each named load can have its own."""
    full = f"{layer}.{name}"
    details = _details(spark, full)
    buckets, keys = details.get("Num Buckets"), [c.name for c in spark.catalog.listColumns(full) if c.isBucket]
    path = new_version_path(spark, layer, name)
    pending = f"{full}__{path.rsplit('/', 1)[-1].replace('-', '_')}"
    writer = spark.table(full).withColumn(LOAD, F.lit("first")).write.format("parquet").partitionBy(LOAD).options(path=path, compression=COMPRESSION)
    if keys:
        writer = writer.bucketBy(int(buckets), *keys).sortBy(*keys)
    writer.saveAsTable(pending)
    spark.sql(f"DROP TABLE {_quote(full)}")
    spark.sql(f"ALTER TABLE {_quote(pending)} RENAME TO {_quote(full)}")


def append_table(df: DataFrame, layer: str, name: str, load: str | None = None) -> None:
    """Append the rows of ``df`` to the existing table ``layer.name``, by column name.

    ``load`` names this set of rows (letters, digits, ``-``, ``_``). They are stored in a partition of that name, which
    a repetition overwrites, so a job stopped partway can simply run again. The first named load of a table stores it anew once.
    """
    spark, target = df.sparkSession, f"{layer}.{name}"
    if load is not None and not re.fullmatch(r"[\w-]+", load):
        raise ValueError(f"not a name for a load: {load!r}")
    by_load = LOAD in spark.table(target).columns
    if load is not None and not by_load:
        _store_by_load(spark, layer, name)
        by_load = True
    columns = read_table(spark, layer, name).columns
    if not by_load:
        df.select(*columns).write.insertInto(target)
        return
    how = "INTO" if load is None else "OVERWRITE"
    names = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"INSERT {how} TABLE {_quote(target)} PARTITION (`{LOAD}` = '{load or 'first'}') SELECT {names} FROM {{rows}}", rows=df)
    spark.sql(f"REFRESH TABLE {_quote(target)}")


def read_table(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """Every stored row of ``layer.name``, read lazily, without the name of its load."""
    return spark.table(f"{layer}.{name}").drop(LOAD)


def stored_version(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """The rows that ``layer.name`` has now, which stay readable through this frame after the table was replaced."""
    full = f"{layer}.{name}"
    if spark.catalog.getTable(full).tableType == "VIEW":
        return checkpointed(spark.table(full))
    return spark.read.schema(spark.table(full).schema).parquet(_details(spark, full)["Location"]).drop(LOAD)


def publish_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Publish ``query`` under ``name`` in the catalog without storing data; returns the view's rows as of now.

    The view keeps the text of the query and looks its tables up whenever it is read, so it shows what they hold then, also
    after they were replaced.
    """
    spark.catalog.dropTempView(name)  # it would hide the view
    if table_exists(spark, name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"DROP TABLE {_quote(name)}")
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {query}")
    return spark.table(name)


def remove_version(spark: SparkSession, path: str) -> None:
    """Delete a version that :func:`write_version` stored in this run and that no table points at."""
    file_system(spark, path).delete(hadoop_path(spark, path), True)
