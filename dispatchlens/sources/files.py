"""Access to the file system behind a path, whichever store Spark reads it from."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def file_system(spark: SparkSession, path: str):
    return hadoop_path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def largest_file(spark: SparkSession, path: str) -> int:
    """Bytes of the largest file at ``path``, a file or a folder; no file is opened for it."""
    return spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0] or 0
