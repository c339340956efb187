"""Session settings the models depend on, and the shared scratch location."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that the models rely on for correct results or for a sound plan.
# Timestamps in the exports are zone-less clock time read as UTC, so the
# session zone must be UTC or day arithmetic shifts across clock changes.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Apply the settings the models need; returns the same session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and the work folders of streaming queries.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Where that is not set,
    a folder inside the warehouse is used, which every executor can read as well.
    """
    context = spark.sparkContext
    path = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared folder and go on from there."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
