"""Chart datasets of the delivery dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sankey_data(flow: DataFrame) -> DataFrame:
    """Funnel edges as ``source``, ``target``, ``value``, sorted for a flow chart."""
    return flow.select(
        F.col("source_status").alias("source"),
        F.col("target_status").alias("target"),
        F.col("order_count").alias("value"),
    ).orderBy("source", "target")


def geo_delay(geo: DataFrame) -> DataFrame:
    """Customer states from most to least delayed, for a bar chart."""
    return geo.orderBy(F.col("avg_delay_days").desc())


def review_latency(rvl: DataFrame) -> DataFrame:
    """Reviewed orders as scatter points of lateness against mean review score."""
    return rvl.where(F.col("review_score").isNotNull())


def review_latency_sample(points: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each scatter point kept independently with probability ``fraction``.

    The draw is a hash of the seed and the order id, so the same seed and
    input give the same sample however the data is partitioned, and a task
    retried after an executor loss draws the same rows.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("order_id")), F.lit(1 << 40)) / float(1 << 40)
    return points.where(draw < F.lit(fraction))
