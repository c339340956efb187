"""Global statistics and the upper sigma trim of the logistics mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cutoff(mu: Column, sigma: Column, sigmas: float) -> Column:
    return mu + F.lit(float(sigmas)) * sigma


def cutoff_value(baseline: DataFrame, col: str, sigmas: float = 3.0) -> Column:
    """mean + ``sigmas`` sample deviations of ``col`` over ``baseline``, as a scalar column.

    A scalar subquery: Spark runs the one-row aggregate once and hands the
    value to every task, so the rows of the outer frame are neither joined
    nor shuffled.  NULL when sigma is undefined (fewer than two values).
    """
    return baseline.agg(cutoff(F.avg(col), F.stddev_samp(col), sigmas).alias("_cutoff")).scalar()


def cutoff_of_counts(counts: DataFrame, col: str, times: str, sigmas: float = 3.0) -> DataFrame:
    """One row with the cutoff of :func:`cutoff_value`, from the distinct values of ``col`` and how often each occurs.

    Counts can be added up over several sets of rows, unlike deviations.
    """
    x, n = F.col(col), F.col(times)
    sums = counts.agg(F.sum(n).alias("n"), F.sum(x * n).alias("s"), F.sum(x * x * n).alias("ss"))
    spread = F.sqrt(F.greatest(F.lit(0.0), (F.col("ss") - F.col("s") * F.col("s") / F.col("n")) / (F.col("n") - 1)))
    return sums.select(F.when(F.col("n") > 1, cutoff(F.col("s") / F.col("n"), spread, sigmas)).alias("cutoff"))


def trim_upper_outliers(
    df: DataFrame, col: str, sigmas: float = 3.0, baseline: DataFrame | None = None
) -> DataFrame:
    """Keep rows with ``col`` NULL, sigma NULL, or ``col`` <= mu + k sigma.

    Single pass, inclusive and upper side only.  The statistics come from
    ``baseline`` (default: ``df`` itself).
    """
    limit = cutoff_value(baseline if baseline is not None else df, col, sigmas)
    # the comparison is NULL exactly when the value or sigma is unknown: keep those rows
    return df.where(F.coalesce(F.col(col) <= limit, F.lit(True)))
