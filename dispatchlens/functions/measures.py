"""Money and lateness expressions of the item and logistics models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True for NULL or NaN; comparisons treat NaN as the largest value."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def valid_amounts(price="price", freight="freight_value") -> Column:
    """An item keeps its row when price > 0, freight > 0 and freight <= price.

    NULL or NaN in either amount rejects the row; equality is kept.
    """
    p, f = _col(price), _col(freight)
    return (
        ~(is_missing(p) | is_missing(f))
        & (p > 0)
        & (f > 0)
        & (f <= p)
    )


def impute_delivery(status, delivered, estimated) -> Column:
    """Delivered orders without a delivery time take their estimate.

    Only the exact status ``delivered`` is filled.
    """
    return F.when(
        (_col(status) == F.lit("delivered")) & _col(delivered).isNull(), _col(estimated)
    ).otherwise(_col(delivered))


def latency_score(latency, estimated_days) -> Column:
    """1 - max(0, latency) / estimated days; NULL when either is NULL or days <= 0.

    At most 1 and unbounded below: a delivery twice as late as promised
    scores -1.
    """
    lat, est = _col(latency), _col(estimated_days)
    return F.when(
        (est > 0) & lat.isNotNull(), F.lit(1.0) - F.greatest(F.lit(0.0), lat) / est
    )


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator when the denominator is > 0, else NULL."""
    return F.when(_col(denominator) > 0, _col(numerator) / _col(denominator))
