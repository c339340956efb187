"""Column expressions shared by the models.

All of them are built from ``pyspark.sql.functions`` and stay inside
whole-stage code generation; the one exception is the Unicode city-name
normalizer, a vectorized pandas UDF applied to distinct names only.
"""

from dispatchlens.functions.time import (
    TS_FORMAT,
    blank_to_null,
    elapsed_days,
    elapsed_hours,
    local_time,
    month_text,
    parse_ts,
)
from dispatchlens.functions.measures import (
    impute_delivery,
    is_missing,
    latency_score,
    safe_ratio,
    valid_amounts,
)
from dispatchlens.functions.places import (
    REGIONS,
    STATE_CODES,
    normalize_city,
    region_of,
    repaired_state,
    strip_space,
)

__all__ = [
    "TS_FORMAT",
    "blank_to_null",
    "elapsed_days",
    "elapsed_hours",
    "local_time",
    "month_text",
    "parse_ts",
    "impute_delivery",
    "is_missing",
    "latency_score",
    "safe_ratio",
    "valid_amounts",
    "REGIONS",
    "STATE_CODES",
    "normalize_city",
    "region_of",
    "repaired_state",
    "strip_space",
]
