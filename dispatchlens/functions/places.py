"""Brazilian state codes, macro-regions and city-name normalization."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 27 two-letter codes of the Brazilian federative units.
STATE_CODES = (
    "AC AL AP AM BA CE DF ES GO MA MT MS MG PA PB PR PE PI RJ RN RS RO RR SC SP SE TO"
).split()

# The five macro-regions and their states.
REGIONS = {
    "north": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "northeast": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "center_west": ("DF", "GO", "MS", "MT"),
    "southeast": ("ES", "MG", "RJ", "SP"),
    "south": ("PR", "RS", "SC"),
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove surrounding white space of any kind (tabs and line breaks too)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def repaired_state(c) -> Column:
    """Trimmed, upper-cased state when that is a valid code, else NULL."""
    fixed = F.upper(strip_space(c))
    return F.when(fixed.isin(STATE_CODES), fixed)


def region_of(state) -> Column:
    """Macro-region of an exact state code; NULL for any other value."""
    expr = None
    for region, states in REGIONS.items():
        cond = _col(state).isin(list(states))
        expr = F.when(cond, F.lit(region)) if expr is None else expr.when(cond, F.lit(region))
    return expr


def normalize_city(c) -> Column:
    """NFKD-decompose, drop combining marks, lower-case, trim and collapse spaces.

    Spark has no Unicode normalization function, so this runs as an
    Arrow-batched pandas UDF; callers apply it to distinct names only.  The
    function is built here so that it travels to the Python workers by
    value and needs no package installed there.
    """

    def normalize(names: pd.Series) -> pd.Series:
        import unicodedata

        def one(text):
            if text is None:
                return None
            decomposed = unicodedata.normalize("NFKD", text)
            bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
            return " ".join(bare.lower().split())

        return names.map(one)

    return F.pandas_udf(normalize, T.StringType())(_col(c))
