"""Words of free text, whatever its case, accents and line breaks."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def bare_letters(c: Column) -> Column:
    """NFKD-decomposed text without accents (nonspacing marks), in lower case.

    Spark has no Unicode normalization function, so this is an Arrow-batched pandas UDF. It is built
    here so that it travels to the Python workers by value.
    """

    def bare(texts: pd.Series) -> pd.Series:
        import unicodedata

        def one(text):
            if text is None or text.isascii():
                return text and text.lower()
            return "".join(ch for ch in unicodedata.normalize("NFKD", text) if unicodedata.category(ch) != "Mn").lower()

        return texts.map(one)

    return F.pandas_udf(bare, T.StringType())(c)


def letter_runs(c: Column) -> Column:
    """All maximal runs of letters; anything else separates them."""
    return F.regexp_extract_all(c, F.lit(r"(\p{L}+)"), 1)
