"""Normalization of manually entered text for matching."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_replace,
    trim,
)

_PADDING = " \N{NO-BREAK SPACE}"


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase the text, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def extract_digits(text: Column | str) -> Column:
    """Extract the digits 0 to 9, returning null if there are none."""
    return nullif(regexp_replace(text, "[^0-9]+", ""), lit(""))


def spelling_key(text: Column | str) -> Column:
    """Return a match key that ignores padding, Unicode normalization form and case.

    Spark has no Unicode normalization, so that step uses an Arrow-batched pandas UDF. The UDF is
    defined locally so it is serialized by value and executors do not need this package installed.
    """

    @pandas_udf("string")
    def normalize_nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    return lower(normalize_nfc(btrim(text, lit(_PADDING))))
