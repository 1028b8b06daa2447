"""Text helpers: a vectorised user normaliser and the string expressions the jobs apply."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WS = re.compile(r"\s+")


def normalize_name_py(s: str | None) -> str | None:
    """NFKC, then lower case, then each run of Unicode white space as one space, then trim."""
    if s is None:
        return None
    return _WS.sub(" ", unicodedata.normalize("NFKC", s).lower()).strip()


@F.pandas_udf(T.StringType())
def normalize_name(names: pd.Series) -> pd.Series:
    """Arrow-batched user function: product names to their normal form.

    Unicode compatibility normalisation has no built-in Spark expression, so this is
    the place a user function is warranted; it runs once per batch, not per row.
    """
    return names.map(normalize_name_py, na_action="ignore")


def labelled(label: str, value: Column) -> Column:
    """``label> value``, the printed form of a record; a null value prints as ``null``."""
    return F.concat(F.lit(f"{label}> "), F.coalesce(value.cast("string"), F.lit("null")))


def prefixed(prefix: str, value: Column) -> Column:
    """``prefix`` followed by the value; a null value stays null."""
    return F.concat(F.lit(prefix), value)
