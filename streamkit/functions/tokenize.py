"""Tokenizers as column expressions (JVM-side, no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(line: Column) -> Column:
    """Split at every U+0020 with the classic rule: leading and inner empty tokens stay,
    trailing empty tokens go.

    ``""`` gives ``[""]``, a line of spaces only gives ``[]``, ``" a  b  "`` gives
    ``["", "a", "", "b"]``.  Tabs and other white space stay inside tokens.
    """
    stripped = F.regexp_replace(line, r" +\z", "")
    return (F.when(line == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def clean_tokens(line: Column) -> Column:
    """Trim every character up to U+0020 from both ends, split at U+0020, drop empty tokens.

    A blank line gives ``[]``.  Other white space (U+00A0, U+3000, inner tabs) is kept.
    """
    trimmed = F.regexp_replace(line, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.array_remove(F.split(trimmed, " ", -1), ""))
