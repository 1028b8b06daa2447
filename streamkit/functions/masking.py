"""Masking of personal fields, as column expressions (idempotent: masking twice equals once)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mask_email(email: Column) -> Column:
    """Replace the part before the last ``@`` with ``***``; without ``@`` the whole value is ``***``."""
    return F.when(email.isNull(), None).when(email.contains("@"), F.regexp_replace(email, r"(?s)^.*@", "***@")) \
        .otherwise(F.lit("***"))


def mask_phone(phone: Column, keep_last: int = 4) -> Column:
    """Replace every digit except the last ``keep_last`` digits with ``*``; other characters stay."""
    return F.regexp_replace(phone, r"[0-9](?=(?:[^0-9]*[0-9]){%d})" % keep_last, "*")


def mask_fields(df: DataFrame, email_cols: list[str] = (), phone_cols: list[str] = ()) -> DataFrame:
    """The reusable masking step: mask the chosen columns, leave every other column unchanged."""
    return df.withColumns({**{c: mask_email(F.col(c)) for c in email_cols},
                           **{c: mask_phone(F.col(c)) for c in phone_cols}})
