"""Profile jobs: configured filters, personal-data masking and exact partition placement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.masking import mask_fields
from ..operators.partitioning import java_mod_partition, partition_custom, range_partition_index
from ..operators.rows import filter_rows
from ..sources.tables import load

PROFILE_COLUMNS = ["user_id", "num_id", "name", "age", "tier", "email", "phone", "city", "signup_ts"]


def _profiles(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return load(spark, base, "account_profiles", columns or PROFILE_COLUMNS)


def filter_by_expression(spark: SparkSession, base: str, predicate: str = "age > 18") -> DataFrame:
    """Profiles for which the configured predicate text holds (false or null drops the row)."""
    return filter_rows(_profiles(spark, base), predicate)


FILTER_BY_EXPRESSION_SQL = "SELECT * FROM account_profiles WHERE age > 18"


def mask_profile_pii(spark: SparkSession, base: str) -> DataFrame:
    """Profiles with email and phone masked; every other column unchanged."""
    return mask_fields(_profiles(spark, base), email_cols=["email"], phone_cols=["phone"])


def partition_modulo(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Each profile placed in partition ``num_id mod n`` (remainder wrapped into range)."""
    p = _profiles(spark, base, ["user_id", "num_id"])
    return partition_custom(p, n, java_mod_partition(F.col("num_id"), n)).select("user_id", "num_id", "part")


PARTITION_MODULO_SQL = """
SELECT user_id, num_id, CAST(CASE WHEN num_id % 3 < 0 THEN num_id % 3 + 3 ELSE num_id % 3 END AS INTEGER) AS part
FROM account_profiles
"""

# Inclusive upper bounds of the last-digit ranges: 0-3, 4-6 and 7-9.
DIGIT_RANGE_UPPER_BOUNDS = [3, 6, 9]


def partition_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Each profile placed by the range of its number's last digit."""
    p = _profiles(spark, base, ["user_id", "num_id"]).withColumn("digit", F.pmod(F.col("num_id"), F.lit(10)).cast("int"))
    placed = partition_custom(p, len(DIGIT_RANGE_UPPER_BOUNDS),
                              range_partition_index(F.col("digit"), DIGIT_RANGE_UPPER_BOUNDS))
    return placed.select("user_id", "num_id", "digit", "part")


PARTITION_RANGES_SQL = """
SELECT user_id, num_id, CAST(num_id % 10 AS INTEGER) AS digit,
       CAST(CASE WHEN num_id % 10 <= 3 THEN 0 WHEN num_id % 10 <= 6 THEN 1 ELSE 2 END AS INTEGER) AS part
FROM account_profiles
"""
