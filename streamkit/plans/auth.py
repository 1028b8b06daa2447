"""Login jobs: failed-login streaks, sequences of outcomes, and risk alerts routed by customer tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import lookup
from ..operators.patterns import sequence_matches
from ..operators.rows import tag_rows
from ..operators.scan import SPLIT_ABOVE_ROWS, split_needed
from ..sources.tables import load

FIVE_MINUTES_US = 5 * 60 * 1_000_000
AUTH_COLUMNS = ["user_id", "attempt_ts", "outcome", "client_ip", "device"]


def outcome_runs(attempts: DataFrame, pattern: list[str], within_us: int = FIVE_MINUTES_US, split: bool = True) -> DataFrame:
    """Runs of one user's attempts whose outcomes equal ``pattern``, the first less than ``within_us`` before the last.

    Identical rows count once.  Attempts are ordered by time, then client_ip, device and
    outcome (nulls first); any other outcome breaks a run; runs may overlap.
    """
    a = attempts.dropDuplicates()
    order = [F.col("attempt_ts"), F.col("client_ip").asc_nulls_first(), F.col("device").asc_nulls_first(),
             F.col("outcome").asc_nulls_first()]
    m = sequence_matches(a, ["user_id"], "attempt_ts", order, [F.col("outcome") == o for o in pattern], within_us, split=split)
    return m.select("user_id", "first_ts", F.col("attempt_ts").alias("last_ts"), "client_ip", "device")


def streaks(attempts: DataFrame, count: int = 3, within_us: int = FIVE_MINUTES_US, split: bool = True) -> DataFrame:
    """``count`` failed attempts in a row by one user, the first less than ``within_us`` before the last."""
    return outcome_runs(attempts, ["failure"] * count, within_us, split).drop("device")


def failed_login_streak(spark: SparkSession, base: str, split_above: int | None = SPLIT_ABOVE_ROWS) -> DataFrame:
    """Three failed logins in a row within five minutes; one alert per closing attempt."""
    attempts = load(spark, base, "auth_events", AUTH_COLUMNS)
    return streaks(attempts, split=split_needed(attempts, ["user_id"], split_above))


FAILED_LOGIN_STREAK_SQL = """
WITH d AS (SELECT DISTINCT * FROM auth_events),
l AS (SELECT *, lag(outcome, 1) OVER w AS o1, lag(outcome, 2) OVER w AS o2, lag(attempt_ts, 2) OVER w AS t2
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY attempt_ts, client_ip NULLS FIRST, device NULLS FIRST,
                                                     outcome NULLS FIRST))
SELECT user_id, t2 AS first_ts, attempt_ts AS last_ts, client_ip FROM l
WHERE outcome = 'failure' AND o1 = 'failure' AND o2 = 'failure' AND attempt_ts - t2 < INTERVAL 5 MINUTE
"""


def login_pattern_alerts(spark: SparkSession, base: str, pattern: tuple[str, ...] = ("failure", "failure", "success"),
                         within_us: int = FIVE_MINUTES_US, split_above: int | None = SPLIT_ABOVE_ROWS) -> DataFrame:
    """Attempts that close a given sequence of outcomes; by default a password that may have been guessed."""
    attempts = load(spark, base, "auth_events", AUTH_COLUMNS)
    return outcome_runs(attempts, list(pattern), within_us, split_needed(attempts, ["user_id"], split_above))


LOGIN_PATTERN_ALERTS_SQL = """
WITH l AS (SELECT *, lag(outcome, 1) OVER w AS o1, lag(outcome, 2) OVER w AS o2, lag(attempt_ts, 2) OVER w AS first_ts
           FROM (SELECT DISTINCT * FROM auth_events)
           WINDOW w AS (PARTITION BY user_id ORDER BY attempt_ts, client_ip NULLS FIRST, device NULLS FIRST, outcome NULLS FIRST))
SELECT user_id, first_ts, attempt_ts AS last_ts, client_ip, device FROM l
WHERE o2 = 'failure' AND o1 = 'failure' AND outcome = 'success' AND attempt_ts - first_ts < INTERVAL 5 MINUTE
"""


def login_risk_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Failed-login streaks with the user's tier, routed to ``priority`` (VIP) or ``normal``."""
    s = failed_login_streak(spark, base)
    profiles = load(spark, base, "account_profiles", ["user_id", "tier"])
    e = lookup(s, profiles, "user_id", ["tier"])
    return tag_rows(e, "route", [(F.col("tier") == "VIP", "priority")], "normal") \
        .select("user_id", "first_ts", "last_ts", "client_ip", "tier", "route")


def write_login_risk_alerts(spark: SparkSession, base: str, out: str) -> None:
    """Priority alerts to ``out/route=priority``, the rest to ``out/route=normal``."""
    from ..sinks.files import write_routes

    write_routes(login_risk_alerts(spark, base), "route", {"priority": out, "normal": out})


LOGIN_RISK_ALERTS_SQL = f"""
WITH s AS ({FAILED_LOGIN_STREAK_SQL})
SELECT s.user_id, s.first_ts, s.last_ts, s.client_ip, p.tier,
       CASE WHEN p.tier = 'VIP' THEN 'priority' ELSE 'normal' END AS route
FROM s LEFT JOIN account_profiles p ON s.user_id = p.user_id
"""
