"""Market-tick jobs: sliding-window statistics, surge signals and rate-limited alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.patterns import trailing_range_stats
from ..operators.scan import SPLIT_ABOVE_ROWS, split_needed
from ..operators.windows import sliding, tumbling
from ..sources.tables import load

TEN_MINUTES_US = 10 * 60 * 1_000_000
TICK_COLUMNS = ["symbol", "tick_ts", "price", "volume", "venue"]


def _ticks(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "price_ticks", TICK_COLUMNS)


def sliding_tick_windows(spark: SparkSession, base: str, size: str = "10 minutes",
                         slide: str = "5 minutes") -> DataFrame:
    """Per symbol and overlapping window: tick count, average and highest price, total volume."""
    w = sliding(_ticks(spark, base), F.col("tick_ts"), size, slide, ["symbol"], [
        F.count(F.lit(1)).alias("tick_count"), F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"), F.sum("volume").alias("total_volume")])
    return w.select("symbol", "window_start", "window_end", "tick_count", "avg_price", "max_price", "total_volume")


SLIDING_TICK_WINDOWS_SQL = """
WITH s AS (SELECT t.*, time_bucket(INTERVAL 5 MINUTE, tick_ts) - k * INTERVAL 5 MINUTE AS ws
           FROM price_ticks t, range(0, 2) r(k))
SELECT symbol, ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, count(*) AS tick_count,
       avg(price) AS avg_price, max(price) AS max_price, CAST(sum(volume) AS BIGINT) AS total_volume
FROM s GROUP BY 1, 2, 3
"""


def surge_signals(ticks: DataFrame, rise: float = 1.05, span_us: int = TEN_MINUTES_US,
                  split_above: int | None = SPLIT_ABOVE_ROWS) -> DataFrame:
    """Ticks whose price is at least ``rise`` times the trailing window's lowest price and
    whose volume is above the window's average volume (window ``[t - span, t]``)."""
    t = ticks.dropDuplicates().where(F.col("price").isNotNull())
    s = trailing_range_stats(t, ["symbol"], "tick_ts", span_us,
                             {"min_price": F.min("price"), "avg_volume": F.avg("volume")},
                             split=split_needed(ticks, ["symbol"], split_above))
    return s.where((F.col("price") >= F.lit(rise) * F.col("min_price")) & (F.col("volume") > F.col("avg_volume")))


def price_surge_signals(spark: SparkSession, base: str, split_above: int | None = SPLIT_ABOVE_ROWS) -> DataFrame:
    """Price up 5% within 10 minutes on rising volume."""
    return surge_signals(_ticks(spark, base), split_above=split_above).select(
        "symbol", "tick_ts", "venue", "price", "min_price", "volume", "avg_volume")


PRICE_SURGE_SIGNALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM price_ticks WHERE price IS NOT NULL),
w AS (SELECT *, min(price) OVER win AS min_price, avg(volume) OVER win AS avg_volume FROM d
      WINDOW win AS (PARTITION BY symbol ORDER BY tick_ts RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW))
SELECT symbol, tick_ts, venue, price, min_price, volume, avg_volume FROM w
WHERE price >= 1.05 * min_price AND volume > avg_volume
"""


def signal_windows(signals: DataFrame) -> DataFrame:
    """One row per symbol and 10-minute window with a signal."""
    w = tumbling(signals, F.col("tick_ts"), "10 minutes", ["symbol"], [
        F.min("tick_ts").alias("first_signal_ts"), F.count(F.lit(1)).alias("signals"),
        F.max("price").alias("max_price")])
    return w.select("symbol", "window_start", "first_signal_ts", "signals", "max_price")


def trading_signal_alerts(spark: SparkSession, base: str) -> DataFrame:
    """At most one alert per symbol per 10-minute window of surge signals."""
    return signal_windows(surge_signals(_ticks(spark, base)))


def write_trading_signal_alerts(spark: SparkSession, base: str, out: str) -> None:
    """Send the alerts to the alert sink (a Parquet folder)."""
    trading_signal_alerts(spark, base).write.mode("errorifexists").parquet(out)


TRADING_SIGNAL_ALERTS_SQL = f"""
WITH s AS ({PRICE_SURGE_SIGNALS_SQL})
SELECT symbol, time_bucket(INTERVAL 10 MINUTE, tick_ts) AS window_start, min(tick_ts) AS first_signal_ts,
       count(*) AS signals, max(price) AS max_price
FROM s GROUP BY 1, 2
"""
