"""Shop reports: which ad earned a purchase, and which products sell together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.json_fields import integer_field, parse
from ..operators.joins import lookup
from ..operators.scan import SPLIT_ABOVE_ROWS, Running, running_aggregate, split_needed
from ..sources.tables import load


def ad_attribution(spark: SparkSession, base: str, within: str = "1 day",
                   split_above: int | None = SPLIT_ABOVE_ROWS) -> DataFrame:
    """Clicks, purchases and revenue per ad, each purchase credited to its user's latest click.

    The click lies at most ``within`` before the purchase; among clicks at one time the largest
    event id wins.  Purchases that follow no click form a row with a null ad.
    """
    is_click = F.col("event_type") == "click"
    events = load(spark, base, "events").where(F.col("event_type").isin("click", "purchase")).distinct() \
        .withColumn("ad", F.when(is_click, integer_field(parse(F.col("props")), "k"))).where(~is_click | F.col("ad").isNotNull())
    click = F.when(is_click & F.col("user_id").isNotNull() & F.col("ts").isNotNull(), F.struct("ts", "event_id", "ad"))
    days = [F.to_date("ts")] if split_needed(events, ["user_id"], split_above) else []
    seen = running_aggregate(events, ["user_id"], [F.col("ts")], days, {"click": Running("max", click)}, peers=True)
    credited = F.when(F.col("ts") <= F.col("click.ts") + F.expr(f"INTERVAL {within}"), F.col("click.ad"))
    return seen.groupBy(F.when(is_click, F.col("ad")).otherwise(credited).alias("ad")).agg(
        F.count_if(is_click).alias("clicks"), F.count_if(~is_click).alias("purchases"),
        F.sum(F.when(~is_click, F.col("value"))).alias("revenue"))


AD_ATTRIBUTION_SQL = """
WITH e AS MATERIALIZED (SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM events)),
c AS (SELECT user_id, ts, event_id, CAST(json_extract(props, '$.k') AS BIGINT) AS ad FROM e
      WHERE event_type = 'click' AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')),
p AS (SELECT e.n, any_value(e.value) AS value, arg_max(c.ad, (c.ts, c.event_id, c.ad)) AS ad
      FROM e LEFT JOIN c ON e.user_id = c.user_id AND c.ts BETWEEN e.ts - INTERVAL 1 DAY AND e.ts
      WHERE event_type = 'purchase' GROUP BY e.n)
SELECT ad, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(purchases) AS BIGINT) AS purchases, sum(value) AS revenue
FROM (SELECT ad, 1 AS clicks, 0 AS purchases, NULL AS value FROM c UNION ALL SELECT ad, 0, 1, value FROM p) GROUP BY ad
"""


def bought_together(lines: DataFrame) -> DataFrame:
    """Number of orders that hold both of two products (``part_key < other_key``), from (order_key, part_key) rows.

    The work grows with the pairs within each order, not with the number of products.
    """
    baskets = lines.where("part_key IS NOT NULL").distinct()
    others = baskets.select("order_key", F.col("part_key").alias("other_key"))
    return baskets.join(others, "order_key").where("part_key < other_key") \
        .groupBy("part_key", "other_key").agg(F.count(F.lit(1)).alias("together_count"))


def product_recommendations(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """For every product, the ``k`` others most often bought in the same order; ties go to the smaller key."""
    pairs = bought_together(load(spark, base, "lineitem").select(
        F.col("l_orderkey").alias("order_key"), F.col("l_partkey").alias("part_key")))
    mirrored = F.struct(F.col("other_key").alias("part_key"), F.col("part_key").alias("other_key"))
    both_ways = pairs.select(F.explode(F.array(F.struct("part_key", "other_key"), mirrored)).alias("pair"), "together_count") \
        .select("pair.*", "together_count")
    order = Window.partitionBy("part_key").orderBy(F.desc("together_count"), "other_key")
    best = both_ways.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = load(spark, base, "part").select(F.col("p_partkey").alias("other_key"), F.col("p_name").alias("other_name"))
    return lookup(best, names, "other_key", ["other_name"]) \
        .select("part_key", "rank", "other_key", "other_name", "together_count")


PRODUCT_RECOMMENDATIONS_SQL = """
WITH b AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem WHERE l_partkey IS NOT NULL),
n AS (SELECT x.p AS part_key, y.p AS other_key, count(*) AS together_count
      FROM b x JOIN b y ON x.o = y.o AND x.p <> y.p GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY part_key ORDER BY together_count DESC, other_key) AS rank FROM n)
SELECT part_key, rank, other_key, p_name AS other_name, together_count
FROM r LEFT JOIN part ON p_partkey = other_key WHERE rank <= 10
"""
