"""Jobs over product stock updates: row maps, rolling per-product aggregates, user functions.

Rolling aggregates are one output per update holding the aggregate so far for the
product, in ``update_seq`` order.  They run as two-level scans (``operators.scan``)
bucketed by ranges of ``update_seq``, so a product with a large share of updates is
still spread over tasks.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import normalize_name
from ..operators.chain import apply_chain
from ..operators.scan import SPLIT_ABOVE_ROWS, Running, running_aggregate, split_needed
from ..operators.udfs import RichFunction, data_records, rich_map
from ..session import ship_package
from ..sources.tables import load

SEQ_BUCKET = 1 << 14
STOCK_COLUMNS = ["sku", "product_name", "price", "stock", "update_seq", "updated_at"]


def _stock(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return load(spark, base, "stock_updates", columns)


def _seq_bucket(seq_bucket: int, split: bool = True):
    return [F.floor(F.col("update_seq") / F.lit(seq_bucket))] if split else []


def _split(s: DataFrame, split_above: int | None) -> bool:
    return split_needed(s, ["sku"], split_above)


def double_stock(spark: SparkSession, base: str) -> DataFrame:
    """One row per update: stock doubled as a 64-bit integer (null stays null)."""
    s = _stock(spark, base, ["update_seq", "sku", "stock"])
    return s.select("update_seq", "sku", (F.col("stock").cast("bigint") * 2).alias("doubled"))


DOUBLE_STOCK_SQL = "SELECT update_seq, sku, CAST(stock AS BIGINT) * 2 AS doubled FROM stock_updates"


def _running_extreme(spark, base, op: str, seq_bucket: int, split_above: int | None = SPLIT_ABOVE_ROWS) -> DataFrame:
    s = _stock(spark, base, STOCK_COLUMNS)
    split = _split(s, split_above)
    first = F.struct("product_name", "stock", "updated_at")
    r = running_aggregate(s, ["sku"], [F.col("update_seq")], _seq_bucket(seq_bucket, split), {
        "_p": Running(op, F.col("price")), "_first": Running("first", first)})
    return r.select("update_seq", "sku", F.col("_first.product_name").alias("product_name"),
                    F.col("_p").alias("price"), F.col("_first.stock").alias("stock"),
                    F.col("_first.updated_at").alias("updated_at"))


def running_min_price(spark: SparkSession, base: str, seq_bucket: int = SEQ_BUCKET,
                      split_above: int | None = SPLIT_ABOVE_ROWS) -> DataFrame:
    """Rolling minimum price per product; other fields from the product's first update."""
    return _running_extreme(spark, base, "min", seq_bucket, split_above)


def running_max_price(spark: SparkSession, base: str, seq_bucket: int = SEQ_BUCKET,
                      split_above: int | None = SPLIT_ABOVE_ROWS) -> DataFrame:
    """Rolling maximum price per product; other fields from the product's first update."""
    return _running_extreme(spark, base, "max", seq_bucket, split_above)


_RUNNING_EXTREME_SQL = """
SELECT update_seq, sku,
       first_value(product_name) OVER w AS product_name, {op}(price) OVER w AS price,
       first_value(stock) OVER w AS stock, first_value(updated_at) OVER w AS updated_at
FROM stock_updates
WINDOW w AS (PARTITION BY sku ORDER BY update_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
RUNNING_MIN_PRICE_SQL = _RUNNING_EXTREME_SQL.format(op="min")
RUNNING_MAX_PRICE_SQL = _RUNNING_EXTREME_SQL.format(op="max")


def _running_best(spark, base, largest: bool, seq_bucket: int, split_above: int | None = SPLIT_ABOVE_ROWS) -> DataFrame:
    s = _stock(spark, base, STOCK_COLUMNS)
    split = _split(s, split_above)
    # Struct order picks the record: price first, then the earliest update on ties.
    if largest:
        key = F.struct(F.col("price").alias("k_price"), (-F.col("update_seq")).alias("k_seq"), *[F.col(c) for c in STOCK_COLUMNS])
        op = "max"
    else:
        key = F.struct(F.col("price").alias("k_price"), F.col("update_seq").alias("k_seq"), *[F.col(c) for c in STOCK_COLUMNS])
        op = "min"
    r = running_aggregate(s, ["sku"], [F.col("update_seq")], _seq_bucket(seq_bucket, split), {"_b": Running(op, key)})
    return r.select("update_seq", F.col("_b.update_seq").alias("best_seq"), "sku",
                    F.col("_b.product_name").alias("product_name"), F.col("_b.price").alias("price"),
                    F.col("_b.stock").alias("stock"), F.col("_b.updated_at").alias("updated_at"))


def running_min_by_price(spark: SparkSession, base: str, seq_bucket: int = SEQ_BUCKET,
                         split_above: int | None = SPLIT_ABOVE_ROWS) -> DataFrame:
    """Rolling whole record with the lowest price so far per product; earliest wins ties."""
    return _running_best(spark, base, False, seq_bucket, split_above)


def running_max_by_price(spark: SparkSession, base: str, seq_bucket: int = SEQ_BUCKET,
                         split_above: int | None = SPLIT_ABOVE_ROWS) -> DataFrame:
    """Rolling whole record with the highest price so far per product; earliest wins ties."""
    return _running_best(spark, base, True, seq_bucket, split_above)


_RUNNING_BEST_SQL = """
WITH r AS (
  SELECT update_seq, sku,
         {op}(struct_pack(p := price, s := {seqexpr}, best_seq := update_seq, product_name := product_name,
                          price := price, stock := stock, updated_at := updated_at))
           OVER (PARTITION BY sku ORDER BY update_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM stock_updates)
SELECT update_seq, b.best_seq AS best_seq, sku, b.product_name AS product_name, b.price AS price,
       b.stock AS stock, b.updated_at AS updated_at
FROM r
"""
RUNNING_MIN_BY_PRICE_SQL = _RUNNING_BEST_SQL.format(op="min", seqexpr="update_seq")
RUNNING_MAX_BY_PRICE_SQL = _RUNNING_BEST_SQL.format(op="max", seqexpr="-update_seq")


def running_avg_price(spark: SparkSession, base: str, seq_bucket: int = SEQ_BUCKET,
                      split_above: int | None = SPLIT_ABOVE_ROWS) -> DataFrame:
    """Running average price per product: a fold of (count, sum), one output per update."""
    s = _stock(spark, base, ["update_seq", "sku", "price"])
    r = running_aggregate(s, ["sku"], [F.col("update_seq")], _seq_bucket(seq_bucket, _split(s, split_above)), {
        "updates_so_far": Running("count", F.lit(1)), "_sum": Running("sum", F.col("price").cast("bigint"))})
    return r.select("update_seq", "sku", "updates_so_far",
                    (F.col("_sum") / F.col("updates_so_far")).cast("double").alias("avg_price"))


RUNNING_AVG_PRICE_SQL = """
SELECT update_seq, sku, count(*) OVER w AS updates_so_far, avg(price) OVER w AS avg_price
FROM stock_updates
WINDOW w AS (PARTITION BY sku ORDER BY update_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


DEFAULT_CHAIN = json.dumps([{"step": "filter_min", "params": {"min": 10}},
                            {"step": "map_prefix", "params": {"prefix": "A"}}])


def configured_chain(spark: SparkSession, base: str, config: str = DEFAULT_CHAIN) -> DataFrame:
    """Run the step chain named in ``config`` (JSON) over the stock values."""
    s = _stock(spark, base, ["update_seq", "stock"]).withColumnRenamed("stock", "value")
    return apply_chain(s, config, "value").select("update_seq", F.col("value").cast("string").alias("value"))


CONFIGURED_CHAIN_SQL = """
SELECT update_seq, 'A:' || CAST(stock AS VARCHAR) AS value FROM stock_updates WHERE stock >= 10
"""


def udf_scalar_map(spark: SparkSession, base: str) -> DataFrame:
    """Normalised product names through an Arrow-batched user function."""
    ship_package(spark)
    s = _stock(spark, base, ["update_seq", "sku", "product_name"])
    return s.select("update_seq", "sku", normalize_name(F.col("product_name")).alias("norm_name"))


class TripleStock(RichFunction):
    """Multiplies stock by 3; records its task on open and close."""

    def open(self, task_index: int, num_tasks: int) -> None:
        self.task = task_index

    def map(self, pdf: pd.DataFrame) -> pd.DataFrame:
        tripled = pdf["stock"].astype("Int64") * 3
        return pd.DataFrame({"update_seq": pdf["update_seq"], "tripled": tripled})


TRIPLE_SCHEMA = T.StructType([T.StructField("update_seq", T.LongType()), T.StructField("tripled", T.LongType())])


def rich_map_output(spark: SparkSession, base: str) -> DataFrame:
    """The rich map with its side output (``_kind`` open/close records per task)."""
    s = _stock(spark, base, ["update_seq", "stock"])
    return rich_map(s, TripleStock, TRIPLE_SCHEMA)


def rich_map_with_setup(spark: SparkSession, base: str) -> DataFrame:
    """Stock tripled by a user map that sets up and cleans up once per task."""
    return data_records(rich_map_output(spark, base))


RICH_MAP_WITH_SETUP_SQL = "SELECT update_seq, CAST(stock AS BIGINT) * 3 AS tripled FROM stock_updates"
