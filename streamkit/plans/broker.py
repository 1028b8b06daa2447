"""Jobs over broker records: typed order messages, quarantine, event routing, order analysis.

JSON payloads are parsed once into a variant per record; malformed text becomes
a quarantined record, never a failed job.  Records are identified by their broker
position and landed copies count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions import json_fields as J
from ..functions.text import prefixed
from ..operators.rows import tag_rows, union_all
from ..operators.windows import tumbling
from ..session import scratch_path
from ..sources.broker import POSITION, from_offsets, records_of
from ..sources.tables import load

ORDER_TYPE = [("order_id", "string"), ("user_id", "string"), ("amount", "double"), ("event_ms", "bigint"),
              ("currency", "string")]
REQUIRED = ("order_id", "amount", "event_ms")
ORDER_COLS = ["topic", "kafka_partition", "kafka_offset", "order_id", "amount", "event_ms", "user_id", "currency"]


def _broker(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return load(spark, base, "broker_messages", columns)


# ---------------------------------------------------------------- typed orders

def with_order_fields(df: DataFrame) -> DataFrame:
    """Parse ``value`` and add the typed order fields plus ``_obj`` (value is a JSON object)."""
    v = J.parse(F.col("value"))
    d = df.withColumn("_v", v)
    return d.withColumns({
        "_obj": J.is_object(F.col("_v")),
        "order_id": J.string_field(F.col("_v"), "orderId"),
        "amount": J.number_field(F.col("_v"), "amount"),
        "event_ms": J.integer_field(F.col("_v"), "timestamp"),
        "user_id": J.string_field(F.col("_v"), "userId"),
        "currency": J.string_field(F.col("_v"), "currency"),
    })


def rejection_reason(v: str = "_v") -> F.Column:
    """Why an order message is unusable: ``not_json``, ``missing_field``, ``bad_type``; null when usable."""
    x = F.col(v)
    missing = ~J.has_field(x, "orderId") | ~J.has_field(x, "amount") | ~J.has_field(x, "timestamp")
    bad = ((J.json_type(x, "orderId") != "STRING") | ~J.is_number(x, "amount") | ~J.is_integer(x, "timestamp"))
    return (F.when(~J.is_object(x), "not_json").when(missing, "missing_field").when(bad, "bad_type"))


def order_records(spark: SparkSession, base: str) -> DataFrame:
    return records_of(_broker(spark, base, POSITION + ["value"]), ["orders"])


def parse_order_messages(spark: SparkSession, base: str) -> DataFrame:
    """Order messages as typed records; a field of the wrong JSON type is null."""
    d = with_order_fields(order_records(spark, base))
    return d.where(F.col("_obj")).select(*ORDER_COLS)


PARSE_ORDER_MESSAGES_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset,
                  CASE WHEN json_valid(value) THEN value END AS v
           FROM broker_messages WHERE topic = 'orders')
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN json_type(v, '$.orderId') = 'VARCHAR' THEN v ->> '$.orderId' END AS order_id,
       CASE WHEN json_type(v, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(v ->> '$.amount' AS DOUBLE) END AS amount,
       CASE WHEN json_type(v, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(v ->> '$.timestamp' AS BIGINT) END AS event_ms,
       CASE WHEN json_type(v, '$.userId') = 'VARCHAR' THEN v ->> '$.userId' END AS user_id,
       CASE WHEN json_type(v, '$.currency') = 'VARCHAR' THEN v ->> '$.currency' END AS currency
FROM r WHERE json_type(v) = 'OBJECT'
"""


def conform(df: DataFrame, declared=ORDER_TYPE, required=REQUIRED, defaults: dict | None = None,
            keep: list[str] = ("topic", "kafka_partition", "kafka_offset")) -> DataFrame:
    """Pin rows to the declared record type.

    Fails before any row is read when a required field has no column; fills
    ``defaults`` for null or absent fields; absent fields without a default are
    null; undeclared columns are dropped.
    """
    defaults = dict(defaults or {})
    missing = [f for f in required if f not in df.columns]
    if missing:
        raise ValueError(f"input lacks required fields: {missing}")
    cols = []
    for name, type_ in declared:
        c = F.col(name).cast(type_) if name in df.columns else F.lit(None).cast(type_)
        if name in defaults:
            c = F.coalesce(c, F.lit(defaults[name]).cast(type_))
        cols.append(c.alias(name))
    return df.select(*list(keep), *cols)


def conform_order_schema(spark: SparkSession, base: str, default_currency: str = "CNY") -> DataFrame:
    """Parsed orders pinned to the declared order type, currency defaulting to ``default_currency``."""
    return conform(parse_order_messages(spark, base), defaults={"currency": default_currency})


CONFORM_ORDER_SCHEMA_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, order_id, user_id, amount, event_ms, coalesce(currency, 'CNY') AS currency
FROM ({PARSE_ORDER_MESSAGES_SQL})
"""


def classified_orders(spark: SparkSession, base: str) -> DataFrame:
    """Every order record with its typed fields and rejection reason (null when usable)."""
    d = with_order_fields(order_records(spark, base))
    return d.withColumn("reason", rejection_reason())


def quarantine_bad_messages(spark: SparkSession, base: str) -> DataFrame:
    """The rejected side of the order messages, with the reason."""
    return classified_orders(spark, base).where(F.col("reason").isNotNull()) \
        .select("topic", "kafka_partition", "kafka_offset", "value", "reason")


QUARANTINE_BAD_MESSAGES_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset, value,
                  CASE WHEN json_valid(value) THEN value END AS v
           FROM broker_messages WHERE topic = 'orders'),
c AS (SELECT *, CASE
        WHEN v IS NULL OR json_type(v) <> 'OBJECT' THEN 'not_json'
        WHEN coalesce(json_type(v, '$.orderId'), 'NULL') = 'NULL' OR coalesce(json_type(v, '$.amount'), 'NULL') = 'NULL'
             OR coalesce(json_type(v, '$.timestamp'), 'NULL') = 'NULL' THEN 'missing_field'
        WHEN json_type(v, '$.orderId') <> 'VARCHAR' OR json_type(v, '$.amount') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             OR json_type(v, '$.timestamp') NOT IN ('BIGINT', 'UBIGINT') THEN 'bad_type' END AS reason FROM r)
SELECT topic, kafka_partition, kafka_offset, value, reason FROM c WHERE reason IS NOT NULL
"""


# ---------------------------------------------------------------- order analysis

def usable_orders(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull())


def analysis_windows(usable: DataFrame, low_limit: float = 500.0, high_limit: float = 1000.0) -> DataFrame:
    high = usable.where(F.col("amount") > F.lit(low_limit)).where(F.col("amount") > F.lit(high_limit))
    w = tumbling(high, F.timestamp_millis("event_ms"), "60 seconds", ["order_id"],
                 [F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("msg_count")])
    return w.select("order_id", "window_start", "window_end", "total_amount", "msg_count")


def low_orders(usable: DataFrame, low_limit: float = 500.0, high_limit: float = 1000.0) -> DataFrame:
    return usable.where((F.col("amount") > F.lit(low_limit)) & (F.col("amount") <= F.lit(high_limit)))


def order_analysis(spark: SparkSession, base: str) -> DataFrame:
    """High orders (amount > 1000) totalled per order id in 60-second windows."""
    return analysis_windows(usable_orders(classified_orders(spark, base)))


ORDER_ANALYSIS_SQL = f"""
WITH p AS ({PARSE_ORDER_MESSAGES_SQL})
SELECT order_id, epoch_ms((event_ms // 60000) * 60000) AT TIME ZONE 'UTC' AS window_start,
       epoch_ms((event_ms // 60000) * 60000 + 60000) AT TIME ZONE 'UTC' AS window_end,
       sum(amount) AS total_amount, count(*) AS msg_count
FROM p WHERE order_id IS NOT NULL AND event_ms IS NOT NULL AND amount > 1000 GROUP BY 1, 2, 3
"""

ANALYSIS_STEPS = ["read", "rejected", "parsed", "over_limit", "high", "low", "windows"]


def run_order_analysis(spark: SparkSession, base: str, out: str) -> dict[str, int]:
    """Run the order analysis once, writing window totals and the low-record log, and
    return the record count of each named step, gathered while the job runs.

    Both outputs come from one pass: window rows and low records are one frame
    (``kind`` = ``window`` / ``low``) written partitioned by kind, and the step
    counts are observed metrics of that single write.
    """
    classified = classified_orders(spark, base)
    obs_in, obs_out = Observation("order_analysis_input"), Observation("order_analysis_output")
    c = classified.observe(
        obs_in, F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reason").isNull()).alias("parsed"),
        F.count_if(F.col("reason").isNull() & (F.col("amount") > 500)).alias("over_limit"),
        F.count_if(F.col("reason").isNull() & (F.col("amount") > 1000)).alias("high"),
        F.count_if(F.col("reason").isNull() & (F.col("amount") > 500) & (F.col("amount") <= 1000)).alias("low"))
    u = usable_orders(c).where(F.col("amount") > 500)
    kind = F.when(F.col("amount") > 1000, F.lit("window")).otherwise(F.lit("low"))
    wstart = F.when(kind == "window", F.timestamp_millis(F.floor(F.col("event_ms") / 60000) * 60000))
    # Low records group on their own position, so they pass through one per record.
    g = (u.withColumn("kind", kind).withColumn("window_start", wstart)
         .groupBy("kind", "order_id", "window_start",
                  F.when(kind == "low", F.struct(*POSITION)).alias("pos"))
         .agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("msg_count"),
              F.first("event_ms").alias("event_ms"), F.first("user_id").alias("user_id")))
    g = g.withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 60 SECONDS"))
    g = g.observe(obs_out, F.count_if(F.col("kind") == "window").alias("windows"))
    g.write.mode("errorifexists").partitionBy("kind").parquet(out)
    counts = dict(obs_in.get)
    counts.update(obs_out.get)
    return {k: int(counts[k]) for k in ANALYSIS_STEPS}


def order_analysis_step_counts(spark: SparkSession, base: str) -> DataFrame:
    """Record counts per named step of one run of the order analysis."""
    counts = run_order_analysis(spark, base, scratch_path(spark, "order-analysis"))
    return spark.createDataFrame([(k, counts[k]) for k in ANALYSIS_STEPS], "step string, records bigint")


ORDER_ANALYSIS_STEP_COUNTS_SQL = f"""
WITH q AS ({QUARANTINE_BAD_MESSAGES_SQL}),
p AS (SELECT * FROM ({PARSE_ORDER_MESSAGES_SQL}) x
      WHERE NOT EXISTS (SELECT 1 FROM q WHERE q.kafka_partition = x.kafka_partition AND q.kafka_offset = x.kafka_offset)),
w AS ({ORDER_ANALYSIS_SQL})
SELECT 'read' AS step, (SELECT count(*) FROM (SELECT DISTINCT kafka_partition, kafka_offset FROM broker_messages
                                              WHERE topic = 'orders')) AS records
UNION ALL SELECT 'rejected', (SELECT count(*) FROM q)
UNION ALL SELECT 'parsed', (SELECT count(*) FROM p)
UNION ALL SELECT 'over_limit', (SELECT count(*) FROM p WHERE amount > 500)
UNION ALL SELECT 'high', (SELECT count(*) FROM p WHERE amount > 1000)
UNION ALL SELECT 'low', (SELECT count(*) FROM p WHERE amount > 500 AND amount <= 1000)
UNION ALL SELECT 'windows', (SELECT count(*) FROM w)
"""


# ---------------------------------------------------------------- event topics

def event_fields(df: DataFrame) -> DataFrame:
    v = J.parse(F.col("value"))
    d = df.withColumn("_v", v)
    return d.withColumns({
        "_obj": J.is_object(F.col("_v")),
        "event_id": J.string_field(F.col("_v"), "eventId"),
        "user_id": J.string_field(F.col("_v"), "userId"),
        "level": J.lenient_integer_field(F.col("_v"), "level", "int"),
        "msg": J.string_field(F.col("_v"), "msg"),
    })


EVENT_COLS = ["topic", "kafka_partition", "kafka_offset", "event_id", "user_id", "level", "msg"]


def json_event_fields(spark: SparkSession, base: str) -> DataFrame:
    """Typed fields read by name from the web and app event records (non-JSON gives nulls)."""
    r = records_of(_broker(spark, base, POSITION + ["value"]), ["events-web", "events-app"])
    return event_fields(r).select(*EVENT_COLS)


_EVENT_FIELDS_SQL = """
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN json_type(v, '$.eventId') = 'VARCHAR' THEN v ->> '$.eventId' END AS event_id,
       CASE WHEN json_type(v, '$.userId') = 'VARCHAR' THEN v ->> '$.userId' END AS user_id,
       CASE WHEN json_type(v, '$.level') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(v ->> '$.level' AS INTEGER)
            WHEN json_type(v, '$.level') = 'VARCHAR' AND regexp_full_match(v ->> '$.level', '-?[0-9]+')
            THEN TRY_CAST(v ->> '$.level' AS INTEGER) END AS level,
       CASE WHEN json_type(v, '$.msg') = 'VARCHAR' THEN v ->> '$.msg' END AS msg
FROM (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset,
             CASE WHEN json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
                  THEN value END AS v, value
      FROM broker_messages WHERE topic IN ('events-web', 'events-app')) r
{where}
"""
JSON_EVENT_FIELDS_SQL = _EVENT_FIELDS_SQL.format(where="")


def priority_routing(spark: SparkSession, base: str, upper: bool = False) -> DataFrame:
    """Union the two event topics, optionally upper-case messages, route level > 8 to VIP."""
    b = _broker(spark, base, POSITION + ["value"])
    sources = [b.where(F.col("topic") == t) for t in ("events-web", "events-app")]
    # A position includes its topic, so copies are dropped once, after the union.
    ev = event_fields(union_all(*sources).dropDuplicates(POSITION)).where(F.col("_obj"))
    if upper:
        ev = ev.withColumn("msg", F.upper(F.col("msg")))
    return tag_rows(ev.select(*EVENT_COLS), "route", [(F.col("level") > 8, "VIP")], "NORMAL")


def write_priority_routing(spark: SparkSession, base: str, out: str, upper: bool = False) -> None:
    """VIP rows to ``out/route=VIP``, the rest to ``out/route=NORMAL``."""
    from ..sinks.files import write_routes

    write_routes(priority_routing(spark, base, upper), "route", {"VIP": out, "NORMAL": out})


PRIORITY_ROUTING_SQL = f"""
SELECT *, CASE WHEN level > 8 THEN 'VIP' ELSE 'NORMAL' END AS route FROM (
{_EVENT_FIELDS_SQL.format(where="WHERE v IS NOT NULL")})
"""


# ---------------------------------------------------------------- topic reads and text sink

def topic_read_from_offsets(spark: SparkSession, base: str, topic: str = "source_topic",
                            start: str | dict = "earliest") -> DataFrame:
    """Records of a topic at or after ``start`` (earliest, latest or per-partition offsets)."""
    b = _broker(spark, base, POSITION + ["msg_key", "value", "broker_ts"])
    return from_offsets(b, topic, start)


TOPIC_READ_FROM_OFFSETS_SQL = """
SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset, msg_key, value, broker_ts
FROM broker_messages WHERE topic = 'source_topic'
"""


def relayed(records: DataFrame, prefix: str = "processed_") -> DataFrame:
    """Each record's value with ``prefix`` in front (a null value stays null)."""
    return records.select(*POSITION, prefixed(prefix, F.col("value")).alias("value"))


def text_sink_labels(spark: SparkSession, base: str, label: str = "out") -> DataFrame:
    """Write ``label> value`` lines for the source topic's records, then read the folder back."""
    from ..sinks.files import read_text_lines, write_labelled_text

    recs = records_of(_broker(spark, base, POSITION + ["value"]), ["source_topic"])
    out = scratch_path(spark, "text-sink")
    write_labelled_text(recs, "value", out, label)
    return read_text_lines(spark, out)


TEXT_SINK_LABELS_SQL = """
SELECT 'out> ' || coalesce(value, 'null') AS line FROM (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) value FROM broker_messages WHERE topic = 'source_topic')
"""

