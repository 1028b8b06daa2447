"""Structured Streaming forms of the jobs.

Every ``start_*`` function takes streaming DataFrames (from a broker topic, a watched
folder, ...), an output folder and a checkpoint folder, and returns the started
``StreamingQuery``.  Outputs are exactly-once: file sinks commit through the
checkpoint's metadata log, and tables kept current take each batch once (``changes``).

End of input.  A bounded replay ends with a record whose event time is
``END_OF_INPUT`` (9999-12-31 23:59:59 UTC), one per watermarked input.  It lifts the
watermark past every window, so all windows and sessions close and are emitted,
the way a bounded stream ends with a final watermark.  The filter that drops it
references the event-time column, so Catalyst keeps it above the watermark.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators.rows import tag_rows, union_all
from ..session import ship_package, state_on_disk
from ..sources import cdc
from ..sources.broker import POSITION
from .changes import append_changes, read_changes, read_latest_rows, written_batches

END_OF_INPUT_MS = 253_402_300_799_000
END_OF_INPUT = dt.datetime(9999, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)


def before_end_of_input(ts: Column) -> Column:
    return ts < F.timestamp_millis(F.lit(END_OF_INPUT_MS))


def _file_sink(df: DataFrame, out: str, checkpoint: str, mode: str = "append", partition_by=None,
               trigger: dict | None = None) -> StreamingQuery:
    w = df.writeStream.format("parquet").outputMode(mode).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if trigger:
        w = w.trigger(**trigger)
    with state_on_disk(df.sparkSession):
        return w.start(out)


# ---------------------------------------------------------------- windows

def traffic_windows_stream(feeds: list[DataFrame], delay: str = "7 hours", size: str = "10 seconds",
                           limit: float = 1000.0) -> DataFrame:
    """The traffic job on streams: each feed watermarked on event time, unioned, windowed, tagged.

    Rows later than the watermark for their window are dropped; each window row is
    emitted once, when the watermark passes its end (append mode).
    """
    marked = [f.withColumn("event_ts", F.timestamp_millis("event_ms")).withWatermark("event_ts", delay)
              for f in feeds]
    u = union_all(*marked).where(before_end_of_input(F.col("event_ts"))).where(F.col("user_id").isNotNull())
    w = (u.groupBy("user_id", F.window("event_ts", size).alias("w"))
         .agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("event_count")))
    w = w.select("user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                 "total_amount", "event_count")
    return tag_rows(w, "tag", [(F.col("total_amount") > F.lit(limit), "ALERT")], "NORMAL")


def start_traffic_windows(feeds: list[DataFrame], out: str, checkpoint: str, delay: str = "7 hours",
                          limit: float = 1000.0) -> StreamingQuery:
    """Write ALERT rows to ``out/tag=ALERT`` and NORMAL rows to ``out/tag=NORMAL``."""
    return _file_sink(traffic_windows_stream(feeds, delay, limit=limit), out, checkpoint, partition_by=["tag"])


def start_sessions(orders: DataFrame, out: str, checkpoint: str, gap: str = "10 minutes",
                   delay: str = "7 hours") -> StreamingQuery:
    """Session windows per user, each emitted once when the watermark passes its end.

    Copies (equal order_id and event_ms) are dropped first, keeping keys only within
    the watermark; ``order_count`` counts distinct orders through a per-session set.
    """
    o = (orders.withColumn("event_ts", F.timestamp_millis("event_ms")).withWatermark("event_ts", delay)
         .where(before_end_of_input(F.col("event_ts"))).where(F.col("user_id").isNotNull())
         .dropDuplicatesWithinWatermark(["order_id", "event_ms"]))
    s = (o.groupBy("user_id", F.session_window("event_ts", gap).alias("s"))
         .agg(F.count(F.lit(1)).alias("event_count"), F.size(F.collect_set("order_id")).cast("bigint").alias("order_count"),
              F.sum("amount").alias("total_amount")))
    s = s.select("user_id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                 "event_count", "order_count", "total_amount")
    return _file_sink(s, out, checkpoint)


# ---------------------------------------------------------------- de-duplication and joins

def start_dedup(orders: DataFrame, out: str, checkpoint: str, delay: str = "1 day") -> StreamingQuery:
    """Drop redelivered copies of (order_id, event_ms), keeping key state only within the watermark."""
    o = (orders.withColumn("_ts", F.timestamp_millis("event_ms")).withWatermark("_ts", delay)
         .where(before_end_of_input(F.col("_ts")))
         .dropDuplicatesWithinWatermark(["order_id", "event_ms"]).drop("_ts"))
    return _file_sink(o, out, checkpoint)


def start_payment_join(orders: DataFrame, payments: DataFrame, out: str, checkpoint: str,
                       delay: str = "7 hours", lower_ms: int = -300_000, upper_ms: int = 300_000) -> StreamingQuery:
    """Stream-stream interval join; both watermarks bound the state each side keeps.

    Copies are dropped on each side first (within the watermark), so each pair is
    emitted once even when copies arrive.
    """
    o = (orders.select("order_id", "event_ms", "amount")
         .withColumn("o_ts", F.timestamp_millis("event_ms")).withWatermark("o_ts", delay)
         .dropDuplicatesWithinWatermark(["order_id", "event_ms"]))
    p = (payments.select(F.col("order_id").alias("p_order_id"), "payment_id", "paid_ms", "pay_amount", "status")
         .withColumn("p_ts", F.timestamp_millis("paid_ms")).withWatermark("p_ts", delay)
         .dropDuplicatesWithinWatermark(["payment_id"]))
    # The range on the watermarked columns lets Spark drop state older than the watermarks.
    cond = ((F.col("order_id") == F.col("p_order_id"))
            & F.expr(f"p_ts >= o_ts + INTERVAL {lower_ms} MILLISECONDS AND p_ts <= o_ts + INTERVAL {upper_ms} MILLISECONDS"))
    j = o.join(p, cond, "inner").where(
        F.col("paid_ms").between(F.col("event_ms") + F.lit(lower_ms), F.col("event_ms") + F.lit(upper_ms)))
    j = j.select("order_id", "event_ms", "payment_id", "paid_ms", "amount", "pay_amount", "status")
    return _file_sink(j, out, checkpoint)


# ---------------------------------------------------------------- keyed state

RUNNING_SPEND_OUT = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("order_id", T.StringType()),
    T.StructField("event_ms", T.LongType()), T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("amount", T.DoubleType()), T.StructField("running_total", T.DoubleType())])
RUNNING_SPEND_STATE = T.StructType([
    T.StructField("users", T.ArrayType(T.StringType())), T.StructField("totals", T.ArrayType(T.DoubleType()))])
USER_GROUPS = 1024


def _running_spend_fn(key, batches, state: GroupState):
    totals = pd.Series(state.get[1], index=state.get[0], dtype="float64") if state.exists else pd.Series(dtype="float64")
    pdf = pd.concat(list(batches), ignore_index=True)
    pdf = pdf.sort_values(["user_id", "ingest_ts", "event_ms", "order_id"], kind="stable", ignore_index=True)
    # Plain sums, as one user's rows alone would give; pandas' grouped ones round differently.
    begins = np.flatnonzero((pdf["user_id"] != pdf["user_id"].shift()).to_numpy())[1:]
    spent = np.concatenate([part.cumsum() for part in np.split(pdf["amount"].fillna(0.0).to_numpy(), begins)])
    pdf["running_total"] = pdf["user_id"].map(totals).fillna(0.0).astype("float64") + spent
    newest = pdf.drop_duplicates("user_id", keep="last").set_index("user_id")["running_total"]
    totals = pd.concat([totals[~totals.index.isin(newest.index)], newest])
    state.update((totals.index.tolist(), totals.tolist()))
    yield pdf[RUNNING_SPEND_OUT.names]


def start_running_spend(orders: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Running spend per user in arrival order; the per-user totals are checkpointed state.

    Each micro-batch's rows of a user are sorted by arrival (ingest_ts, event_ms,
    order_id) and folded on top of the saved total; one output row per input row.
    Users are folded many at a time, in ``USER_GROUPS`` groups by hash, because a call of
    Python for every single user would take most of the time.
    """
    ship_package(orders.sparkSession)
    o = orders.where(F.col("user_id").isNotNull()).select(
        "user_id", "order_id", "event_ms", "ingest_ts", "amount", F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)).alias("users"))
    r = o.groupBy("users").applyInPandasWithState(
        _running_spend_fn, RUNNING_SPEND_OUT, RUNNING_SPEND_STATE, "append", GroupStateTimeout.NoTimeout)
    return _file_sink(r, out, checkpoint)


def start_login_patterns(attempts: DataFrame, out: str, checkpoint: str, pattern: list[str], delay: str = "15 minutes",
                         within_us: int = 300_000_000) -> StreamingQuery:
    """Runs of one user's attempts whose outcomes equal ``pattern``, matched in event-time order.

    An attempt waits in state until the watermark passes it, so attempts that arrive out of
    order by up to ``delay`` are still matched in order of time.
    """
    return _file_sink(_login_runs(attempts, pattern, delay, within_us), out, checkpoint)


def start_failed_login_streaks(attempts: DataFrame, out: str, checkpoint: str, delay: str = "15 minutes",
                               count: int = 3, within_us: int = 300_000_000) -> StreamingQuery:
    """``count`` failed logins in a row within five minutes: the login pattern of failures only."""
    return _file_sink(_login_runs(attempts, ["failure"] * count, delay, within_us).drop("device"), out, checkpoint)


def _login_runs(attempts: DataFrame, pattern: list[str], delay: str, within_us: int) -> DataFrame:
    from .keyed import outcome_runs

    return outcome_runs(attempts.withWatermark("attempt_ts", delay).where(before_end_of_input(F.col("attempt_ts"))), pattern, within_us)


# ---------------------------------------------------------------- relays and side outputs

def arrival_time(df: DataFrame, name: str = "_arrived") -> DataFrame:
    """Stamp each row with the time its micro-batch ran (processing time)."""
    return df.withColumn(name, F.current_timestamp())


def _once(records: DataFrame, keep: str | None) -> DataFrame:
    """Drop copies of a position; remember positions for ``keep`` of arrival time, or for good."""
    if keep is None:
        return records.dropDuplicates(POSITION)
    return arrival_time(records).withWatermark("_arrived", keep).dropDuplicatesWithinWatermark(POSITION)


def start_relay(records: DataFrame, out: str, checkpoint: str, prefix: str = "processed_",
                keep: str | None = None) -> StreamingQuery:
    """Relay every record once with ``prefix`` in front of its value.

    Landed copies of a position are dropped with state keyed by position, however late
    they come.  Where copies are known to come within some time, ``keep`` bounds the state
    to it: a copy arriving later than that would pass again.  No record is ever dropped as
    late, whatever order records come in.  The file sink commits each micro-batch
    through the checkpoint, so a restart after a failure neither loses nor repeats a
    record.
    """
    r = (_once(records, keep)
         .select(*POSITION, F.concat(F.lit(prefix), F.col("value")).alias("value")))
    return _file_sink(r, out, checkpoint)


def start_order_analysis(records: DataFrame, out: str, checkpoint: str, delay: str = "1 minute",
                         keep: str | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """The order analysis on a stream: window totals, and a side output of low and rejected records.

    Two queries over the same topic: ``out/windows`` gets each 60-second window of
    high orders once the watermark passes it; ``out/side`` gets low records
    (``kind=low``) and quarantined ones (``kind=rejected``), each record once.
    """
    from ..plans.broker import rejection_reason, with_order_fields

    base = with_order_fields(records).withColumn("reason", rejection_reason())
    usable = (base.where(F.col("reason").isNull())
              .withColumn("event_ts", F.timestamp_millis("event_ms")).withWatermark("event_ts", delay)
              .where(before_end_of_input(F.col("event_ts")))
              .dropDuplicatesWithinWatermark(POSITION))
    high = usable.where(F.col("amount") > 1000)
    w = (high.groupBy("order_id", F.window("event_ts", "60 seconds").alias("w"))
         .agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("msg_count"))
         .select("order_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                 "total_amount", "msg_count"))
    q1 = _file_sink(w, f"{out}/windows", f"{checkpoint}/windows")
    side = (_once(base, keep)
            .where(F.col("reason").isNotNull() | ((F.col("amount") > 500) & (F.col("amount") <= 1000)))
            .where(F.coalesce(F.col("event_ms"), F.lit(0)) < F.lit(END_OF_INPUT_MS))
            .select(*POSITION, "value", "order_id", "amount", "event_ms", "reason",
                    F.when(F.col("reason").isNull(), "low").otherwise("rejected").alias("kind")))
    q2 = _file_sink(side, f"{out}/side", f"{checkpoint}/side", partition_by=["kind"])
    return q1, q2


# ---------------------------------------------------------------- whole-stream aggregates

def start_global_totals(orders: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Row count, amount count and total, and event-time range over everything received.

    The aggregate has no key, so its state is one row; complete mode re-emits it each
    micro-batch.  ``read_latest``
    returns the newest committed batch, which after the last input is the final row.
    """
    totals = orders.agg(F.count(F.lit(1)).alias("row_count"), F.count("amount").alias("amount_count"),
                        F.sum("amount").alias("total_amount"), F.min("event_ms").alias("min_event_ms"),
                        F.max("event_ms").alias("max_event_ms"))

    return (totals.writeStream.outputMode("complete").foreachBatch(lambda batch, i: append_changes(batch, out, i))
            .option("checkpointLocation", checkpoint).start())


def read_latest(spark, out: str) -> DataFrame:
    """Rows of the newest committed micro-batch under ``out`` (one attempt per batch)."""
    attempts = written_batches(spark, out)
    return spark.read.parquet(attempts[max(attempts)])


# ---------------------------------------------------------------- rules that change while running

def start_dynamic_rule_matches(orders: DataFrame, rules_path: str, out: str, checkpoint: str,
                               max_broadcast_rows: int | None = None) -> StreamingQuery:
    """Match order amounts against a rule table that may change while the job runs.

    The rule table is read again for every micro-batch, so a change is used from the
    next micro-batch on; each event is tested against the rule versions valid at its
    event time.  Each attempt of a micro-batch writes a new folder
    (``batch=<id>/attempt=<unique>``); a replayed batch whose earlier attempt committed
    writes nothing, and an attempt that failed before committing holds no visible files.
    """
    from ..operators.joins import DEFAULT_MAX_BROADCAST_ROWS, match_rules
    from ..plans.rules import MATCH_COLUMNS, valid_at

    limit = DEFAULT_MAX_BROADCAST_ROWS if max_broadcast_rows is None else max_broadcast_rows

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rules = batch.sparkSession.read.parquet(rules_path)
        m = match_rules(batch, rules, "amount", extra=valid_at(F.timestamp_millis(F.col("event_ms"))),
                        max_broadcast_rows=limit)
        append_changes(m.select(*MATCH_COLUMNS), out, batch_id)

    # Streaming state drops copies of an event that come in later micro-batches too.
    events = orders.select("order_id", "event_ms", "amount").dropDuplicates(["order_id", "event_ms"])
    with state_on_disk(orders.sparkSession):
        return events.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).start()


# ---------------------------------------------------------------- tables kept current

def start_cdc_apply(log: DataFrame, target: str, checkpoint: str, tables=cdc.DEFAULT_TABLES) -> StreamingQuery:
    """Keep the synced table current: each micro-batch appends its newest change per id to ``target``.

    ``read_synced`` takes the newest of them by log position, so changes may arrive late or
    twice.  Deletes are kept as rows and hidden on reading.
    """
    # Redelivered copies need no streaming de-duplication: re-applying a change is a no-op.
    decoded = cdc.decode(log, tables, dedup=False)
    return (decoded.writeStream.foreachBatch(lambda batch, i: append_changes(cdc.merge_changes(batch), target, i))
            .option("checkpointLocation", checkpoint).start())


def read_synced(spark, target: str) -> DataFrame:
    return cdc.synced(read_latest_rows(spark, target, ["id"], F.col("last_pos")))


def start_word_count_folder(lines: DataFrame, target: str, checkpoint: str,
                            poll: str = "1 second") -> StreamingQuery:
    """Running word totals over arriving text files, kept as a table of (word, cnt).

    The folder is listed every ``poll``.  The count is streaming state (update mode); each
    micro-batch appends its changed totals, and ``changes.read_latest_rows`` reads the newest
    of each word.
    """
    from ..functions.tokenize import split_words

    counts = (lines.select(F.explode(split_words(F.col("line"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))

    return _keep_latest(counts, target, checkpoint, poll)


def start_order_status(orders: DataFrame, payments: DataFrame, target: str, checkpoint: str,
                       poll: str = "1 second") -> StreamingQuery:
    """Payment status of every order, kept current while orders and payments arrive.

    Both streams pass through one keyed aggregate, which holds one state per order; rows may
    arrive in any order and however late.  Redelivered events and payments count once.
    ``changes.read_latest_rows`` reads ``target``.
    """
    events = orders.select("order_id", "event_ms", "amount").dropDuplicates(["order_id", "event_ms"])
    paid = payments.select("payment_id", "order_id", "paid_ms", "pay_amount", "status").dropDuplicates(["payment_id"])
    latest = F.when(F.col("payment_id").isNotNull(), F.struct("paid_ms", "payment_id"))
    status = events.unionByName(paid, allowMissingColumns=True).groupBy("order_id").agg(
        F.count("event_ms").alias("event_count"), F.max_by("amount", "event_ms").alias("last_amount"),
        F.count("payment_id").alias("payment_count"), F.max_by("status", latest).alias("last_status"),
        F.sum(F.when(F.col("status") == "SUCCESS", F.col("pay_amount"))).alias("paid_amount"))
    return _keep_latest(status, target, checkpoint, poll)


def _keep_latest(rows: DataFrame, target: str, checkpoint: str, poll: str) -> StreamingQuery:
    """Append the changed rows of an updating aggregate to ``target``, batch by batch."""
    with state_on_disk(rows.sparkSession):
        return (rows.writeStream.outputMode("update").foreachBatch(lambda batch, i: append_changes(batch, target, i))
                .trigger(processingTime=poll).option("checkpointLocation", checkpoint).start())


def start_trading_signals(ticks: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Keep the alerts of ``plans.ticks`` current while ticks arrive in any order.

    A late tick may add, change or remove an alert, so ticks are kept, by day, in
    ``target/ticks``.  Each micro-batch computes only the windows that its ticks can reach
    again and appends them to ``target/alerts``, those that lost their signals with a null
    count.  ``read_trading_signals`` gives the current alerts.
    """
    from ..plans.ticks import TEN_MINUTES_US, TICK_COLUMNS, signal_windows, surge_signals

    slot = lambda us: F.floor(us / F.lit(TEN_MINUTES_US))
    at = F.unix_micros("tick_ts")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.where("symbol IS NOT NULL AND tick_ts IS NOT NULL AND price IS NOT NULL") \
            .select(*TICK_COLUMNS, F.to_date("tick_ts").alias("day")).distinct()
        append_changes(fresh, f"{target}/ticks", batch_id, ["day"])
        kept = read_changes(spark, f"{target}/ticks", batch_id, fresh.schema)
        new = kept.where(F.col("batch") == batch_id)
        # A tick counts in the look-back of ticks up to ten minutes later.
        reached = new.select("symbol", F.explode(F.sequence(slot(at), slot(at + TEN_MINUTES_US))).alias("slot")).distinct()
        needed = reached.select("symbol", F.explode(F.array("slot", F.col("slot") - 1)).alias("slot")).distinct()
        # Whole days can be skipped without reading them; a batch holds few.
        days = [r[0] for r in needed.select(F.to_date(F.timestamp_micros(F.col("slot") * TEN_MINUTES_US))).distinct().collect()]
        history = kept.where(F.col("day").isin(days)).withColumn("slot", slot(at)) \
            .join(needed, ["symbol", "slot"], "left_semi").select(*TICK_COLUMNS)
        windows = reached.select("symbol", F.timestamp_micros(F.col("slot") * TEN_MINUTES_US).alias("window_start"))
        append_changes(windows.join(signal_windows(surge_signals(history)), ["symbol", "window_start"], "left"),
                       f"{target}/alerts", batch_id)

    return ticks.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).start()


def read_trading_signals(spark, target: str) -> DataFrame:
    return read_latest_rows(spark, f"{target}/alerts", ["symbol", "window_start"]).where("signals IS NOT NULL")


def start_line_files(new_files: DataFrame, out: str, checkpoint: str, strip_prefix: str = "",
                     poll: str = "1 second") -> StreamingQuery:
    """Numbered lines of each newly arrived file, written once.

    ``new_files`` is the stream of arriving files (``sources.text_files.new_files_stream``:
    path and size, each file once); the folder is listed every ``poll``.  Each
    micro-batch numbers its files' lines with byte ranges read in parallel and writes
    ``batch=<id>/attempt=<unique>``; a replayed batch whose attempt committed writes
    nothing.  ``read_batches`` returns the lines, one attempt per batch.
    """
    from ..sources.text_files import numbered_lines_of

    return (new_files.writeStream.foreachBatch(lambda batch, i: append_changes(numbered_lines_of(batch, strip_prefix), out, i)).trigger(processingTime=poll)
            .option("checkpointLocation", checkpoint).start())


def read_batches(spark, out: str) -> DataFrame:
    """All rows written per micro-batch under ``out``, one committed attempt per batch."""
    return spark.read.parquet(*written_batches(spark, out).values())
