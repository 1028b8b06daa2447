"""Change records (operation, old row, new row) of user tables, and applying them.

Records arrive as JSON text with ``op`` (``c`` create, ``r`` snapshot read, ``u``
update, ``d`` delete), ``before``/``after`` row images, ``source.{db,table,pos}`` and
``ts_ms``.  Decoding is one ``from_json`` over a validated payload; applying is a
keyed "latest record wins" aggregate, which Spark computes partially per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json_fields import is_object, parse

ROW_TYPE = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                         T.StructField("email", T.StringType())])
ENVELOPE = T.StructType([
    T.StructField("op", T.StringType()),
    T.StructField("before", ROW_TYPE),
    T.StructField("after", ROW_TYPE),
    T.StructField("source", T.StructType([T.StructField("db", T.StringType()), T.StructField("table", T.StringType()),
                                          T.StructField("pos", T.LongType())])),
    T.StructField("ts_ms", T.LongType()),
])
SYNCED_COLUMNS = ["id", "name", "email", "last_pos"]
DEFAULT_TABLES = (("shop", "user"),)


def decode_all(log: DataFrame, payload: str = "payload", pos: str = "log_pos") -> DataFrame:
    """Decode payloads; adds ``_ok`` (payload is a JSON object) and the envelope fields."""
    ok = is_object(parse(F.col(payload)))
    env = F.from_json(F.col(payload), ENVELOPE)
    return log.select(F.col(pos).alias("log_pos"), ok.alias("_ok"), env.alias("_e"), F.col(payload).alias("payload"))


def decode(log: DataFrame, tables=DEFAULT_TABLES, payload: str = "payload", pos: str = "log_pos",
           dedup: bool = True) -> DataFrame:
    """One row per kept change record: log_pos, op, before, after, db, tbl, ts_ms.

    Each log position counts once; payloads that are not JSON objects are set aside
    (see ``rejected``); only the exact ``(db, table)`` pairs in ``tables`` are kept.
    """
    d = decode_all(log.dropDuplicates([pos]) if dedup else log, payload, pos).where(F.col("_ok"))
    keep = None
    for db, tbl in tables:
        c = (F.col("_e.source.db") == db) & (F.col("_e.source.table") == tbl)
        keep = c if keep is None else keep | c
    return d.where(keep).select(
        "log_pos", F.col("_e.op").alias("op"), F.col("_e.before").alias("before"), F.col("_e.after").alias("after"),
        F.col("_e.source.db").alias("db"), F.col("_e.source.table").alias("tbl"), F.col("_e.ts_ms").alias("ts_ms"))


def rejected(log: DataFrame, payload: str = "payload", pos: str = "log_pos") -> DataFrame:
    """Change records whose payload does not parse as a JSON object."""
    return decode_all(log.dropDuplicates([pos]), payload, pos).where(~F.col("_ok")).select("log_pos", "payload")


def row_id(changes: DataFrame) -> DataFrame:
    """The changed row's id: ``after.id``, or ``before.id`` for a delete."""
    return changes.withColumn("id", F.when(F.col("op") == "d", F.col("before.id")).otherwise(F.col("after.id")))


def latest_per_id(changes: DataFrame) -> DataFrame:
    """For each row id, the change with the highest log position (partial aggregate)."""
    c = row_id(changes).where(F.col("id").isNotNull())
    best = F.max_by(F.struct("op", "after", "log_pos"), F.col("log_pos")).alias("_b")
    return c.groupBy("id").agg(best).select(
        "id", F.col("_b.op").alias("op"), F.col("_b.after.name").alias("name"),
        F.col("_b.after.email").alias("email"), F.col("_b.log_pos").alias("last_pos"))


STORED_COLUMNS = SYNCED_COLUMNS + ["deleted"]


def merge_changes(changes: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The stored form of the synced table after applying ``changes``.

    For each id the newest change decides, and only if it is newer than the stored
    row's ``last_pos``: creates, snapshot reads and updates set the row to the after
    image; deletes keep a tombstone (``deleted = true``) so that replaying older
    changes later cannot bring the row back.  Re-applying applied changes is a no-op.
    """
    latest = latest_per_id(changes).withColumn("deleted", F.col("op") == "d")
    if stored is None:
        return latest.select(*STORED_COLUMNS)
    t = stored.select(*[F.col(c).alias(f"t_{c}") for c in STORED_COLUMNS])
    j = t.join(latest, F.col("t_id") == F.col("id"), "full_outer")
    newer = F.col("last_pos").isNotNull() & (F.col("t_last_pos").isNull() | (F.col("last_pos") > F.col("t_last_pos")))
    return j.select(*[F.when(newer, F.col(c)).otherwise(F.col(f"t_{c}")).alias(c) for c in STORED_COLUMNS])


def synced(stored: DataFrame) -> DataFrame:
    """The synced table: stored rows that are not tombstones."""
    return stored.where(~F.col("deleted")).select(*SYNCED_COLUMNS)


def apply_changes(changes: DataFrame) -> DataFrame:
    """The synced table after applying ``changes`` to an empty table, in log order."""
    return synced(merge_changes(changes))
