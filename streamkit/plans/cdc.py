"""Change-log jobs: decode landed change records, keep the synced user table, enrich profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import cdc
from ..sources.tables import load


def _log(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "change_log", ["log_pos", "payload"])


def cdc_decode(spark: SparkSession, base: str, tables=cdc.DEFAULT_TABLES) -> DataFrame:
    """Change records of the chosen tables as (log_pos, op, before, after, db, tbl, ts_ms)."""
    return cdc.decode(_log(spark, base), tables)


CDC_DECODE_SQL = """
WITH r AS (SELECT DISTINCT ON (log_pos) log_pos, CASE WHEN json_valid(payload) THEN payload END AS p FROM change_log),
o AS (SELECT log_pos, p FROM r WHERE json_type(p) = 'OBJECT')
SELECT log_pos, p ->> '$.op' AS op,
       CASE WHEN json_type(p, '$.before') = 'OBJECT' THEN struct_pack(id := CAST(p ->> '$.before.id' AS BIGINT),
            name := p ->> '$.before.name', email := p ->> '$.before.email') END AS before,
       CASE WHEN json_type(p, '$.after') = 'OBJECT' THEN struct_pack(id := CAST(p ->> '$.after.id' AS BIGINT),
            name := p ->> '$.after.name', email := p ->> '$.after.email') END AS after,
       p ->> '$.source.db' AS db, p ->> '$.source.table' AS tbl, CAST(p ->> '$.ts_ms' AS BIGINT) AS ts_ms
FROM o WHERE p ->> '$.source.db' = 'shop' AND p ->> '$.source.table' = 'user'
"""


def cdc_apply(spark: SparkSession, base: str) -> DataFrame:
    """The user table kept in sync with its change log: latest change per id wins; deletes remove."""
    return cdc.apply_changes(cdc.decode(_log(spark, base)))


CDC_APPLY_SQL = f"""
WITH d AS ({CDC_DECODE_SQL}),
k AS (SELECT *, CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id FROM d),
l AS (SELECT DISTINCT ON (id) * FROM k WHERE id IS NOT NULL ORDER BY id, log_pos DESC)
SELECT id, after.name AS name, after.email AS email, log_pos AS last_pos FROM l WHERE op <> 'd'
"""


def cdc_enriched_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Profiles with the synced name and email of the user row whose id is the profile's number."""
    synced = cdc.apply_changes(cdc.decode(_log(spark, base)))
    p = load(spark, base, "account_profiles", ["user_id", "num_id", "name"])
    s = synced.select(F.col("id").alias("_sid"), F.col("name").alias("synced_name"),
                      F.col("email").alias("synced_email"), "last_pos")
    return p.join(s, p["num_id"] == s["_sid"], "left").select(
        "user_id", "num_id", "name", "synced_name", "synced_email", "last_pos")


CDC_ENRICHED_PROFILES_SQL = f"""
WITH s AS ({CDC_APPLY_SQL})
SELECT p.user_id, p.num_id, p.name, s.name AS synced_name, s.email AS synced_email, s.last_pos
FROM account_profiles p LEFT JOIN s ON p.num_id = s.id
"""
