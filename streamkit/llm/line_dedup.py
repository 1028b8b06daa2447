"""Lines that several documents share: all but the first document lose them.

Each line's key (white space stripped at both ends, A-Z lower-cased) is hashed.  The hashes
are partitioned by range and sorted by hash, document and position, so each partition streams
through its keys, and every occurrence after the first document's is a repeat.  A key that
holds more lines than a task should is not sent to one task: its first document comes from a
pre-aggregated minimum, which is small enough to go to the lines instead.

What comes back is a bitmap per document, with one bit per line, not text.
``kept_text`` applies it.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import keep

MIN_CHARS = 10
_BLANK = "\x20\x09\x0a\x0b\x0c\x0d"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A word of a bitmap holds the bits of 2 ** 6 lines.
_WORD_BITS = 6

# The same result from the table ``documents``, for comparison on small tables.
LINE_DEDUP_SQL = r"""
WITH lines AS (SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
                      generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS line_no FROM documents),
keyed AS (SELECT *, translate(trim(line, concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
marked AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def lines_of(text: Column) -> Column:
    """Lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def row_id(key: str, text: str) -> Column:
    """Tells rows apart by key and text, so documents with equal ids keep bitmaps of their own."""
    return F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash"))


def _heavy_keys(lines: DataFrame) -> DataFrame:
    """Hashes that hold a large part of a task's share of all lines, at most four per task.

    The sketch tracks a bounded number of hashes and misses none of that weight.  Which ones
    it names changes only the way their first document is found.
    """
    spark = lines.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tracked = min(1_000_000, 64 * tasks)
    found = lines.agg(F.expr(f"approx_top_k(hash, {min(tracked, 4 * tasks)}, {tracked})")).first()[0]
    return spark.createDataFrame([(f["item"],) for f in found or []], "hash bigint")


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per document that loses lines: ``row`` (see ``row_id``), ``n_dropped`` and ``bitmap``.

    Bit ``i % 64`` of ``bitmap[i / 64]`` is 1 if line ``i`` stays; lines after its end stay.
    Lines whose key has under ``min_chars`` characters always stay, and a document keeps all
    its own repeats of a line that it holds first.  Rows with one id are one document; null
    ids are one too, after all others.  Empty tables and null texts lose nothing.
    """
    each = docs.select(row_id(key, text).alias("row"), F.posexplode(lines_of(F.col(text))).alias("at", "line"))
    trimmed = F.btrim("line", F.lit(_BLANK))
    # Built-in lower-casing is faster, and the same for texts that are all ASCII.
    lowered = F.when(F.octet_length(trimmed) == F.char_length(trimmed), F.lower(trimmed)) \
        .otherwise(F.translate(trimmed, _UPPER, _LOWER))
    lines = keep(each.where(F.char_length(trimmed) >= min_chars).select(
        "row", "at", F.xxhash64(lowered).alias("hash"), F.xxhash64(F.lit(1), lowered).alias("check")), "line-keys")
    heavy = F.broadcast(_heavy_keys(lines))
    is_repeat = ~F.col("row.key").eqNullSafe(F.col("first"))
    hot = lines.join(heavy, "hash")
    firsts = F.broadcast(hot.groupBy("hash", "check").agg(F.min("row.key").alias("first")))
    hot = hot.join(firsts, ["hash", "check"]).where(is_repeat).select("row", "at")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = Window.partitionBy("hash", "check").orderBy(F.col("row.key").asc_nulls_last(), "at")
    others = lines.join(heavy, "hash", "left_anti").repartitionByRange(tasks, "hash", "check") \
        .withColumn("first", F.first("row.key").over(order)).where(is_repeat).select("row", "at")
    words = hot.unionByName(others).groupBy("row", F.shiftright("at", _WORD_BITS).alias("word")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, at & 63)")).alias("gone"))
    listed = words.groupBy("row").agg(F.sum(F.bit_count("gone")).alias("n_dropped"),
                                      F.sort_array(F.collect_list(F.struct("word", "gone"))).alias("words"))
    # Words between the listed ones lose no line.
    bitmap = F.expr("""flatten(transform(words, (w, i) -> concat(
        array_repeat(-1L, w.word - coalesce(get(words, i - 1).word, -1) - 1), array(~w.gone))))""")
    return keep(listed.select("row", F.col("n_dropped").cast("bigint").alias("n_dropped"), bitmap.alias("bitmap")),
                "line-bitmaps")


def kept_text(text: Column, bitmap: Column) -> Column:
    """The text without the lines that its bitmap drops; a null bitmap drops none."""
    stays = lambda line, i: F.coalesce(F.getbit(F.get(bitmap, F.shiftright(i, _WORD_BITS)), i.bitwiseAND(63)), F.lit(1)) == 1
    return F.when(bitmap.isNull(), F.coalesce(text, F.lit(""))) \
        .otherwise(F.array_join(F.filter(lines_of(text), stays), "\n"))


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           min_chars: int = MIN_CHARS) -> DataFrame:
    """Every row of ``docs`` as ``doc`` with ``kept`` (its text without repeated lines), ``n_lines`` and ``n_dropped``.

    Columns of ``docs`` stay inside ``doc``, so none can clash with the new ones.
    """
    rows = docs.select(F.struct("*").alias("doc"), row_id(key, text).alias("row"))
    whole = F.col("doc").getField(text)
    return rows.join(repeated_lines(docs, key, text, min_chars), "row", "left").select(
        "doc", kept_text(whole, F.col("bitmap")).alias("kept"), F.size(lines_of(whole)).cast("bigint").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"))
