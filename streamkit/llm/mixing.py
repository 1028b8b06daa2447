"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of equal slots of ``BLOCK_WORDS`` words.  Slot ``i`` takes the point
``frac(i * golden ratio)``, and the source whose part of the unit interval holds that
point fills it.  Such points are spread very evenly, so every stretch of the mix, not only
the whole, is close to the target shares.  A source's documents are shuffled, laid end to
end and cut into blocks of a slot's size; its slots take the blocks in turn, beginning
again after the last one.

Everything here is DataFrame expressions.  Positions along a source and ranks of its slots
are sums over many small groups, so one source may hold most of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import keep, small

BLOCK_WORDS = 4096
MAX_EPOCHS = 3
GOLDEN = 0.6180339887498949
# Groups that a source's documents are shuffled into.
_GROUPS = 4096
# Slots ranked in one group.
_STRETCH = 1 << 16


def target_sizes(sizes: DataFrame, weight: Column, limit: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to a table with one row per source and its ``source_size``.

    Targets share the total of all sizes by ``weight``.  None exceeds ``limit`` times its
    source; what a full source leaves is shared by the others in the same way.  Each
    round reads two totals of the small table.
    """
    rows = keep(sizes.withColumn("_weight", weight.cast("double")).withColumn("_most", F.col("source_size") * limit),
                "sources")
    total = rows.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, None
    while True:
        is_full = F.col("_most") <= F.col("_weight") * F.lit(level)
        taken, free, count = rows.agg(F.sum(F.when(is_full, F.col("_most")).otherwise(0)),
                                      F.sum(F.when(is_full, 0.0).otherwise(F.col("_weight"))),
                                      F.count(F.when(is_full, 1))).first()
        if count == full or not free:
            break
        level, full = (total - taken) / free, count
    return rows.withColumn("target", F.least(F.col("_most").cast("double"), F.col("_weight") * level)) \
        .drop("_weight", "_most")


def slot_schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix in order: ``slot``, source number ``source_no``, ``rank`` among its slots, ``words``.

    ``targets`` has ``source_no`` (0, 1, ...) and ``target``.  A source that the points
    gave too few slots gets the rest at the end, and one with too many leaves them out,
    so each source fills exactly its target, the last slot in part.
    """
    spark = targets.sparkSession
    total, sources = targets.agg(F.sum("target"), F.count(F.lit(1))).first()
    total, slots, cells = total or 0.0, int((total or 0) // block_words), max(1024, sources)
    # Several sources can share a cell of the interval; each is listed in all cells that it
    # touches, and the exact borders decide.
    ends = F.sum("target").over(Window.orderBy("source_no")) / F.lit(total or 1.0)
    parts = targets.where("target > 0").select(
        "source_no", "target", F.coalesce(F.lag(ends).over(Window.orderBy("source_no")), F.lit(0.0)).alias("begin"),
        ends.alias("end")) if total else targets.select("source_no", "target", F.lit(0.0).alias("begin"),
                                                        F.lit(0.0).alias("end")).where("false")
    cell = lambda x: F.least(F.floor(x * cells), F.lit(cells - 1))
    listed = parts.withColumn("cell", F.explode(F.sequence(cell(F.col("begin")), cell(F.col("end")))))
    points = spark.range(slots).select(F.col("id").alias("slot"), F.expr(f"id * {GOLDEN}D % 1D").alias("point"))
    chosen = points.withColumn("cell", cell(F.col("point"))).join(listed, "cell") \
        .where("point >= begin and point < end").select("slot", "source_no")
    stretch = chosen.withColumn("stretch", F.floor(F.col("slot") / _STRETCH))
    counts = stretch.groupBy("source_no", "stretch").count()
    before = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("source_no", "stretch", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("source_no", "stretch").orderBy("slot"))
    ranked = stretch.withColumn("inside", inside).join(offsets, ["source_no", "stretch"]) \
        .select("slot", "source_no", (F.col("offset") + F.col("inside") - 1).alias("rank"))
    need = F.ceil(F.col("target") / block_words)
    had = parts.join(counts.groupBy("source_no").agg(F.sum("count").alias("had")), "source_no", "left") \
        .withColumn("had", F.coalesce("had", F.lit(0)))
    # Closing slots follow the last regular one, source by source.
    lacking = had.withColumn("lacking", need - F.col("had")).where("lacking > 0")
    earlier = F.sum("lacking").over(Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1))
    closing = lacking.withColumn("slot", F.lit(slots) + F.coalesce(earlier, F.lit(0)) - F.col("had")).select(
        "slot", "source_no", F.explode(F.sequence(F.col("had"), need - 1)).alias("rank")) \
        .select((F.col("slot") + F.col("rank")).alias("slot"), "source_no", "rank")
    words = F.least(F.lit(float(block_words)), F.col("target") - F.col("rank") * block_words)
    return ranked.unionByName(closing).join(parts.select("source_no", "target"), "source_no") \
        .where(words > 0).select("slot", "source_no", "rank", F.round(words).cast("bigint").alias("words"))


def with_positions(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Shuffle each source's documents and add ``position``, the words before each one.

    ``docs`` has ``doc_id``, ``source_no``, ``size`` and ``text_hash``; rows equal in
    all of these may swap places.
    """
    mixed = F.xxhash64("doc_id", "text_hash", F.lit(seed))
    rows = docs.withColumn("mixed", mixed).withColumn("part", F.pmod("mixed", F.lit(_GROUPS)))
    sums = rows.groupBy("source_no", "part").agg(F.sum("size").alias("sum"))
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("source_no", "part", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("offset"))
    order = Window.partitionBy("source_no", "part").orderBy("mixed", "doc_id", "text_hash", "size")
    return rows.withColumn("copy_no", F.row_number().over(order)) \
        .withColumn("inside", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")) \
        .join(offsets, ["source_no", "part"]) \
        .withColumn("position", F.col("offset") + F.col("inside")).drop("mixed", "offset", "inside")


def mix(docs: DataFrame, weight: Column, block_words: int = BLOCK_WORDS, limit: int = MAX_EPOCHS,
        seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """How much of each document a weighted mix takes, and the mix's schedule.

    ``docs`` has ``doc_id``, ``source``, ``size`` (words) and ``text_hash``.  ``weight``
    is an expression over ``source_no``, the source's place by code point from 0 with
    null last.  The first result adds ``source_size``, ``target`` and ``taken`` (words,
    repeats counted, at most ``limit`` times the size) to each row; the second is
    ``slot_schedule``'s.  The whole mix is as large as the input.  Empty documents take
    nothing; repeated rows count each time.
    """
    docs = keep(docs.select("doc_id", "source", F.col("size").cast("bigint").alias("size"), "text_hash"), "sizes")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source; their order decides the weights.
    numbered = sizes.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    targets = keep(target_sizes(numbered, weight, limit), "targets")
    known = docs.join(small(targets), docs["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    slots = keep(slot_schedule(targets, block_words), "schedule")
    placed = with_positions(known, seed)
    # A document lies at its position once in each pass over its source.
    passes = F.explode(F.sequence(F.lit(0), F.lit(limit - 1)))
    pieces = placed.where((F.col("size") > 0) & (F.col("position") < F.col("target"))).withColumn("epoch", passes) \
        .withColumn("begin", F.col("epoch") * F.col("source_size") + F.col("position")) \
        .where(F.col("begin") < F.col("target")) \
        .withColumn("rank", F.explode(F.sequence(F.floor(F.col("begin") / block_words),
                                                 F.floor((F.col("begin") + F.col("size") - 1) / block_words))))
    first = F.greatest(F.col("begin"), F.col("rank") * block_words)
    last = F.least(F.col("begin") + F.col("size"), F.col("rank") * block_words + F.col("words"))
    row = ["doc_id", "source", "text_hash", "size", "source_no", "part", "copy_no", "source_size", "target"]
    taken = pieces.join(slots.select("source_no", "rank", "words"), ["source_no", "rank"]) \
        .select(*row, F.greatest(last - first, F.lit(0)).alias("words"))
    untaken = placed.select(*row, F.lit(0).cast("bigint").alias("words"))
    result = taken.unionByName(untaken).groupBy(*row).agg(F.sum("words").alias("taken"))
    return result.select("doc_id", "source", "text_hash", "size", "source_size", "target", "taken"), slots
