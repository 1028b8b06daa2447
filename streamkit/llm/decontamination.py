"""Benchmark passages in documents, found with SimHash windows.

A benchmark item of ``n`` words is looked for in windows of ``n`` words:

1. Similar texts share word shingles.  Each shingle that a document shares with an item
   places a window of that item's length, so that the shared words lie at the same place
   in both.  A similar window lacks few of an item's shingles, so one more than that many,
   the ones least repeated within the item, place every window that matters.
2. Every different window gets a SimHash fingerprint.  An index of the items' fingerprints
   cuts them into eight blocks.  Of up to 23 differing bits, some block has at most two, so
   listing each block with up to two flipped bits finds all items within 23 bits.
3. Candidates are compared exactly, by the weighted Jaccard similarity of their shingles:
   the sum of the smaller counts over the sum of the larger ones.

Items shorter than a shingle are single shingles of their own length and are found as phrases.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import keep, small

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
MAX_DISTANCE = 23
# Shorter items are in too many texts to tell anything.
SHORTEST_ITEM = 2
_BLOCKS = 8
_TOKEN = r"[\p{L}\p{M}\p{N}]+"


def _shingles(words: Column) -> Column:
    """Hashes of all shingles in order; of a shorter text, the hash of all its words."""
    each = F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS),
                       lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)]))
    return F.when(F.size(words) >= SHINGLE_WORDS, each).when(F.size(words) > 0, F.array(F.xxhash64(words))) \
        .otherwise(F.array().cast("array<bigint>"))


def _words(text: Column) -> Column:
    """Words in lower case; only letters, marks and digits count."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_TOKEN), F.lit(0))


def _with_shingles(rows: DataFrame, text: Column) -> DataFrame:
    """Add ``shingles`` and ``n_words`` of a text."""
    words = _words(text)
    # As a lambda's argument the words are found once, however often they are used.
    found = F.transform(F.array(words), lambda w: F.struct(_shingles(w).alias("shingles"), F.size(w).alias("n_words")))
    return rows.withColumn("_found", F.get(found, F.lit(0))).select(*rows.columns, "_found.*")


def _fingerprint(shingles: str) -> Column:
    """64-bit SimHash: the bits that more than half of the hashes have."""
    ones = f"aggregate({shingles}, 0, (n, h) -> n + CAST(getbit(h, CAST(b AS INT)) AS INT))"
    return F.expr(f"aggregate(sequence(0, 63), 0L, (f, b) -> f | IF(2 * {ones} > size({shingles}), shiftleft(1L, b), 0L))")


def _block_values(code: str, flipped: bool) -> Column:
    """``struct(block, value)`` of each block of a fingerprint, optionally with one or two bits flipped too."""
    value = f"CAST(shiftrightunsigned({code}, 8 * b) & 255 AS INT)"
    flips = ", ".join(str(1 << i | 1 << k) for i in range(8) for k in range(i, 8))
    values = f"transform(array(0, {flips}), f -> {value} ^ f)" if flipped else f"array({value})"
    return F.expr(f"flatten(transform(sequence(0, {_BLOCKS - 1}), b -> transform({values}, v -> struct(b AS block, v AS value))))")


def _similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two lists of hashes."""
    count = "size(filter({0}, y -> y = x))"
    shared = (f"aggregate(array_intersect({a}, {b}), 0, "
              f"(n, x) -> n + least({count.format(a)}, {count.format(b)}))")
    return F.expr(f"{shared} / (size({a}) + size({b}) - {shared})")


def _missing(length: Column, min_similarity: float) -> Column:
    """Most shingles of an item that a window of its length may lack."""
    return F.floor(length * ((1 - min_similarity) / (1 + min_similarity)) + 1e-9).cast("int")


def _places(items: DataFrame, min_similarity: float) -> DataFrame:
    """``length``, ``offset`` and ``shingle`` of the item shingles that place windows.

    A similar window lacks at most ``_missing`` shingles, so of one more at least one is there.
    """
    each = items.select(F.xxhash64("shingles").alias("item"), F.size("shingles").alias("length"),
                        F.posexplode("shingles").alias("offset", "shingle"))
    repeats = F.count(F.lit(1)).over(Window.partitionBy("item", "shingle"))
    order = F.row_number().over(Window.partitionBy("item").orderBy("repeats", "offset"))
    return each.withColumn("repeats", repeats).withColumn("order", order) \
        .where(F.col("order") <= _missing(F.col("length"), min_similarity) + 1) \
        .select("length", "offset", "shingle").distinct()


def _phrases(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Places of items shorter than a shingle: ``_key``, ``_item``, ``similarity`` (1) and ``start``."""
    lengths = [r[0] for r in items.select("n_words").distinct().collect()]
    hashes = lambda words, n: F.transform(F.sequence(F.lit(0), F.size(words) - n), lambda i: F.struct(
        i.alias("start"), F.lit(n).alias("n_words"), F.xxhash64(F.slice(words, i + 1, F.lit(n))).alias("phrase")))
    listed = lambda words: F.concat(*[F.when(F.size(words) >= n, hashes(words, n)).otherwise(
        F.array().cast("array<struct<start int, n_words int, phrase bigint>>")) for n in lengths])
    found = texts.select("_key", F.explode(F.get(F.transform(F.array(_words(F.col("_text"))), listed), F.lit(0))).alias("p"))
    return found.select("_key", "p.*").join(small(items), ["n_words", "phrase"]).select(
        "_key", "_item", F.lit(1.0).alias("similarity"), "start")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item_key: str = "item_id", item_text: str = "text",
                       min_similarity: float = MIN_SIMILARITY, shortest_item: int = SHORTEST_ITEM) -> DataFrame:
    """One row per document and benchmark item that it contains.

    Columns: ``key``, ``item_key``, ``similarity`` (of the best window) and ``word_start``
    (the first such window's place, in words; it may be negative where the document
    begins within the item).  A clean document has no row.  Null and empty texts match
    nothing; items under five words match documents that hold just these words in a row,
    and items under ``shortest_item`` words match nothing; equal items are all named, and
    repeated rows give one row for each item.
    """
    known = keep(_with_shingles(benchmark.select(F.col(item_key).alias("_item"), F.col(item_text).alias("_text")), F.col("_text"))
                 .where(F.col("n_words") >= max(1, shortest_item)), "benchmark-items")
    items = keep(known.where(F.col("n_words") >= SHINGLE_WORDS).groupBy("shingles").agg(F.collect_set("_item").alias("_items"))
                 .withColumn("code", _fingerprint("shingles")), "items")
    brief = keep(known.where(F.col("n_words") < SHINGLE_WORDS)
                 .select("_item", "n_words", F.xxhash64(_words(F.col("_text"))).alias("phrase")).distinct(), "short-items")
    places = keep(_places(items, min_similarity), "item-shingles")
    # Equal texts have equal windows: they are searched once, by the hash of the text.
    source = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).where("_text is not null")
    hashed = F.xxhash64("_text")
    marked = _with_shingles(source.select("_text", hashed.alias("_hash")), F.col("_text")) \
        .select("_hash", F.posexplode("shingles").alias("at", "shingle"))
    # Words put in or left out move what follows.  A move by k words costs the window k shingles,
    # and one for each other word of the shingles that the edit breaks.
    move = F.greatest(F.lit(0), _missing(F.col("length"), min_similarity) - (SHINGLE_WORDS - 1))
    placed = marked.join(small(places), "shingle").select("_hash", (F.col("at") - F.col("offset")).alias("place"), "length").distinct()
    moved = F.explode(F.sequence(F.col("place") - move, F.col("place") + move)).alias("start")
    windows = keep(placed.select("_hash", moved, "length").distinct()
        .groupBy("_hash").agg(F.collect_list(F.struct("start", "length")).alias("windows")), "windows")
    texts = source.withColumn("_hash", hashed).join(small(windows), "_hash")
    begin = F.greatest(F.col("w.start"), F.lit(0))
    # Repeated words make many equal windows; the first one of each speaks for all.
    cut = _with_shingles(texts, F.col("_text")).select("_key", "shingles", F.explode("windows").alias("w")) \
        .select("_key", F.col("w.start").alias("start"), F.col("w.length").alias("length"),
                F.slice("shingles", begin + 1, F.col("w.length") + F.least(F.col("w.start"), F.lit(0))).alias("window")) \
        .groupBy("_key", "length", F.xxhash64("window").alias("content")).agg(F.min_by("window", "start").alias("window"),
                                                                             F.min("start").alias("start"))
    probes = keep(cut.withColumn("code", _fingerprint("window")), "window-fingerprints") \
        .withColumn("b", F.explode(_block_values("code", False)))
    index = items.withColumn("b", F.explode(_block_values("code", True))).select(
        F.size("shingles").alias("length"), "b", F.col("code").alias("item_code"), F.col("shingles").alias("item"), "_items")
    close = probes.join(small(index), ["length", "b"]) \
        .where(F.bit_count(F.col("code").bitwiseXOR(F.col("item_code"))) <= MAX_DISTANCE)
    scored = close.withColumn("similarity", _similarity("window", "item")).where(F.col("similarity") >= min_similarity) \
        .select("_key", F.explode("_items").alias("_item"), "similarity", "start")
    if brief.limit(1).count():
        scored = scored.unionByName(_phrases(source, brief))
    return scored.groupBy(F.col("_key").alias(key), F.col("_item").alias(item_key)) \
        .agg(F.max("similarity").alias("similarity"),
             F.min_by("start", F.struct(-F.col("similarity"), F.col("start"))).alias("word_start"))
