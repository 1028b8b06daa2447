"""Near-duplicate texts by SimHash, searched with vantage-point trees.

Each text gets a 64-bit fingerprint of its word shingles.  Fingerprints within a few bits
of each other are linked, and linked texts form groups.

The search cuts the fingerprints into shards with a vantage-point tree: a node measures
the Hamming distance to its vantage point and sends the near ones to one branch, the rest
to the other.  By the triangle inequality two fingerprints within ``r`` bits differ by at
most ``r`` in that distance.  So only those just inside the border are also copied to the
far branch, and every linked pair meets in some shard.  The trees measure halves of the
fingerprints: of ``d`` differing bits, one half holds at most ``d // 2``, and the smaller
radius leaves far fewer copies at the borders.  Pairs are then tested on all 64 bits.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import keep, small
from .components import connected_components

SEED = 42
# Fingerprints that guide the cutting into shards, and the size of a shard aimed at.
# Neither changes the result.
TREE_SAMPLE = 20_000
SHARD_ROWS = 20_000
_BLOCK = 1024


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """SimHash of a whole text as a signed 64-bit number.

    Letters A-Z are lower-cased and words are split at ASCII white space.  A bit is set
    when more than half of the shingle hashes (repeats included) have it.  A text with
    fewer words than a shingle is one shingle; one without words, or null, gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    total, counts = len(words) - width + 1, np.zeros(64, dtype=np.int64)
    for _ in range(0, total, 1 << 16):
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, 1 << 16)), dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Column with the SimHash of each text (see ``fingerprint_of``)."""

    @F.arrow_udf("bigint")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py(), shingle_words) for t in texts], pa.int64())

    return compute(text)


class VantageTree:
    """Cuts 32-bit codes into leaves so that codes within ``radius`` bits share a leaf."""

    def __init__(self, sample: np.ndarray, radius: int, leaf_size: int, seed: int = 0):
        self.radius = radius
        self.leaves = 0
        self.root = self._grow(sample, leaf_size, np.random.default_rng(seed))

    def _grow(self, codes: np.ndarray, leaf_size: int, rng):
        best = None
        if len(codes) > leaf_size:
            for vantage in rng.choice(codes, 4):
                sizes = np.bincount(np.bitwise_count(codes ^ vantage), minlength=33)
                near = np.cumsum(sizes)
                copied = near - np.concatenate([np.zeros(self.radius, dtype=near.dtype), near])[:33]
                cost = near.astype(float) ** 2 + (len(codes) - near + copied).astype(float) ** 2
                cost[near == len(codes)] = np.inf
                border = int(np.argmin(cost))
                if best is None or cost[border] < best[0]:
                    best = (cost[border], vantage, border)
        if best is None or best[0] > 0.9 * float(len(codes)) ** 2:
            self.leaves += 1
            return self.leaves - 1
        _, vantage, border = best
        near, far = self._split(codes, vantage, border)
        return vantage, border, self._grow(codes[near], leaf_size, rng), self._grow(codes[far], leaf_size, rng)

    def _split(self, codes: np.ndarray, vantage, border: int) -> tuple[np.ndarray, np.ndarray]:
        distance = np.bitwise_count(codes ^ vantage).astype(np.int16)
        return np.flatnonzero(distance <= border), np.flatnonzero(distance > border - self.radius)

    def leaves_of(self, codes: np.ndarray):
        """Yield ``(leaf, rows)`` for every leaf reached by one of the codes."""
        todo = [(self.root, np.arange(len(codes)))]
        while todo:
            node, rows = todo.pop()
            if not len(rows):
                continue
            if isinstance(node, int):
                yield node, rows
                continue
            near, far = self._split(codes[rows], node[0], node[1])
            todo += [(node[2], rows[near]), (node[3], rows[far])]


def _half(codes: np.ndarray, half: int) -> np.ndarray:
    return (codes.view(np.uint64) >> np.uint64(32 * half)).astype(np.uint32)


def _smallest_reached(codes: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes linked to another one, and the smallest code each reaches within the block."""

    def strips(block):
        height = max(1, (1 << 20) // max(1, len(block)))
        for i in range(0, len(block), height):
            yield np.bitwise_count((block[i:i + height, None] ^ block).view(np.uint64)) <= max_distance

    block = np.sort(codes)
    block = block[np.concatenate([near.sum(axis=1) > 1 for near in strips(block)] or [np.empty(0, dtype=bool)])]
    label, before = np.arange(len(block)), None
    while not np.array_equal(label, before):
        before = label
        label = np.concatenate([np.where(near, before, len(block)).min(axis=1) for near in strips(block)] or [before])
        label = label[label]
    return block, block[label]


def links_within(codes: np.ndarray, half: int, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all codes of one shard found within ``max_distance`` bits.

    The shard is cut by a tree of its own until blocks are small.  In a block each linked
    code gives one link, to the smallest code it reaches, so a dense group gives no more
    links than it has members.
    """
    halves = _half(codes, half)
    tree = VantageTree(halves, max_distance // 2, _BLOCK)
    found = [_smallest_reached(codes[rows], max_distance) for _, rows in tree.leaves_of(halves)]
    pairs = np.unique(np.column_stack([np.concatenate(side) for side in zip(*found)]), axis=0)
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    return pairs[:, 0], pairs[:, 1]


def fingerprint_links(codes: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(src, dst)`` between distinct fingerprints of the one-column table ``codes``.

    Following the links reaches exactly the fingerprints that pairs within
    ``max_distance`` bits reach.  A bounded sample of the codes shapes the trees.
    """
    codes = codes.toDF("code")
    total = codes.count()
    chance = F.pmod(F.xxhash64("code"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    picked = codes.where(chance < min(0.25, TREE_SAMPLE / max(total, 1))).collect()
    sample = np.array(sorted(r[0] for r in picked), dtype=np.int64)
    shards = max(1, total // SHARD_ROWS)
    trees = [VantageTree(_half(sample, h), max_distance // 2, max(16, len(sample) // shards)) for h in (0, 1)]

    def to_shards(batches):
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for half, tree in enumerate(trees):
                for leaf, rows in tree.leaves_of(_half(values, half)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), half, dtype=np.int32)),
                         pa.array(np.full(len(rows), leaf, dtype=np.int32)), pa.array(values[rows])],
                        names=["half", "shard", "code"])

    def search(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        src, dst = links_within(table.column("code").to_numpy(), key[0].as_py(), max_distance)
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return (codes.mapInArrow(to_shards, "half int, shard int, code bigint")
            .groupBy("half", "shard").applyInArrow(search, "src bigint, dst bigint"))


def near_duplicates(docs: DataFrame, key: str, text: str = "text", shingle_words: int = 3,
                    max_distance: int = 3) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (bigint) and ``component_id``.

    ``component_id`` is the smallest key reachable over links, the document's own key
    included.  Texts without words all have fingerprint 0 and are linked like any other.
    Repeated rows stay, and rows with a null key get the group of their fingerprint but
    name no group (a group of such rows alone has a null id).
    """
    marked = keep(docs.select(F.col(key).alias("_key"), fingerprint(F.col(text), shingle_words).alias("_code")),
                  "fingerprints")
    codes = keep(marked.groupBy("_code").agg(F.min("_key").alias("_first")), "codes")
    groups = connected_components(fingerprint_links(codes.select("_code"), max_distance))
    rooted = codes.join(groups.withColumnRenamed("node", "_code"), "_code", "left").withColumn(
        "_root", F.coalesce("component", "_code"))
    named = rooted.groupBy("_root").agg(F.min("_first").alias("component_id"))
    by_code = keep(rooted.select("_code", "_root").join(named, "_root").select("_code", "component_id"), "groups")
    return marked.join(small(by_code), "_code").select(
        F.col("_key").alias(key), F.col("_code").alias("fingerprint"), "component_id")
