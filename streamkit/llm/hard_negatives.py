"""Hard negatives: rows of another label that score high, but clearly below an anchor's positives.

Scores are inner products of whole numbers.  One more component lifts all candidates of a
block onto a sphere and leaves their products with anchors as they are.  There a cover tree
groups them: each node has a centre and a covering radius, and children lie in balls of about
half that radius.  Angle to the centre and radius bound all products below a node.  Anchors
descend together, most promising node first.  They leave out nodes whose products all lie
outside their score window or below the rows found so far, and leaves are compared exactly.

Candidates and anchors meet in blocks of bounded size, so the anchors, a stated part of the
rows, are never collected.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.sort import global_sort_with_position
from .clustering import finite, matrix, whole_numbers
from .common import keep

BLOCK_ROWS = 8192
BLOCK_QUERIES = 8192
_LEAF = 256
_FAN = 32
_ANY = np.iinfo(np.int64)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 1 << 53:
        return np.rint(a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


class CoverTree:
    """Cover tree over integer rows, lifted onto a sphere by one more component."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        squared = (vectors.astype(np.float64) ** 2).sum(axis=1)
        self.norm = float(np.sqrt(squared.max(initial=0)))
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(0, self.norm ** 2 - squared))])
        self.centres, self.angles, self.children, self.members = [], [], [], []
        todo = [(None, 0, np.arange(len(vectors)))] if len(vectors) else []
        while todo:
            parent, centre, members = todo.pop()
            node, away = len(self.centres), np.linalg.norm(lifted[members] - lifted[centre], axis=1)
            radius = float(away.max())
            if parent is not None:
                self.children[parent].append(node)
            self.centres.append(centre)
            self.angles.append(2 * np.arcsin(min(1.0, radius / (2 * self.norm))) if self.norm else 0.0)
            self.children.append([])
            self.members.append(members)
            if len(members) <= _LEAF or not radius:
                continue
            # Children's centres lie far apart; the node's own centre is the first.
            chosen, nearest = [centre], np.zeros(len(members), dtype=int)
            while len(chosen) < _FAN and away.max() > radius / 2:
                chosen.append(int(members[away.argmax()]))
                other = np.linalg.norm(lifted[members] - lifted[chosen[-1]], axis=1)
                nearest[other < away] = len(chosen) - 1
                away = np.minimum(away, other)
            self.members[node] = None
            todo += [(node, c, members[nearest == i]) for i, c in enumerate(chosen)]

    def bounds(self, queries: np.ndarray, nodes: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest possible product of each query with the rows below each node."""
        scale = np.linalg.norm(queries, axis=1)[:, None] * self.norm
        centre = queries @ self.vectors[[self.centres[n] for n in nodes]].T.astype(np.float64)
        angle = np.arccos(np.clip(centre / np.where(scale > 0, scale, 1), -1, 1))
        around, slack = np.array([self.angles[n] for n in nodes]), 1e-6 * scale
        return scale * np.cos(np.minimum(np.pi, angle + around)) - slack, scale * np.cos(np.maximum(0, angle - around)) + slack


def search(tree: CoverTree, ids: np.ndarray, labels: np.ndarray, queries: dict[str, np.ndarray], count: int,
           same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The first ``count`` rows of each query: arrays of query index, score and id, and products computed.

    A query has ``key``, ``label``, ``vector`` and the window ``low`` to ``high`` of allowed
    scores.  Higher scores come first, then smaller ids.  Rows with the query's own key are left out.
    """
    vectors = queries["vector"].astype(np.float64)
    floor = queries["low"].copy()
    found = tuple(np.empty(0, dtype=np.int64) for _ in range(3))
    everyone, compared = np.arange(len(vectors)), 0
    heap = [(0.0, 0, everyone, np.full(len(vectors), np.inf))] if len(tree.centres) else []
    while heap:
        _, node, active, highest = heapq.heappop(heap)
        active = active[highest >= floor[active]]
        if not len(active):
            continue
        if tree.members[node] is None:
            nodes = tree.children[node]
            low, high = tree.bounds(vectors[active], nodes)
            inside = (high >= floor[active][:, None]) & (low <= queries["high"][active][:, None])
            for i, child in enumerate(nodes):
                if inside[:, i].any():
                    heapq.heappush(heap, (-high[inside[:, i], i].max(), child, active[inside[:, i]], high[inside[:, i], i]))
            continue
        members = tree.members[node]
        score = products(queries["vector"][active], tree.vectors[members])
        compared += score.size
        fits = (score >= floor[active][:, None]) & (score <= queries["high"][active][:, None]) \
            & ((labels[members] == queries["label"][active][:, None]) == same_label) \
            & (ids[members] != queries["key"][active][:, None])
        q, m = np.nonzero(fits)
        if not len(q):
            continue
        query, scores, rows = (np.concatenate(p) for p in zip(found, (active[q], score[q, m], ids[members[m]])))
        order = np.lexsort((rows, -scores, query))
        query, scores, rows = query[order], scores[order], rows[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        full = place == count - 1
        floor[query[full]] = scores[full]
        found = tuple(x[place < count] for x in (query, scores, rows))
    return *found, compared


def _best(candidates: DataFrame, queries: DataFrame, count: int, same_label: bool) -> DataFrame:
    """``query``, ``score``, ``id`` and ``place`` (from 1) of the first rows of each query over all blocks."""
    numbered = global_sort_with_position(queries, [F.col("query")])
    blocks = [-(-n // size) for n, size in ((candidates.count(), BLOCK_ROWS), (numbered.count(), BLOCK_QUERIES))]
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(1, n) - 1)))
    left = candidates.withColumn("part", every(blocks[1]))
    right = numbered.withColumn("part", F.floor(F.col("pos") / BLOCK_QUERIES).cast("int")).withColumn("block", every(blocks[0]))

    def meet(rows: pa.Table, asked: pa.Table) -> pa.Table:
        whole = lambda t, name: t.column(name).to_numpy()
        vectors = lambda t: matrix(t.column("vector").combine_chunks(), np.int64)
        if not len(rows) or not len(asked):
            found = ([],) * 3
        else:
            query, score, ids, _ = search(
                CoverTree(vectors(rows)), whole(rows, "key"), whole(rows, "label"),
                {"vector": vectors(asked), **{c: whole(asked, c) for c in ("key", "label", "low", "high")}}, count, same_label)
            found = whole(asked, "query")[query], score, ids
        return pa.table(dict(zip(("query", "score", "id"), (pa.array(x, pa.int64()) for x in found))))

    # Both sides come from one table; columns of their own tell them apart.
    right = right.select(*[F.col(c).alias(c) for c in right.columns])
    each = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")) \
        .applyInArrow(meet, "query bigint, score bigint, id bigint")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return keep(each.withColumn("place", place).where(F.col("place") <= count), "best-rows")


def hard_negatives(rows: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 10, low_percent: int = 30, high_percent: int = 90,
                   scale: int = 256) -> DataFrame:
    """Negatives of each anchor and positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``anchor`` is a condition on ``rows``.  An anchor's positives are the first rows of its
    label; its negatives have another label and score ``low_percent`` to ``high_percent`` of
    the positive.  Higher scores come first, then smaller keys.  Components are scaled and
    rounded down to whole numbers.

    Rows with a null key, label or vector, or with null or non-finite components, take no
    part.  A shorter vector counts as one with zeros at its end.  Repeated rows count each
    time, but a row with the anchor's key is never its positive.
    """
    valid = rows.select(F.col(key).cast("bigint").alias("key"), F.col(label).cast("bigint").alias("label"),
                        F.col(vector).alias("vector"), anchor.alias("is_anchor")) \
        .where(F.col("key").isNotNull() & F.col("label").isNotNull() & finite("vector"))
    length = max(1, valid.agg(F.max(F.size("vector"))).first()[0] or 0)
    padded = F.concat(whole_numbers("vector", scale), F.array_repeat(F.lit(0), F.lit(length) - F.size("vector")))
    ordered = global_sort_with_position(valid.withColumn("vector", padded), [F.col("key"), F.col("label"), F.col("vector")])
    candidates = ordered.select("key", "label", "vector", F.floor(F.col("pos") / BLOCK_ROWS).cast("int").alias("block"))
    anchors = ordered.where("is_anchor").select(F.col("pos").alias("anchor"), "key", "label", "vector")
    any_score = [F.lit(int(_ANY.min)).alias("low"), F.lit(int(_ANY.max)).alias("high")]
    first = _best(candidates, anchors.withColumnRenamed("anchor", "query").select("*", *any_score), positives, True)
    pairs = first.select(F.col("query").alias("anchor"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
                         (F.col("query") * positives + F.col("place") - 1).alias("query"))
    hundredth = lambda x: F.expr(f"({x} - pmod({x}, 100)) div 100")
    # Whole scores within the window: the lower end rounded up, the upper end rounded down.
    window = [(-hundredth(f"{-low_percent} * positive_score")).alias("low"), hundredth(f"{high_percent} * positive_score").alias("high")]
    asked = pairs.join(anchors, "anchor").select("query", "key", "label", "vector", *window)
    second = _best(candidates, asked, negatives, False)
    return second.join(pairs.join(anchors.select("anchor", "key"), "anchor"), "query").select(
        F.col("key").alias("anchor_id"), "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
