"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from streamkit.llm.components import connected_components
from streamkit.llm.simhash import VantageTree, _half, fingerprint_links, fingerprint_of, links_within, near_duplicates


def groups_of(pairs, nodes):
    """Smallest reachable node of every node, one link at a time."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_fingerprint_follows_its_definition():
    words = "The cat the CAT the cat sat".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint_of("The cat\tthe CAT\n the cat  sat", 3) % (1 << 64) == want
    assert fingerprint_of("One two", 3) % (1 << 64) == xxhash.xxh64_intdigest("one two", 42)
    assert fingerprint_of(None, 3) == fingerprint_of(" \n", 3) == 0
    assert fingerprint_of("É a b", 3) != fingerprint_of("é a b", 3)


def clustered_codes(n: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    codes = rng.integers(-(1 << 62), 1 << 62, n)
    for i in range(0, n, 3):
        flips = rng.choice(64, rng.integers(1, 6), replace=False)
        codes[i] = codes[rng.integers(n)] ^ np.bitwise_xor.reduce(np.left_shift(np.int64(1), flips))
    return np.unique(codes)


@pytest.mark.parametrize("dense", [False, True])
def test_links_connect_what_all_pairs_connect(spark, dense):
    codes = np.arange(3000, dtype=np.int64) * 7 if dense else clustered_codes(3000, 5)
    near = np.bitwise_count((codes[:, None] ^ codes).view(np.uint64)) <= 3
    want = groups_of([(int(codes[i]), int(codes[j])) for i, j in zip(*np.nonzero(np.triu(near, 1)))], codes.tolist())
    found = set()
    for half in (0, 1):
        found |= set(zip(*(x.tolist() for x in links_within(codes, half, 3))))
    assert groups_of(found, codes.tolist()) == want
    table = spark.createDataFrame([(int(c),) for c in codes], "code long")
    links = [tuple(r) for r in fingerprint_links(table, 3).collect()]
    assert groups_of(links, codes.tolist()) == want


def test_tree_leaves_hold_every_near_pair():
    halves = _half(clustered_codes(5000, 9), 0)
    tree = VantageTree(halves[::4], 1, 40)
    leaves = [set() for _ in halves]
    for leaf, rows in tree.leaves_of(halves):
        for r in rows:
            leaves[r].add(leaf)
    assert tree.leaves > 10
    for i, j in zip(*np.nonzero(np.triu(np.bitwise_count(halves[:, None] ^ halves) <= 1, 1))):
        assert leaves[i] & leaves[j]


def test_odd_documents(spark):
    long = " ".join(f"w{i % 977}" for i in range(150_000))
    rows = [(5, "a b c d", 1), (3, "A B C  D", 2), (9, None, 3), (8, "", 4), (8, "", 4), (None, "a b c d", 5), (4, long, 6), (2, long + " x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    found = sorted(((r.doc_id, r.component_id) for r in near_duplicates(docs, "doc_id").collect()), key=str)
    assert found == sorted([(5, 3), (3, 3), (9, 8), (8, 8), (8, 8), (None, 3), (4, 2), (2, 2)], key=str)
    assert near_duplicates(docs.limit(0), "doc_id").count() == 0


def test_components_of_chains_hubs_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(300, 400)] + [(5, 5), (900, 400), (400, 900)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}
    want = groups_of(links, {n for pair in links for n in pair})
    assert got == {n: c for n, c in want.items() if n != c}
