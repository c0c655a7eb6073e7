from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from quillon.llm import near_duplicates as near
from quillon.llm.components import components
from tests.llm.corpus import lower_ascii, odd_rows, prose, table, words


def brute_fingerprint(text):
    w = words(lower_ascii(text or ""))
    shingles = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(nodes, close):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and close(a, b):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {n: root(n) for n in nodes}


def test_groups_match_brute_force_on_odd_texts(spark):
    rows = odd_rows()
    got = sorted(tuple(r) for r in near.near_duplicate_groups(table(spark, rows)).collect())
    fps = {i: brute_fingerprint(t) for i, t in rows}
    groups = brute_groups(sorted(fps), lambda a, b: (fps[a] ^ fps[b]).bit_count() <= 2)
    assert [(i, fp % 2**64, c) for i, fp, c in got] == sorted((i, fps[i], groups[i]) for i, _ in rows)


@pytest.mark.parametrize("max_bits, crowd", [(0, 32), (1, 32), (2, 32), (2, 2), (3, 4)])
def test_links_lose_no_close_pair(spark, max_bits, crowd):
    pick = random.Random(max_bits)
    fps = {pick.getrandbits(64) for _ in range(40)}
    for fp in list(fps):
        for _ in range(pick.randrange(4)):
            fps.add(fp := fp ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(1, 5))))
    signed = lambda x: x - 2**64 if x >> 63 else x
    frame = spark.createDataFrame([(signed(x),) for x in fps], "fp long")
    found = {r.node: r.component for r in components(near.links(frame, max_bits, crowd=crowd)).collect()}
    want = brute_groups(sorted(map(signed, fps)), lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_bits)
    assert {n: found.get(n, n) for n in want} == want


def test_ring_finds_every_pair_and_no_other(spark):
    """Pairs at 0 to 4 bits from one fingerprint, anywhere on the ring."""
    pick = random.Random(8)
    pairs = [(a := pick.getrandbits(63), a ^ sum(1 << b for b in pick.sample(range(63), k % 5))) for k in range(300)]
    frame = spark.createDataFrame([(fp,) for fp in {fp for pair in pairs for fp in pair}], "fp long")
    for max_bits in (1, 2, 3):
        want = {(max(p), min(p)) for p in pairs if 0 < (p[0] ^ p[1]).bit_count() <= max_bits}
        assert {tuple(r) for r in near.links(frame, max_bits).collect()} == want


def test_components_follow_long_chains(spark):
    order = random.Random(1).sample(range(200), 200)
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(500, 400), (400, 500), (7, 7)], "u long, v long")
    found = {r.node: r.component for r in components(edges).collect()}
    assert found == {**{n: 0 for n in range(1, 200)}, 500: 400}


def test_one_of_each_group_stays(spark):
    docs = table(spark, odd_rows())
    groups = {r.doc_id: r.component_id for r in near.near_duplicate_groups(docs).collect()}
    kept = near.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(groups.values())
    assert near.near_duplicate_groups(docs.filter(F.lit(False))).count() == 0
    assert near.keep_one_of_each_group(table(spark, [(None, "a b c"), (None, None)])).count() == 2


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    """Repeated rows, copies without an id, and one id with two texts that both have copies."""
    a, b, c, d = (prose(seed, 40) for seed in (31, 32, 33, 34))
    rows = [(1, a), (1, a), (2, a), (None, b), (None, b), (None, c), (7, c), (3, d), (5, d), (5, prose(35, 40)), (6, prose(35, 40)), (None, a)]
    kept = near.keep_one_of_each_group(table(spark, rows)).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (None, b), (7, c), (3, d), (5, prose(35, 40))], key=str)
