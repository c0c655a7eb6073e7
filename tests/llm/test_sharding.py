from __future__ import annotations

import zlib

from pyspark.sql import functions as F

from quillon.llm.sharding import assign_shards
from tests.llm.corpus import odd_rows, prose, table


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = [(i, prose(i, 5 + i % 70)) for i in range(1500)] + [(2000 + i, "one common text " * 9) for i in range(700)]
    got = assign_shards(table(spark, rows), shards=6).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got) == sorted((i, len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in rows)
    shards = {}
    for r in got:
        shards.setdefault(r.shard, []).append(r)
    sizes = [sum(r.size for r in members) for members in shards.values()]
    assert len(sizes) == 6 and max(sizes) - min(sizes) < 0.01 * max(sizes)
    assert all(sorted(r.slot for r in members) == list(range(len(members))) for members in shards.values())


def test_copies_share_a_shard_that_has_room(spark):
    """Groups of 2 to 120 copies beside one text with more bytes than a shard."""
    rows = [(i, prose(i, 5 + i % 70)) for i in range(1500)] + [(2000 + i, "one common text " * 9) for i in range(900)]
    groups = {prose(5000 + n, 20): n for n in range(2, 121, 6)}
    rows += [(10_000 + 200 * n + i, text) for text, n in groups.items() for i in range(n)]
    got = assign_shards(table(spark, rows), shards=6).collect()
    texts, shards, sizes = dict(rows), {}, {}
    for r in got:
        shards.setdefault(texts[r.doc_id], set()).add(r.shard)
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
    assert all(len(found) == 1 for text, found in shards.items() if text != "one common text " * 9)
    assert len(sizes) == 6 and max(sizes.values()) - min(sizes.values()) < 0.01 * max(sizes.values())


def test_odd_rows(spark):
    rows = odd_rows() + [(None, None), (None, "x")]
    got = assign_shards(table(spark, rows), shards=3).collect()
    assert len(got) == len(rows)
    assert {(r.size, r.text_crc32) for r in got if r.doc_id in (1, 2)} == {(8, 0)}
    assert len({r.shard for r in got if r.doc_id == 6}) == 1
    assert assign_shards(table(spark, rows).filter(F.lit(False))).count() == 0
