from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from quillon.llm.mixing import STEPS, count_words, mix, route, share_by_weight, source_sizes
from tests.llm.corpus import odd_rows, prose, table, words


def test_targets_stop_at_the_limit_and_share_the_rest():
    sizes = {"b": 100, None: 10, "a": 100, "B": 1000}
    # In code point order B, a, b, null weigh 3, 1, 2, 3.
    got = share_by_weight(sizes, (3, 1, 2), 1.5 * 1210, 2)
    assert got[None] == 20 and got["b"] == 200 and abs(sum(got.values()) - 1815) < 1e-9
    assert abs(got["B"] - 3 * got["a"]) < 1e-9 or got["a"] == 200
    assert share_by_weight({"a": 0, "b": 0}, (1,), 0, 2) == {"a": 0, "b": 0}


def _cost(patterns, flow):
    """Price of the words used, unit by unit, and how many words arrive."""
    used = {p: sum(flow[p].values()) for p in patterns}
    return sum(next(k for k in range(99) if patterns[p] * k // STEPS > unit) for p in patterns for unit in range(used[p])), sum(used.values())


def test_flow_costs_no_more_than_any_other():
    pick = random.Random(5)
    for _ in range(60):
        patterns = {p: pick.randrange(1, 4) for p in [("a",), ("a", "b"), ("b", "c"), ("c",)] if pick.random() < 0.8}
        quotas = {s: pick.randrange(4) for s in "abc"}
        flow = route(patterns, quotas, 2)
        arrived = {s: sum(flow[p].get(s, 0) for p in patterns) for s in "abc"}
        assert all(arrived[s] <= quotas[s] for s in "abc")
        assert all(sum(flow[p].values()) <= 2 * patterns[p] for p in patterns)
        edges = [(p, s) for p in patterns for s in p]
        best = None
        for amounts in itertools.product(*(range(quotas[s] + 1) for _, s in edges)):
            other = {p: {} for p in patterns}
            for (p, s), n in zip(edges, amounts):
                other[p][s] = n
            if all(sum(other[p].values()) <= 2 * patterns[p] for p in patterns) and all(
                sum(other[p].get(s, 0) for p in patterns) <= quotas[s] for s in "abc"
            ):
                price, total = _cost(patterns, other)
                best = min(best or (1, 0), (-total, price))
        price, total = _cost(patterns, flow)
        assert (-total, price) == (best or (0, 0))


def test_sources_that_overlap_get_their_words(spark):
    names = [["web"], ["web", "books"], ["books"], ["code", "web", "web"], [], [None]]
    rows = [(i, prose(i, 3 + i % 50), names[i % 6]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kinds array<string>").withColumn("size", F.lit(7))
    sized = count_words(docs, F.col("kinds"))
    sizes = source_sizes(sized)
    assert sizes["code"] == sum(len(words(t)) for _, t, k in rows if "code" in k)
    targets = {"web": 3000.0, "books": 7000.0, "code": 2000.0, None: 2500.0}
    for max_patterns in (100, 1):
        got = mix(sized, targets, max_repeats=2, max_patterns=max_patterns).collect()
        assert sorted((r.doc_id, r.size) for r in got) == sorted((i, len(words(t))) for i, t, _ in rows)
        assert all(0 <= r.taken <= 2 * r.size for r in got)
        assert all(r.taken == 0 for r in got if not rows[r.doc_id][2])
        assert sum(r.taken for r in got) == 14_500
        assert sum(r.taken for r in got if rows[r.doc_id][2] == [None]) == 2500
        # But for one document of each pattern in part, documents are taken whole.
        assert sum(r.taken % r.size > 0 for r in got) <= 5
    again = mix(sized.repartition(7), targets, max_patterns=1).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_odd_rows(spark):
    rows = odd_rows() + [(None, None), (None, "x y")]
    sized = count_words(table(spark, rows), F.array("source"))
    total = sum(len(words(t)) for _, t in rows)
    assert source_sizes(sized) == {None: total}
    got = mix(sized, {None: 1.5 * total}).collect()
    assert sorted((r.doc_id or -1, r.size) for r in got) == sorted((i or -1, len(words(t))) for i, t in rows)
    assert sum(r.taken for r in got) == round(1.5 * total)
    assert mix(sized.filter(F.lit(False)), {}).count() == 0
    assert mix(sized.filter("size = 0"), {None: 0.0}).count() == 4
