from __future__ import annotations

from pyspark.sql import functions as F

from quillon.llm.decontamination import find_passages, remove_passages
from tests.llm.corpus import odd_rows, prose, table, terms

ITEMS = [(1, prose(1, 14)), (2, prose(2, 45)), (2, prose(3, 10)), (30, "One, TWO"), (4, None), (5, ""), (None, prose(4, 12)), (6, prose(1, 14)), (7, "unseen")]


def brute(text, items):
    w, hit, found = terms(text), set(), set()
    for item_id, item in items:
        v = terms(item)
        n = min(10, len(v))
        for window in [v[i : i + n] for i in range(len(v) - n + 1)] if n else []:
            for p in range(len(w) - n + 1):
                if w[p : p + n] == window:
                    hit.update(range(p, p + n))
                    found.add(item_id)
    return len(w), sorted(hit), sorted(found - {None})


def test_hits_match_brute_force(spark):
    rows = [r for r in odd_rows() if r[0] != 11] + [(20, "x one TWO y " + prose(4, 12) + " " + prose(1, 13))]
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    want = sorted((i, *brute(t, ITEMS)) for i, t in rows)
    for block_bytes in (10_000, 200):  # in one block, and in several
        got = find_passages(table(spark, rows), benchmark, block_bytes=block_bytes)
        assert sorted((r.doc_id, r.n_words, r.hits, r.items) for r in got.collect()) == want


def test_removal_leaves_no_window_and_spares_clean_texts(spark):
    rows = odd_rows() + [(20, f"Before: {prose(1, 14)}! After."), (21, None)]
    docs, benchmark = table(spark, rows), spark.createDataFrame(ITEMS, "item_id long, text string")
    before = {r.doc_id: r.hits for r in find_passages(docs, benchmark).collect()}
    after = remove_passages(docs, benchmark)
    assert after.columns == docs.columns and after.count() == len(rows)
    texts = {r.doc_id: r.text for r in after.collect()}
    assert texts[20] == "Before: ! After."
    assert all(texts[i] == t for i, t in rows if not before[i])
    assert find_passages(after, benchmark).filter(F.size("hits") > 0).count() == 0


def test_removal_does_not_depend_on_blocks(spark):
    """Items that hold another item and a few words more, and windows that only a cut joins."""
    items, rows = [], []
    for k in range(0, 80, 10):
        passage, question, split = prose(100 + k, 30), prose(101 + k, 6), prose(102 + k, 12).split(" ")
        items += [(k, passage), (k + 1, f"{passage} {question}"), (k + 2, " ".join(split))]
        rows += [(k, f"Start, {passage} {question} end."), (k + 1, " ".join(["Start,", *split[:6], passage, *split[6:], "end."]))]
    docs, benchmark = table(spark, [*rows, (100, None), (101, "clean")]), spark.createDataFrame(items, "item_id long, text string")
    want = {**{i: "Start,  end." for i, _ in rows}, 100: None, 101: "clean"}
    for block_bytes in (100_000, 1500):  # in one block, and in several
        after = remove_passages(docs, benchmark, block_bytes=block_bytes)
        assert after.columns == docs.columns
        assert sorted((r.doc_id, r.text) for r in after.collect()) == sorted(want.items())


def test_empty_tables(spark):
    docs, none = table(spark, [(1, "a b")]), spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_passages(docs, none).collect()] == [(1, 2, [], [])]
    assert find_passages(docs.filter(F.lit(False)), none).count() == 0
