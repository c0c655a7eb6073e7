from __future__ import annotations

from pyspark.sql import functions as F

from quillon.llm.repeated_passages import remove_repeats
from tests.llm.corpus import odd_rows, prose, table, words


def brute(rows, width=20):
    seen, out = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        w, gone = words(text), set()
        for p in range(len(w) - width + 1):
            window = tuple(w[p : p + width])
            if window in seen:
                gone.update(range(p, p + width))
            seen.add(window)
        out[doc_id] = (" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone))
    return out


def test_matches_brute_force_whatever_the_sketch_holds(spark):
    rows = odd_rows() + [(30, "la " * 300), (31, prose(5, 200) + " " + prose(1, 25)), (32, prose(5, 19)), (33, prose(5, 20))]
    want = brute(rows)
    for max_cells in (1 << 27, 1 << 20):
        got = remove_repeats(table(spark, rows), max_cells=max_cells).collect()
        assert len(got) == len(rows)
        assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == want


def test_null_ids_and_empty_tables(spark):
    text = prose(8, 30)
    got = remove_repeats(table(spark, [(None, text), (3, text), (None, None)])).collect()
    assert sorted((r.doc_id or -1, r.n_words, r.n_removed) for r in got) == [(-1, 0, 0), (-1, 30, 30), (3, 30, 0)]
    assert remove_repeats(table(spark, [(1, text)]).filter(F.lit(False))).count() == 0
