from __future__ import annotations

from pyspark.sql import functions as F

from quillon.llm.licenses import find_licenses
from tests.llm.corpus import odd_rows, table, terms

TEXTS = [
    "The MIT License. mit-license and MIT\nLICENSE; mit licenses",
    "Licensed under the Apache License, Version 2.0. Apache License!",
    "x y This work is freely licensed under the GNU General Public License, version 3.",
    "redistribution and use in source or binary forms with or without modification are permitted",
    "general public license " * 40,
]
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}


def test_exact_places_match_brute_force(spark):
    rows = odd_rows() + [(60 + i, t) for i, t in enumerate(TEXTS)] + [(None, TEXTS[0])]
    got = {r.doc_id: r for r in find_licenses(table(spark, rows)).collect()}
    assert set(got) == {i for i, _ in rows}
    for i, text in rows:
        words, want = terms(text), []
        for label, phrase in PHRASES.items():
            p = phrase.split()
            want += [(k, label) for k in range(len(words)) if words[k : k + len(p)] == p]
        assert got[i].n_words == len(words)
        assert sorted((n.start, n.label) for n in got[i].notices if n.exact) == sorted(want)


def test_changed_notices_are_found(spark):
    got = {r.doc_id: r.notices for r in find_licenses(table(spark, list(enumerate(TEXTS)))).collect()}
    loose = {i: [(n.label, round(n.cover, 2)) for n in notices if not n.exact] for i, notices in got.items()}
    assert loose[1] == [("apache", 1.0)] and loose[0] == [] and loose[4] == []
    assert [label for label, _ in loose[2]] == ["gpl"] and loose[2][0][1] < 1
    assert [label for label, _ in loose[3]] == ["bsd"]
    assert find_licenses(table(spark, [(1, "a")]).filter(F.lit(False))).count() == 0


def test_rows_that_share_an_id_stay_apart(spark):
    rows = [(1, TEXTS[0]), (1, TEXTS[1]), (1, TEXTS[1]), (None, "mit license"), (None, None)]
    got = sorted((r.n_words, len([n for n in r.notices if n.exact])) for r in find_licenses(table(spark, rows)).collect())
    assert got == sorted((len(terms(t)), n) for (_, t), n in zip(rows, (3, 2, 2, 1, 0)))
