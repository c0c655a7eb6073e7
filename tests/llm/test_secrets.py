"""All credentials in these tests are made up."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from quillon.llm.secrets import RULES, Rule, find_secrets, trigram_query
from tests.llm.corpus import odd_rows, table

KEY = "AKIA" + "Z9" * 8
TEXTS = [
    f"password=hunter22 then {KEY} é\U0001f600 Token : 'abc' token: 'abcdef' AKIAABC",
    "api_key=\"0123456789abcdef01234567\" APIKEY=short apikey = longer1 secret:secret:secret",
    "deadbeef" * 3 + " " + "deadbeef" * 2 + " x" + "0" * 24 + "g",
    "passwd=\n passwd:x token=token=abc123 password password=é123456 " + "ghp_" + "a1" * 20,
    "-----BEGIN RSA PRIVATE KEY----- xoxb-1234567890-abcdefghij tokén=abcdefg",
]


def brute(text):
    spans = []
    for rank, rule in enumerate(RULES):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(m[1]) >= rule.min_length:
                spans.append((m.start(), rank, m.end(), rule.kind))
    return sorted(spans)


def test_spans_match_a_full_scan(spark):
    rows = odd_rows() + [(50 + i, t) for i, t in enumerate(TEXTS)] + [(None, TEXTS[0])]
    key = lambda r: (r[0] or -1, r[1])
    for broadcast_rows in (1000, 0):
        got = find_secrets(table(spark, rows), broadcast_rows=broadcast_rows).collect()
        assert sorted(((r.doc_id, [tuple(s) for s in r.spans]) for r in got), key=key) == sorted(((i, brute(t)) for i, t in rows), key=key)
    assert find_secrets(table(spark, rows).filter(F.lit(False))).count() == 0


def test_patterns_give_their_mandatory_trigrams():
    assert trigram_query(r"AKIA[A-Z]+") == [[{"aki", "kia"}]]
    assert trigram_query(r"api_?key=") == [[{"api", "pi_", "i_k", "_ke", "key", "ey="}, {"api", "pik", "ike", "key", "ey="}]]
    assert trigram_query(r"(?:cat|horse)\d+xyz") == [[{"cat"}, {"hor", "ors", "rse"}], [{"xyz"}]]
    assert trigram_query(r"[0-9a-f]{24,}") == trigram_query(r"(?:ab|xyz)\d") == []


def test_rules_without_trigrams_alone(spark):
    found = find_secrets(table(spark, [(1, "ab 12345")]), (Rule("digits", r"(\d+)", 3),)).first()
    assert [tuple(s) for s in found.spans] == [(3, 0, 8, "digits")]
