from __future__ import annotations

from pyspark.sql import functions as F

from quillon.llm.lines import remove_repeated_lines, repeated_lines
from tests.llm.corpus import odd_rows, prose, table


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute(rows, min_words=8):
    lines = sorted({(i, n, line) for i, t in rows if t for n, line in enumerate(t.split("\n")) if line.strip(" ")})
    out = {}
    for k, (i, n, line) in enumerate(lines):
        words = line.split(" ")
        for _, _, other in lines[:k]:
            near = len(words) >= min_words and abs(other.count(" ") + 1 - len(words)) <= 1
            if other == line or near and distance(words, other.split(" ")) <= 1:
                out.setdefault(i, set()).add(n)
                break
    return {i: sorted(found) for i, found in out.items()}


def edited_rows():
    base = prose(9, 12).split(" ")
    near = [base[:4] + ["new"] + base[5:], base[:-1], ["new", *base], base[:6] + base[7:], base[:2] + base[3:2:-1] + base[4:], base[::-1], base + base]
    rows = [(100 + i, "\n".join([prose(20 + i, 9), " ".join(words), "", "short line", " ".join(base[:7])])) for i, words in enumerate(near)]
    return rows + [(90, " ".join(base) + "\nshort line"), (120, "a b a b a b a b a b\na b a b a b a b a\na b a b a b a a b b")]


def test_repeats_match_brute_force(spark):
    rows = [r for r in odd_rows() if r[0] not in (11,)] + edited_rows()
    assert {r.doc_id: r.line_nos for r in repeated_lines(table(spark, rows)).collect()} == brute(rows)


def test_earlier_line_may_be_one_word_shorter_than_the_limit(spark):
    seven = "a b c d e f g"
    rows = [(1, seven), (2, "a b c d new e f g"), (3, "a b c d e f new"), (4, "k l m n o p q r"), (5, "k l m n o p q")]
    assert {r.doc_id: r.line_nos for r in repeated_lines(table(spark, rows)).collect()} == {2: [0]} == brute(rows)


def test_texts_lose_repeated_lines_alone(spark):
    rows = odd_rows() + edited_rows() + [(None, "short line\nlast")]
    docs = table(spark, rows)
    kept = remove_repeated_lines(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows)
    gone, texts = brute([r for r in rows if r[0] not in (None, 11)]), {r.doc_id: r.text for r in kept.collect()}
    for i, text in rows:
        if i is not None and text is not None and i < 90:
            assert texts[i] == "\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone.get(i, []))
    assert texts[1] is None
    assert remove_repeated_lines(docs.filter(F.lit(False))).count() == 0


def test_rare_and_frequent_repeats_among_many_lines(spark):
    """One line in every document, and lines that only two of 2,500 share."""
    rows = [(i, "\n".join(["in every text", *(f"line {(i * 50 + k) % 2400}" for k in range(50))])) for i in range(50)]
    assert {r.doc_id: r.line_nos for r in repeated_lines(table(spark, rows)).collect()} == brute(rows)


def test_texts_that_share_an_id_keep_their_own_lines(spark):
    rows = [(1, "only here\nshared"), (1, "other first\nshared"), (1, None), (None, "no id\nelsewhere"), (None, "elsewhere"), (2, "shared"), (2, "shared")]
    kept = sorted(r.text or "-" for r in remove_repeated_lines(table(spark, rows)).collect())
    assert sum(t.count("shared") for t in kept) == 1 and sum(t.count("elsewhere") for t in kept) == 1
    assert all(any(line in t for t in kept) for line in ("only here", "other first", "no id"))
    assert len(kept) == len(rows)
