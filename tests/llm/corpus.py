"""Small corpora that the tests build, and plain-Python word rules to check against."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

# Extra columns named like the operators' own, which must not get in their way.
CLASHING = ["line", "line_no", "n_words", "component", "part", "size", "own", "hits", "kinds", "id", "key", "words", "first"]

TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower_ascii(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def terms(text: str | None) -> list[str]:
    return TERM.findall(lower_ascii(text or ""))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(["alder", "Birch", "cedar", "élan", "fir", "elm,", "oak.", "Ölbaum", "yew"]) + str(pick.randrange(9)) for _ in range(n))


def table(spark, rows):
    """Documents from ``(doc_id, text)`` rows, with all usual columns and some clashing ones."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    docs = docs.withColumns({"lang": F.lit("en"), "source": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")})
    return docs.withColumns({c: F.lit(7) for c in CLASHING})


def odd_rows() -> list[tuple[int, str | None]]:
    """Nulls, empty and blank texts, copies, near copies, a repeated row and one very long text."""
    a, b = prose(1, 60), prose(2, 45)
    return [
        (5, a), (1, None), (2, ""), (3, " \n\t "), (4, b), (6, a), (7, a + " extra"), (8, prose(3, 10) + " " + b), (9, "one"),
        (10, "one two"), (11, prose(4, 30_000)), (12, b + "\n" + b), (13, "\n".join([a, b, a])), (14, "é" * 5000), (6, a), (15, a.upper()),
    ]
