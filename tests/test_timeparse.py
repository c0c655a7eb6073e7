"""Day-first timestamp parsing against a brute-force Python parser."""

from __future__ import annotations

import datetime as dt
import re
from quillon.functions.timeparse import parse_day_first

SHAPE = re.compile(r"(\d{1,2})([-/])(\d{1,2})\2(\d{4}) (\d{1,2}):(\d{2})")

# Made-up device times covering leap years, impossible dates, bad fields and bad shapes.
TEXTS = [
    "29-02-2024 10:15", "29-02-2023 10:15", "29/02/2000 0:00", "29-02-1900 12:00",
    "31-04-2024 08:00", "30-04-2024 08:00", "31-12-2024 23:59", "1-1-2024 0:00",
    "01/01/2024 00:00", "1-2/2024 3:05", "5-6-2024 24:00", "5-6-2024 23:60",
    "  5-6-2024 7:08  ", "05-06-24 07:08", "2024-06-05 07:08", "00-06-2024 07:08",
    "05-13-2024 07:08", "05-00-2024 07:08", "5-6-0000 7:08", "5-6-2024 7:8",
    "", "NA", "31/11/2030 5:30", "15-08-2024 07:05:00", None,
]


def expected(text):
    if text is None:
        return None
    m = SHAPE.fullmatch(text.strip(" "))
    if not m:
        return None
    day, _, month, year, hour, minute = m.groups()
    try:
        return dt.datetime(int(year), int(month), int(day), int(hour), int(minute))
    except ValueError:
        return None


def test_parse_day_first_matches_brute_force(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, t string")
    got = {r["i"]: r["ts"] for r in df.select("i", parse_day_first("t").alias("ts")).collect()}
    for i, text in enumerate(TEXTS):
        assert got[i] == expected(text), (text, got[i], expected(text))
