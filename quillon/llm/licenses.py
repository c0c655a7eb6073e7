"""Find licence notices in documents by voting on diagonals."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillon.sources.tables import read_table

MIN_COVER = 0.8
MAX_SHIFT = 2


@dataclass(frozen=True)
class Template:
    """A notice to look for; an exact one must stand word by word."""

    label: str
    text: str
    exact: bool = False


# Names of licences, and sentences that licence notices contain.
TEMPLATES = (
    Template("mit", "mit license", exact=True),
    Template("apache", "apache license", exact=True),
    Template("gpl", "general public license", exact=True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("apache", "licensed under the apache license version 2 0"),
    Template("gpl", "this work is licensed under the gnu general public license"),
    Template("gpl", "redistribute it and or modify it under the terms of the gnu general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("mpl", "subject to the terms of the mozilla public license"),
    Template("cc-by-nc", "licensed under cc by nc 4 0"),
    Template("cc-by-sa", "licensed under cc by sa 4 0"),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license"),
)

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _grams(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """Every pair of neighbouring words in the templates and its place there.

    Templates have 64 words at most, so a set of their places fits in a long.
    """
    rows = []
    for k, t in enumerate(templates):
        words = re.findall(r"\w+", t.text)
        if not 2 <= len(words) <= 64:
            raise ValueError(f"a template needs 2 to 64 words: {t.text}")
        rows += [(k, t.label, t.exact, len(words) - 1, i, *words[i : i + 2]) for i in range(len(words) - 1)]
    grams = spark.createDataFrame(rows, "template int, label string, exact boolean, n_grams int, at int, first string, second string")
    return grams.withColumn("gram", F.xxhash64("first", "second"))


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Rows ``(doc_id, n_words, notices)``: one for each row of ``docs``, also where a ``doc_id`` repeats.

    ``notices`` is an array of ``(start, label, exact, cover)``: the word where a template
    begins, and the share of its word pairs found there.  Exact templates need all of
    them, others ``MIN_COVER``.  Words are letters, digits and non-ASCII characters, A-Z
    in lower case.  Null and empty texts have no words.

    The pairs of neighbouring words of every whole text are hashed and joined to the
    templates' pairs.  A pair at word ``p`` of a document and ``q`` of a template votes
    for the diagonal ``p - q``.  Votes of diagonals up to ``MAX_SHIFT`` apart are put
    together, as a word added or left out moves the rest by one.  Pairs that aren't in
    any template can't join and are left out before the rows are spread.
    """
    grams = _grams(docs.sparkSession, templates)
    known = [r.gram for r in grams.select("gram").distinct().collect()]
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(WORD), F.lit(0)).alias("words"))
    hashed = words.withColumn("hashes", F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1))))
    places = F.filter(F.transform("hashes", lambda h, i: F.when(h.isin(known), i)), lambda i: i.isNotNull())
    pairs = hashed.select("doc_id", "row", F.coalesce(F.size("words"), F.lit(0)).cast("long").alias("n_words"), F.transform(
        places, lambda i: F.struct(i.alias("p"), F.get("words", i).alias("first"), F.get("words", i + 1).alias("second"))
    ).alias("pairs"))
    spread = pairs.select("doc_id", "row", "n_words", F.explode_outer("pairs").alias("pair")).select(
        "doc_id", "row", "n_words", "pair.*", F.xxhash64("pair.first", "pair.second").alias("gram")
    )
    votes = (
        spread.join(F.broadcast(grams), ["gram", "first", "second"], "left")
        .groupBy("row", "template", "label", "exact", "n_grams", (F.col("p") - F.col("at")).alias("start"))
        .agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.bit_or(F.expr("shiftleft(1L, at)")).alias("seen"))
    )
    beside = Window.partitionBy("row", "template").orderBy("start").rangeBetween(-MAX_SHIFT, MAX_SHIFT)
    merged = votes.withColumn("near", F.when(F.col("exact"), F.col("seen")).otherwise(F.bit_or("seen").over(beside)))
    best = F.max(F.struct(F.bit_count("seen"), -F.col("start"))).over(beside)
    cover = F.bit_count("near") / F.col("n_grams")
    # Of merged diagonals the one with most votes stands for the notice.
    stands = F.col("exact") | (best == F.struct(F.bit_count("seen"), -F.col("start")))
    enough = stands & (cover >= F.when(F.col("exact"), F.lit(1.0)).otherwise(F.lit(MIN_COVER)))
    notice = F.when(enough, F.struct("start", "label", "exact", cover.alias("cover")))
    return merged.withColumn("notice", notice).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.array_sort(F.collect_list("notice")).alias("notices")
    ).drop("row")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    found = find_licenses(read_table(spark, tables_dir, "documents"))
    named = found.withColumn("named", F.filter("notices", lambda n: n["exact"]))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.col(notices)["label"])), ",")
    return named.select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min(F.col("named")["start"]).cast("long").alias("first_word"),
        F.array_max(F.col("named")["start"]).cast("long").alias("last_word"),
        labels("named").alias("base_labels"),
        labels("notices").alias("labels"),
        F.coalesce(F.array_max(F.col("notices")["cover"]), F.lit(0.0)).alias("score"),
    )
