"""Remove lines that occurred before, exactly or with one word changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillon.session import stage_table
from quillon.sources.tables import read_table

MIN_NEAR_WORDS = 8
# A line is frequent above this share of all lines, so there are at most 1000 frequent ones.
FREQUENT_SHARE = 0.001


def _lines(texts: DataFrame) -> DataFrame:
    """Non-blank lines of ``(id, text)`` rows: their place ``occ``, text and word count."""
    lines = texts.select("id", "version", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).filter("trim(line) != ''")
    return lines.select(
        F.struct(F.col("id").alias("doc_id"), "version", "line_no").alias("occ"),
        "line",
        (F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1).alias("n_words"),
    )


def _halves() -> Column:
    """Hashes of the first and last words of a line, one half each.

    Of two lines with one word changed, added or removed, one half is the same.
    An even number of words is halved in both ways that a neighbour can be.
    """
    sizes = [F.floor((F.col("n_words") - 1) / 2).cast("int"), F.floor(F.col("n_words") / 2).cast("int")]
    words = lambda n: F.call_function("substring_index", "line", F.lit(" "), n)
    sides = [side for n in sizes for side in (F.xxhash64(F.lit(0), words(n)), F.xxhash64(F.lit(1), words(-n)))]
    return F.array_distinct(F.array(*sides))


def _variants(lines: DataFrame, min_words: int) -> DataFrame:
    """The deletion neighbourhood: a row for each line as it is (``gap`` 0) and without each word.

    Of a line with less than ``min_words`` words, only the row as it is can matter.

    A variant's key adds up the hashes of its neighbouring word pairs.  Leaving a
    word out changes three pairs, so a line of any length costs one step a word.
    """
    pair = lambda a, b: F.xxhash64(a, b)
    # Two sums of 32-bit halves: they can't overflow and together keep 64 bits.
    high, low = (lambda h: F.shiftrightunsigned(h, 32)), (lambda h: h.bitwiseAND(F.lit(0xFFFFFFFF)))
    padded = lines.withColumn("w", F.concat(F.array(F.lit("")), F.split("line", " "), F.array(F.lit(""))))
    pairs = padded.withColumn("p", F.zip_with(F.slice("w", 1, F.size("w") - 1), F.slice("w", 2, F.size("w") - 1), pair))
    total = lambda part: F.aggregate("p", F.lit(0).cast("long"), lambda s, h: s + part(h))
    sums = pairs.withColumns({"high": total(high), "low": total(low)})

    def without(i: Column) -> Column:
        gone = [F.get("p", i - 1), F.get("p", i)]
        new = pair(F.get("w", i - 1), F.get("w", i + 1))
        left = [F.col(name) - part(gone[0]) - part(gone[1]) + part(new) for name, part in (("high", high), ("low", low))]
        return F.struct(i.alias("gap"), F.xxhash64(*left).alias("key"))

    whole = F.array(F.struct(F.lit(0).alias("gap"), F.xxhash64("high", "low").alias("key")))
    every = F.concat(whole, F.transform(F.sequence(F.lit(1), F.size("w") - 2), without))
    return sums.select("occ", F.inline(F.when(F.size("w") - 2 >= min_words, every).otherwise(whole)))


def _one_word_apart(a: Column, b: Column) -> Column:
    """Whether two word lists have an edit distance of one word at most."""
    first = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")
    rest = lambda words, at: F.slice(words, at, F.greatest(F.size(words), F.lit(1)))
    same = lambda i, j: rest(a, first + i) == rest(b, first + j)
    return (first == 0) | same(1, 1) | same(1, 0) | same(0, 1)


def _near_repeats(distinct: DataFrame, texts: DataFrame, min_words: int) -> DataFrame:
    """``line_id`` of the lines of ``min_words`` words or more that have an earlier line one word apart."""
    # A line one word too short to go itself can still be the earlier one.
    long_lines = distinct.filter(F.col("n_words") >= min_words - 1)
    halves = long_lines.select("line_id", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line_id").alias("a"), F.max("line_id").alias("b")).filter("a < b")
    close = halves.join(shared, "half", "left_semi").select("line_id").distinct()
    places = long_lines.join(close, "line_id").groupBy("occ.doc_id", "occ.version").agg(F.collect_list("occ.line_no").alias("chosen"))
    there = texts.join(places, texts["id"].eqNullSafe(places["doc_id"]) & (texts["version"] == places["version"])).drop(places["version"])
    chosen = there.select("id", "version", F.explode(F.array_distinct("chosen")).alias("line_no"), F.split("text", "\n").alias("lines")).select(
        F.struct(F.col("id").alias("doc_id"), "version", "line_no").alias("occ"), F.get("lines", F.col("line_no")).alias("line")
    )
    lines = stage_table(chosen.select(_line_id().alias("line_id"), "occ", "line"), "close-lines")

    # Few variants meet another line's; the others go before anything else is done.
    variants, number = _variants(lines, min_words), F.xxhash64("occ")
    shared = variants.groupBy("key").agg(F.min(number).alias("a"), F.max(number).alias("b")).filter("a < b")
    met = stage_table(variants.join(shared, "key", "left_semi"), "shared-variants")
    whole, cut, first = met.filter("gap = 0"), met.filter("gap > 0"), F.min("occ").alias("other")
    # One word replaced: equal variants with the gap at the same place.  All such
    # lines are one word apart, so the earliest stands for the others.
    replaced = cut.join(cut.groupBy("key", "gap").agg(first), ["key", "gap"])
    # One word more or less: a variant equals a whole line.
    longer = cut.join(whole.groupBy("key").agg(first), "key")
    shorter = whole.join(cut.groupBy("key").agg(first), "key")

    pairs = reduce(DataFrame.union, [found.select("occ", "other") for found in (replaced, longer, shorter)])
    earlier = pairs.filter("other < occ").distinct()
    own = lines.dropDuplicates(["occ"])
    others = own.select(F.col("occ").alias("other"), F.col("line").alias("other_line"))
    both = earlier.join(own, "occ").join(others, "other")
    words = F.split("line", " ")
    return both.filter((F.size(words) >= min_words) & _one_word_apart(words, F.split("other_line", " "))).select("line_id").distinct()


def _version(text: str) -> Column:
    return F.xxhash64(text)


def _line_id() -> Column:
    return F.unhex(F.md5(F.col("line").cast("binary")))


def repeated_lines(docs: DataFrame, min_near_words: int = MIN_NEAR_WORDS) -> DataFrame:
    """Rows ``(doc_id, version, line_nos)``: the lines of each document to remove, counted from 0.

    A line goes if an equal line starts earlier, in a document with a smaller
    ``doc_id`` or further up in the same one.  It also goes if a line one word apart
    starts earlier (a word replaced, added or removed) and it has ``min_near_words``
    words or more; the earlier line may have one less.  Words are separated by single
    spaces.  Blank lines stay.  Documents without such lines have no row.  ``version`` is a
    hash of the text: different texts with one ``doc_id`` are different documents, in its order.

    Only lines that share a half with another line are put into the deletion
    neighbourhood.  Lines that meet there are compared with the earliest one, never
    with each other, and each match is verified on the words.
    """
    texts = docs.select(F.col("doc_id").alias("id"), _version("text").alias("version"), "text").filter("text is not null")
    found = _lines(texts).select(_line_id().alias("line_id"), "occ", "n_words", F.when(F.col("n_words") >= min_near_words - 1, _halves()).alias("halves"))
    lines = stage_table(found, "lines")
    distinct = stage_table(
        lines.groupBy("line_id").agg(
            F.min("occ").alias("occ"), F.count("*").alias("n"), F.first("n_words").alias("n_words"), F.first("halves").alias("halves")
        ),
        "distinct-lines",
    )
    near = _near_repeats(distinct, texts, min_near_words).withColumn("near", F.lit(True))
    firsts = distinct.select("line_id", "n", F.col("occ").alias("first_occ")).join(near, "line_id", "left")
    firsts = stage_table(firsts.filter("near or n > 1"), "repeated-lines")
    # The copies of a frequent line stay where they are; only those of the others are shuffled.
    frequent = F.col("n") > FREQUENT_SHARE * (distinct.agg(F.sum("n")).first()[0] or 0)
    common, places = F.broadcast(firsts.filter(frequent)), lines.select("line_id", "occ")
    others = places.join(common.select("line_id"), "line_id", "left_anti").join(firsts.filter(~frequent), "line_id")
    again = places.join(common, "line_id").unionByName(others).filter("near or occ != first_occ")
    return again.groupBy("occ.doc_id", "occ.version").agg(F.array_sort(F.collect_set("occ.line_no")).alias("line_nos"))


def remove_repeated_lines(docs: DataFrame, min_near_words: int = MIN_NEAR_WORDS) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; rows and other columns stay as they are.

    A document that held nothing new keeps its row with an empty text; a null text
    stays null.  Rows that repeat both ``doc_id`` and text are one document.
    """
    return _with_removed(docs, min_near_words).select(*[F.col(f"d.`{c}`") if c != "text" else _kept_text().alias("text") for c in docs.columns])


def _with_removed(docs: DataFrame, min_near_words: int) -> DataFrame:
    removed = repeated_lines(docs, min_near_words)
    return docs.alias("d").join(removed.alias("r"), F.expr("d.doc_id <=> r.doc_id") & (_version("d.text") == F.col("r.version")), "left")


def _kept_text() -> Column:
    kept = F.filter(F.split("d.text", "\n"), lambda line, n: ~F.array_contains("r.line_nos", n))
    return F.when(F.col("r.line_nos").isNull(), F.col("d.text")).otherwise(F.array_join(kept, "\n"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document once repeated lines are gone."""
    joined = _with_removed(read_table(spark, tables_dir, "documents").select("doc_id", "text"), MIN_NEAR_WORDS)
    return joined.select(
        "d.doc_id",
        F.coalesce(F.size(F.split("d.text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("r.line_nos"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("r.line_nos", F.array().cast("array<int>")).alias("removed_lines"),
        F.sha2(_kept_text().cast("binary"), 256).alias("kept_sha256"),
    )
