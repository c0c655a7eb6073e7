"""Table profiling in one or two aggregation passes.

Each profile is a single ``agg`` over the whole input (partial aggregates are
combined map-side, so the result is a handful of rows however large the
table is), reshaped into one row per column or per pair with ``explode``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillon.operators.quantiles import column_quantiles, group_quantiles


def _long(agg_row_df: DataFrame, structs: list[Column]) -> DataFrame:
    return agg_row_df.select(F.explode(F.array(*structs)).alias("_p")).select("_p.*")


WHOLE_NUMBERS = ("tinyint", "smallint", "int", "bigint")
# A bitmap is used where it takes no more room than its values would, and at most 8 MB in a task.
BITS_PER_VALUE, MOST_BITS = 64, 1 << 26


def _count_bits(values: DataFrame, least: int) -> DataFrame:
    """Exact number of distinct ``_v``, which are ``least`` or more, by one bit for each value."""
    place = F.col("_v").cast("long") - F.lit(least).cast("long") + 1
    bitmaps = values.groupBy(F.bitmap_bucket_number(place)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    return bitmaps.agg(F.coalesce(F.sum(F.bitmap_count("_bits")), F.lit(0)).alias("n_distinct"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column in table order: position, name, Spark type, rows, non-null, null share, distinct values.

    NaN is a value here, not a null; the distinct count is exact.

    One aggregation gives row and non-null counts and the range of whole-number
    columns.  Exact distinct counts of many columns in one ``agg`` would make Spark copy
    every row once per column before the shuffle; instead each column is its own narrow
    branch (a columnar scan reads only that column), and the one-row branch results are
    unioned.  The branch of a whole-number column whose values lie close together sets
    a bit for each value, so only bitmaps are shuffled; that of any other column shuffles
    its distinct values.  The branches suit a columnar scan (Parquet, ORC); profile a
    derived frame after staging it as such a table.
    """
    cols = df.columns
    whole = [i for i, c in enumerate(cols) if df.schema[c].dataType.simpleString() in WHOLE_NUMBERS]
    counts = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"nn_{i}") for i, c in enumerate(cols)],
        *[f(F.col(f"`{cols[i]}`")).alias(f"{name}_{i}") for i in whole for name, f in (("lo", F.min), ("hi", F.max))],
    ).first()
    distinct = None
    for i, c in enumerate(cols):
        values = df.select(F.col(f"`{c}`").alias("_v")).where(F.col("_v").isNotNull())
        room = min(BITS_PER_VALUE * counts[f"nn_{i}"], MOST_BITS)
        close = i in whole and room and counts[f"hi_{i}"] - counts[f"lo_{i}"] < room
        branch = _count_bits(values, counts[f"lo_{i}"]) if close else values.distinct().agg(F.count(F.lit(1)).alias("n_distinct"))
        branch = branch.select(F.lit(i + 1).alias("position"), "n_distinct")
        distinct = branch if distinct is None else distinct.unionAll(branch)
    names = df.sparkSession.createDataFrame(
        [(i + 1, c, df.schema[c].dataType.simpleString(), counts["n_rows"], counts[f"nn_{i}"]) for i, c in enumerate(cols)],
        "position int, column_name string, data_type string, n_rows long, n_non_null long",
    )
    out = F.broadcast(names).join(distinct, "position")
    return out.select(
        "position",
        "column_name",
        "data_type",
        "n_rows",
        "n_non_null",
        F.when(F.col("n_rows") > 0, (F.col("n_rows") - F.col("n_non_null")) / F.col("n_rows")).alias("null_share"),
        F.col("n_distinct").cast("bigint").alias("n_distinct"),
    ).orderBy("position")


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, nulls and null share (blank strings are values, not nulls)."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"z_{i}") for i, c in enumerate(cols)])
    structs = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col("_rows").alias("n_rows"),
            F.col(f"z_{i}").alias("n_null"),
            F.when(F.col("_rows") > 0, F.col(f"z_{i}") / F.col("_rows")).alias("null_share"),
        )
        for i, c in enumerate(cols)
    ]
    return _long(agg, structs)


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample SD, min, interpolated quartiles and max of each column's non-null values."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n_{i}"), F.avg(x).alias(f"m_{i}"), F.stddev_samp(x).alias(f"s_{i}"),
            F.min(x).alias(f"lo_{i}"), F.max(x).alias(f"hi_{i}"),
        ]
    agg = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n_{i}").alias("count"),
            F.col(f"m_{i}").alias("mean"),
            F.col(f"s_{i}").alias("std"),
            F.col(f"lo_{i}").alias("min"),
            F.col(f"hi_{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    quartiles = [F.col("quantiles")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75"])]
    return _long(agg, structs).join(column_quantiles(df, cols, [0.25, 0.5, 0.75]), "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", *quartiles, "max"
    )


def level_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per non-null level of each column, ranked by count descending then level."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in cols])).alias("_l")
    ).select("_l.*").where(F.col("level").isNotNull())
    counts = long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy(F.col("n").desc(), "level"))
    return counts.select("column_name", "level", "n", rank.cast("int").alias("rank"))


def pairwise_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair on rows where both are present (null if either is constant)."""
    aggs = []
    pairs = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            if j < i:
                continue
            xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
            aggs += [
                F.regr_count(yc, xc).alias(f"n_{i}_{j}"),
                F.regr_sxy(yc, xc).alias(f"sxy_{i}_{j}"),
                F.regr_sxx(yc, xc).alias(f"sxx_{i}_{j}"),
                F.regr_syy(yc, xc).alias(f"syy_{i}_{j}"),
            ]
    agg = df.agg(*aggs)
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            a, b = (i, j) if i <= j else (j, i)
            denom = F.col(f"sxx_{a}_{b}") * F.col(f"syy_{a}_{b}")
            r = F.when((F.col(f"n_{a}_{b}") >= 2) & (denom > 0), F.col(f"sxy_{a}_{b}") / F.sqrt(denom))
            pairs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"n_{a}_{b}").alias("n"), r.alias("r")))
    return _long(agg, pairs)


def box_stats(df: DataFrame, measures: Sequence[str], group: str) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and outlier counts per measure and group."""
    long = df.select(
        group,
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures])).alias("_m"),
    ).select(group, "_m.*").where(F.col("v").isNotNull())
    q = group_quantiles(long, ["measure", group], "v", [0.25, 0.5, 0.75])
    fences = q.select(
        "measure", group,
        F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("median"), F.col("quantiles")[2].alias("q3"),
    ).withColumn("_iqr", F.col("q3") - F.col("q1"))
    fences = fences.withColumn("_lo", F.col("q1") - 1.5 * F.col("_iqr")).withColumn("_hi", F.col("q3") + 1.5 * F.col("_iqr"))
    joined = long.join(fences, ["measure", group], "inner")
    inside = (F.col("v") >= F.col("_lo")) & (F.col("v") <= F.col("_hi"))
    summary = joined.groupBy("measure", group).agg(
        F.min(F.when(inside, F.col("v"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("v"))).alias("whisker_high"),
        F.count_if(~inside).alias("n_outliers"),
    )
    return fences.join(summary, ["measure", group]).select(
        "measure", group, "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"
    )
