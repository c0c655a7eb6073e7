"""Profiling the passenger register: missing values, distributions, groups and simple rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillon.operators import profile
from quillon.operators.stats import t_quantile
from quillon.sources.tables import read_table

LABELLED = "passengers"
UNLABELLED = "passengers_unlabelled"
NUMERIC = ["survived", "pclass", "age", "sibsp", "parch", "fare"]


def passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LABELLED)


def passenger_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls and null share of every column of both passenger tables."""
    return profile.null_profile(read_table(spark, tables_dir, LABELLED), LABELLED).unionByName(
        profile.null_profile(read_table(spark, tables_dir, UNLABELLED), UNLABELLED)
    )


def _null_sql(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, column_name, CAST(n AS BIGINT) AS n_rows, CAST(n - nn AS BIGINT) AS n_null,
  (n - nn) / n AS null_share
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE nn),
     (SELECT count(*) AS n FROM {table})"""


PASSENGER_NULLS_SQL = _null_sql(LABELLED) + "\nUNION ALL\n" + _null_sql(UNLABELLED)


def passenger_numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, sample SD, min, quartiles and max of each numeric passenger column."""
    return profile.describe_numeric(passengers(spark, tables_dir), NUMERIC)


PASSENGER_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
  CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
  quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM passengers"""
    for c in NUMERIC
)


def passenger_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled passengers per level of sex, embarked, pclass and survived, most frequent first."""
    return profile.level_counts(passengers(spark, tables_dir), ["sex", "embarked", "pclass", "survived"])


PASSENGER_LEVELS_SQL = """
WITH l AS (
  SELECT 'sex' AS column_name, sex AS level FROM passengers UNION ALL
  SELECT 'embarked', embarked FROM passengers UNION ALL
  SELECT 'pclass', CAST(pclass AS VARCHAR) FROM passengers UNION ALL
  SELECT 'survived', CAST(survived AS VARCHAR) FROM passengers),
c AS (SELECT column_name, level, count(*) AS n FROM l WHERE level IS NOT NULL GROUP BY ALL)
SELECT column_name, level, n, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level) AS INT) AS rank FROM c
"""


def survival_rate_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, survival rate, mean age and mean fare per ticket class and sex (null sex is its own group)."""
    return passengers(spark, tables_dir).groupBy("pclass", "sex").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("survived").alias("survival_rate"),
        F.avg("age").alias("mean_age"),
        F.avg("fare").alias("mean_fare"),
    )


SURVIVAL_BY_GROUP_SQL = """
SELECT pclass, sex, count(*) AS n, avg(survived) AS survival_rate, avg(age) AS mean_age, avg(fare) AS mean_fare
FROM passengers GROUP BY ALL
"""

PORTS = ["C", "Q", "S"]


def survival_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets per embarkation port for each (class, survived) pair; empty cells are null."""
    p = passengers(spark, tables_dir).where(F.col("embarked").isNotNull())
    wide = p.groupBy("pclass", "survived").pivot("embarked", PORTS).agg(F.count("ticket"))
    return wide.select("pclass", "survived", *[F.col(port).cast("bigint").alias(f"port_{port.lower()}") for port in PORTS])


SURVIVAL_CROSSTAB_SQL = """
WITH c AS (SELECT pclass, survived, embarked, count(ticket) AS n FROM passengers WHERE embarked IS NOT NULL GROUP BY ALL)
SELECT pclass, survived,
  max(n) FILTER (WHERE embarked = 'C') AS port_c, max(n) FILTER (WHERE embarked = 'Q') AS port_q,
  max(n) FILTER (WHERE embarked = 'S') AS port_s
FROM c GROUP BY pclass, survived
"""


def passenger_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of numeric passenger columns on pairwise complete rows."""
    return profile.pairwise_correlations(passengers(spark, tables_dir), NUMERIC)


PASSENGER_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{x}' AS x, '{y}' AS y, CAST(regr_count({y}, {x}) AS BIGINT) AS n,
  CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) * regr_syy({y}, {x}) > 0
       THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS r FROM passengers"""
    for x in NUMERIC
    for y in NUMERIC
)


def fare_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts of fare and age per ticket class."""
    return profile.box_stats(passengers(spark, tables_dir), ["age", "fare"], "pclass")


BOX_STATS_SQL = """
WITH l AS (SELECT 'age' AS measure, pclass, age AS v FROM passengers WHERE age IS NOT NULL
           UNION ALL SELECT 'fare', pclass, fare FROM passengers WHERE fare IS NOT NULL),
q AS (SELECT measure, pclass, quantile_cont(v, 0.25) q1, quantile_cont(v, 0.5) median, quantile_cont(v, 0.75) q3 FROM l GROUP BY ALL),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.measure, f.pclass, q1, median, q3,
  min(v) FILTER (WHERE v >= lo AND v <= hi) AS whisker_low, max(v) FILTER (WHERE v >= lo AND v <= hi) AS whisker_high,
  count(*) FILTER (WHERE v < lo OR v > hi) AS n_outliers
FROM f JOIN l USING (measure, pclass) GROUP BY f.measure, f.pclass, q1, median, q3
"""


def age_fare_trendline(spark: SparkSession, tables_dir: str, ages=tuple(range(0, 81, 10))) -> DataFrame:
    """Least-squares fare on age with a 95% confidence band for the mean at chosen ages."""
    p = passengers(spark, tables_dir).where(F.col("age").isNotNull() & F.col("fare").isNotNull())
    s = p.agg(
        F.regr_count("fare", "age").alias("n"), F.regr_slope("fare", "age").alias("b"),
        F.regr_intercept("fare", "age").alias("a"), F.regr_r2("fare", "age").alias("r2"),
        F.regr_sxx("fare", "age").alias("sxx"), F.regr_syy("fare", "age").alias("syy"),
        F.regr_sxy("fare", "age").alias("sxy"), F.avg("age").alias("mx"),
    ).first()
    n = s["n"] or 0
    grid = spark.createDataFrame([(float(a),) for a in ages], "age double")
    if n < 3 or not s["sxx"]:
        nulls = [F.lit(None).cast("double").alias(c) for c in ("fitted", "band_low", "band_high")]
        return grid.select("age", *nulls, F.lit(n).cast("bigint").alias("n"), F.lit(s["b"]).cast("double").alias("slope"),
                           F.lit(s["a"]).cast("double").alias("intercept"), F.lit(s["r2"]).cast("double").alias("r2"))
    sse = max(s["syy"] - s["sxy"] ** 2 / s["sxx"], 0.0)
    sigma = (sse / (n - 2)) ** 0.5
    tq = t_quantile(0.975, n - 2)
    fitted = F.lit(s["a"]) + F.lit(s["b"]) * F.col("age")
    half = F.lit(tq * sigma) * F.sqrt(F.lit(1.0 / n) + F.pow(F.col("age") - F.lit(s["mx"]), 2) / F.lit(s["sxx"]))
    return grid.select(
        "age", fitted.alias("fitted"), (fitted - half).alias("band_low"), (fitted + half).alias("band_high"),
        F.lit(n).cast("bigint").alias("n"), F.lit(s["b"]).alias("slope"), F.lit(s["a"]).alias("intercept"),
        F.lit(s["r2"]).cast("double").alias("r2"),
    )


def _female(col: str = "sex") -> F.Column:
    return F.coalesce(F.trim(F.col(col)) == "female", F.lit(False))


def passenger_rule_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of 'female in class 1 or 2 survives' per class and overall (pclass null)."""
    p = passengers(spark, tables_dir)
    pred = F.when(_female() & F.col("pclass").isin(1, 2), 1).otherwise(0)
    correct = (pred == F.col("survived")).cast("int")
    out = p.rollup("pclass").agg(F.count(F.lit(1)).alias("n"), F.sum(correct).cast("bigint").alias("n_correct"))
    return out.select("pclass", "n", "n_correct", (F.col("n_correct") / F.col("n")).alias("accuracy"))


RULE_ACCURACY_SQL = """
WITH p AS (SELECT pclass, CAST(CASE WHEN coalesce(trim(sex) = 'female', false) AND pclass IN (1, 2) THEN 1 ELSE 0 END = survived AS INT) AS ok FROM passengers)
SELECT pclass, count(*) AS n, CAST(sum(ok) AS BIGINT) AS n_correct, sum(ok) / count(*) AS accuracy FROM p GROUP BY ROLLUP (pclass)
"""


def confusion_counts(df: DataFrame, actual: str, predicted: str, labels=(0, 1)) -> DataFrame:
    """Counts per (actual, predicted) over the full label grid, zero cells included."""
    grid = df.sparkSession.createDataFrame([(a, p) for a in labels for p in labels], "actual int, predicted int")
    counts = df.groupBy(F.col(actual).cast("int").alias("actual"), F.col(predicted).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n")
    )


def _sex_rule(df: DataFrame) -> DataFrame:
    return df.select("survived", F.when(_female(), 1).otherwise(0).alias("prediction"))


def passenger_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers by actual survival and the 'female survives' prediction, with zero cells."""
    return confusion_counts(_sex_rule(passengers(spark, tables_dir)), "survived", "prediction")


CONFUSION_SQL = """
WITH p AS (SELECT survived AS actual, CASE WHEN coalesce(trim(sex) = 'female', false) THEN 1 ELSE 0 END AS predicted FROM passengers),
g AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(actual, predicted))
SELECT g.actual, g.predicted, CAST(count(p.actual) AS BIGINT) AS n FROM g LEFT JOIN p USING (actual, predicted) GROUP BY ALL
"""


def classification_report(cells: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, macro and weighted means and accuracy, from confusion cells.

    ``cells`` is the small (actual, predicted, n) grid; 0/0 counts as 0.
    """
    def tp(k):
        return F.sum(F.when((F.col("actual") == k) & (F.col("predicted") == k), F.col("n")).otherwise(0))

    def pp(k):
        return F.sum(F.when(F.col("predicted") == k, F.col("n")).otherwise(0))

    def ap(k):
        return F.sum(F.when(F.col("actual") == k, F.col("n")).otherwise(0))

    s = cells.agg(
        *[x.alias(f"{name}{k}") for k in (0, 1) for name, x in (("tp", tp(k)), ("pp", pp(k)), ("ap", ap(k)))],
        F.sum("n").alias("total"),
    )

    def ratio(a, b):
        return F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(0.0)

    cols = []
    for k in (0, 1):
        prec, rec = ratio(f"tp{k}", f"pp{k}"), ratio(f"tp{k}", f"ap{k}")
        f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(0.0)
        cols += [prec.alias(f"p{k}"), rec.alias(f"r{k}"), f1.alias(f"f{k}"), F.col(f"ap{k}").alias(f"s{k}")]
    s = s.select("*", *cols)
    acc = F.when(F.col("total") > 0, (F.col("tp0") + F.col("tp1")) / F.col("total")).otherwise(0.0)

    def w(a, b):
        return F.when(F.col("total") > 0, (F.col(a) * F.col("s0") + F.col(b) * F.col("s1")) / F.col("total")).otherwise(0.0)

    def row(label, prec, rec, f1, support):
        return F.struct(F.lit(label).alias("label"), prec.alias("precision"), rec.alias("recall"), f1.alias("f1"),
                        support.cast("bigint").alias("support"))

    def avg2(a, b):
        return (F.col(a) + F.col(b)) / 2

    rows = [
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("macro avg", avg2("p0", "p1"), avg2("r0", "r1"), avg2("f0", "f1"), F.col("total")),
        row("weighted avg", w("p0", "p1"), w("r0", "r1"), w("f0", "f1"), F.col("total")),
        row("accuracy", acc, acc, acc, F.col("total")),
    ]
    return s.select(F.explode(F.array(*rows)).alias("_r")).select(
        F.col("_r.label").alias("label"), F.col("_r.precision").alias("precision"), F.col("_r.recall").alias("recall"),
        F.col("_r.f1").alias("f1"), F.col("_r.support").cast("bigint").alias("support"),
    )


def passenger_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classification report of the 'female survives' rule on labelled passengers."""
    return classification_report(passenger_confusion_matrix(spark, tables_dir))


CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({CONFUSION_SQL}),
k AS (SELECT
  sum(n) FILTER (WHERE actual = 0 AND predicted = 0) AS tp0, sum(n) FILTER (WHERE predicted = 0) AS pp0, sum(n) FILTER (WHERE actual = 0) AS ap0,
  sum(n) FILTER (WHERE actual = 1 AND predicted = 1) AS tp1, sum(n) FILTER (WHERE predicted = 1) AS pp1, sum(n) FILTER (WHERE actual = 1) AS ap1,
  sum(n) AS total FROM c),
m AS (SELECT *, CASE WHEN pp0 > 0 THEN tp0 / pp0 ELSE 0 END AS p0, CASE WHEN ap0 > 0 THEN tp0 / ap0 ELSE 0 END AS r0,
             CASE WHEN pp1 > 0 THEN tp1 / pp1 ELSE 0 END AS p1, CASE WHEN ap1 > 0 THEN tp1 / ap1 ELSE 0 END AS r1 FROM k),
f AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
             CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1 FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(ap0 AS BIGINT) AS support FROM f UNION ALL
SELECT '1', p1, r1, f1, CAST(ap1 AS BIGINT) FROM f UNION ALL
SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(total AS BIGINT) FROM f UNION ALL
SELECT 'weighted avg', (p0 * ap0 + p1 * ap1) / total, (r0 * ap0 + r1 * ap1) / total, (f0 * ap0 + f1 * ap1) / total, CAST(total AS BIGINT) FROM f UNION ALL
SELECT 'accuracy', (tp0 + tp1) / total, (tp0 + tp1) / total, (tp0 + tp1) / total, CAST(total AS BIGINT) FROM f
"""
