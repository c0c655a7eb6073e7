"""CSV with a header, read under a declared schema, with a quarantine for bad rows.

Fields are read as text first, so a value that does not fit its declared type
is caught per row instead of silently becoming null: such rows go to the
quarantine output with the names of the failing columns, and the rest are cast
with ``try_cast``.  Empty fields and ``NA`` are nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKENS = ("", "NA")


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """``(good rows typed by schema, quarantined rows as text with a reason)``.

    Large files are read in splits, unless a quoted field may hold a line break.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = spark.read.csv(path, header=True, schema=text_schema, quote='"', escape='"', mode="PERMISSIVE", multiLine=_fields_span_lines(spark, path))
    cleaned = raw.select(
        *[F.when(~F.col(f.name).isin(*NULL_TOKENS), F.col(f.name)).alias(f.name) for f in schema.fields]
    )
    typed = [
        (F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).try_cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    failures = [
        F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(), F.lit(f.name))
        for f in schema.fields
        if not isinstance(f.dataType, T.StringType)
    ]
    reason = F.concat_ws(",", *failures) if failures else F.lit("")
    flagged = cleaned.withColumn("_reason", reason)
    good = flagged.where(F.col("_reason") == "").select(*typed)
    bad = flagged.where(F.col("_reason") != "").withColumn("reason", F.concat(F.lit("type mismatch: "), F.col("_reason"))).drop("_reason")
    return good, bad


def _fields_span_lines(spark: SparkSession, path: str) -> bool:
    """Whether some line has an odd number of quotes, as one where a field begins or ends must have."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def write_csv(df: DataFrame, path: str) -> None:
    """Write with a header, quoting with doubled inner quotes; nulls become empty fields."""
    df.write.mode("overwrite").csv(
        path, header=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
