"""Helpers shared by the operators that read texts in Arrow batches on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillon.session import ship_package

BATCH_BYTES = 32 * 1024 * 1024

# A-Z become a-z; every byte that is neither a digit, a letter nor part of a
# non-ASCII character becomes a space.
_TERMS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def terms(text: bytes | None) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_TERMS).split() if text else []


def prepare(spark: SparkSession) -> None:
    """Make the package importable on executors and bound Arrow batches by bytes.

    Batches are bounded by rows alone unless a byte limit is set, so a run of
    very long texts could otherwise fill a worker's memory.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def text_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the UTF-8 bytes of ``text``."""
    return docs.select("doc_id", F.col("text").cast("binary").alias("text"))
