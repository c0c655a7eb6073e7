"""Prepare a document corpus for language-model training.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables_dir)`` and
returns the documents that remain, with the columns of ``docs``; the last returns
where every document's tokens lie in the training sequences.  ``run`` applies them
to the ``documents`` table and writes each result to the shared folder before the
next stage reads it, so a job that loses executors repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillon.llm.decontamination import remove_passages
from quillon.llm.lines import remove_repeated_lines
from quillon.llm.near_duplicates import keep_one_of_each_group
from quillon.llm.packing import pack_documents
from quillon.llm.toxicity import fit_toxicity, grade_toxicity
from quillon.session import stage_table
from quillon.sources.tables import read_table


def _counted(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought in line with a changed ``text``."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Toxic documents go, by a model learned from the ``labels`` table."""
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    # The grades' names may be taken; such columns come back as they were.
    aside = {c: f"{c} of the input" for c in ("severity", "toxic") if c in docs.columns}
    kept = grade_toxicity(docs.withColumnsRenamed(aside), model).filter("not toxic").drop("severity", "toxic")
    return kept.withColumnsRenamed({new: c for c, new in aside.items()}).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines that occurred before go; every document stays, if with less text."""
    return _counted(remove_repeated_lines(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return keep_one_of_each_group(docs, shingle_words=3, max_bits=2)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Passages of the ``benchmark`` table are cut out of the texts."""
    return _counted(remove_passages(docs, read_table(spark, tables_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", cut_benchmark_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, tables_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
