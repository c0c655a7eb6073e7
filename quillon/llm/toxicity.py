"""Grade how toxic documents are with an ordinal regression over words."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillon.llm.batches import prepare, terms
from quillon.session import stage_table
from quillon.sources.tables import read_table

LABELLED_ROWS = 20_000
MIN_DOCUMENTS = 5
PREFIXES = (4, 5, 6)
# Standard deviations by which a feature's number of toxic texts must differ from chance.
MIN_EVIDENCE = 2.5


def features(text: bytes | None) -> set[bytes]:
    """The different words of a text and their first letters, which stand for inflected forms."""
    words = set(terms(text))
    return words.union(*({w[:n] + b"*" for w in words if len(w) > n} for n in PREFIXES))


@dataclass
class OrdinalModel:
    """Cumulative-link regression: ``P(grade > k) = sigmoid(weights . x - thresholds[k])``.

    All thresholds share one set of weights, and thresholds rise, so the grades'
    probabilities are never negative.
    """

    weights: dict[bytes, float]
    thresholds: np.ndarray

    def above(self, text: bytes | None) -> np.ndarray:
        """Probability that the grade is above 0, above 1, ..."""
        score = sum(self.weights[f] for f in features(text) & self.weights.keys())
        return np.exp(-np.logaddexp(0, self.thresholds - score))


def fit_ordinal(
    rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_features: int, penalty: float = 1e-4, steps: int = 600
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds that fit ``grades``, by Adam on the penalised likelihood.

    ``rows, columns`` list the features present in each text.  Thresholds are a first
    value and the logarithms of the steps to the next ones, which keeps them in order.
    """
    n, levels = len(grades), int(grades.max(initial=0))
    values = np.zeros(n_features + max(levels, 1))
    mean, square = np.zeros_like(values), np.zeros_like(values)
    k = np.arange(max(levels, 1))
    edges = lambda t: np.concatenate((t[:1], t[0] + np.cumsum(np.exp(t[1:]))))
    for step in range(1, steps + 1):
        weights, t = values[:n_features], values[n_features:]
        score = np.bincount(rows, weights[columns], n)
        above = 1 / (1 + np.exp(np.clip(edges(t)[None, :] - score[:, None], -50, 50)))
        bounds = np.hstack((np.ones((n, 1)), above, np.zeros((n, 1))))
        slope = bounds * (1 - bounds)
        own = np.arange(n), grades
        likely = np.maximum(bounds[own] - bounds[own[0], grades + 1], 1e-12)
        # Derivatives of -log P(grade) by the upper and lower bound's logit.
        lower, upper = -slope[own] / likely, slope[own[0], grades + 1] / likely
        by_edge = np.zeros(len(k))
        np.subtract.at(by_edge, grades[grades > 0] - 1, lower[grades > 0])
        np.subtract.at(by_edge, grades[grades < len(k)], upper[grades < len(k)])
        by_t = np.array([by_edge[i:].sum() * (np.exp(t[i]) if i else 1) for i in k])
        gradient = np.concatenate((np.bincount(columns, (lower + upper)[rows], n_features), by_t)) / n
        gradient[:n_features] += penalty * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        values = values - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return values[:n_features], edges(values[n_features:])


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int = LABELLED_ROWS) -> DataFrame:
    """Texts and ``toxic`` flags of at most ``max_rows`` labelled documents, chosen by a hash of ``doc_id``."""
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = LABELLED_ROWS, min_evidence: float = MIN_EVIDENCE) -> OrdinalModel:
    """Learn severity grades 0 to 2 from texts labelled toxic or not.

    The vocabulary is all features seen in ``MIN_DOCUMENTS`` texts or more that are toxic
    more or less often than chance allows, by ``min_evidence`` standard deviations.  The labels have no grades: a text that isn't toxic
    has grade 0, a toxic one 1, or 2 if it has more marker features (those seen in
    toxic texts almost only) than half of the toxic texts.  The fit runs on the
    driver over the sample's vocabulary features, a size that ``max_rows`` bounds.
    With no labels, or none of one kind, every text gets grade 0.
    """
    prepare(docs.sparkSession)
    sample = stage_table(labelled_sample(docs, labels, max_rows), "labelled-texts")
    sizes = {bool(r.toxic): r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return OrdinalModel({}, np.array([np.inf, np.inf]))

    def count(batches):
        for b in batches:
            found = {True: Counter(), False: Counter()}
            for text, toxic in zip(b.column("text").to_pylist(), b.column("toxic").to_pylist()):
                found[bool(toxic)].update(features(text))
            names = list(found[True] | found[False])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.binary()), *(pa.array([found[x][n] for n in names], pa.int64()) for x in (True, False))],
                ["feature", "toxic", "clean"],
            )

    seen = sample.mapInArrow(count, "feature binary, toxic long, clean long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    share = lambda name, total: (F.col(name) + 0.5) / (total + 1)
    odds = F.log(share("toxic", sizes[True]) / share("clean", sizes[False]))
    toxic_share, texts = sizes[True] / sum(sizes.values()), F.col("toxic") + F.col("clean")
    best = (
        seen.filter(texts >= MIN_DOCUMENTS)
        .withColumn("odds", odds)
        .filter(F.abs(F.col("toxic") - toxic_share * texts) >= min_evidence * F.sqrt(texts * toxic_share * (1 - toxic_share)))
        .orderBy("feature")
        .collect()
    )
    index = {bytes(r.feature): k for k, r in enumerate(best)}
    marker = np.array([r.odds > 3 for r in best])
    known = docs.sparkSession.sparkContext.broadcast(index)

    def encode(batches):
        for b in batches:
            found = [[known.value[f] for f in features(t) & known.value.keys()] for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("toxic"), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "toxic", "found"]
            )

    texts = sample.mapInArrow(encode, "doc_id long, toxic int, found array<int>").orderBy("doc_id").toPandas()
    rows = np.repeat(np.arange(len(texts)), texts.found.str.len().to_numpy())
    columns = np.concatenate([*texts.found, np.zeros(0, np.int32)]).astype(np.int64)
    markers = np.bincount(rows, marker[columns], len(texts))
    toxic = texts.toxic.to_numpy() > 0
    grades = toxic * (1 + (markers > np.median(markers[toxic])))
    weights, thresholds = fit_ordinal(rows, columns, grades, len(best))
    return OrdinalModel({f: float(weights[k]) for f, k in index.items()}, thresholds)


def grade_toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` with ``severity``, the expected grade, and ``toxic``, whether a grade above 0 is likelier than not.

    Whole texts are read.  Null and empty texts have no features and get the grade
    of a text without any known word.  Columns of ``docs`` with these names are replaced.
    """
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = docs.drop("severity", "toxic")

    def grade(batches):
        for b in batches:
            above = [shared.value.above(t) for t in b.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array([float(a.sum()) for a in above], pa.float64()), pa.array([bool(a[0] > 0.5) for a in above], pa.bool_())],
                [*b.schema.names, "severity", "toxic"],
            )

    schema = others.limit(0).withColumns({"severity": F.lit(0.0), "toxic": F.lit(False)}).schema
    return others.mapInArrow(grade, schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document and whether it counts as toxic."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return grade_toxicity(docs.select("doc_id", "text"), model).drop("text")
