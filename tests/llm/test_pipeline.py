from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from quillon.llm.decontamination import find_passages
from quillon.sources.tables import read_table


def test_every_stage_takes_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = read_table(spark, folder, "documents")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder).cache()
        kept[name] = (before.count(), docs.count())
        assert docs.columns == before.columns
    assert kept["toxicity"][1] < kept["toxicity"][0]
    assert kept["line dedup"][1] == kept["line dedup"][0]
    assert kept["near-duplicate removal"][1] < kept["near-duplicate removal"][0]
    assert find_passages(docs, read_table(spark, folder, "benchmark")).filter(F.size("hits") > 0).count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
