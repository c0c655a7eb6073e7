from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from quillon.llm.toxicity import fit_ordinal, fit_toxicity, grade_toxicity
from tests.llm.corpus import odd_rows, prose, table


def corpus():
    """Made-up texts: those with words of the test's own list of insults count as toxic."""
    pick, rows, labels = random.Random(3), [], []
    for i in range(600):
        words, toxic = prose(i, 40).split(), i % 4 == 0
        for _ in range(pick.randrange(1, 6) if toxic else 0):
            words.insert(pick.randrange(len(words)), pick.choice(["blarg", "Snorfel", "grumbolt" + pick.choice(["s", "ing", "ed"])]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return rows, labels


def test_held_out_texts_are_graded_right(spark):
    rows, labels = corpus()
    docs = table(spark, rows)
    model = fit_toxicity(docs, spark.createDataFrame(labels[:400], "doc_id long, toxic int"))
    got = {r.doc_id: r for r in grade_toxicity(docs, model).collect()}
    held_out = labels[400:]
    assert sum(got[i].toxic == bool(t) for i, t in held_out) >= 0.97 * len(held_out)
    insults = lambda i: sum(w.lower().startswith(("blarg", "snorfel", "grumbolt")) for w in dict(rows)[i].split())
    severity = lambda low, high: np.mean([got[i].severity for i, _ in held_out if low <= insults(i) <= high])
    assert severity(0, 0) < severity(1, 2) < severity(4, 5)


def test_odd_texts_and_labels(spark):
    docs = table(spark, odd_rows() + [(None, "x")])
    none = fit_toxicity(docs, spark.createDataFrame([(4, None), (None, 1)], "doc_id long, toxic int"))
    graded = grade_toxicity(docs, none)
    assert graded.columns == [*docs.columns, "severity", "toxic"]
    assert graded.count() == len(odd_rows()) + 1 and graded.filter("toxic or severity != 0").count() == 0
    assert grade_toxicity(docs.filter(F.lit(False)), none).count() == 0


def test_ordinal_fit_recovers_order():
    x = np.arange(9).repeat(50)
    grades = np.clip(x // 3, 0, 2)
    weights, thresholds = fit_ordinal(np.arange(len(x)), x, grades, 9)
    assert thresholds[0] < thresholds[1]
    predicted = (weights[x][:, None] > thresholds[None, :]).sum(axis=1)
    assert (predicted == grades).mean() > 0.95


def test_every_telling_word_is_learned(spark):
    """1,500 made-up insults, each in twelve texts only."""
    insults = lambda i: [f"vex{w}" for w in range(i % 250 * 6, i % 250 * 6 + 6)] if i % 2 else []
    rows = [(i, " ".join([prose(i, 8), *insults(i), *(w + "x" for w in insults(i))])) for i in range(3000)]
    model = fit_toxicity(table(spark, rows), spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic int"))
    used = {w.encode() for i, _ in rows for w in insults(i)}
    used |= {w + b"x" for w in used}
    assert len(used) == 1500 and used <= set(model.weights)
