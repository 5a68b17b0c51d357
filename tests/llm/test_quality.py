"""The quality discriminant on held-out labels, and on labels that teach nothing."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from strata.llm.quality import STATISTICS, Discriminant, document_quality, fit_quality, quality_score, text_statistics
from strata.llm.shared import table

DOCS, LABELS = "doc_id long, text string, score string", "doc_id long, quality int"


def test_held_out_documents_are_told_apart(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    scored = document_quality(spark, path)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    assert scored.count() == table(spark, path, "documents").count()
    counts = scored.where("held_out").join(table(spark, path, "labels"), "doc_id").groupBy("quality").agg(F.avg("predicted")).collect()
    rates = dict(map(tuple, counts))
    assert rates[0] < 0.02 and rates[1] > 0.98


def test_scores_follow_the_normal_densities():
    draw = np.random.default_rng(1)
    bad, good = draw.normal(size=(4_000, 3)) * [1, 3, 1], draw.normal(size=(4_000, 3)) + [2, 0, 0]
    moments = [(len(x), x.mean(axis=0), np.cov(x.T, bias=True)) for x in (bad, good)]
    model = Discriminant.of([m[0] for m in moments], *(np.array([m[i] for m in moments]) for i in (1, 2)))
    scores = model.score(np.array([[3.0, 0, 0], [-2.0, 6, 0], [1.0, 0, 0]]))
    assert scores[0] > 0.8 and scores[1] < 0.05 and scores[1] < scores[2] < scores[0]


def test_odd_texts_and_labels(spark):
    # Texts made up for the test.
    docs = spark.createDataFrame([(1, None, ""), (2, "", ""), (3, "word " * 300_000, ""), (4, "Fine text.", ""), (4, "Fine text.", "")], DOCS)
    for labels, want in (([], 0.5), ([(1, None), (4, 7)], 0.5), ([(4, 1)], 1.0), ([(4, 0)], 0.0)):
        model = fit_quality(docs, spark.createDataFrame(labels, LABELS), F.lit(True))
        assert {r[0] for r in docs.select(quality_score(model, "text")).collect()} == {want}
    model = fit_quality(docs, spark.createDataFrame([(3, 0), (4, 1), (2, 1)], LABELS), F.lit(True))
    scores = [r[0] for r in docs.orderBy("doc_id").select(quality_score(model, "text")).collect()]
    assert scores[0] == scores[1] and scores[3] == scores[4] > 0.5 > scores[2] and all(0 <= s <= 1 for s in scores)
    assert docs.limit(0).select(quality_score(model, "text")).collect() == []


def test_statistics_are_finite_for_any_text():
    for text in (None, "", " ", "\n\n", "a", "||| ***", " ", "A" * 100_000):
        assert len(text_statistics(text)) == len(STATISTICS) and np.isfinite(text_statistics(text)).all()
