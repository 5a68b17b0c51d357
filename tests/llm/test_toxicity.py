"""Toxicity: nearest examples against brute force, odd texts, and scores of held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from strata.llm.toxicity import fit_examples, score_documents, toxicity_scores

SCHEMA = "doc_id long, text string, score double, evidence string"


def random_texts(n, seed=3):
    """Texts whose words are very common to very rare."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = [f"{letters[i % 26]}{letters[i // 26 % 26]}{letters[i // 676]}ord" for i in range(3000)]
    return [" ".join(words[int(3000 * rng.random() ** 4)] for _ in range(rng.randrange(5, 80))) for _ in range(n)]


def test_nearest_examples_equal_brute_force(spark):
    texts = random_texts(700)
    docs = spark.createDataFrame([(i, t, 0.5, "x") for i, t in enumerate(texts)], SCHEMA)
    labels = docs.where("doc_id < 600").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    known, index = fit_examples(docs, labels)

    def vector(text):
        out = np.zeros(len(known.terms))
        _, term, count = known.count(pa.array([text]))
        out[term] = (1 + np.log(count)) * index.weight[term]
        return out / np.linalg.norm(out)

    examples = np.array([vector(texts[i]) for i in np.sort(index.ids)])
    scored = {r.row.doc_id: r for r in score_documents(docs, known, index, neighbours=7).collect()}
    assert len(index.ids) == 600 and len(scored) == 700
    for i in range(700):
        cosine = dict(zip(np.sort(index.ids).tolist(), examples @ vector(texts[i])))
        found = [cosine[e] for e in scored[i].evidence]
        assert np.allclose(found, sorted(cosine.values(), reverse=True)[:7], atol=1e-4)


def test_odd_texts_are_scored(spark):
    texts = [*random_texts(50), None, "", "12 !?", " ".join(random_texts(3000)), "unseen", None]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)] + [(None, texts[0], None, None)], SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") % 7).cast("int").alias("toxic"))  # 2 to 6 are no labels
    scored = score_documents(docs, *fit_examples(docs, labels)).collect()
    assert len(scored) == len(texts) + 1
    assert all(0 <= r.score <= 1 for r in scored)
    assert len({r.score for r in scored if not r.evidence}) == 1


def test_scores_of_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"  # smaller ones hold out too few toxic documents
    scores = toxicity_scores(spark, tables)
    assert scores.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
    assert scores.count() == spark.read.parquet(f"{tables}/documents.parquet").count()
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("toxic is not null")
    rows = scores.where("held_out").join(labels, "doc_id").select("score", "predicted", "toxic").collect()
    score, toxic = np.array([r.score for r in rows]), np.array([r.toxic for r in rows])
    assert all(r.predicted == (r.score >= 0.5) for r in rows)
    assert (score[toxic == 1] >= 0.5).mean() >= 0.8 and (score[toxic == 0] < 0.5).mean() >= 0.99
    # Calibrated: the mean squared error is far below that of the base rate, and the mean score is near the rate.
    assert ((score - toxic) ** 2).mean() < toxic.var() / 3
    assert abs(score.mean() - toxic.mean()) < 0.03
