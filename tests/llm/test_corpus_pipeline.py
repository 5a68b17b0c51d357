"""All stages of the corpus pipeline on a small folder of documents, and on an empty one."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm.shared import count_words, table

DOCS, LABELS = "doc_id long, text string, lang string, source string, n_chars long", "doc_id long, quality int, toxic int"


def folder(spark, path, docs, labels):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_stages_keep_clean_documents_and_drop_copies(spark, tmp_path):
    # Texts made up for the test.
    def text(i):
        return " ".join(f"word{(i * 37 + j * (i + 3)) % 997}" for j in range(60))

    docs = [(i, text(i), "en", f"s{i % 3}", 0) for i in range(60)]
    docs += [(100, text(1), "en", "s1", 0), (101, text(2) + " more", "en", "s2", 0), (102, None, None, None, None), (103, "", "en", "s0", 0)]
    labels = [(i, 1, 0) for i in range(60)]
    path = folder(spark, tmp_path, docs, labels)
    kept = table(spark, path, "documents")
    for name, stage in corpus_pipeline.STAGES:
        before, kept = kept, stage(spark, kept, path).checkpoint()
        if name != "packing":
            assert set(kept.columns) == set(before.columns)
        ids = {r.doc_id for r in kept.select("doc_id").distinct().collect()}
        if name == "toxicity":
            assert ids == {d[0] for d in docs}
        if name == "exact_dedup":
            assert 1 not in ids and {100, 2, 101} <= ids
        if name == "near_dedup":
            assert len(ids & {2, 101}) == 1 and {*range(3, 60), 100} <= ids
        if name == "mixing":
            words = before.agg(F.sum(count_words(F.col("text")))).first()[0]
            assert kept.agg(F.sum(count_words(F.col("text")))).first()[0] > words
    assert kept.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_no_documents_give_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder(spark, tmp_path, [], [])).collect() == []
