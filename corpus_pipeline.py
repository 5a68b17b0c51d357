"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it left, as written to shared storage, so a stage
that fails can be run again by itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.exact_dedup import drop_exact_copies
from strata.llm.mixing import drawn_documents, mix_sources
from strata.llm.near_dedup import near_duplicates
from strata.llm.packing import pack_documents
from strata.llm.shared import table, written
from strata.llm.toxicity import fit_examples, held_out, score_documents


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    known, index = fit_examples(docs, table(spark, tables_dir, "labels"), ~held_out())
    return score_documents(docs, known, index).where("score < 0.5").select("row.*")


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The newest document of each group of equal texts."""
    return drop_exact_copies(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the standard mix of sources takes them, in shuffled order."""
    return drawn_documents(mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of 2,048 tokens, one row per piece with its token ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(docs, path, with_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
