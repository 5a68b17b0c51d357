"""Helpers the corpus operators share: reading tables, pinning intermediate results, word splitting."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_root, scratch_path
from strata.sources.parquet import table_path

# Words are maximal runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def pinned(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so later reads agree.

    Spark removes the files with the DataFrame when its checkpoint cleaning is on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Smaller than a checkpoint, and Spark knows the size of what it reads back when it plans joins.
    The shuffle files behind it go as soon as it is written.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, label)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give the system back what earlier tasks of this Python worker have freed."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def count_words(text: Column) -> Column:
    """Number of words of a text; zero for null. Each word becomes one character, which is counted."""
    marks = F.regexp_replace(F.coalesce(text, F.lit("")), rf"[\x20\x09-\x0D]*+{WORD}+", "x")
    return F.length(F.regexp_replace(marks, r"[\x20\x09-\x0D]+$", "")).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """The first ``n`` words of a text with the white space before and after them."""
    words = F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*+{WORD}+[\x20\x09-\x0D]*+"), F.lit(0))
    return F.array_join(F.slice(words, F.lit(1), n.cast("int")), "")
