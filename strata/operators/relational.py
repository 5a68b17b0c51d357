"""Projections, filters and previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import col, match_key


def project_rename(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Select, order and rename columns: ``{output_name: source column or expression}``."""
    return df.select(*[col(src).alias(out) for out, src in mapping.items()])


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose business key is NULL."""
    return df.dropna(subset=list(keys))


def lookup_by_key(df: DataFrame, column: str, value: object) -> DataFrame:
    """Every row for one key. Text keys compare ignoring case and trailing spaces."""
    if isinstance(value, str):
        return df.filter(match_key(column) == match_key(F.lit(value)))
    return df.filter(F.col(column) == F.lit(value))


def current_rows(df: DataFrame, end_col: str) -> DataFrame:
    """Keep open-ended versions (NULL end). Run after the validity dates are rebuilt."""
    return df.filter(F.col(end_col).isNull())


def preview_top(df: DataFrame, n: int = 10, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows: arbitrary ones, or the first by ``order_by`` when given."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def ensure_parallelism(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread ``df`` evenly over at least ``min_partitions`` partitions (default: the cluster's
    parallelism) when its scan yields fewer, so per-row work runs on every core.

    A scan of a large table already has more splits than cores, and is returned unchanged; only a
    table stored in too few splits (for example one Parquet row group) pays a round-robin shuffle.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
