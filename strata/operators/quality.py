"""Data-quality checks and profiles. Each check returns the DataFrame of rows to inspect, so a
check can be shown, counted, or written to a quarantine table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, IntegerType, LongType, StringType

from strata.functions.cleanse import col, match_key
from strata.operators.dimensional import BROADCAST_MAX_ROWS, broadcast_if_small

# log2 of the bucket count of the HLL sketches behind approximate distinct counts: 2^16 buckets
# give a relative standard error of about 0.4%.
SKETCH_LG_K = 16


def find_untrimmed(df: DataFrame, columns: Sequence[str], leading_only: bool = False) -> DataFrame:
    """Rows where any of ``columns`` differs from its U+0020-trimmed form (byte-exact; NULL never
    differs)."""
    trim = F.ltrim if leading_only else F.trim
    cond = reduce(lambda a, b: a | b, [trim(F.col(c)) != F.col(c) for c in columns])
    return df.filter(cond)


def find_nonpositive_or_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose measure is NULL, zero or negative."""
    c = F.col(column)
    return df.filter(c.isNull() | (c <= 0))


def find_prefixed(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose raw key starts with ``prefix`` in any case; nothing is trimmed first."""
    c = F.col(column)
    return df.filter(F.upper(F.substr(c, F.lit(1), F.lit(len(prefix)))) == prefix.upper())


def find_future_dates(df: DataFrame, column: str, as_of: dt.date) -> DataFrame:
    """Rows whose date lies after ``as_of``."""
    return df.filter(F.col(column) > F.lit(as_of))


def preview_change(df: DataFrame, keep: Sequence[str], changes: Mapping[str, Column]) -> DataFrame:
    """Raw columns ``keep`` beside cleaned values ``changes`` (name -> expression), one row per
    input row, without writing anything."""
    return df.select(*keep, *[expr.alias(name) for name, expr in changes.items()])


def key_violations(df: DataFrame, key: Column | str, name: str | None = None) -> DataFrame:
    """Keys that repeat, and the NULL key whatever its count: ``(key, count_id)``.

    Counting is aggregated map-side, so a key holding a large share of the rows costs no more
    than any other.
    """
    k = col(key)
    name = name or (key if isinstance(key, str) else "key")
    return (
        df.groupBy(k.alias(name))
        .agg(F.count(F.lit(1)).alias("count_id"))
        .filter((F.col("count_id") > 1) | F.col(name).isNull())
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct raw values of a column, compared byte for byte, NULL included."""
    return df.select(column).distinct()


def match_on_key(
    left: DataFrame,
    right: DataFrame,
    left_key: Column,
    right_key: Column,
    how: str = "inner",
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``left`` to ``right`` on text keys compared ignoring case and trailing spaces.

    ``right`` is broadcast when it is checked to be small; otherwise both sides are shuffled on
    the key and adaptive execution splits skewed partitions. NULL keys never match.
    """
    lk, rk = "__strata_lk", "__strata_rk"
    r = broadcast_if_small(right.withColumn(rk, match_key(right_key)), max_broadcast_rows)
    joined = left.withColumn(lk, match_key(left_key)).join(r, F.col(lk) == F.col(rk), how)
    return joined.drop(lk, rk) if how not in ("left_anti", "left_semi") else joined.drop(lk)


def without_match(
    left: DataFrame,
    right_keys: DataFrame,
    left_key: Column,
    right_key: Column,
) -> DataFrame:
    """Rows of ``left`` whose key (compared ignoring case and trailing spaces) matches no key of
    ``right_keys``; a NULL key never matches, so such rows are kept.

    The right keys are reduced to distinct values map-side; adaptive execution then broadcasts
    them if the materialised set turns out small, and otherwise splits skewed left partitions.
    """
    keys = right_keys.select(match_key(right_key).alias("__strata_rk")).distinct()
    lk = "__strata_lk"
    return (
        left.withColumn(lk, match_key(left_key))
        .join(keys, F.col(lk) == F.col("__strata_rk"), "left_anti")
        .drop(lk)
    )


def count_checks(checks: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named check: ``(check_name, violations)``, computed in one job."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("check_name"), F.col("violations").cast("long")
        )
        for name, df in checks.items()
    ]
    return reduce(DataFrame.unionByName, frames)


def _sketchable(df: DataFrame, c: str) -> Column:
    """A column in a form the HLL sketch accepts, keeping distinct values distinct."""
    t = df.schema[c].dataType
    if isinstance(t, StringType):
        # The sketch skips empty strings; a constant prefix keeps values distinct and counts ''.
        return F.concat(F.lit("#"), F.col(c))
    if isinstance(t, BinaryType):
        return F.concat(F.lit(b"#"), F.col(c))
    if isinstance(t, (IntegerType, LongType)):
        return F.col(c)
    if isinstance(t, DateType):
        return F.unix_date(F.col(c))
    return F.col(c).cast("string")


def column_profile(df: DataFrame, table_name: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One row per column: ``(table_name, column_name, row_count, null_count, approx_distinct)``.

    One aggregation per table; every statistic is a mergeable partial aggregate (counts and HLL
    sketches kept as one compact binary buffer each), so each task shuffles one small row.
    ``approx_distinct`` counts distinct non-NULL values, text compared byte for byte.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.col(c)).alias(f"__n{i}"))
        sketch = F.hll_sketch_agg(_sketchable(df, c), lg_k)
        aggs.append(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias(f"__d{i}"))
    stats = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', __n{i}, __d{i}" for i, c in enumerate(cols))
    return stats.selectExpr(
        f"'{table_name}' AS table_name", "__rows",
        f"stack({len(cols)}, {pairs}) AS (column_name, non_null, approx_distinct)",
    ).select(
        "table_name",
        "column_name",
        F.col("__rows").cast("long").alias("row_count"),
        (F.col("__rows") - F.col("non_null")).cast("long").alias("null_count"),
        F.col("approx_distinct").cast("long").alias("approx_distinct"),
    )


def match_products_to_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product versions with every category whose id equals the derived category id (characters
    1-5 of the raw key, '-' as '_'), ignoring case and trailing spaces: a check that derived ids
    find their category."""
    from strata.functions.cleanse import key_head

    p = products.withColumn("cat_id", key_head("prd_key"))
    return match_on_key(p, categories, F.col("cat_id"), F.col("id"))


def match_products_to_sales(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Every (product version, order line) pair whose product number (characters 7 onward of the
    raw key) equals the line's product, ignoring case and trailing spaces; many to many."""
    from strata.functions.cleanse import key_tail

    p = products.withColumn("__strata_number", key_tail("prd_key"))
    return match_on_key(sales, p, F.col("sls_prd_key"), F.col("__strata_number")).drop("__strata_number")
