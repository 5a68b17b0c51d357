"""Window operators and dimensional joins: newest record per key, version validity, surrogate
keys and key resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.cleanse import col
from strata.session import scratch_path

# Joins broadcast a side only when it has at most this many rows (checked, not estimated).
BROADCAST_MAX_ROWS = 1_000_000

# A window partitioned by key sorts each key group in one task; groups above this many rows use
# the positional method instead (see ``rebuild_validity``).
WINDOW_GROUP_MAX_ROWS = 1_000_000

PART, IDX = "__strata_part", "__strata_idx"


def asc_first(c: Column | str) -> Column:
    return col(c).asc_nulls_first()


def keep_latest(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Column | str,
    tie_break: Sequence[Column | str] = (),
) -> DataFrame:
    """Keep one whole row per key: the latest ``order_by`` (NULL ranks lowest), then the smallest
    ``tie_break`` values (NULL first). Values are never mixed across rows.

    Spark plans the rank-1 filter as a window group limit on both sides of the shuffle, so each
    map task forwards at most one row per key: a key holding a large share of the rows is reduced
    before it is shuffled.
    """
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(
        col(order_by).desc_nulls_last(), *[asc_first(t) for t in tie_break]
    )
    rn = "__strata_rank"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def rebuild_validity(
    df: DataFrame,
    keys: Sequence[Column | str],
    start: str,
    end: str,
    tie_break: Sequence[Column | str] = (),
    max_group_rows: int = WINDOW_GROUP_MAX_ROWS,
) -> DataFrame:
    """Replace ``end`` by the day before the next version's ``start``; NULL for the last version.

    Versions of one key are ordered by ``start`` (NULL first), then ``tie_break``; NULL keys form
    one group. The delivered end date is discarded.

    When every key has at most ``max_group_rows`` versions (a map-side aggregate tells), a window
    per key does the work. Otherwise ``rebuild_validity_by_position`` does, which never sorts one
    key's versions in a single task.
    """
    key_cols = [col(k) for k in keys]
    biggest = df.groupBy(*key_cols).count().agg(F.max("count")).collect()[0][0] or 0
    if biggest > max_group_rows:
        return rebuild_validity_by_position(df, keys, start, end, tie_break)
    w = Window.partitionBy(*key_cols).orderBy(asc_first(start), *[asc_first(t) for t in tie_break])
    return df.withColumn(end, F.date_sub(F.lead(F.col(start)).over(w), 1))


def rebuild_validity_by_position(
    df: DataFrame,
    keys: Sequence[Column | str],
    start: str,
    end: str,
    tie_break: Sequence[Column | str] = (),
) -> DataFrame:
    """``rebuild_validity`` for keys of any size.

    All rows are pinned in one global order (key, start, tie-breaks, then a random value so that
    even identical rows spread over partitions); each row's successor is the row at the next
    position, found by an equi-join on the unique position. A row whose successor has the same
    key ends the day before the successor's start.
    """
    spark = df.sparkSession
    key_names = [f"__strata_k{i}" for i in range(len(keys))]
    keyed = df.select(
        "*", *[col(k).alias(n) for k, n in zip(keys, key_names)], F.rand(7).alias("__strata_salt")
    )
    order = [*[asc_first(n) for n in key_names], asc_first(start),
             *[asc_first(t) for t in tie_break], F.col("__strata_salt")]
    stored, counts = pin_in_order(keyed, order, "versions")

    # Where the row after the last row of each partition lives: the next non-empty partition.
    nexts = [(p, n, counts[i + 1][0] if i + 1 < len(counts) else None) for i, (p, n) in enumerate(counts)]
    bounds = spark.createDataFrame(nexts, f"{PART} long, __strata_n long, __strata_next long")
    last_in_part = F.col(IDX) + 1 >= F.col("__strata_n")
    current = stored.join(F.broadcast(bounds), PART).select(
        "*",
        F.when(last_in_part, F.col("__strata_next")).otherwise(F.col(PART)).alias("__strata_np"),
        F.when(last_in_part, F.lit(0)).otherwise(F.col(IDX) + 1).alias("__strata_ni"),
    )
    successor = stored.select(
        F.col(PART).alias("__strata_sp"), F.col(IDX).alias("__strata_si"),
        F.col(start).alias("__strata_next_start"),
        *[F.col(n).alias(f"{n}_s") for n in key_names],
    )
    joined = current.join(
        successor,
        (F.col("__strata_np") == F.col("__strata_sp")) & (F.col("__strata_ni") == F.col("__strata_si")),
        "left",
    )
    same_key = F.lit(True)
    for n in key_names:
        same_key = same_key & F.col(n).eqNullSafe(F.col(f"{n}_s"))
    new_end = F.when(same_key, F.date_sub(F.col("__strata_next_start"), 1))
    return joined.select(*[new_end.alias(c) if c == end else F.col(c) for c in df.columns])


def pin_in_order(df: DataFrame, order: Sequence[Column], label: str) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Sort ``df`` globally by ``order`` across many partitions and pin the result.

    Rows are range-partitioned on the ordering and sorted within each partition; each row gets
    its partition (``__strata_part``) and its position within it (``__strata_idx``). The result is
    written once under the checkpoint folder, which fixes the sampled range bounds (two
    evaluations could otherwise disagree) and survives the loss of an executor. Returns the
    stored rows and ``(partition, row count)`` for each non-empty partition, in order: one small
    row per partition, bounded by the partition count rather than by the data.
    """
    spark = df.sparkSession
    pid = F.spark_partition_id().cast("long")
    numbered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(PART, pid)
        .withColumn(IDX, F.monotonically_increasing_id() - F.shiftleft(pid, 33))
    )
    path = scratch_path(spark, label)
    numbered.write.parquet(path)
    stored = spark.read.parquet(path)
    counts = sorted((r[0], r[1]) for r in stored.groupBy(PART).agg(F.count(F.lit(1))).collect())
    return stored, counts


def assign_surrogate_key(df: DataFrame, name: str, order_by: Sequence[Column | str]) -> DataFrame:
    """Number all rows 1..N by ``order_by`` (ascending, NULL first), as a first column ``name``.

    Gives the same keys as ``row_number()`` over a global window, without sending every row to one
    task: the rows are pinned in global order (``pin_in_order``), and a row's key is its position
    within its partition plus the row count of all earlier partitions, taken from a broadcast
    table with one row per partition.

    Rows equal on every ordering column get consecutive keys in arbitrary order (and may spread
    over several partitions), so pass enough columns to make the order total where that matters.
    """
    spark = df.sparkSession
    # A random last sort key lets range partitioning split rows equal on every ordering column;
    # such rows are interchangeable, so any order among them gives the same numbered rows.
    salted = df.withColumn("__strata_salt", F.rand(11))
    order = [asc_first(c) for c in order_by] + [F.col("__strata_salt")]
    stored, counts = pin_in_order(salted, order, "keys")
    offsets, running = [], 0
    for p, n in counts:
        offsets.append((p, running))
        running += n
    offset_table = spark.createDataFrame(offsets, f"{PART} long, __strata_offset long")
    key = (F.col("__strata_offset") + F.col(IDX) + F.lit(1)).cast("long").alias(name)
    return stored.join(F.broadcast(offset_table), PART).select(key, *[F.col(c) for c in df.columns])


def share_bounds(df: DataFrame, value: str, parts: int) -> list:
    """For k = 1 .. ``parts`` - 1, the least value with at least k of ``parts`` shares of all rows strictly
    below it; NULL counts as lowest. None where no value has so many below.

    The rows are counted by value, the values put in order across partitions, and the counts before
    each one added up within its partition and over the earlier ones, so no task sees all values.
    """
    counted = df.groupBy(value).agg(F.count("*").alias("__strata_rows"))
    stored, _ = pin_in_order(counted, [asc_first(value)], "values")
    totals = sorted(map(tuple, stored.groupBy(PART).agg(F.sum("__strata_rows")).collect()))  # one row per partition
    offsets, total = [], 0
    for part, n in totals:
        offsets.append((part, total))
        total += n
    earlier = Window.partitionBy(PART).orderBy(IDX).rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("__strata_rows").over(earlier), F.lit(0)) + F.col("__strata_offset")
    placed = stored.join(F.broadcast(df.sparkSession.createDataFrame(offsets, f"{PART} long, __strata_offset long")), PART)
    bounds = placed.select(value, below.alias("__strata_below")).agg(
        *[F.min(F.when(F.col("__strata_below") * parts >= k * total, F.col(value))) for k in range(1, parts)])
    return list(bounds.first())


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The rows are counted where they lie. A larger side is left to the planner, which
    shuffles both sides and lets adaptive execution split skewed partitions.
    """
    small = df.count() <= max_rows
    return F.broadcast(df) if small else df


def resolve_surrogate_keys(
    fact: DataFrame,
    dim: DataFrame,
    condition_fact: Column,
    condition_dim: Column,
    surrogate: str,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Left-join ``fact`` to the ``surrogate`` key of ``dim`` and to the ``attributes`` of the same row;
    unmatched facts keep a NULL key and several matches multiply a fact row.

    ``condition_fact`` and ``condition_dim`` are the comparison forms of the natural key on each
    side. A dimension of checked small size is broadcast, so the fact table is not shuffled for it.
    """
    nk = "__strata_nk"
    keys = dim.select(condition_dim.alias(nk), surrogate, *attributes).filter(F.col(nk).isNotNull())
    return left_join_checked(fact, keys, condition_fact, F.col(nk), max_broadcast_rows).drop(nk)


def left_join_checked(
    left: DataFrame,
    right: DataFrame,
    left_key: Column,
    right_key: Column,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on ``left_key = right_key``: a broadcast join when ``right`` is
    checked to have at most ``max_broadcast_rows`` rows (``left`` is then not shuffled at all),
    otherwise a shuffled join that stays parallel when a key is hot on either side
    (``left_join_split_hot``)."""
    lk, rk = "__strata_lck", "__strata_rck"
    right_k = right.withColumn(rk, right_key)
    if right_k.count() <= max_broadcast_rows:
        joined = left.withColumn(lk, left_key).join(F.broadcast(right_k), F.col(lk) == F.col(rk), "left")
        return joined.drop(lk, rk)
    return left_join_split_hot(left, right, left_key, right_key)


def left_join_split_hot(
    left: DataFrame,
    right: DataFrame,
    left_key: Column,
    right_key: Column,
    max_key_rows: int | None = WINDOW_GROUP_MAX_ROWS,
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on ``left_key = right_key``, safe when one right key holds a
    large share of the right rows. NULL keys never match.

    Adaptive execution can split a skewed partition only on the side an outer join preserves, so
    a hot key on the right would be joined in one task. When some right key has more than
    ``max_key_rows`` rows (a map-side aggregate tells; None skips the check), the join is
    computed as an inner join, which adaptive execution may split on either side, plus the left
    rows without a match, found by an anti join against the distinct right keys (a hot key is
    reduced to one row before that shuffle). Otherwise it is a plain left join.
    """
    lk, rk = "__strata_ljk", "__strata_rjk"
    left_k = left.withColumn(lk, left_key)
    right_k = right.withColumn(rk, right_key)
    if max_key_rows is not None:
        biggest = (
            right_k.filter(F.col(rk).isNotNull()).groupBy(rk).count().agg(F.max("count")).collect()[0][0]
        ) or 0
        if biggest <= max_key_rows:
            return left_k.join(right_k, F.col(lk) == F.col(rk), "left").drop(lk, rk)
    matched = left_k.join(right_k, F.col(lk) == F.col(rk), "inner").drop(lk, rk)
    keys = right_k.select(rk).filter(F.col(rk).isNotNull()).distinct()
    unmatched = left_k.join(keys, F.col(lk) == F.col(rk), "left_anti").drop(lk)
    padding = [F.lit(None).cast(t).alias(c) for c, t in right.dtypes]
    return matched.unionByName(unmatched.select(*left.columns, *padding))


def enrich_from_sources(
    base: DataFrame, key: Column, sources: Sequence[tuple[DataFrame, Column]]
) -> DataFrame:
    """Left-join ``base`` to each source in turn where the source's key equals ``key``; a row
    without a match keeps NULLs and several matches multiply it. Sources must not share column
    names with ``base`` or with each other. Each join stays parallel when a source key is hot
    (``left_join_split_hot``)."""
    out = base
    for src, src_key in sources:
        out = left_join_split_hot(out, src, key, src_key)
    return out


def lookup_attributes(df: DataFrame, lookup: DataFrame, df_key: Column, lookup_key: Column,
                      max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left-join attributes from a lookup table; a miss leaves NULL attributes and a key listed
    twice multiplies the row. The lookup is broadcast when it is checked to be small."""
    return left_join_checked(df, lookup, df_key, lookup_key, max_broadcast_rows)
