"""Exact deduplication by sorting documents by content.

Sampled splitters range-partition the documents by normalised content, each partition is sorted
(spilling to disk as needed), and equal texts end up next to each other, where whole texts are
compared. The sort key is the first bytes of the normalised text, then its digest, then the id:
splitters stay small however long the texts are, and a group of copies that holds a large share of
all rows is spread over many partitions. Runs that touch a partition border are joined up
afterwards from one row per run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from strata.llm.shared import pinned, table, written

KEY_BYTES = 32


def normalised(texts: pa.Array) -> pa.Array:
    """Texts with A-Z in lower case and null as empty."""
    return pc.ascii_lower(pc.fill_null(texts, ""))


def content_runs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    partitions: int | None = None,
) -> DataFrame:
    """One row per group of equal texts and partition: ``row, text_sha256, members, edge, edge_text``.

    ``row`` is the whole first row of the run in id order (``keep`` says from which end), ``members``
    the ids of all its rows. ``edge`` numbers the runs at partition borders, which may continue in
    other partitions; ``edge_text`` is their text.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    id_type = docs.schema[id_col].dataType
    rows = docs.select(F.struct("*").alias("row"))
    keyed_schema = StructType(
        [*rows.schema.fields, StructField("head", BinaryType()), StructField("text_sha256", StringType())]
    )
    runs_schema = StructType(
        [
            *rows.schema.fields,
            StructField("text_sha256", StringType()),
            StructField("members", ArrayType(id_type)),
            StructField("edge", LongType()),
            StructField("edge_text", StringType()),
        ]
    )

    def with_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column(0)
            raw = normalised(row.field(text_col)).cast(pa.binary())
            digests = [hashlib.sha256(x.as_buffer()).hexdigest() for x in raw]
            yield pa.RecordBatch.from_arrays(
                [row, pc.binary_slice(raw, 0, KEY_BYTES), pa.array(digests, pa.string())],
                ["row", "head", "text_sha256"],
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge = 2 * TaskContext.get().partitionId()
        first = True
        held = None  # the last run so far: its first row, text and ids; it may go on in the next batch

        def release(last: bool) -> pa.RecordBatch:
            row, text, digest, ids = held
            members = pa.ListArray.from_arrays([0, sum(map(len, ids))], pa.concat_arrays(ids))
            at_edge = first or last
            number = edge if first else edge + 1
            return pa.RecordBatch.from_arrays(
                [
                    row,
                    digest,
                    members,
                    pa.array([number if at_edge else None], pa.int64()),
                    text if at_edge else pa.nulls(1, pa.string()),
                ],
                names=runs_schema.names,
            )

        for batch in batches:
            n = len(batch)
            if not n:
                continue
            row, digest = batch.column(0), batch.column(2)
            ids, text = row.field(id_col), normalised(row.field(text_col))
            differs = pc.not_equal(text.slice(1), text.slice(0, n - 1)).to_numpy(zero_copy_only=False)
            starts = np.concatenate([[0], np.flatnonzero(differs) + 1, [n]])
            if held and held[1].equals(text.slice(0, 1)):
                held[3].append(ids.slice(0, starts[1]))
                starts = starts[1:]
            if len(starts) == 1:
                continue
            if held:
                yield release(last=False)
                first = False
            if len(starts) > 2 and first:  # the first run of a partition is an edge, so it goes alone
                held = _run(row, text, digest, ids, starts[0], starts[1])
                yield release(last=False)
                first, starts = False, starts[1:]
            if len(starts) > 2:
                heads = pa.array(starts[:-2])
                inside = ids.slice(starts[0], starts[-2] - starts[0])
                offsets = pa.array((starts[:-1] - starts[0]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        row.take(heads),
                        digest.take(heads),
                        pa.ListArray.from_arrays(offsets, inside),
                        pa.nulls(len(heads), pa.int64()),
                        pa.nulls(len(heads), pa.string()),
                    ],
                    names=runs_schema.names,
                )
            held = _run(row, text, digest, ids, starts[-2], starts[-1])
        if held:
            yield release(last=True)

    row_id = F.col("row")[id_col]
    order = row_id.asc_nulls_last() if keep == "smallest" else row_id.desc_nulls_last()
    key = [F.col("head"), F.col("text_sha256"), order]
    keyed = rows.mapInArrow(with_key, keyed_schema)
    n = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keyed.repartitionByRange(n, *key).sortWithinPartitions(*key).mapInArrow(compare, runs_schema)


def _run(row, text, digest, ids, start: int, end: int):
    """A run's first row, text and digest (copied, so that the batch can go) and its ids."""
    one = pa.array([start])
    return row.take(one), text.take(one), digest.take(one), [ids.take(pa.array(np.arange(start, end)))]


def joined_edges(runs: DataFrame, keep: str) -> DataFrame:
    """For each run at a partition border: the first such run of its text, the id kept, all rows.

    Holds two rows per partition at most.
    """
    keeper = F.min("keeper") if keep == "smallest" else F.max("keeper")
    return (
        runs.where("edge is not null")
        .select("edge_text", "edge", F.size("members").alias("n"), F.col("members")[0].alias("keeper"))
        .groupBy("edge_text")
        .agg(
            keeper.alias("edge_keep_id"),
            F.sum("n").alias("edge_size"),
            F.min("edge").alias("first_edge"),
            F.collect_list("edge").alias("edges"),
        )
        .select(F.explode("edges").alias("edge"), "first_edge", "edge_keep_id", "edge_size")
    )


def exact_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """One row per document: ``<id_col>, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Of equal texts the
    row with the smallest (or largest) id is kept; rows without an id come last. Of rows that repeat
    with their id, exactly one is kept. An empty table gives an empty result.
    """
    runs = content_runs(docs.select(id_col, text_col), id_col, text_col, keep)
    runs = pinned(runs.drop("row"))  # sampled splitters differ between runs of a plan
    whole = runs.join(F.broadcast(joined_edges(runs, keep)), "edge", "left")
    return whole.select(
        F.posexplode("members").alias("place", id_col),
        F.coalesce("edge_keep_id", F.col("members")[0]).alias("keep_id"),
        F.coalesce("edge_size", F.size("members")).cast("long").alias("group_size"),
        F.coalesce(F.col("edge") == F.col("first_edge"), F.lit(True)).alias("leads"),
        "text_sha256",
    ).select(id_col, "keep_id", "group_size", (F.col("leads") & (F.col("place") == 0)).alias("kept"), "text_sha256")


def drop_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """``docs`` with one whole row of each group of equal texts, chosen as in ``exact_groups``."""
    runs = written(content_runs(docs, id_col, text_col, keep), "content-runs")
    edges = joined_edges(runs, keep).where("edge <> first_edge").select("edge")
    return runs.join(F.broadcast(edges), "edge", "left_anti").select("row.*")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts over all documents, keeping the newest (largest) id of each."""
    return exact_groups(table(spark, tables_dir, "documents"), keep="largest")
