"""Removing long strings that repeat anywhere in a corpus, with a family of suffix arrays.

The index is a family of sorted suffix tables, each twice the size of the next. A new batch of
documents gets its own table, is scanned against the existing ones for common beginnings, and
tables of equal size are merged, so every suffix is rewritten only a logarithmic number of times.

Not every suffix is kept: of all 64-byte strings inside a window of the least match length, the one
with the smallest hash marks the suffix that stands for the window. Equal windows choose the same
mark wherever they lie, so no match of that length is missed, while the tables hold about one suffix
in 170. Suffixes are ordered by the fingerprint of their beginning, which also puts equal ones next
to each other.

Suffixes with a common beginning then lead to the exact matches: first whole blocks of windows are
compared, then single windows where a match begins or ends inside a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.hashing import SubstringHashes
from strata.llm.shared import table, written

MATCH_BYTES = 400
MARK_BYTES = 64
BLOCK = 64
BATCHES = 4
STRETCH = 2_000_000


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def marked_suffixes(data: np.ndarray, length: int) -> np.ndarray:
    """Rows ``fingerprint, mark, first window, last window``: the suffix that stands for each window.

    A window is a run of ``length`` bytes, named by its start.
    """
    found = [np.zeros((0, 4), np.int64)]
    for at in range(0, len(data) - length + 1, STRETCH):
        part = data[at : at + STRETCH + length - 1]
        start = np.arange(len(part) - MARK_BYTES + 1)
        prints = SubstringHashes(part).of(start, start + MARK_BYTES)
        # The place in the low bits makes the leftmost of equal strings the smallest.
        ranked = (prints & np.uint64(0xFFFFFFFF00000000)) | start.astype(np.uint64)
        mark = (sliding_minimum(ranked, length - MARK_BYTES + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(mark, prepend=-1))
        last = np.r_[first[1:], len(mark)] - 1
        mark = mark[first]
        found.append(np.c_[prints[mark].view(np.int64), mark + at, first + at, last + at])
    return np.concatenate(found)


class SuffixTables:
    """The index: sorted tables of marked suffixes (``fingerprint`` and where they lie)."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Add a batch; returns fingerprints it has in common with itself or with earlier batches."""
        new = written(suffixes.sort("fingerprint"), "suffixes")
        common = new.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1").select("fingerprint")
        for _, level in self.levels:
            common = common.union(new.select("fingerprint").join(level, "fingerprint", "left_semi"))
        common = written(common.distinct(), "common-suffixes")
        size = 1
        while self.levels and self.levels[-1][0] == size:
            new = written(self.levels.pop()[1].union(new).sort("fingerprint"), "suffixes")
            size *= 2
        self.levels.append((size, new))
        return common

    def find(self, fingerprints: DataFrame) -> DataFrame:
        """All suffixes with one of the given fingerprints."""
        parts = [level.join(fingerprints, "fingerprint", "left_semi") for _, level in self.levels]
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.union(part)
        return whole


def _arrow(df: DataFrame, function, schema: str) -> DataFrame:
    """Apply ``function(id scalar, data, ranges)`` to each row ``id, text, ranges``; it returns int64 rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, counts = [], []
            for i in range(len(batch)):
                data = np.frombuffer(pc.fill_null(batch.column(1), "")[i].as_buffer() or b"", np.uint8)
                spans = np.array([list(r.values()) for r in batch.column(2)[i].as_py()], np.int64)
                rows.append(function(data, spans))
                counts.append(len(rows[-1]))
            if rows:
                ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), counts)))
                values = np.concatenate(rows)
                columns = [pa.array(np.ascontiguousarray(values[:, i])) for i in range(values.shape[1])]
                yield pa.RecordBatch.from_arrays([ids, *columns], names)

    names = ["id", *[c.split()[0] for c in schema.split(",")]]
    id_type = df.schema["id"].dataType.simpleString()
    return df.mapInArrow(run, f"id {id_type}, {schema}")


def _blocks(length: int):
    """Blocks of windows, counted from their mark: what all windows share, and what they cover together."""
    def blocks(data: np.ndarray, runs: np.ndarray) -> np.ndarray:
        mark, first, last = runs.T
        low, high = (first - mark) // BLOCK, (last - mark) // BLOCK
        n = high - low + 1
        run = np.repeat(np.arange(len(runs)), n)
        base = mark[run] + BLOCK * (low[run] + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
        first, last = np.maximum(base, first[run]), np.minimum(base + BLOCK - 1, last[run])
        # Marks a multiple of the block size apart have blocks in common, which count once.
        order = np.argsort(base, kind="stable")
        base, at = np.unique(base[order], return_index=True)
        first, last = np.minimum.reduceat(first[order], at), np.maximum.reduceat(last[order], at)
        hashes = SubstringHashes(data)
        core = hashes.of(base + BLOCK - 1, base + length).view(np.int64)
        inside = (base >= 0) & (base + BLOCK - 1 + length <= len(data))
        whole = np.zeros(len(base), np.int64)
        whole[inside] = hashes.of(base[inside], base[inside] + BLOCK - 1 + length).view(np.int64)
        return np.c_[core, whole, base, first, last]

    return blocks


def _windows(length: int):
    def windows(data: np.ndarray, spans: np.ndarray) -> np.ndarray:
        start = np.unique(np.concatenate([np.arange(a, b + 1) for a, b in spans]))
        return np.c_[SubstringHashes(data).of(start, start + length).view(np.int64), start]

    return windows


def repeated_spans(docs: DataFrame, length: int, batches: int) -> DataFrame:
    """``id, spans``: where strings of ``length`` bytes lie that also start elsewhere (may overlap)."""
    def mark(data: np.ndarray, _: np.ndarray) -> np.ndarray:
        return marked_suffixes(data, length)

    nothing = F.expr("cast(array() as array<struct<a: bigint>>)")
    index, common = SuffixTables(), None
    for number in range(batches):
        batch = docs.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == number).select("id", "text", nothing.alias("ranges"))
        found = index.add(_arrow(batch, mark, "fingerprint long, mark long, first long, last long"))
        common = found if common is None else common.union(found)
    runs = index.find(common.distinct()).groupBy("id").agg(F.collect_list(F.struct("mark", "first", "last")).alias("ranges"))
    texts = written(docs.join(runs, "id").select("id", "text", "ranges"), "texts-with-matches")

    blocks = written(_arrow(texts, _blocks(length), "core long, whole long, base long, low long, high long"), "match-blocks")
    place = F.struct("id", "base")
    whole = blocks.where("whole <> 0").groupBy("whole").agg(F.count("*").alias("n"), F.min(place).alias("witness"))
    blocks = blocks.join(whole.where("n > 1").select("whole", "witness"), "whole", "left")
    blocks = blocks.withColumns({"same": F.col("witness").isNotNull(), "speaks": F.coalesce(F.col("witness") == place, F.lit(True))})
    blocks = written(blocks.drop("whole", "witness"), "match-blocks")
    # Blocks that repeat as a whole are settled. Of each kind of them one is still looked at window by
    # window, for those that share only some of its windows.
    open_ = blocks.groupBy("core").agg(F.count("*").alias("n"), F.min("same").alias("done")).where("n > 1 and not done")
    open_ = blocks.where("speaks").join(open_.select("core"), "core", "left_semi")
    open_ = open_.groupBy("id").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    windows = written(_arrow(texts.select("id", "text").join(open_, "id"), _windows(length), "print long, start long"), "match-windows")
    twice = windows.groupBy("print").agg(F.count("*").alias("n")).where("n > 1").select("print")
    spans = windows.join(twice, "print", "left_semi").select("id", "start", (F.col("start") + length).alias("end"))
    spans = spans.union(blocks.where("same").select("id", "base", F.col("base") + BLOCK - 1 + length))
    return spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def merged(spans: np.ndarray) -> np.ndarray:
    """Overlapping or touching ``start, end`` rows as maximal ones."""
    if not len(spans):
        return spans
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.flatnonzero(np.r_[True, spans[1:, 0] > reach[:-1]])
    return np.c_[spans[first, 0], reach[np.r_[first[1:], len(spans)] - 1]]


def remove_repeated_text(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = MATCH_BYTES, batches: int = BATCHES
) -> DataFrame:
    """One row per document: ``<id_col>, n_bytes, removed, kept_bytes``.

    ``removed`` lists the maximal byte ranges (``start, end``) covered by strings of ``length`` bytes that
    also start anywhere else, in this document or another; ``kept_bytes`` is what remains, which may
    cut characters. Null texts are empty. Ids must be unique and not null for matches to be told
    apart; an empty table gives an empty result.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    spans = written(repeated_spans(source, length, batches), "repeated-spans")

    def cut(batches_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_:
            removed, kept = [], []
            for text, found in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
                data = text.as_py()
                ranges = merged(np.array([(s["start"], s["end"]) for s in found.as_py() or ()], np.int64).reshape(-1, 2))
                border = [0, *ranges.ravel().tolist(), len(data)]
                removed.append([{"start": a, "end": b} for a, b in ranges.tolist()])
                kept.append(b"".join(data[a:b] for a, b in zip(border[::2], border[1::2])))
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            size = pc.binary_length(batch.column(1)).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), size, pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())],
                [id_col, "n_bytes", "removed", "kept_bytes"],
            )

    id_type = source.schema["id"].dataType.simpleString()
    return source.join(spans, "id", "left").mapInArrow(
        cut, f"`{id_col}` {id_type}, n_bytes long, removed array<struct<start: long, end: long>>, kept_bytes binary"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing every repeated string of 400 bytes takes from each document, with a digest of the rest."""
    return remove_repeated_text(table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
