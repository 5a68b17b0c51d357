"""Packing tokenised documents into fixed-length training sequences.

Documents are tokenised once, cut at multiples of the sequence length, and the pieces dealt by hash
into random groups. Each group is packed on its own by first-fit decreasing: pieces go, longest
first, into the first sequence with room, which a tournament tree over the remaining capacities
finds in logarithmic time. Groups have the same expected size for any input, so no task holds more
than one group.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import release_memory, table

SEQUENCE_TOKENS = 2048
MARKER = "<|endoftext|>"
END_OF_TEXT = 1
DOCUMENTS_PER_GROUP = 4_000
# Documents whose token ids a task holds before it hands them on.
ROWS_AT_ONCE = 500

# The vocabulary's splitting pattern. Its look-ahead only matters where white space repeats; without
# it the pattern runs twice as fast.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PLAIN_PATTERN = PATTERN.replace(r"|\s+(?!\S)", "")
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
REPEATED_SPACE = re.compile(SPACE * 2)
# No token crosses from other characters into white space, so long texts are tokenised in stretches.
BORDER = re.compile(f"(?<!{SPACE})(?={SPACE})")
STRETCH = 1_000_000


class TextEncoder:
    """Token ids of texts as little-endian 32-bit integers.

    ``path`` is a byte-pair vocabulary as base64 tokens with their ranks, one per line. The marker
    ``<|endoftext|>`` inside a text is one token, whose id follows the vocabulary's.
    """

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.full, self.plain = (
            tiktoken.Encoding("packing", pat_str=p, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            for p in (PATTERN, PLAIN_PATTERN)
        )
        self.marker = np.array([len(ranks)], "<u4").tobytes()

    def encode(self, text: str, stretch: int = STRETCH) -> bytes:
        return self.marker.join(self._encode(part, stretch) for part in text.split(MARKER))

    def _encode(self, text: str, stretch: int) -> bytes:
        parts, at = [], 0
        while at < len(text):
            border = BORDER.search(text, at + stretch) if len(text) - at > stretch else None
            part = text[at : border.start() if border else len(text)]
            tokens = (self.full if REPEATED_SPACE.search(part) else self.plain)(part)
            parts.append(np.array(tokens, "<u4").tobytes())
            at += len(part)
        return b"".join(parts)


@cache
def encoder(path: str) -> TextEncoder:
    """One encoder per worker process."""
    return TextEncoder(path)


class CapacityTree:
    """Tournament tree over bins: each node holds the largest free capacity below it."""

    def __init__(self, bins: int, capacity: int) -> None:
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.free = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put ``size`` into the first bin with room; returns the bin and its free capacity before."""
        free, node = self.free, 1
        while node < self.leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bin_, before = node - self.leaves, free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
        return bin_, before


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset in the bin of each piece."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree = CapacityTree(len(lengths), capacity)
    for i in np.argsort(-lengths, kind="stable").tolist():
        bins[i], before = tree.place(int(lengths[i]))
        offsets[i] = capacity - before
    return bins, offsets


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
) -> DataFrame:
    """Documents as token pieces of at most ``capacity``: ``<id_col>, start, length, ids_crc32, doc_tokens``.

    Each document ends in an end-of-text token; null texts are empty and hold just that token.
    ``with_ids`` adds the piece's token ids as bytes (little-endian, 32 bits each).
    """
    source = docs.select(F.col(id_col), F.col(text_col).alias("text_"))
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        parts = (batch.slice(at, ROWS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, ROWS_AT_ONCE))
        for batch in parts:
            encode = encoder(tokenizer_path).encode
            rows, start, length, crc, total, ids = [], [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                tokens = encode(text.as_py() or "") + end
                n = len(tokens) // 4
                for at in range(0, n, capacity):
                    piece = tokens[4 * at : 4 * (at + capacity)]
                    rows.append(i)
                    start.append(at)
                    length.append(len(piece) // 4)
                    crc.append(zlib.crc32(piece))
                    total.append(n)
                    if with_ids:
                        ids.append(piece)
            columns = [pa.array(x, pa.int64()) for x in (start, length, crc, total)]
            names = [id_col, "start", "length", "ids_crc32", "doc_tokens"]
            if with_ids:
                columns, names = [*columns, pa.array(ids, pa.binary())], [*names, "ids"]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *columns], names)

    schema = source.select(id_col, *[F.lit(0).cast("long").alias(c) for c in ("start", "length", "ids_crc32", "doc_tokens")])
    if with_ids:
        schema = schema.withColumn("ids", F.lit(b""))
    return source.mapInArrow(pieces, schema.schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
    per_group: int = DOCUMENTS_PER_GROUP,
) -> DataFrame:
    """Every token piece with its place: ``sequence_id`` and the ``offset`` in that sequence.

    Each token of each document lies in exactly one piece, pieces of a sequence follow each other
    without gaps from offset 0, and no sequence exceeds ``capacity``. Only documents longer than a
    sequence are cut. Rows that repeat are packed as often as they occur; an empty table gives an
    empty result.
    """
    pieces = token_pieces(docs, tokenizer_path, id_col, text_col, capacity, with_ids)
    groups = max(1, round(docs.count() / per_group))
    group = F.pmod(F.xxhash64(id_col, "start", "ids_crc32"), F.lit(groups))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), capacity)
        placed = rows.drop(columns="group_").assign(offset=offsets)
        placed["sequence_id"] = (rows["group_"].to_numpy() << 32) + bins
        return placed

    schema = pieces.withColumns({"offset": F.lit(0).cast("long"), "sequence_id": F.lit(0).cast("long")}).schema
    return pieces.withColumn("group_", group).groupBy("group_").applyInPandas(pack, schema)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, one row per piece."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"))
