"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its five-word shingles. A few small collections of minhashes are computed,
and table keys are formed from pairs of collections: n collections give n(n-1)/2 tables, so the
number of minhashes grows only with the square root of the number of tables. Documents that share a
table key are candidates, and links are confirmed on the full sets.

Equal sets are joined first and go on as one document. In each table every document is paired with the
least and the greatest id of its key, not with all others; as ids are ordered alike in all tables, a
document meets few different ones, and most similar documents are linked through them. Where documents that
are candidates of each other, directly or through others, are still apart after that, every such pair is compared
by an exact join on shingles. No group of pairs or rows is ever gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from strata.llm.components import connected_components
from strata.llm.exact_dedup import normalised
from strata.llm.hashing import BASE, SubstringHashes, mixed
from strata.llm.shared import table, written

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# Two documents of similarity 0.75 share a collection of two hashes with probability 0.56, and at
# least two of sixteen collections, so a table key, with probability 0.99996.
COLLECTIONS = 16
HASHES_EACH = 2
# Bytes on each side of one task of the exact join. Every text counts some more, so that short ones don't crowd.
BLOCK_BYTES = 2**20
TEXT_BYTES = 2**11

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def shingle_set(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words; of the whole text if it has fewer."""
    data = np.frombuffer(text, np.uint8)
    word_edges = np.flatnonzero(np.diff(np.r_[True, _IS_SPACE[data], True]))
    start, end = word_edges[::2], word_edges[1::2]
    if not len(start):
        return np.zeros(0, np.uint64)
    word = SubstringHashes(data).of(start, end)
    count = max(1, len(word) - words + 1)
    value = np.zeros(count, np.uint64)
    for i in range(min(words, len(word))):
        value = value * np.uint64(BASE) + word[i : i + count]
    return np.unique(mixed(value))


@cache
def _multipliers(n: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(0).integers(0, 2**63, (2, n), np.uint64)
    return draw[0] * np.uint64(2) + np.uint64(1), draw[1]


def minhash_collections(shingles: np.ndarray, collections: int, hashes: int) -> np.ndarray:
    """One 64-bit value per collection: the set's minima under ``hashes`` random functions, as one."""
    factor, shift = _multipliers(collections * hashes)
    least = np.full(collections * hashes, 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[i : i + 4096, None] * factor + shift).min(axis=0), out=least)
    value = np.arange(collections, dtype=np.uint64)
    for minimum in least.reshape(collections, hashes).T:
        value = mixed(value * np.uint64(BASE) + minimum)
    return value.view(np.int64)


def signatures(docs: DataFrame, id_col: str, text_col: str, collections: int, hashes: int) -> DataFrame:
    """``id, n_shingles, set_digest, bands`` of every document; digest and bands are null without words."""
    schema = StructType(
        [
            StructField("id", docs.schema[id_col].dataType),
            StructField("n_shingles", LongType()),
            StructField("set_digest", BinaryType()),
            StructField("bands", ArrayType(LongType())),
        ]
    )

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, digest, bands = [], [], []
            for text in normalised(batch.column(1)).cast(pa.binary()):
                shingles = shingle_set(text.as_buffer())
                size.append(len(shingles))
                digest.append(hashlib.blake2b(shingles, digest_size=16).digest() if len(shingles) else None)
                bands.append(minhash_collections(shingles, collections, hashes) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(digest, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                schema.names,
            )

    return docs.select(id_col, text_col).mapInArrow(sign, schema)


def candidate_pairs(sets: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of documents (``id, bands``) that share a table key with how many they share."""
    bands = sets.select("id", F.explode("bands").alias("band"))
    # Only collections that some other document shares can form a shared key.
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    open_ = bands.join(shared, "band", "left_semi").groupBy("id").agg(F.sort_array(F.collect_set("band")).alias("s"))
    keys = F.expr("flatten(transform(s, (x, i) -> transform(slice(s, i + 2, size(s)), y -> xxhash64(x, y))))")
    rows = open_.where("size(s) > 1").select("id", F.explode(keys).alias("key"))
    ends = rows.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    met = rows.join(ends, "key").select("id", F.explode(F.array("first", "last")).alias("other"))
    return (
        met.where("id <> other")
        .groupBy(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))
        .agg(F.count("*").alias("shared"))
    )


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose full shingle sets are similar enough; ``texts`` holds ``id, text``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None
        for batch in batches:
            keep = []
            left, right = (normalised(batch.column(i)).cast(pa.binary()) for i in (2, 3))
            for a, x, y in zip(batch.column(0), left, right):
                if a != last:
                    last, known = a, shingle_set(x.as_buffer())
                other = shingle_set(y.as_buffer())
                both = len(np.intersect1d(known, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(known) + len(other) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    def side(name: str) -> DataFrame:
        return texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))

    joined = pairs.select("a", "b").join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(compare, pairs.select("a", "b").schema)


def similar_sets(sets: list[np.ndarray], others: list[np.ndarray], percent: int) -> Iterator[np.ndarray]:
    """For each of ``sets``, the places of all ``others`` similar enough, by an inverted index of their shingles."""
    sizes = np.array([len(o) for o in others])
    shingles, owner = np.concatenate(others), np.repeat(np.arange(len(others)), sizes)
    order = np.argsort(shingles)
    shingles, owner = shingles[order], owner[order]
    for known in sets:
        start = np.searchsorted(shingles, known)
        count = np.searchsorted(shingles, known, "right") - start
        hits = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
        both = np.bincount(owner[hits], minlength=len(others))
        yield np.flatnonzero(100 * both >= percent * (len(known) + sizes - both))


def links_between(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """All links ``a, b`` between different components of a cluster; ``members`` holds ``id, cluster, component, bytes``.

    Every pair of components has one that is not the cluster's largest, so only documents outside the
    largest are compared with all others. Both sides are divided into blocks, and each two blocks
    meet in a group of their own.
    """
    parts = members.groupBy("cluster", "component").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes")).groupBy("cluster")
    parts = parts.agg(F.sum("n").alias("n"), F.sum("bytes").alias("all_"), F.max(F.struct("bytes", "component")).alias("largest"))
    # Two documents in a cluster have met already.
    parts = parts.where("n > 2 and largest.bytes < all_").select(
        "cluster",
        F.col("largest.component").alias("largest"),
        F.ceil(F.col("all_") / BLOCK_BYTES).alias("blocks"),
        F.ceil((F.col("all_") - F.col("largest.bytes")) / BLOCK_BYTES).alias("outer_blocks"),
    )
    placed = members.join(parts, "cluster").join(texts.select("id", "text"), "id")

    def side(rows: DataFrame, own: str, other: str, names: list[str]) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), own)
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        return rows.select("cluster", "component", "text", block, every).toDF("cluster", "component", "text", *names).groupBy("cluster", "i", "j")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return schema.empty_table()
        sets, others = ([shingle_set(t.as_buffer()) for t in normalised(x["text"].combine_chunks()).cast(pa.binary())] for x in (left, right))
        of_set, of_other = left["component"].to_pylist(), right["component"].to_pylist()
        found = {(a, of_other[i]) for a, places in zip(of_set, similar_sets(sets, others, percent)) for i in places if a != of_other[i]}
        return pa.Table.from_arrays([pa.array([f[i] for f in found], schema.types[i]) for i in (0, 1)], schema=schema)

    outer = side(placed.where("component <> largest"), "outer_blocks", "blocks", ["i", "j"])
    result = members.select(F.col("component").alias("a"), F.col("component").alias("b")).schema
    schema = to_arrow_schema(result)
    return outer.cogroup(side(placed, "blocks", "outer_blocks", ["j", "i"])).applyInArrow(compare, result)


def _followed(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` (``id, component``) after joining the components that ``links`` connect."""
    joined = nodes.join(connected_components(links).toDF("component", "whole"), "component", "left")
    return written(joined.select("id", F.coalesce("whole", "component").alias("component")), "components")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = SIMILARITY_PERCENT,
    collections: int = COLLECTIONS,
    hashes: int = HASHES_EACH,
) -> DataFrame:
    """One row per document: ``<id_col>, n_shingles, component_id, kept``.

    Documents are linked if their sets share at least ``percent`` of their union; ``component_id`` is the
    smallest id reachable over links, and the row with that id is kept. Texts without words are
    linked with nothing; rows that repeat count as copies; rows without an id are kept only if no
    row of their component has one. An empty table gives an empty result.
    """
    signed = written(signatures(docs, id_col, text_col, collections, hashes), "minhash")
    sets = signed.where("set_digest is not null and id is not null").groupBy("set_digest")
    sets = written(sets.agg(F.min("id").alias("id"), F.first("bands").alias("bands")), "shingle-sets")
    pairs = written(candidate_pairs(sets), "candidate-pairs")
    # Written first, so that Spark knows how few ids there are before it would shuffle all texts to them.
    involved = written(pairs.select("a").union(pairs.select("b")).distinct().toDF("id"), "candidate-ids")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(involved, "id", "left_semi")
    texts = texts.withColumn("bytes", F.octet_length("text") + F.lit(TEXT_BYTES).cast("long"))
    texts = written(texts.dropDuplicates(["id"]), "candidate-texts")

    # Each document's closest pair first; then only pairs that would join different components.
    closest = pairs.groupBy("b").agg(F.max(F.struct("shared", -F.col("a"), "a"))["a"].alias("a"))
    nodes = texts.select("id", F.col("id").alias("component"))
    first = _followed(nodes, confirmed(closest.select("a", "b"), texts, percent))

    def component(side: str) -> DataFrame:
        return first.select(F.col("id").alias(side), F.col("component").alias(f"of_{side}"))

    apart = written(pairs.join(component("a"), "a").join(component("b"), "b").where("of_a <> of_b"), "open-pairs")
    rest = apart.join(closest, ["a", "b"], "left_anti")
    more = apart.join(confirmed(rest, texts, percent), ["a", "b"], "left_semi")
    second = _followed(first, more.select("of_a", "of_b").toDF("a", "b"))

    # A document met only the first and last of its keys, so what is still apart is compared with all.
    clusters = connected_components(apart.select("of_a", "of_b").toDF("a", "b")).toDF("component", "cluster")
    members = first.join(clusters, "component").select("id", "cluster").join(second, "id").join(texts.select("id", "bytes"), "id")
    third = _followed(second, links_between(written(members, "clusters"), texts, percent))

    found = sets.select("set_digest", "id").join(third, "id", "left").select("set_digest", F.coalesce("component", "id").alias("found_"))
    whole = signed.select("id", "n_shingles", "set_digest").join(found, "set_digest", "left")
    component_id: Column = F.coalesce("found_", "id")
    return whole.select(
        F.col("id").alias(id_col), "n_shingles", component_id.alias("component_id"), component_id.eqNullSafe(F.col("id")).alias("kept")
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes over all documents, at similarity 0.75 of five-word shingles."""
    return near_duplicates(table(spark, tables_dir, "documents"))
