"""Mixing sources to target weights, with exact quotas for every output shard.

Each source's documents are put in a random order, read as one stream of words (as often as the
source may repeat) and cut at its target. The stream is divided into blocks, and a splitting tree
deals the exact number of blocks of each source among the output shards: every node draws its left
half's share without replacement (a multivariate hypergeometric draw), down to single shards. Each
shard takes its own disjoint run of every source's permuted blocks and shuffles them locally.

Only word counts per source and the block quotas pass through the driver. Positions in the streams
are running sums within small hash buckets plus the buckets' offsets, so a source that holds a large
share of all documents is spread over many tasks.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.shared import count_words, first_words, table

WEIGHTS = (3, 1, 2)
EXPANSION = 1.5
MAX_REPEATS = 2
BLOCKS_PER_SHARD = 256


def source_targets(
    sizes: Sequence[int], weights: Sequence[float], expansion: float, max_repeats: float
) -> list[float]:
    """Words to take from each source.

    ``expansion`` times all words, shared by weight. No source gives more than ``max_repeats`` times
    its size; what is left over goes to the others by weight.
    """
    targets = [0.0] * len(sizes)
    open_ = {i for i, size in enumerate(sizes) if size and weights[i]}
    rest = expansion * sum(sizes)
    while open_:
        share = rest / sum(weights[i] for i in open_)
        full = {i for i in open_ if share * weights[i] > max_repeats * sizes[i]}
        for i in full or open_:
            targets[i] = max_repeats * sizes[i] if full else share * weights[i]
        rest -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Deal ``quotas`` (blocks per source) among ``shards`` of nearly equal size."""
    if shards == 1:
        return [quotas]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards)
    return split_quotas(drawn, left, rng) + split_quotas(quotas - drawn, shards - left, rng)


def _rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A few rows of plan data as a DataFrame."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float] = WEIGHTS,
    expansion: float = EXPANSION,
    max_repeats: int = MAX_REPEATS,
    shards: int | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Every row with what the mix takes of it: ``row, size, source_size, target, draws``.

    ``row`` holds all columns of ``docs``. ``draws`` has one entry ``copy, words, shard, place`` for each
    time the document is taken; all but the last document of a source's stream are taken whole.
    ``weights`` go by source name, or by position over the sorted names (null last), repeating.
    Null texts have size 0 and null is a source like any other. Rows that repeat are taken each on
    its own; an empty table gives an empty result. The same ``seed`` gives the same mix.
    """
    spark = docs.sparkSession
    sized = docs.select(
        F.struct("*").alias("row"),
        count_words(F.col(text_col)).alias("size"),
        F.col(source_col).alias("source_"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw_"),
    )
    found = sized.groupBy("source_").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()
    found.sort(key=lambda r: (r.source_ is None, r.source_))
    if isinstance(weights, Mapping):
        weight = [float(weights.get(r.source_, 0)) for r in found]
    else:
        weight = [float(weights[i % len(weights)]) for i in range(len(found))]
    targets = source_targets([r.words for r in found], weight, expansion, max_repeats)

    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    block = max(1, math.ceil(sum(targets) / (shards * BLOCKS_PER_SHARD)))
    quotas = np.array([math.ceil(round(t) / block) for t in targets], np.int64)
    dealt = split_quotas(quotas, shards, np.random.default_rng(seed)) if len(quotas) else []
    first, runs = np.zeros(len(quotas), np.int64), []
    for shard, quota in enumerate(dealt):
        runs += [
            {"source_no": i, "first": int(first[i]), "last": int(first[i] + n - 1), "shard": shard}
            for i, n in enumerate(quota)
            if n
        ]
        first += quota
    # One row per block: BLOCKS_PER_SHARD for each shard, and one more for each source.
    owner = _rows(spark, runs, "source_no int, first long, last long, shard int").select(
        "source_no", F.explode(F.sequence("first", "last")).alias("block"), "shard"
    )

    # Buckets of about a quarter of the square root of all rows: neither they nor their number get large.
    bucket_rows = max(1.0, math.sqrt(sum(r.n for r in found)) / 4)
    plan = _rows(
        spark,
        [
            {"source_": r.source_, "source_no": i, "source_size": r.words, "target": t, "buckets": math.ceil(r.n / bucket_rows)}
            for i, (r, t) in enumerate(zip(found, targets))
        ],
        "source_ string, source_no int, source_size long, target double, buckets int",
    )
    rows = sized.join(F.broadcast(plan), sized["source_"].eqNullSafe(plan["source_"])).drop("source_")
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("draw_"), "buckets"))
    before = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy("source_no", "bucket")
        .agg(F.sum("size").alias("words"))
        .select("source_no", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    )
    inside = Window.partitionBy("source_no", "bucket").orderBy("draw_", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.join(offsets, ["source_no", "bucket"]).withColumn(
        "start", F.col("offset") + F.sum("size").over(inside) - F.col("size")
    )

    draws = []
    for copy in range(math.ceil(max_repeats)):
        at = F.col("start") + copy * F.col("source_size")
        left = F.round("target").cast("long") - at
        placed = placed.withColumn(f"block_{copy}", F.when(left > 0, F.floor(at / block)))
        owned = owner.select("source_no", F.col("block").alias(f"block_{copy}"), F.col("shard").alias(f"shard_{copy}"))
        placed = placed.join(F.broadcast(owned), ["source_no", f"block_{copy}"], "left")
        draws.append(
            F.when(
                F.col(f"shard_{copy}").isNotNull(),
                F.struct(
                    F.lit(copy).alias("copy"),
                    F.least("size", left).alias("words"),
                    F.col(f"shard_{copy}").alias("shard"),
                    F.xxhash64(F.lit(copy), "draw_").alias("place"),
                ),
            )
        )
    return placed.select("row", "size", "source_size", "target", F.array_compact(F.array(*draws)).alias("draws"))


def drawn_documents(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents of a mix, one row per copy, shard by shard in the shards' shuffled order.

    A document cut by its source's target keeps its first words.
    """
    fields = mixed.schema["row"].dataType.names
    copies = mixed.select("row", "size", F.explode("draws").alias("draw"))
    cut = F.col("draw.words") < F.col("size")
    text = F.when(cut, first_words(F.col("row")[text_col], F.col("draw.words"))).otherwise(F.col("row")[text_col])
    return (
        copies.repartition("draw.shard")
        .sortWithinPartitions("draw.shard", "draw.place")
        .select(*[text.alias(f) if f == text_col else F.col("row")[f].alias(f) for f in fields])
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the standard mix takes of every document, in words, and the shards it goes to."""
    docs = table(spark, tables_dir, "documents")
    return mix_sources(docs).select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        F.aggregate("draws", F.lit(0).cast("long"), lambda total, d: total + d["words"]).alias("taken"),
        F.col("draws.shard").alias("shards"),
    )
