"""The trie of conversation openings: which conversations begin alike, and what sharing that would save.

Every distinct opening (a conversation's first turns, roles and texts included) is a node. Openings
are told apart by 128-bit hashes of their turns and positions, so they are counted by grouping alone.
A run of openings shared by the same conversations is one edge; the edges of a conversation, from
the root down, are its route. Routes are sorted, so that subtrees lie together, and dealt into
shards. Each shard writes its part of the trie as balanced parentheses and reads subtree totals off
them. Edges that reach into several shards (the spines) get a part of their totals from each, which
are then added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.shared import written
from strata.operators.dimensional import assign_surrogate_key

# Turns of one conversation whose running hashes are computed together.
STRETCH = 4_096
# Characters of a text that decide between turns with equal numbers, before its hash does.
TIE_LENGTH = 256

SHARD_TOTALS = "first long, n long, leaves long, saved long, children long, parent long"


class Parentheses:
    """A tree as balanced parentheses (+1 opens, -1 closes) under a tree of excess minima and maxima."""

    BLOCK = 64

    def __init__(self, steps: np.ndarray) -> None:
        excess = np.cumsum(steps)
        padding = -len(excess) % self.BLOCK
        self.excess = np.pad(excess, (0, padding), constant_values=excess[-1]).reshape(-1, self.BLOCK)
        self.levels = [(self.excess.min(axis=1), self.excess.max(axis=1))]
        while len(self.levels[-1][0]) > 1:
            low, high = (np.pad(x, (0, len(x) % 2), mode="edge") for x in self.levels[-1])
            self.levels.append((np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2])))

    def _holds(self, level: int, block: np.ndarray, value: np.ndarray) -> np.ndarray:
        low, high = self.levels[level]
        inside = block < len(low)
        block = np.minimum(block, len(low) - 1)
        return inside & (low[block] <= value) & (value <= high[block])

    def find_close(self, opened: np.ndarray) -> np.ndarray:
        """Where the parentheses opened at these positions are closed."""
        parts = [self._find_close(opened[i : i + 65_536]) for i in range(0, len(opened), 65_536)]
        return np.concatenate(parts) if parts else opened

    def _find_close(self, opened: np.ndarray) -> np.ndarray:
        block, place = np.divmod(opened, self.BLOCK)
        goal = self.excess[block, place] - 1
        near = (self.excess[block] == goal[:, None]) & (np.arange(self.BLOCK) > place[:, None])
        found, at = near.any(axis=1), near.argmax(axis=1)
        # Climb until the next block to the right holds the goal, then descend to its first place.
        level, block = np.where(found, 0, -1), block.copy()
        for height in range(len(self.levels)):
            right = (level < 0) & (block % 2 == 0) & self._holds(height, block + 1, goal)
            block[right] += 1
            level[right] = height
            block[level < 0] //= 2
        for height in range(len(self.levels) - 1, 0, -1):
            down = (level == height) & ~found
            left = self._holds(height - 1, block * 2, goal)
            block = np.where(down, block * 2 + ~left, block)
            level[down] = height - 1
        far = ~found
        at[far] = (self.excess[block[far]] == goal[far, None]).argmax(axis=1)
        return block * self.BLOCK + at


def shard_totals(conv: np.ndarray, lengths: np.ndarray, edges: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Subtree totals of one shard: sorted routes of ``lengths`` edges each, laid end to end in ``edges``.

    An edge counts on the route of its least conversation only, and thus in one shard only.
    """
    first, n = edges["first"], edges["n"]
    route = np.repeat(np.arange(len(lengths)), lengths)
    starts = np.cumsum(lengths) - lengths
    depth = np.arange(len(first)) - starts[route]
    before = np.maximum(route - 1, 0)
    shared = (route > 0) & (depth < lengths[before])
    above = np.where(shared, starts[before] + depth, 0)
    shared &= (first == first[above]) & (n == n[above])

    opened = ~shared
    opens = np.bincount(route[opened], minlength=len(lengths))
    closes = np.r_[0, lengths[:-1] - (lengths - opens)[1:], lengths[-1]]
    runs = np.r_[np.stack([closes[:-1], opens], axis=1).ravel(), closes[-1]]
    steps = np.repeat(np.where(np.arange(len(runs)) % 2, 1, -1), runs)

    # The node of a shared edge is that of the last route before which opened it.
    order = np.lexsort((route, depth))
    latest = np.maximum.accumulate(np.where(opened[order], np.arange(len(order)), 0))
    node = np.empty(len(order), np.int64)
    node[order] = (np.cumsum(opened) - 1)[order][latest]

    count = int(opened.sum())
    own = first == conv[route]
    saved, leaf = np.zeros(count + 1, np.int64), np.zeros(count, bool)
    saved[node[own] + 1] = edges["saved"][own]
    leaf[node[own]] = edges["leaf"][own]
    children = np.bincount(node[np.flatnonzero(own & (depth > 0)) - 1], minlength=count)

    at = np.flatnonzero(steps > 0)
    end = Parentheses(steps).find_close(at)
    last = np.cumsum(steps > 0)[end]  # nodes opened up to the end of the subtree
    pairs = np.zeros(len(steps) + 1, np.int64)
    pairs[at[leaf] + 1] = 1  # a leaf is a pair "()"
    ranks, sums = np.cumsum(pairs), np.cumsum(saved)
    parent = first[np.flatnonzero(opened) - 1]
    return {
        "first": first[opened], "n": n[opened], "leaves": ranks[end + 1] - ranks[at],
        "saved": sums[last] - sums[np.arange(count)], "children": children,
        "parent": np.ma.masked_array(parent, depth[opened] == 0),
    }


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        routes = batch.column("route")
        flat, lengths = routes.flatten(), pc.list_value_length(routes).to_numpy(zero_copy_only=False).astype(np.int64)
        edges = {k: flat.field(k).to_numpy(zero_copy_only=False) for k in ("first", "n", "leaf", "saved")}
        totals = shard_totals(batch.column("conv").to_numpy(), lengths, edges)
        parent = totals.pop("parent")
        arrays = [pa.array(v, pa.int64()) for v in totals.values()]
        arrays.append(pa.array(parent.data, pa.int64(), mask=np.ma.getmaskarray(parent)))
        yield pa.RecordBatch.from_arrays(arrays, names=[*totals, "parent"])


def id_digests(ids: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """SHA-256 of each group's ids, as decimal text in ascending order joined by commas: ``keys, digest``.

    Ids become text in parallel, a stretch at a time. A digest takes its bytes in order, so the
    stretches of one group then pass through one task, which holds one of them at a time.
    """
    schema = ids.select(*keys).schema

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(k).to_numpy() for k in keys]
            new = np.any([c[1:] != c[:-1] for c in columns], axis=0)
            starts = np.r_[0, np.flatnonzero(new) + 1]
            number = batch.column(id_col)
            texts = pa.ListArray.from_arrays(pa.array(np.r_[starts, batch.num_rows], pa.int32()), number.cast(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(c[starts]) for c in columns], number.take(pa.array(starts)), pc.binary_join(texts, ",")],
                names=[*keys, "least", "ids"],
            )

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=[*keys, "digest"])

        for batch in batches:
            done = []
            for *now, ids_text in zip(*[batch.column(k).to_pylist() for k in [*keys, "ids"]]):
                if now == key:
                    running.update(b"," + ids_text.encode())
                    continue
                if key is not None:
                    done.append((*key, running.hexdigest()))
                key, running = now, hashlib.sha256(ids_text.encode())
            if done:
                yield table(done)
        if key is not None:
            yield table([(*key, running.hexdigest())])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    in_order = ids.select(*keys, id_col).repartitionByRange(*keys, id_col).sortWithinPartitions(*keys, id_col)
    parts = in_order.mapInArrow(stretches, f"{columns}, least long, ids string")
    return parts.repartition(*keys).sortWithinPartitions(*keys, "least").mapInArrow(digests, f"{columns}, digest string")


def opening_hashes(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every opening of every conversation: ``conv, depth, p, q, total, bytes, last``.

    ``p`` and ``q`` identify the opening; ``total`` counts the bytes of its texts and ``bytes`` those of
    its last one; ``last`` marks whole conversations. Turns are numbered, and hashes combined, in
    stretches, so a conversation may be of any length.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    said = turns.where("conv is not null").select(
        "conv", "turn", role.alias("role"), F.substring(text, 1, TIE_LENGTH).alias("begin"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    placed = assign_surrogate_key(said, "place", ["conv", "turn", "role", "begin", "a"]).select("conv", "place", "a", "b", "bytes")
    known = placed.select("conv", "place")
    if ids is not None:
        known = known.unionByName(ids.where("conv is not null").select("conv", F.lit(None).cast("long").alias("place")))
    known = known.groupBy("conv").agg((F.min("place") - 1).alias("earlier"), F.count("place").alias("turns"))

    depth = (F.col("place") - F.col("earlier")).alias("depth")
    steps = placed.join(known, "conv").select("conv", depth, "turns", "a", "b", "bytes").select(
        "conv", "depth", F.xxhash64("depth", "a").alias("p"), F.xxhash64("b", "depth").alias("q"), "bytes",
        (F.col("depth") == F.col("turns")).alias("last"), F.floor((F.col("depth") - 1) / STRETCH).alias("stretch"),
    )
    so_far = {"p": F.bit_xor("p"), "q": F.bit_xor("q"), "total": F.sum("bytes")}
    within = Window.partitionBy("conv", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    running = steps.select("conv", "depth", "stretch", "bytes", "last", *[c.over(within).alias(k) for k, c in so_far.items()])
    # What the stretches before add; most conversations have one stretch only.
    ends = running.where((F.col("depth") % STRETCH == 0) & ~F.col("last"))
    up_to = Window.partitionBy("conv").orderBy("stretch").rowsBetween(Window.unboundedPreceding, 0)
    carried = ends.select("conv", (F.col("stretch") + 1).alias("stretch"), *[
        c.over(up_to).alias(f"{k}0") for k, c in {"p": F.bit_xor("p"), "q": F.bit_xor("q"), "total": F.sum("total")}.items()
    ])
    whole = running.join(carried, ["conv", "stretch"], "left").select(
        "conv", "depth", *[F.col(k).bitwiseXOR(F.coalesce(f"{k}0", F.lit(0))).alias(k) for k in "pq"],
        (F.col("total") + F.coalesce("total0", F.lit(0))).alias("total"), "bytes", "last",
    )
    zero = F.lit(0).cast("long")
    roots = known.select("conv", zero.alias("depth"), zero.alias("p"), zero.alias("q"), zero.alias("total"),
                         zero.alias("bytes"), (F.col("turns") == 0).alias("last"))
    return whole.unionByName(roots)


def conversation_trie(
    turns: DataFrame,
    ids: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns``.

    Columns: ``conv_id``, the least conversation that begins so; ``depth``, its number of turns;
    ``parent_conv_id``, that of the opening one turn shorter (null for the empty one); ``n_convs``, the
    conversations that begin so; ``n_children``, the openings one turn longer; ``n_leaves``, those
    below, itself included, that nothing continues; ``saved_tokens``, the bytes of text that need
    no second copy if the openings below, itself included, are stored once; ``ends_sha256``, the SHA-256
    of the ids of the conversations that end here, ascending and joined by commas.

    Turns follow their number, null first; equal numbers go by role, the text's first 256 characters
    and its hash, and repeated rows are turns of their own. A null role or text counts as empty.
    Rows without a conversation id take no part. ``ids`` may name conversations without
    turns, which belong to the empty opening. Without any conversation the result is empty.
    """
    said = turns.select(F.col(id_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"),
                        F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    known = None if ids is None else ids.select(F.col(id_col).cast("long").alias("conv"))
    opening = ["depth", "p", "q"]
    paths = written(opening_hashes(said, known), "openings")
    nodes = written(paths.groupBy(*opening).agg(
        F.min("conv").alias("first"), F.count("*").alias("n"), F.max("total").alias("total"),
        F.max("bytes").alias("bytes"), F.count_if("last").alias("ends"),
    ), "opening-counts")

    # Openings with the same conversations lie in one unbranched run, an edge.
    edges = nodes.groupBy("first", "n").agg(
        F.min("depth").alias("top"), F.max("depth").alias("bottom"), F.min(F.col("total") - F.col("bytes")).alias("above"),
        F.max("total").alias("through"), (F.max("ends") == F.col("n")).alias("leaf"),
        F.min_by(F.struct("depth", "p", "q"), "depth").alias("head"),
    )
    heads = edges.select("head.*", F.struct(
        "top", "first", "n", "leaf", ((F.col("n") - 1) * (F.col("through") - F.col("above"))).alias("saved")).alias("edge"))
    # An edge's route is that of its least conversation. Routes are short: one of k edges takes k * k / 2 turns.
    routes = (
        paths.join(edges.select(F.col("first").alias("conv")).distinct(), "conv", "left_semi").join(heads, opening)
        .groupBy("conv").agg(F.array_sort(F.collect_list("edge")).alias("route"))
    )
    shards = routes.repartitionByRange(F.slice("route", 1, 8), "conv").sortWithinPartitions("route")
    totals = shards.mapInArrow(_shards, SHARD_TOTALS).groupBy("first", "n").agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), F.sum("children").alias("children"),
        F.max("parent").alias("parent"),
    )
    below = totals.join(edges.select("first", "n", "top", "bottom", "above"), ["first", "n"])
    ended = id_digests(paths.where("last"), opening, "conv")
    above_in_edge = F.col("total") - F.col("bytes") - F.col("above")
    return nodes.join(below, ["first", "n"]).join(ended, opening, "left").select(
        F.col("first").alias("conv_id"), "depth",
        F.when(F.col("depth") == F.col("top"), F.col("parent")).otherwise(F.col("first")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"),
        F.when(F.col("depth") == F.col("bottom"), F.col("children")).otherwise(1).cast("long").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        (F.col("saved") - (F.col("n") - 1) * above_in_edge).alias("saved_tokens"),
        F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
