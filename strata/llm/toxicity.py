"""Toxicity scores from the nearest labelled examples.

Documents and labelled examples are TF-IDF vectors over all words of the examples. Words that tell toxic
from other examples weigh more, but none is left out. Terms that many examples share are scored for all
of them at once; the rest lies in an inverted index whose postings are divided into blocks, each with
the largest weight it holds. Only blocks that could still reach the k-th best cosine are read, so the
nearest examples are exact. They vote by distance; the votes and a prior give the score, and the
examples themselves are the evidence.

The examples are a bounded sample of the labelled rows, near copies taken once. Document frequencies are
counted over all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from strata.llm.language_id import split_words
from strata.llm.near_dedup import shingle_set
from strata.llm.shared import table

EXAMPLES = 2_000
NEIGHBOURS = 25
BLOCK = 128
# Terms in more than one of so many examples are kept as whole rows of weights.
COMMON = 16
# Twice the log-likelihood ratio of a term against the label, up to which it weighs as any other term: 1 in
# 600 terms passes by chance. Unlike chi-square it holds for rare terms.
CHANCE_RATIO = 10.0
EMPHASIS = 5 / 3
# Words are also counted by their beginning, which stands for their inflected and compound forms, where it
# tells toxic from other examples. A beginning that recurs is a term of its own: one such word may be
# harmless where several are not.
TELLING_RATIO = 15.0
STEMS = (4, 5)
RECURS = 3


def text_terms(words: list[str]) -> dict[str, int]:
    """How often each word of a text occurs, and how often longer words begin alike."""
    counts = Counter(words)
    begun: Counter = Counter()
    for word, n in counts.items():
        for size in STEMS:
            if len(word) > size:
                begun[word[:size] + "*"] += n
    return {**counts, **begun, **{f"{t}{RECURS}": 1 for t, n in begun.items() if n >= RECURS}}


class KnownTerms:
    """Counts only given terms, by number, in many texts at once."""

    def __init__(self, terms: list[str]) -> None:
        self.terms = pa.array(terms, pa.string())
        number = {t: i for i, t in enumerate(terms) if "*" in t}
        self.recurring = np.full(len(terms), -1)
        for term, i in number.items():
            self.recurring[i] = number.get(f"{term}{RECURS}", -1)

    def _numbers(self, words: pa.Array) -> np.ndarray:
        return pc.fill_null(pc.index_in(words, self.terms), -1).to_numpy().astype(np.int64)

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and how often that text holds it, ordered by text."""
        sizes, words = split_words(texts)
        coded, text, n = words.dictionary_encode(), np.repeat(np.arange(len(texts)), sizes), max(len(self.terms), 1)
        code, length = coded.indices.to_numpy(), pc.utf8_length(coded.dictionary).to_numpy()
        numbers = [self._numbers(coded.dictionary)]
        for size in STEMS:
            begins = pc.binary_join_element_wise(pc.utf8_slice_codeunits(coded.dictionary, 0, size), "*", "")
            numbers.append(np.where(length > size, self._numbers(begins), -1))
        found = [(text * n + number[code])[number[code] >= 0] for number in numbers]
        key, count = np.unique(np.concatenate(found), return_counts=True)
        text, term = np.divmod(key, n)
        often = np.flatnonzero(count >= RECURS)
        often = often[self.recurring[term[often]] >= 0]
        text, term = np.r_[text, text[often]], np.r_[term, self.recurring[term[often]]]
        order = np.argsort(text, kind="stable")
        return text[order], term[order], np.r_[count, np.ones(len(often), np.int64)][order]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(i, 1_000) for i in range(0, len(batch), 1_000))


def _example_terms(docs: DataFrame) -> DataFrame:
    """``id, toxic, origin, terms, counts`` of ``id, toxic, text``; near copies mostly share their ``origin``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sizes, words = split_words(batch.column(2))
            found = [text_terms(words[end - n : end].to_pylist()) for n, end in zip(sizes.tolist(), np.cumsum(sizes).tolist())]
            terms = pa.array([list(f) for f in found], pa.list_(pa.string()))
            counts = pa.array([list(f.values()) for f in found], pa.list_(pa.int32()))
            least = [shingle_set((t.as_py() or "").lower().encode())[:1].view(np.int64).sum() for t in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(least, pa.int64()), terms, counts]
            yield pa.RecordBatch.from_arrays(columns, ["id", "toxic", "origin", "terms", "counts"])

    return docs.mapInArrow(count, "id long, toxic int, origin long, terms array<string>, counts array<int>")


def label_ratios(term: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """Twice the log-likelihood ratio of each term, from the label of each example that holds it."""
    df = np.bincount(term).astype(np.float64)
    hits = np.bincount(term, toxic)

    def part(n: np.ndarray, expected: float) -> np.ndarray:
        return n * np.log(np.where(n > 0, n / df / max(expected, 1e-9), 1))

    return 2 * (part(hits, share) + part(df - hits, 1 - share))


def document_frequencies(docs: DataFrame, text_col: str, terms: KnownTerms) -> np.ndarray:
    """In how many documents each term occurs, over whole texts; the last entry counts the documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms.terms) + 1, np.int64)
        for batch in _slices(batches):
            total[:-1] += np.bincount(terms.count(batch.column(0))[1], minlength=len(terms.terms))
            total[-1] += len(batch)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "n"])

    rows = docs.select(text_col).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(terms.terms) + 1)
    out[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return out


def _ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of all ranges, one after another, and the size of each range."""
    size = end - start
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum()), size


class BlockMaxIndex:
    """Labelled examples by term, in blocks with their largest weights.

    ``place, term, count`` say how often each example (by its place in ``ids``) holds each term.
    """

    def __init__(
        self, ids: np.ndarray, toxic: np.ndarray, place: np.ndarray, term: np.ndarray, count: np.ndarray, weight: np.ndarray,
        prior: float, blank_score: float,
    ) -> None:
        self.weight, self.prior, self.blank_score = weight, prior, blank_score
        raw = (1 + np.log(count)) * weight[term]
        length = np.sqrt(np.bincount(place, raw * raw, len(ids)))
        # Examples with the same heaviest term lie together, which keeps the bounds of other blocks low.
        order = np.lexsort((term, -raw, place))
        heaviest = term[order][np.flatnonzero(np.diff(place[order], prepend=-1))]
        order = np.lexsort((ids, heaviest))
        self.ids, self.toxic = ids[order], toxic[order].astype(np.float64)
        share, place = (raw / length[place]).astype(np.float32), np.argsort(order)[place]
        self.blocks = -(-len(ids) // BLOCK)

        common = np.flatnonzero(np.bincount(term, minlength=len(weight)) * COMMON > len(ids))
        self.row = np.full(len(weight), -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), self.blocks * BLOCK), np.float32)
        row = self.row[term]
        self.rows[row[row >= 0], place[row >= 0]] = share[row >= 0]

        order = np.lexsort((place, term))
        order = order[row[order] < 0]
        self.place, self.share, term = place[order].astype(np.int32), share[order], term[order]
        # A cell holds the postings of one term in one block.
        block = self.place // BLOCK
        first = np.flatnonzero(np.diff(term * self.blocks + block, prepend=-1))
        self.start = np.r_[first, len(term)]
        self.block = block[first]
        self.most = np.maximum.reduceat(self.share, first) if len(first) else self.share
        self.cells = np.searchsorted(term[first], np.arange(len(weight) + 1))

    def nearest(self, term: np.ndarray, count: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest examples; ties go to the smaller id."""
        query = (1 + np.log(count)) * self.weight[term]
        query = (query / np.sqrt(query @ query)).astype(np.float32)
        row = self.row[term]
        cosine = query[row >= 0] @ self.rows[row[row >= 0]]
        k = min(k, len(cosine))
        term, query = term[row < 0], query[row < 0]
        cell, size = _ranges(self.cells[term], self.cells[term + 1])
        query, block = np.repeat(query, size), self.block[cell]
        bound = cosine.reshape(-1, BLOCK).max(axis=1) + np.bincount(block, query * self.most[cell], self.blocks)
        # What the common terms give is a lower bound of every cosine.
        open_ = (bound >= np.partition(cosine, -k)[-k] - 1e-5)[block]
        at, size = _ranges(self.start[cell[open_]], self.start[cell[open_] + 1])
        cosine = cosine + np.bincount(self.place[at], np.repeat(query[open_], size) * self.share[at], len(cosine))
        hit = np.flatnonzero((cosine > 0) & (cosine >= np.partition(cosine, -k)[-k] - 1e-5))
        best = hit[np.lexsort((self.ids[hit], -np.round(cosine[hit], 5)))][:k]
        return best, cosine[best]

    def score(self, term: np.ndarray, count: np.ndarray, k: int) -> tuple[float, list[int]]:
        """Score and the ids of the examples behind it. Without a known term: the rate of such examples."""
        if not len(term):
            return self.blank_score, []
        best, cosine = self.nearest(term, count, k)
        vote = 1 / (1.05 - np.minimum(cosine, 1))
        return float((vote @ self.toxic[best] + self.prior) / (vote.sum() + 1)), self.ids[best].tolist()


def fit_examples(
    docs: DataFrame,
    labels: DataFrame,
    may_learn: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    examples: int = EXAMPLES,
) -> tuple[KnownTerms, BlockMaxIndex]:
    """Terms and index of up to ``examples`` labelled documents, drawn by a hash of their id.

    ``may_learn`` (a condition on the labels' columns) says which labels count. Labels other than 0
    and 1 and ids without a document are passed over.
    """
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    if may_learn is not None:
        usable = usable.where(may_learn)
    drawn = usable.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("toxic"))
    drawn = drawn.orderBy(F.xxhash64("id"), "id", "toxic").limit(examples).groupBy("id").agg(F.min("toxic").alias("toxic"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # At most ``examples`` rows of two numbers each.
    found = _example_terms(texts.join(F.broadcast(drawn), "id").select("id", "toxic", "text")).toArrow()
    found = found.sort_by([("id", "ascending"), ("origin", "ascending")])
    toxic, filled = found["toxic"].to_numpy(), pc.list_value_length(found["terms"]).to_numpy() > 0
    prior = (toxic.sum() + 0.5) / (len(toxic) + 1) if len(toxic) else 0.0
    blank_score = (toxic[~filled].sum() + prior) / ((~filled).sum() + 1)

    # Of near copies with the same label the first is enough; many would outvote all other neighbours.
    kept = np.flatnonzero(filled)
    _, first = np.unique(np.c_[found["origin"].to_numpy()[kept], toxic[kept]], axis=0, return_index=True)
    kept = np.sort(kept[first])
    found, toxic = found.take(pa.array(kept)), toxic[kept]
    terms = found["terms"].combine_chunks()
    place = pc.list_parent_indices(terms).to_numpy()
    coded = terms.flatten().dictionary_encode()
    term, names, count = coded.indices.to_numpy().astype(np.int64), coded.dictionary, pc.list_flatten(found["counts"]).to_numpy()
    ratio = label_ratios(term, toxic[place], toxic.mean() if len(toxic) else 0.0)
    use = ~pc.match_substring(names, "*").to_numpy(zero_copy_only=False) | (ratio >= TELLING_RATIO)
    telling = names.filter(pa.array(use & (ratio >= TELLING_RATIO))).to_pylist()
    # A beginning that tells only where it recurs must be counted all the same.
    use |= pc.is_in(names, pa.array([t[: t.index("*") + 1] for t in telling if "*" in t], pa.string())).to_numpy(zero_copy_only=False)
    known = KnownTerms(names.filter(pa.array(use)).to_pylist())
    posting = use[term]
    place, term, count = place[posting], (np.cumsum(use) - 1)[term[posting]], count[posting]

    df = document_frequencies(docs, text_col, known)
    weight = (np.log((df[-1] + 1) / (df[:-1] + 1)) + 1e-3) * (1 + EMPHASIS * np.maximum(ratio[use] - CHANCE_RATIO, 0))
    return known, BlockMaxIndex(found["id"].to_numpy(), toxic, place, term, count, weight, prior, blank_score)


def score_documents(
    docs: DataFrame, known: KnownTerms, index: BlockMaxIndex, text_col: str = "text", neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Every row of ``docs`` as ``row``, with ``score`` (0 to 1) and ``evidence``, the nearest examples' ids.

    Null and empty texts, and others without a word that an example holds, get the rate of toxic examples
    among their like; without any example every text scores 0. Rows that repeat get the same score; an empty table gives an empty result.
    """
    rows = docs.select(F.struct("*").alias("row"))
    schema = StructType([*rows.schema.fields, StructField("score", DoubleType()), StructField("evidence", ArrayType(LongType()))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            text, term, count = known.count(pc.struct_field(batch.column(0), text_col))
            border = np.searchsorted(text, np.arange(len(batch) + 1))
            found = [index.score(term[a:b], count[a:b], neighbours) for a, b in zip(border[:-1], border[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.list_(pa.int64()))],
                schema.names,
            )

    return rows.mapInArrow(score, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all documents, by id, whose labels are only for testing."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fifth."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    known, index = fit_examples(docs, table(spark, tables_dir, "labels"), ~held_out())
    scored = score_documents(docs, known, index).select("row.doc_id", "score", "evidence")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
