"""Language identification of code-switched text with a linear-chain conditional random field.

Each word gets a score per language from its affixes, its letter bigrams and trigrams and its lexicon
entry; learnt transition weights tie neighbouring words together, and forward-backward gives every
word's probability of each language given the whole text. A document's language is the one with the
most expected letters.

The field is fitted on a bounded sample of labelled documents, spliced into sequences that switch
between languages. All texts are labelled in whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from strata.llm.hashing import BASE, mixed
from strata.llm.shared import table

TRAINING_DOCUMENTS = 2_000
TRAINING_WORDS = 150
SEQUENCE_WORDS = 30
FEATURE_BITS = 18
# Longer words score as the sum of parts of this many letters.
WORD_LETTERS = 20
STRETCH_WORDS = 128
UNKNOWN = "und"


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Words (runs of letters, lower case) of all texts in a row, and how many each text has."""
    low = pc.utf8_lower(pc.fill_null(texts, ""))
    lists = pc.split_pattern_regex(low, r"[^\pL]+")
    words, parent = lists.flatten(), pc.list_parent_indices(lists)
    filled = pc.not_equal(words, "")
    return np.bincount(parent.filter(filled).to_numpy(), minlength=len(texts)), words.filter(filled)


def word_features(words: pa.Array) -> np.ndarray:
    """Feature numbers of each word, one row per word; 0 stands for none."""
    text = np.asarray(words.to_numpy(zero_copy_only=False), f"U{WORD_LETTERS}")
    letters = np.zeros((len(text), WORD_LETTERS + 2), np.uint64)
    letters[:, 1:-1] = text.view(np.uint32).reshape(len(text), WORD_LETTERS)
    size = (letters > 0).sum(axis=1)
    rows = np.arange(len(text))
    base = np.uint64(BASE)

    def number(value: np.ndarray, kind: int, present: np.ndarray) -> np.ndarray:
        slot = mixed(value * base + np.uint64(kind)) >> np.uint64(64 - FEATURE_BITS)
        return np.where(present, np.maximum(slot, np.uint64(1)), np.uint64(0)).astype(np.int32)

    columns, prefix, suffix = [], np.zeros(len(text), np.uint64), np.zeros(len(text), np.uint64)
    for i in range(3):
        prefix = prefix * base + letters[:, i + 1]
        suffix = suffix * base + letters[rows, np.maximum(size - i, 0)]
        columns += [number(prefix, 10 + i, size > i), number(suffix, 20 + i, size > i)]
    whole = np.zeros(len(text), np.uint64)
    for i in range(WORD_LETTERS):
        whole = whole * base + letters[:, i + 1]
    columns.append(number(whole, 1, size > 0))
    longest = int(size.max(initial=0))
    for i in range(1, longest):
        pair = letters[:, i] * base + letters[:, i + 1]
        columns.append(number(pair, 2, letters[:, i + 1] > 0))
        columns.append(number(pair * base + letters[:, i + 2], 3, letters[:, i + 2] > 0))
    return np.stack(columns, axis=1)


def forward_backward(emission: np.ndarray, transition: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Probability of each label for every word; ``emission`` holds the texts' words one after another.

    Texts are cut into stretches that advance together, a word at a time. What a whole stretch does to
    a message is a small matrix, by which messages first pass from stretch to stretch of a text.
    """
    k = len(transition)
    parts = -(-sizes // STRETCH_WORDS)
    text = np.repeat(np.arange(len(sizes)), parts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    first = (np.cumsum(sizes) - sizes)[text] + place * STRETCH_WORDS
    size = np.minimum(sizes[text] - place * STRETCH_WORDS, STRETCH_WORDS)
    order = np.argsort(-size, kind="stable")
    active = np.searchsorted(-size[order], -np.arange(int(size.max(initial=0))), "left")
    start = first[order]
    move = np.exp(transition - transition.max())
    x = np.exp(emission - emission.max(axis=1, keepdims=True)).T.copy()  # labels first: long rows are fast

    def scaled(value: np.ndarray) -> np.ndarray:
        return value / value.sum(axis=0)

    whole = np.repeat(np.eye(k)[:, :, None], len(text), axis=2)  # from label, to label, stretch
    for t, n in enumerate(active):
        value = (move.T @ whole[:, :, :n]) * x[:, start[:n] + t]
        whole[:, :, :n] = value / value.sum(axis=(0, 1))
    passed = np.empty_like(whole)
    passed[:, :, order] = whole
    enter, leave = np.full((k, len(text)), 1 / k), np.full((k, len(text)), 1 / k)
    by_place = np.split(np.argsort(place, kind="stable"), np.cumsum(np.bincount(place)))[:-1] if len(place) else []
    for at in by_place[1:]:
        enter[:, at] = scaled((enter[:, None, at - 1] * passed[:, :, at - 1]).sum(axis=0))
    for at in by_place[:0:-1]:
        leave[:, at - 1] = scaled((passed[:, :, at] * leave[None, :, at]).sum(axis=1))

    ahead, behind = np.empty_like(x), np.empty_like(x)
    message = enter[:, order]
    for t, n in enumerate(active):
        message = scaled((move.T @ message[:, :n]) * x[:, start[:n] + t])
        ahead[:, start[:n] + t] = message
    behind[:, first + size - 1] = leave
    for t in range(len(active) - 2, -1, -1):
        at = start[: active[t + 1]] + t
        behind[:, at] = scaled(move @ (behind[:, at + 1] * x[:, at + 1]))
    return scaled(ahead * behind).T


class LanguageField:
    """The fitted field: weights per feature and language, and between neighbouring languages."""

    def __init__(self, languages: list[str]) -> None:
        self.languages = languages
        self.weight = np.zeros((2**FEATURE_BITS, len(languages)), np.float32)
        self.transition = np.zeros((len(languages),) * 2)

    def emissions(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros((len(features), len(self.languages)), np.float32)
        for column in features.T:
            total += self.weight[column]
        return total.astype(np.float64)

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Emissions of distinct words."""
        parts = [self.emissions(word_features(words.slice(i, 20_000))) for i in range(0, len(words), 20_000)]
        scores = np.concatenate(parts)
        for i in np.flatnonzero(pc.utf8_length(words).to_numpy() > WORD_LETTERS):
            word = words[int(i)].as_py()
            rest = [word[at : at + WORD_LETTERS] for at in range(WORD_LETTERS, len(word), WORD_LETTERS)]
            scores[i] += self.emissions(word_features(pa.array(rest))).sum(axis=0)
        return scores

    def fit(self, features: np.ndarray, labels: np.ndarray, length: int, rounds: int = 6, rate: float = 0.2) -> None:
        """Adaptive gradient ascent of the likelihood of sequences of ``length`` words."""
        rng, k = np.random.default_rng(0), len(self.languages)
        features, labels = features.reshape(-1, length, features.shape[1]), labels.reshape(-1, length)
        seen, moved = np.full_like(self.weight, 1e-3), np.full((k, k), 1e-3)
        for _ in range(rounds):
            for batch in np.array_split(rng.permutation(len(labels)), -(-len(labels) // 64)):
                f, y = features[batch].reshape(-1, features.shape[2]), labels[batch]
                emission = self.emissions(f)
                chance = forward_backward(emission, self.transition, np.full(len(batch), length))
                error = np.eye(k)[y.ravel()] - chance
                slots, at = np.unique(f, return_inverse=True)
                at = at.reshape(f.shape)
                step = np.stack(
                    [np.bincount(at.ravel(), np.repeat(error[:, j], f.shape[1]), len(slots)) for j in range(k)], axis=1
                )
                step[slots == 0] = 0
                seen[slots] += step**2
                self.weight[slots] += rate * step / np.sqrt(seen[slots])
                step = self._transition_error(emission.reshape(len(batch), length, k), chance.reshape(len(batch), length, k), y)
                moved += step**2
                self.transition += rate * step / np.sqrt(moved)

    def _transition_error(self, emission: np.ndarray, chance: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Observed less expected switches; expected ones from each word given its neighbour."""
        k = len(self.languages)
        observed = np.zeros((k, k))
        np.add.at(observed, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), 1)
        joint = np.exp(self.transition) * (chance[:, :-1, :, None] * chance[:, 1:, None, :])
        joint /= joint.sum(axis=(2, 3), keepdims=True)
        return observed - joint.sum(axis=(0, 1))

    def label(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words per text, each word's length, and each word's probability of each language."""
        sizes, words = split_words(texts)
        coded = words.dictionary_encode()
        distinct = coded.dictionary
        code = coded.indices.to_numpy()
        if not len(code):
            return sizes, code, np.zeros((0, len(self.languages)))
        length = pc.utf8_length(distinct).to_numpy()[code]
        return sizes, length, forward_backward(self.word_scores(distinct)[code], self.transition, sizes)


def fit_languages(
    docs: DataFrame,
    may_learn: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    documents: int = TRAINING_DOCUMENTS,
    words: int = TRAINING_WORDS,
) -> LanguageField:
    """Fit the field on up to ``documents`` labelled documents, drawn by a hash of their id.

    Of each, a run of up to ``words`` words is used, from a place drawn likewise.
    """
    usable = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    if may_learn is not None:
        usable = usable.where(may_learn)
    # Only the drawn ids are sorted; the texts follow by a join, cut to about the words needed.
    drawn = usable.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(documents)
    room = words * 12
    start = F.pmod(F.xxhash64(F.lit(1), id_col), F.greatest(F.length(text_col) - room, F.lit(1))).cast("int") + 1
    rows = usable.join(F.broadcast(drawn), id_col).select(id_col, lang_col, F.substring(F.col(text_col), start, F.lit(room)).alias("part"))
    rows = sorted(rows.collect(), key=lambda r: (r[1], r[0]))
    field = LanguageField(sorted({r[1] for r in rows}))
    if len(field.languages) < 2:
        return field
    sizes, found = split_words(pa.array([r.part for r in rows], pa.string()))
    labels = np.repeat([field.languages.index(r[1]) for r in rows], sizes)
    # Pieces of 10 words in random order make sequences that often switch languages.
    piece = SEQUENCE_WORDS // 3
    whole = np.concatenate([s + np.arange(n // piece * piece) for s, n in zip(np.cumsum(sizes) - sizes, sizes)]).astype(np.int64)
    pieces = np.random.default_rng(0).permutation(whole.reshape(-1, piece))
    order = pieces[: len(pieces) // 3 * 3].ravel()
    if len(order):
        field.fit(word_features(found.take(pa.array(order))), labels[order], SEQUENCE_WORDS)
    return field


def identify_languages(docs: DataFrame, field: LanguageField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``<id_col>, lang_pred, score, segments``.

    ``score`` is the expected share of letters in that language; ``segments`` lists the runs of words in one
    language (``lang, words``). Texts that are null or have no letter are ``und`` with score 0, as are
    all if no language was learnt. Rows that repeat get the same result; an empty table gives an empty result.
    """
    segment = StructType([StructField("lang", StringType()), StructField("words", LongType())])
    schema = StructType(
        [docs.schema[id_col], StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("segments", ArrayType(segment))]
    )
    if not field.languages:
        unknown = [F.lit(UNKNOWN), F.lit(0.0), F.array().cast(schema["segments"].dataType)]
        return docs.select(id_col, *[c.alias(n) for c, n in zip(unknown, schema.names[1:])])
    names = np.array([*field.languages, UNKNOWN], object)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 2_000) for i in range(0, len(whole), 2_000)):
                sizes, length, chance = field.label(batch.column(1))
                text = np.repeat(np.arange(len(batch)), sizes)
                share = np.stack([np.bincount(text, length * c, len(batch)) for c in chance.T], axis=1) if len(names) > 1 else np.zeros((len(batch), 1))
                total = share.sum(axis=1)
                best = np.where(total > 0, share.argmax(axis=1), len(names) - 1)
                score = share.max(axis=1) / np.where(total > 0, total, 1)
                label = chance.argmax(axis=1) if chance.size else np.zeros(0, np.int64)
                begins = np.flatnonzero(np.r_[True, (np.diff(label) != 0) | (np.diff(text) != 0)]) if len(label) else np.zeros(0, np.int64)
                runs = pa.StructArray.from_arrays(
                    [pa.array(names[label[begins]], pa.string()), pa.array(np.diff(np.r_[begins, len(label)]), pa.int64())], ["lang", "words"]
                )
                offsets = np.searchsorted(text[begins], np.arange(len(batch) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1)), pa.ListArray.from_arrays(pa.array(offsets), runs)],
                    schema.names,
                )

    return docs.select(id_col, text_col).mapInArrow(identify, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_languages(docs, fit_languages(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "segments")
