"""Corpus operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.exact_dedup import drop_exact_copies, exact_groups
from strata.llm.language_id import fit_languages, forward_backward, identify_languages
from strata.llm.mixing import drawn_documents, mix_sources, source_targets, split_quotas
from strata.llm.near_dedup import near_duplicates
from strata.llm.packing import first_fit_decreasing, pack_documents
from strata.llm.quotations import rebuild_conversations
from strata.llm.repeated_text import remove_repeated_text
from strata.llm.secret_scan import find_secrets, trigram_query
from strata.llm.toxicity import fit_examples, score_documents
from strata.llm.vector_search import nearest_vectors

SCHEMA = "doc_id long, text string, source string, head string, score double"


def documents(spark, texts):
    """Documents with columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 5 else None, "h", 0.5) for i, t in enumerate(texts)], SCHEMA)


def prose(rng, words, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base = [prose(rng, rng.randrange(3, 120)) for _ in range(40)]
    near = [t.replace(" ", "  ", 1) + " end" for t in base[:15]]
    return base + near + base[5:9] * 4 + [base[1].upper(), None, "", "  \n", "é" * 3000, prose(rng, 20_000)]


def test_exact_groups(spark, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub("[A-Z]", lambda m: m[0].lower(), t or "")].append(i)
    for keep, choose in (("smallest", min), ("largest", max)):
        found = {r.doc_id: r for r in exact_groups(documents(spark, texts).repartition(3), keep=keep).collect()}
        assert len(found) == len(texts)
        for text, ids in groups.items():
            for i in ids:
                r = found[i]
                assert (r.keep_id, r.group_size, r.kept) == (choose(ids), len(ids), i == choose(ids))
                assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
        left = drop_exact_copies(documents(spark, texts), keep=keep)
        assert sorted(r.doc_id for r in left.collect()) == sorted(choose(ids) for ids in groups.values())
        assert left.columns == documents(spark, texts).columns


def test_near_duplicates(spark, texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = sorted((component[i], component[j]), reverse=True)
                component = [new if c == old else c for c in component]
    found = sorted(near_duplicates(documents(spark, texts)).collect())
    assert [tuple(r) for r in found] == [(i, len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, component))]


def test_near_duplicates_of_an_original_that_leads_no_key(spark):
    rng = random.Random(3)
    original = [f"w{i}" for i in range(400)]
    texts = []
    for i in range(600):
        copy = list(original)
        for at in rng.sample(range(0, 400, 5), 11):
            copy[at] = f"edit{i}x{at}"
        texts.append(" ".join(copy))
    found = near_duplicates(documents(spark, [*texts, " ".join(original)])).collect()
    assert {r.component_id for r in found} == {0}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 51: 50}


def test_mix_meets_its_targets(spark, texts):
    mixed = mix_sources(documents(spark, texts), shards=4).collect()
    assert len(mixed) == len(texts)
    taken = defaultdict(int)
    for r in mixed:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.row.text or ""))
        assert sum(d.words for d in r.draws) <= 2 * r.size
        taken[r.row.source, round(r.target)] += sum(d.words for d in r.draws)
    assert all(words == target for (_, target), words in taken.items())
    out = drawn_documents(mix_sources(documents(spark, texts), shards=4)).collect()
    assert sum(len((r.text or "").split()) for r in out) == sum(taken.values())
    assert source_targets([10, 90], [1, 1], 1.5, 2) == [20, 130]
    shares = split_quotas(np.array([7, 0, 30]), 5, np.random.default_rng(0))
    assert sum(shares).tolist() == [7, 0, 30] and {int(s.sum()) for s in shares} <= {7, 8}


def test_packing_holds_every_token_once(spark, texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    odd = [*texts, "<|endoftext|>", " two <|endoftext|><|endoftext|>\n markers", "a \t\n  b 　 c'll <|endoftext|>  "]
    rows = pack_documents(documents(spark, odd), os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity=256, with_ids=True, per_group=30).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(odd):
        assert sum((ids for _, ids in sorted(by_doc[i])), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    assert first_fit_decreasing(np.array([3, 7, 5, 5]), 10)[0].tolist() == [0, 0, 1, 1]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=5).tolist()) for i in range(60)] + [(i, [1.0] * 5) for i in range(60, 90)]
    odd = [(90, None), (91, [1.0, None, 0.0, 0.0, 0.0]), (92, [float("nan")] * 5), (93, [float("inf")] * 5), (None, [1.0] * 5)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows}
    expected = []
    for q in range(0, 90, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in nearest_vectors(df, F.col("vec_id") % 20 == 0, k=7).collect()) == expected


def test_large_vectors_are_scored_exactly(spark):
    """Products of large components that cancel out stay exact; what no long can hold becomes the nearest one."""
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=3) * 10.0 ** rng.integers(-2, 10)).tolist()) for i in range(80)]
    rows += [(80, [1e300, 0.0, 0.0]), (81, [-1e17, 1e17, 0.5]), (82, [1e17, 1e17, 1.0]), (83, [-1e300, 1.0, 0.0]), (84, [3e6, 0.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")

    def long(x: int) -> int:
        return min(max(x, -(2**63)), 2**63 - 1)

    whole = {i: [long(math.floor(64 * x)) for x in v] for i, v in rows}
    expected = []
    for q in range(0, 85, 4):
        best = sorted((-long(sum(x * y for x, y in zip(whole[q], v))), i) for i, v in whole.items() if i != q)[:9]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in nearest_vectors(df, F.col("vec_id") % 4 == 0, k=9).collect()) == expected


def test_repeated_text(spark):
    rng = random.Random(4)
    passages = ["".join(rng.choice("abcdef ") for _ in range(rng.randrange(20, 300))) for _ in range(25)]
    texts = ["".join(rng.choice(passages) for _ in range(rng.randrange(7))) for _ in range(60)] + [None, "ab" * 500, "é" * 200]
    length, starts = 150, defaultdict(int)
    data = [(t or "").encode() for t in texts]
    for d in data:
        for i in range(len(d) - length + 1):
            starts[d[i : i + length]] += 1
    for r in remove_repeated_text(documents(spark, texts), length=length).collect():
        d = data[r.doc_id]
        gone = {j for i in range(len(d) - length + 1) if starts[d[i : i + length]] > 1 for j in range(i, i + length)}
        assert bytes(r.kept_bytes) == bytes(b for i, b in enumerate(d) if i not in gone)


def test_secrets(spark):
    # Made-up credentials.
    texts = ["x password: token: abcdefghijkl", "é API_KEY='0123456789abcdef' AKIA" + "Z" * 14, "secret=short", None, "ghp_" + "a" * 36]
    found = {r.row.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in find_secrets(documents(spark, texts)).collect()}
    assert found == {
        0: [],
        1: [("assign", 2, 27), ("hex", 11, 27), ("access", 29, 47)],
        2: [],
        3: [],
        4: [("github", 0, 40), ("hex", 4, 40)],
    }
    assert trigram_query("[0-9a-f]{16,}") == []
    assert trigram_query("ab_?cd[0-9]") == [[frozenset({"ab_", "b_c", "_cd"}), frozenset({"abc", "bcd"})]]


def test_toxicity_learns_telling_words(spark):
    rng = random.Random(6)
    texts = [prose(rng, 40) + (" awfulword nastyword" if i % 4 == 0 else "") for i in range(300)] + [None, ""]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 200, (F.col("doc_id") % 4 == 0).cast("int")).alias("toxic"))
    scored = score_documents(docs, *fit_examples(docs, labels)).select("row.doc_id", "score", "evidence").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scored if r.doc_id < 300)
    assert all(0 <= r.score < 0.5 for r in scored if r.doc_id >= 300)


def test_copies_of_a_toxic_text_do_not_make_its_odd_words_telling(spark):
    rng = random.Random(8)
    copied = prose(rng, 40) + " awfulword zitherlike"
    texts = [prose(rng, 40) + (" awfulword" if i % 4 == 0 else "") for i in range(200)] + [copied] * 20 + [prose(rng, 40) + " zitherlike"]
    docs = documents(spark, texts)
    toxic = F.when(F.col("doc_id") < 200, (F.col("doc_id") % 4 == 0).cast("int")).when(F.col("doc_id") < 220, 1)
    known, index = fit_examples(docs, docs.select("doc_id", toxic.alias("toxic")))
    weight = {word: index.weight[known.terms.index(word).as_py()] for word in ("awfulword", "zitherlike")}
    assert weight["awfulword"] > 10 * weight["zitherlike"] > 0
    assert score_documents(docs.where("doc_id = 220"), known, index).first().score < 0.5


def test_languages(spark):
    rng = random.Random(7)
    words = {"aa": ["kolo", "kira", "koma", "kuri"], "bb": ["these", "thing", "think", "other"]}
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(30)), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    docs = spark.createDataFrame([*rows, (60, None, "aa"), (61, "12 !", "bb"), (62, "k" * 50, None)], "doc_id long, text string, lang string")
    field = fit_languages(docs)
    found = {r.doc_id: r for r in identify_languages(docs, field).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert found[60].lang_pred == found[61].lang_pred == "und" and found[62].lang_pred == "aa"
    mixed = spark.createDataFrame([(1, "kolo kira koma kuri kolo these thing think other these these")], "doc_id long, text string")
    assert [tuple(s) for s in identify_languages(mixed, field).first().segments] == [("aa", 5), ("bb", 6)]
    even = forward_backward(np.zeros((300, 2)), np.zeros((2, 2)), np.array([0, 299, 1]))
    assert np.allclose(even, 0.5)


def test_conversations(spark):
    # Mails made up for the test.
    rows = [
        (1, 1, "Shall we meet?\nAt noon."), (1, 2, "> Shall we meet?\n> At noon.\nYes."), (1, 3, "> shall WE  meet?\nNo."),
        (1, 4, "> > Shall we meet?\n> Yes.\nGood."), (1, 5, None), (2, 1, "> Yes.\nUnknown quote"),
    ]
    found = rebuild_conversations(spark.createDataFrame(rows, "box int, at int, text string"), ["box"], "at")
    assert [(r.row.box, r.path, r.text) for r in found.collect()] == [
        (1, [1], "Shall we meet?\nAt noon."), (1, [1, 2], "Yes."), (1, [1, 2, 4], "Good."), (1, [1, 3], "No."),
        (1, [5], ""), (2, [1], "Unknown quote"),
    ]


def test_replies_to_missing_messages_hang_on_the_nearest_known_quote(spark):
    # Mails made up for the test; the one that says "Yes." is missing.
    rows = [(1, 1, "Shall we meet?"), (1, 2, "Other things."), (1, 3, "> > Shall we meet?\n> Yes.\nGood.")]
    found = rebuild_conversations(spark.createDataFrame(rows, "box int, at int, text string"), ["box"], "at")
    assert [r.path for r in found.collect()] == [[1], [1, 3], [2]]


def test_replies_hang_on_the_message_that_holds_most_of_the_quote(spark):
    # Mails made up for the test.
    rows = [
        (1, 1, "Hi,\nthe boat leaves at nine and\nwill not wait. Bring a coat."), (1, 2, "Hi,\nnothing new."),
        (1, 3, "> Hi,\n> the boat leaves at nine and\n> will not wait. Bring a coat.\nFine."),
        (1, 4, "> Hi, the boat leaves\n> at nine and will not\n> wait. Bring a coat.\nWrapped anew."),
        (1, 5, "> Bring a\n> coat.\nWhich one?"),
    ]
    found = rebuild_conversations(spark.createDataFrame(rows, "box int, at int, text string"), ["box"], "at")
    assert [r.path for r in found.collect()] == [[1], [1, 3], [1, 4], [1, 5], [2]]


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).where("false")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    labels = docs.select("doc_id", F.lit(1).alias("toxic"))
    results = [
        exact_groups(docs), drop_exact_copies(docs), near_duplicates(docs), mix_sources(docs), pack_documents(docs, path),
        remove_repeated_text(docs), find_secrets(docs), score_documents(docs, *fit_examples(docs, labels)),
        identify_languages(docs, fit_languages(docs.withColumn("lang", F.lit("en")))),
        nearest_vectors(docs.select(F.col("doc_id").alias("vec_id"), F.array("score").alias("embedding")), F.lit(True)),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_models_without_labels_blame_and_name_nothing(spark):
    docs = documents(spark, ["Some words.", None, ""]).withColumn("lang", F.lit(None).cast("string"))
    known, index = fit_examples(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score for r in score_documents(docs, known, index).collect()} == {0.0}
    found = identify_languages(docs, fit_languages(docs)).collect()
    assert [(r.lang_pred, r.score, r.segments) for r in found] == [("und", 0.0, [])] * 3
