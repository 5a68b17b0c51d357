"""Finding secrets with an inverted index of trigrams.

From each rule's regular expression a Boolean query over trigrams is derived: three-letter strings
that every match must contain, whatever the case. The index holds, for each trigram that some rule
asks for, the documents containing it. Intersecting and joining these postings by document gives
each rule's candidates, and only those are searched with the expression itself. Rules without
mandatory trigrams search every document.
"""

from __future__ import annotations

import re._constants as sre
import re._parser as sre_parser
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import table, written


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``value_length``: least length of the pattern's first group, if it has one."""

    kind: str
    pattern: str
    value_length: int = 0


# Runs of hexadecimal digits and access keys are matched at their full length, so a least length in
# the pattern equals dropping short matches. In assignments a short value still uses up its text.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Published formats of service tokens and key files.
TOKEN_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)
RULES = BASE_RULES + TOKEN_RULES

# Expressions with more spellings than this are cut there, which only widens the candidates.
MOST_SPELLINGS = 64

SPANS = "array<struct<start: bigint, place: int, kind: string, end: bigint>>"


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Trigrams (lower case) in every match: all entries hold, each through one of its sets.

    An empty list means that the pattern has no mandatory trigrams.
    """
    found: list[list[frozenset[str]]] = []

    def close(spellings: set[str]) -> None:
        sets = {frozenset(s[i : i + 3].lower() for i in range(len(s) - 2)) for s in spellings}
        if all(sets):  # a set that holds another one adds nothing
            found.append([a for a in sorted(sets, key=sorted) if not any(b < a for b in sets)])

    def spell(op, arg) -> set[str] | None:
        """All strings an element can match, or None if they are many."""
        if op is sre.LITERAL:
            return {chr(arg)}
        if op is sre.SUBPATTERN:
            return spell_all(arg[-1])
        if op is sre.BRANCH:
            parts = [spell_all(p) for p in arg[1]]
            return None if None in parts else set().union(*parts)
        if op is sre.IN and all(o is sre.LITERAL for o, _ in arg):
            return {chr(c) for _, c in arg}
        if op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and arg[:2] == (0, 1):
            inner = spell_all(arg[2])
            return inner and inner | {""}
        return None

    def spell_all(items) -> set[str] | None:
        out = {""}
        for op, arg in items:
            more = spell(op, arg)
            if more is None or len(out) * len(more) > MOST_SPELLINGS:
                return None
            out = {a + b for a, b in product(out, more)}
        return out

    current = {""}
    for op, arg in sre_parser.parse(pattern):
        more = spell(op, arg)
        if more is None or len(current) * len(more) > MOST_SPELLINGS:
            close(current)
            current = more or {""}
        else:
            current = {a + b for a, b in product(current, more)}
    close(current)
    return found


def trigram_index(docs: DataFrame, trigrams: Sequence[str], id_col: str, text_col: str) -> DataFrame:
    """Postings ``trigram, <id_col>`` of the given trigrams, in lower case, over whole texts."""
    low = docs.select(id_col, F.lower(text_col).alias("low_"))
    present = F.array(*[F.when(F.contains("low_", F.lit(t)), F.lit(t)) for t in trigrams])
    return low.select(F.explode(F.array_compact(present)).alias("trigram"), id_col)


def candidates(postings: DataFrame, rules: Sequence[Rule], id_col: str) -> DataFrame:
    """Documents whose trigrams satisfy a rule's query: ``<id_col>, rules_``."""

    def holds(query: list[list[frozenset[str]]]) -> Column:
        result = F.lit(True)
        for sets in query:
            one = F.lit(False)
            for needed in sets:
                wanted = F.array(*[F.lit(t) for t in sorted(needed)])
                one = one | (F.size(F.array_intersect("found_", wanted)) == len(needed))
            result = result & one
        return result

    kinds = F.array_compact(F.array(*[F.when(holds(trigram_query(r.pattern)), F.lit(r.kind)) for r in rules]))
    found = postings.groupBy(id_col).agg(F.collect_set("trigram").alias("found_"))
    return found.select(id_col, kinds.alias("rules_")).where(F.size("rules_") > 0)


def running_sums(values: str) -> str:
    """SQL for the running sums of an array, built in blocks so that long arrays stay cheap."""
    def sums(x: str, result: str) -> str:
        return (
            f"aggregate({x}, named_struct('t', 0L, 'all', cast(array() as array<bigint>)), "
            f"(s, v) -> named_struct('t', s.t + v, 'all', array_append(s.all, s.t + v)), s -> {result})"
        )

    blocks = f"transform(sequence(0, (size({values}) - 1) div 512), b -> slice({values}, b * 512 + 1, 512))"
    totals = sums(f"transform({blocks}, x -> aggregate(x, 0L, (s, v) -> s + v))", "s.all")
    return (
        f"flatten(zip_with({blocks}, {totals}, (x, t) -> "
        f"transform({sums('x', 's.all')}, v -> v + t - aggregate(x, 0L, (s, v2) -> s + v2))))"
    )


def matches(text: str, rule: Rule) -> Column:
    """A rule's leftmost, non-overlapping matches in a text: array of ``start, end``, in characters.

    The text before each match is taken with it, so its place follows from the lengths.
    """
    escaped = rule.pattern.replace("\\", "\\\\").replace("'", "\\'")
    hits = f"regexp_extract_all({text}, '{escaped}', 0)"
    gaps = f"regexp_extract_all({text}, '(?s)\\\\G(.*?)(?:{escaped})', 1)"
    long_enough = "true"
    if rule.value_length:
        long_enough = f"length(regexp_extract(h, '{escaped}', 1)) >= {rule.value_length}"
    pairs = f"zip_with({gaps}, {hits}, (g, h) -> named_struct('g', length(g), 'h', length(h), 'ok', {long_enough}))"
    ends = running_sums("transform(p.p, x -> cast(x.g + x.h as bigint))")
    spans = (
        f"transform(filter(zip_with(p.p, {ends}, (x, e) -> named_struct('x', x, 'e', e)), y -> y.x.ok), "
        "y -> named_struct('start', y.e - y.x.h, 'end', y.e))"
    )
    # Only texts with a match pay for taking it apart; the one-element array names the pairs once.
    return F.expr(
        f"CASE WHEN {text} RLIKE '{escaped}' THEN "
        f"flatten(transform(array(named_struct('p', {pairs})), p -> {spans})) END"
    )


def _labelled(spans: Column, place: int, kind: str) -> Column:
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), s["end"].alias("end")
        ),
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row of ``docs`` as ``row``, and its ``secrets``: array of ``start, place, kind, end``.

    Positions count characters, the end is exclusive; entries go by start, then by the rules' order
    (``place``). Null texts count as empty. Rows that repeat each get their result, and rows without
    an id are searched with every rule; an empty table gives an empty result.
    """
    indexed = [r for r in rules if trigram_query(r.pattern)]
    trigrams = sorted({t for r in indexed for sets in trigram_query(r.pattern) for s in sets for t in s})
    texts = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id_"), F.coalesce(text_col, F.lit("")).alias("text_"))
    if indexed:
        found = candidates(trigram_index(docs, trigrams, id_col, text_col), indexed, id_col)
        found = written(found.withColumnRenamed(id_col, "id_"), "secret-candidates")
        texts = texts.join(found, "id_", "left")
    spans = []
    for place, rule in enumerate(rules):
        found = matches("text_", rule)
        if rule in indexed:
            found = F.when(F.array_contains("rules_", rule.kind) | F.col("id_").isNull(), found)
        spans.append(F.coalesce(_labelled(found, place, rule.kind), F.expr(f"cast(array() as {SPANS})")))
    return texts.select("row", F.array_sort(F.concat(*spans)).alias("secrets"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: counts of the base kinds, a digest of their spans, all spans."""
    found = find_secrets(table(spark, tables_dir, "documents"))

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["place"] < len(BASE_RULES))
    return found.select(
        "row.doc_id",
        *[count(r.kind) for r in BASE_RULES],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
