"""Rebuilding conversations from messages that quote each other, as e-mail replies do.

Lines that begin with ``>`` are quoted, one level per mark. Each quoted passage is normalised and hashed,
as a whole and in parts, and the hashes are joined to those of the messages' own paragraphs, which tells
what a message replies to. If the message it answers is missing, deeper levels lead to an earlier one. Following these links gives every message its place in the conversation; the quotes
themselves go. Only hashes and places are joined until the last step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import pinned, written

SENTENCE_END = r"(?<=[.!?])\s+|(?<=[。！？])"


def unquoted(text: Column) -> Column:
    """A message without its quoted lines, trimmed."""
    own = F.regexp_replace(text, r"(?m)^[ \t]*>[^\n]*(?:\n|\z)", "")
    return F.regexp_replace(own, r"^\s+|\s+$", "")


def passages(text: Column) -> Column:
    """Runs of lines of one quote level, each as its marks, ``\\1`` and its lines parted by ``\\2``; blank lines part runs."""
    text = F.translate(text, "\1\2", "  ")
    text = F.regexp_replace(text, r"(?md)(?:^|\G)[ \t]*>", ">")
    text = F.regexp_replace(text, r"(?md)^(>*+)", "$1\1")
    text = F.regexp_replace(text, r"(?md)^>*+\x01[ \t\r]*+$", "")
    text = F.regexp_replace(text, r"(?md)^(>*+)\x01([^\n]*+)\n(?=\1\x01)", "$1\1$2\2")
    return F.split(F.regexp_replace(text, r"\x02>*+\x01", "\2"), "\n")


def passage_hash(text: Column) -> Column:
    """Hash of a passage that ignores case, white space and line breaks; null if nothing is left."""
    plain = F.lower(F.regexp_replace(text, r"\s+", ""))
    return F.when(plain != "", F.unhex(F.sha2(plain, 256)))


def passage_hashes(messages: DataFrame) -> DataFrame:
    """``scope, at, level, way, length, hash`` of every passage as a whole (way 0), by lines (1) and by sentences (2).

    Level 0 is the message's own text. A passage wrapped anew is still known as a whole and by its
    sentences, one quoted in part by its lines or sentences.
    """
    rows = messages.select("scope", "at", F.explode(passages(F.col("text"))).alias("passage"))
    body = F.substring_index("passage", "\1", -1)
    level = F.when(F.col("passage").contains("\1"), F.length(F.substring_index("passage", "\1", 1))).otherwise(0)
    whole = F.translate(body, "\2", " ")
    ways = F.array(F.array(whole), F.split(body, "\2"), F.split(whole, SENTENCE_END))
    rows = rows.select("scope", "at", level.alias("level"), F.posexplode(ways).alias("way", "parts"))
    rows = rows.select("scope", "at", "level", "way", F.explode("parts").alias("part"))
    length = F.length(F.regexp_replace("part", r"\s+", ""))
    return rows.select("scope", "at", "level", "way", length.alias("length"), passage_hash(F.col("part")).alias("hash"))


def reply_links(hashed: DataFrame) -> DataFrame:
    """``scope, at, parent``: the message that each message replies to.

    That is the original of the nearest quote level for which an earlier message in the same scope is
    known: the one that holds most of the quoted text, and of equal ones the latest.
    """
    known = hashed.where("hash is not null")
    own = known.where("level = 0").select("scope", F.col("at").alias("parent"), "hash").distinct()
    lengths = [F.max(F.when(F.col("way") == way, F.col("length"))).alias(f"way_{way}") for way in range(3)]
    quoted = known.where("level > 0").groupBy("scope", "at", "level", "hash").agg(*lengths)
    met = quoted.join(own, ["scope", "hash"]).where("parent < at").groupBy("scope", "at", "level", "parent")
    matched = met.agg(F.greatest(*[F.coalesce(F.sum(f"way_{way}"), F.lit(0)) for way in range(3)]).alias("length"))
    best = F.max(F.struct(-F.col("level"), "length", "parent"))["parent"]
    return matched.groupBy("scope", "at").agg(best.alias("parent"))


def rebuild_conversations(messages: DataFrame, scope: Sequence[str], order_col: str, text_col: str = "text") -> DataFrame:
    """Every message as ``row`` with ``text`` free of quotes, its ``root``, ``depth`` and ``path``, in reply order.

    ``scope`` names the columns within which messages quote each other (a mailbox, a list);
    ``order_col`` orders them in time. ``path`` holds the order values from the conversation's first
    message down to this one; sorting by scope and path puts each reply below what it answers.
    Messages that quote nothing known begin a conversation. Null texts are empty; rows without an order
    value are roots of their own and come last; repeated rows share their place.
    """
    rows = messages.select(
        F.struct("*").alias("row"), F.struct(*scope).alias("scope"), F.col(order_col).alias("at"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    hashed = written(passage_hashes(rows.where("at is not null")), "passage-hashes")
    places = hashed.select("scope", "at").distinct().join(reply_links(hashed), ["scope", "at"], "left")
    # Each step doubles how far up a path reaches.
    paths = pinned(places.select("scope", "at", F.col("parent").alias("up"), F.array("at").alias("path")))
    while paths.where("up is not null").limit(1).count():
        above = paths.select("scope", F.col("at").alias("up"), F.col("up").alias("next"), F.col("path").alias("head"))
        joined = paths.join(above, ["scope", "up"], "left")
        path = F.concat(F.coalesce("head", F.array().cast(paths.schema["path"].dataType)), "path")
        paths = pinned(joined.select("scope", "at", F.col("next").alias("up"), path.alias("path")))
    placed = rows.join(paths.drop("up"), ["scope", "at"], "left")
    return placed.orderBy("scope", F.col("path").asc_nulls_last()).select(
        "row", unquoted(F.col("text")).alias("text"), F.col("path")[0].alias("root"), F.coalesce(F.size("path"), F.lit(1)).alias("depth"), "path"
    )
