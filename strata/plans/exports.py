"""Successive full exports: what changed between them, and keys that outlive them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from strata.operators.dimensional import assign_surrogate_key
from strata.schemas import BRONZE, SOURCE_FILES
from strata.sources import extracts, tables


def export_date(file_name: Column | str = "file_name") -> Column:
    """The date of the export folder that a file lies in."""
    return F.try_to_date(F.regexp_extract(file_name, r"(?:^|/)(\d{4}-\d{2}-\d{2})/source_(?:crm|erp)/[^/]*$", 1), "yyyy-MM-dd")


def accepted_files(lines: DataFrame, table: str, max_errors: int = extracts.DEFAULT_MAX_ERRORS) -> DataFrame:
    """``file_name, export_date`` of the exported files of ``table`` that are not refused for their rejects."""
    counts = extracts.reject_counts(lines, table).withColumn("export_date", export_date())
    return counts.where((F.col("rejected") <= max_errors) & F.col("export_date").isNotNull()).select("file_name", "export_date")


def export_changes(lines_for: Callable[[str], DataFrame], names: Mapping[str, str] = SOURCE_FILES) -> DataFrame:
    """Every line whose number of copies differs from the file before it of the same kind.

    Each line's copies are counted once per file and stand for the count after that file and before the
    next one; adding up both sides finds the differences without comparing files pair by pair.
    """
    by_date = Window.partitionBy("table_name").orderBy("export_date")
    counted = []
    for name in names:
        lines = lines_for(name)
        # One row per file.
        files = accepted_files(lines, name).withColumn("table_name", F.lit(name)).select(
            "*", F.lag("export_date").over(by_date).alias("previous"), F.lead("export_date").over(by_date).alias("next"))
        rows = extracts.parse_extract(lines, name).where("reason IS NULL").groupBy("file_name", "line").agg(F.count("*").alias("copies"))
        counted.append(rows.join(files, "file_name"))

    def side(date: str, previous: str, before: Column, after: Column) -> Column:
        return F.struct(F.col(date).alias("export_date"), F.col(previous).alias("previous_date"),
                        before.cast("long").alias("copies_before"), after.cast("long").alias("copies_after"))

    none, copies = F.lit(0), F.col("copies")
    sides = F.array(side("export_date", "previous", none, copies), side("next", "export_date", copies, none))
    rows = reduce(DataFrame.unionByName, counted).select("table_name", "line", F.inline(sides))
    return rows.where("export_date IS NOT NULL AND previous_date IS NOT NULL").groupBy(
        "table_name", "export_date", "previous_date", "line"
    ).agg(F.sum("copies_before").alias("copies_before"), F.sum("copies_after").alias("copies_after")).where("copies_before <> copies_after")


KEYS = StructType([
    StructField("natural_key", StringType()), StructField("surrogate_key", LongType()),
    StructField("first_export", DateType()), StructField("last_export", DateType()),
])


def extend_keys(spark: SparkSession, table: str, values: DataFrame, date: dt.date) -> None:
    """Give the ``values`` of one export keys in a key table (columns ``KEYS``).

    Known values keep their keys. New ones get the next free numbers in the order of ``values``' only
    column; their text is the natural key. Repeated and NULL values don't count, and an export may be
    merged again.
    """
    (column,) = values.columns
    found = values.dropna().distinct().select(F.col(column).alias("value"), F.col(column).cast("string").alias("natural_key"))
    known = tables.scan_table(spark, table)
    highest = known.agg(F.coalesce(F.max("surrogate_key"), F.lit(0))).first()[0]
    day = F.lit(date)
    new = assign_surrogate_key(found.join(known, "natural_key", "left_anti"), "number", ["value"]).select(
        "natural_key", (F.col("number") + highest).alias("surrogate_key"), day.alias("first_export"), day.alias("last_export"))
    seen = known.join(found.select("natural_key", F.lit(True).alias("seen")), "natural_key", "left").select(
        "natural_key", "surrogate_key",
        F.when(F.col("seen"), F.least("first_export", day)).otherwise(F.col("first_export")).alias("first_export"),
        F.when(F.col("seen"), F.greatest("last_export", day)).otherwise(F.col("last_export")).alias("last_export"))
    tables.full_refresh(seen.unionByName(new), table)


def exported_rows(lines: DataFrame, table: str) -> DataFrame:
    """Typed rows of the accepted lines of all accepted files of ``table``, with their ``export_date``."""
    parsed = extracts.parse_extract(lines, table).where("reason IS NULL")
    return parsed.join(accepted_files(lines, table), "file_name").select(*BRONZE[table].names, "export_date")
