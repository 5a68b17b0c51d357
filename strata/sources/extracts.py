"""Bronze loading of delivered CSV extracts.

A delivered extract is a comma-separated text file whose first line is a header. Lines are parsed
with column expressions only, so parsing runs inside whole-stage code generation on the executors:

* line 1 of every file is skipped, whatever its wording or case;
* a line splits at every comma (double quotes are data, never delimiters) and must have exactly as
  many fields as the table has columns;
* an empty field is NULL; any other field keeps every byte, spaces and quotes included;
* a line is rejected when a text field is longer than 50 characters, an integer field is not an
  optional minus and digits within its type's range, or a date field is not a valid yyyy-MM-dd
  date;
* a file with more than ``max_errors`` rejected lines fails the load.

Lines come either from a table of lines ``(file_name, line_no, line)`` or from the files themselves
(``read_extract_files``), which numbers lines without collecting anything on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructType

from strata.schemas import BRONZE, MAX_TEXT_LENGTH, SOURCE_FILES
from strata.session import scratch_path

DEFAULT_MAX_ERRORS = 10

INTEGER_PATTERN = r"^-?[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

REASON_FIELDS = "fields"
REASON_VALUE = "value"


class ExtractLoadError(RuntimeError):
    """A delivered file had more rejected lines than allowed, or a table had no file."""


def _field(fields: Column, i: int) -> Column:
    raw = F.try_element_at(fields, F.lit(i + 1))
    return F.when(raw != "", raw)


def _typed(value: Column, dtype) -> tuple[Column, Column]:
    """(typed value, value is acceptable) for one field; NULL is always acceptable."""
    if isinstance(dtype, StringType):
        return value, value.isNull() | (F.length(value) <= MAX_TEXT_LENGTH)
    if isinstance(dtype, (IntegerType, LongType)):
        typed = value.try_cast(dtype)
        return typed, value.isNull() | (value.rlike(INTEGER_PATTERN) & typed.isNotNull())
    if isinstance(dtype, DateType):
        typed = F.try_to_date(value, "yyyy-MM-dd")
        return typed, value.isNull() | (value.rlike(DATE_PATTERN) & typed.isNotNull())
    raise TypeError(f"unsupported column type {dtype}")


def split_line(line: Column) -> Column:
    """The fields of a line: split at every comma, trailing empty fields kept."""
    return F.split(line, ",", -1)


def parse_fields(fields: Column, schema: StructType) -> tuple[list[Column], Column]:
    """Typed columns of ``schema`` and the reject reason (NULL when accepted) for one line,
    given its ``fields`` array."""
    typed, ok = [], F.lit(True)
    for i, f in enumerate(schema.fields):
        value, good = _typed(_field(fields, i), f.dataType)
        typed.append(value.alias(f.name))
        ok = ok & good
    reason = (
        F.when(F.size(fields) != len(schema.fields), F.lit(REASON_FIELDS))
        .when(~ok, F.lit(REASON_VALUE))
    )
    return typed, reason


def files_of_kind(lines: DataFrame, table: str) -> DataFrame:
    """All lines of every delivered file of ``table``'s kind."""
    return lines.filter(F.col("file_name").endswith(SOURCE_FILES[table]))


def lines_of_kind(lines: DataFrame, table: str) -> DataFrame:
    """Lines of every delivered file of ``table``'s kind, header lines excluded."""
    return files_of_kind(lines, table).filter(F.col("line_no") != 1)


def _split(lines: DataFrame, *keep: str) -> DataFrame:
    return lines.select(*keep, split_line(F.col("line")).alias("fields"))


def emit_if(condition: Column, row: Column) -> Column:
    """A generator giving ``row`` (a struct) when ``condition`` holds and nothing otherwise.

    Used instead of a filter on a parsed value: Catalyst would push such a filter below the
    projection that splits the line and repeat the split at every field it reads.
    """
    return F.inline(F.when(condition, F.array(row)).otherwise(F.array()))


def parse_extract(lines: DataFrame, table: str) -> DataFrame:
    """Every data line of ``table``'s files with its typed columns and ``reason`` (NULL when
    accepted), keeping ``file_name``, ``line_no`` and ``line``."""
    typed, reason = parse_fields(F.col("fields"), BRONZE[table])
    return _split(lines_of_kind(lines, table), "file_name", "line_no", "line").select(
        "file_name", "line_no", "line", *typed, reason.alias("reason")
    )


def accepted_rows(lines: DataFrame, table: str, keep: Sequence[str] = ()) -> DataFrame:
    """Typed rows of the accepted data lines of ``table``'s files, one per line, after the columns
    ``keep`` of the line."""
    typed, reason = parse_fields(F.col("fields"), BRONZE[table])
    return _split(lines_of_kind(lines, table), *keep).select(emit_if(reason.isNull(), F.struct(*keep, *typed)))


def split_outcomes(lines: DataFrame, table: str) -> DataFrame:
    """Every data line of ``table``'s files, parsed once: its typed columns, ``outcome`` ('rows' or
    'rejects'), and for rejected lines the columns of the quarantine table."""
    of_line = ["file_name", "line_no", "line", "reason"]
    parsed = parse_extract(lines, table)
    rejected = F.col("reason").isNotNull()
    return parsed.select(
        *BRONZE[table].names, *[F.when(rejected, F.col(c)).alias(c) for c in of_line],
        F.when(rejected, F.lit("rejects")).otherwise(F.lit("rows")).alias("outcome"),
    )


def reject_counts(lines: DataFrame, table: str) -> DataFrame:
    """``(file_name, lines, rejected)`` per delivered file of ``table``'s kind; ``lines`` counts
    the data lines, so a file holding only its header shows 0.

    Aggregated map-side, so even a file holding most of the lines costs one small shuffle.
    """
    _, reason = parse_fields(F.col("fields"), BRONZE[table])
    data = F.col("line_no") != 1
    of_kind = lines.filter(F.col("file_name").endswith(SOURCE_FILES[table]))
    return (
        _split(of_kind, "file_name", "line_no")
        .groupBy("file_name")
        .agg(F.count_if(data).alias("lines"), F.count_if(data & reason.isNotNull()).alias("rejected"))
    )


def files_over_limit(
    lines: DataFrame, table: str, max_errors: int = DEFAULT_MAX_ERRORS, sample: int = 5
) -> list:
    """Up to ``sample`` files with more than ``max_errors`` rejected lines, with their counts;
    only these few rows reach the driver."""
    bad = reject_counts(lines, table).filter(F.col("rejected") > max_errors)
    return [(r.file_name, r.rejected) for r in bad.limit(sample).collect()]


def load_extract(lines: DataFrame, table: str, max_errors: int = DEFAULT_MAX_ERRORS) -> DataFrame:
    """Typed rows of ``table`` from its delivered files; raises ``ExtractLoadError`` when a file has
    more than ``max_errors`` rejected lines."""
    bad = files_over_limit(lines, table, max_errors)
    if bad:
        raise ExtractLoadError(f"{table}: too many rejected lines in {bad}")
    return accepted_rows(lines, table)


def reject_lines(lines: DataFrame, tables: Mapping[str, str] | None = None) -> DataFrame:
    """Every data line of a delivered kind that the bronze load rejects: ``table_name``, ``file_name``,
    ``line_no``, the line as delivered and ``reason`` ('fields' or 'value').

    All kinds are checked in one pass over the lines; files of other kinds are ignored.
    """
    tables = tables or SOURCE_FILES
    kind = None
    for table, suffix in tables.items():
        hit = F.col("file_name").endswith(suffix)
        kind = F.when(hit, F.lit(table)) if kind is None else kind.when(hit, F.lit(table))
    reason = None
    for table in tables:
        _, r = parse_fields(F.col("fields"), BRONZE[table])
        is_kind = F.col("kind") == table
        reason = F.when(is_kind, r) if reason is None else reason.when(is_kind, r)
    row = F.struct(F.col("kind").alias("table_name"), "file_name", "line_no", "line", reason.alias("reason"))
    return (
        lines.filter(F.col("line_no") != 1)
        .select("file_name", "line_no", "line", kind.alias("kind"))
        .filter(F.col("kind").isNotNull())
        .select("file_name", "line_no", "line", "kind", split_line(F.col("line")).alias("fields"))
        .select(emit_if(reason.isNotNull(), row))
    )


def raw_text_lines(df: DataFrame) -> DataFrame:
    """``(file_name, block_start, line)`` of a text-file DataFrame (batch or stream), from the
    file metadata Spark attaches to each row."""
    return df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )


def number_lines(raw: DataFrame) -> DataFrame:
    """Lines ``(file_name, line_no, line)`` numbered from 1 per file, from ``raw_text_lines``.

    A row's number within its split comes from its position in the split, and the lines of
    earlier splits of the same file are counted beforehand, into a stored table with one row per
    split. Spark knows that table's size and broadcasts it unless it is large, so the lines
    themselves are not shuffled. ``raw`` must read the same files in the same way each time it is
    evaluated, as a file scan does.
    """
    raw = raw.withColumn("pos", F.monotonically_increasing_id())
    per_block = raw.groupBy("file_name", "block_start").agg(
        F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("n")
    )
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_block = per_block.withColumn("lines_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    path = scratch_path(raw.sparkSession, "splits")
    per_block.select("file_name", "block_start", "first_pos", "lines_before").write.parquet(path)
    per_block = raw.sparkSession.read.parquet(path)
    return raw.join(per_block, ["file_name", "block_start"]).select(
        "file_name",
        (F.col("lines_before") + F.col("pos") - F.col("first_pos") + 1).cast("long").alias("line_no"),
        "line",
    )


def read_extract_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines ``(file_name, line_no, line)`` of delivered text files, numbered from 1 per file.

    Files are read in parallel splits (see ``number_lines``).
    """
    return number_lines(raw_text_lines(spark.read.text(paths)))


def load_csv(
    spark: SparkSession, path: str | list[str], table: str, max_errors: int = DEFAULT_MAX_ERRORS
) -> DataFrame:
    """Typed rows of bronze ``table`` from the delivered files at ``path`` (a file, folder glob or
    list): header lines skipped, columns bound by position, malformed lines rejected, and
    ``ExtractLoadError`` when one file has more than ``max_errors`` rejected lines."""
    return load_extract(read_extract_files(spark, path), table, max_errors)
