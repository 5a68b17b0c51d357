"""Continuous loading of arriving sales extracts.

``start_bronze_sales_ingest`` reads arriving chunks of delivered lines ``(file_name, line_no,
line)``, parses each micro-batch exactly as the batch bronze load does, and appends the accepted
rows to the bronze sales table. Every chunk holds whole delivered files, so the per-file reject
limit is applied within a micro-batch. Batch output goes to a folder named after the batch id and
replaces that folder when a batch is retried after a failure, so a restart never appends twice.

``start_silver_sales_stream`` cleans arriving bronze sales rows with the silver model and appends
them to the silver sales table through Spark's exactly-once file sink.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from strata.plans import silver
from strata.schemas import BRONZE, SILVER, SOURCE_LINES
from strata.sources import extracts

TABLE = "crm_sales_details"


def accepted_sales(lines: DataFrame, max_errors: int = extracts.DEFAULT_MAX_ERRORS) -> DataFrame:
    """Accepted bronze sales rows of a set of whole delivered files; a file with more than
    ``max_errors`` rejected lines contributes nothing."""
    bad = (
        extracts.reject_counts(lines, TABLE)
        .filter(F.col("rejected") > max_errors)
        .select("file_name")
    )
    good = lines.join(bad, "file_name", "left_anti")
    return extracts.accepted_rows(good, TABLE)


def start_bronze_sales_ingest(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    max_errors: int = extracts.DEFAULT_MAX_ERRORS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start ingesting delivered sales lines arriving as Parquet chunks under ``landing``."""
    reader = spark.readStream.schema(SOURCE_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(landing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        accepted_sales(batch, max_errors).write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_bronze_sales_file_ingest(
    spark: SparkSession,
    landing_glob: str,
    table_path: str,
    checkpoint: str,
    max_errors: int = extracts.DEFAULT_MAX_ERRORS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start ingesting delivered ``sales_details.csv`` text files matching ``landing_glob``
    (for example ``/landing/*/source_crm/sales_details.csv``) as they arrive.

    The file source hands each file whole to one micro-batch, where its lines are numbered and
    parsed like the batch load; output and restarts behave as in ``start_bronze_sales_ingest``.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = extracts.raw_text_lines(reader.load(landing_glob))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = extracts.number_lines(batch)
        accepted_sales(lines, max_errors).write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    writer = raw.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_bronze_sales(spark: SparkSession, table_path: str) -> DataFrame:
    """The bronze sales table written by ``start_bronze_sales_ingest``."""
    schema = StructType(BRONZE[TABLE].fields + [StructField("batch_id", LongType())])
    return spark.read.schema(schema).parquet(table_path).select(
        *BRONZE[TABLE].fieldNames()
    )


def start_silver_sales_stream(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    load_ts: dt.datetime = silver.DEFAULT_LOAD_TS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start cleaning bronze sales rows arriving as Parquet files under ``landing`` into the
    silver sales table at ``table_path``. Cleaning is row by row, so late lines are cleaned like
    any other and nothing waits for them."""
    reader = spark.readStream.schema(BRONZE[TABLE])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    cleaned = silver.silver_sales(reader.parquet(landing), load_ts)
    writer = (
        cleaned.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_silver_sales(spark: SparkSession, table_path: str) -> DataFrame:
    """The silver sales table written by ``start_silver_sales_stream`` (committed files only)."""
    return spark.read.schema(SILVER[TABLE]).parquet(table_path)
