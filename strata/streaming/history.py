"""Customer history from full exports, kept up to date as export files arrive.

A full refresh keeps only the newest state of each customer. Here every state is kept, as a version with
the exports it was seen in. Each export holds from its date until the next export's. An export that
arrives late therefore takes its days out of all versions there are, and gives them to the versions
it holds itself; versions that then touch become one. So the history depends on the exports alone, not
on their order of arrival.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from strata.operators.dimensional import keep_latest
from strata.operators.relational import drop_null_keys
from strata.plans.silver import CUSTOMER_TIE_BREAK, clean_customer_columns
from strata.schemas import SILVER, SOURCE_LINES
from strata.sources import extracts

TABLE = "crm_cust_info"
CUSTOMER = [c for c in SILVER[TABLE].names if c != "dwh_create_date"]
EXPORT_DATE = r"/(\d{4}-\d{2}-\d{2})/source_crm/cust_info\.csv$"

# A version holds from ``valid_from`` until ``next_export``, the first one without it (NULL if there is none).
# Rows without a customer name the exports that the history covers.
HISTORY = StructType([
    *[f for f in SILVER[TABLE].fields if f.name in CUSTOMER],
    StructField("valid_from", DateType()), StructField("next_export", DateType()), StructField("batch_id", LongType()),
])
# Each batch writes the whole history beside the one it read; a third copy is left for readers.
COPIES = 3


def exported_customers(lines: DataFrame, max_errors: int = extracts.DEFAULT_MAX_ERRORS) -> tuple[DataFrame, DataFrame]:
    """The cleaned customers of each export, with its date as ``valid_from``, and the dates themselves.

    ``lines`` holds whole export files, perhaps repeatedly. A file with more than ``max_errors`` rejected
    lines counts as never sent.
    """
    dated = F.try_to_date(F.regexp_extract("file_name", EXPORT_DATE, 1), "yyyy-MM-dd")
    lines = lines.dropDuplicates(["file_name", "line_no"]).where(dated.isNotNull())
    sent = extracts.reject_counts(lines, TABLE).where(F.col("rejected") <= max_errors).select("file_name")
    rows = extracts.parse_extract(lines, TABLE).where("reason IS NULL").join(sent, "file_name")
    rows = drop_null_keys(rows.withColumn("valid_from", dated), ["cst_id"])
    newest = keep_latest(rows, ["valid_from", "cst_id"], "cst_create_date", CUSTOMER_TIE_BREAK)
    return clean_customer_columns(newest, keep=["valid_from"]).drop("dwh_create_date"), sent.select(dated.alias("valid_from")).distinct()


def merge_exports(history: DataFrame, customers: DataFrame, arrived: list[dt.date], known: list[dt.date]) -> DataFrame:
    """``history`` with the exports of the ``arrived`` dates, none of which is among the ``known`` ones."""
    dates = sorted({*arrived, *known})
    following = {d: dates[i] if (i := bisect_right(dates, d)) < len(dates) else None for d in arrived}
    if not following:
        return history
    exports = F.array(*[F.struct(F.lit(d).alias("day"), F.lit(n).cast("date").alias("next")) for d, n in sorted(following.items())])
    start, end = F.col("valid_from"), F.col("next_export")
    inside = F.filter(exports, lambda e: (e["day"] > start) & (end.isNull() | (e["day"] < end)))
    # What an export leaves of a version lies before its day and from the next export on.
    pieces = F.arrays_zip(
        F.concat(F.array(start), F.transform(inside, lambda e: e["next"])).alias("valid_from"),
        F.concat(F.transform(inside, lambda e: e["day"]), F.array(end)).alias("next_export"),
    )
    kept = history.select(*CUSTOMER, F.inline(pieces)).where(
        "valid_from IS NOT NULL AND (next_export IS NULL OR valid_from < next_export)")
    held = F.element_at(F.map_from_entries(exports), F.col("valid_from"))
    parts = kept.unionByName(customers.where(F.col("valid_from").isin(arrived)).withColumn("next_export", held))

    in_order = Window.partitionBy(*CUSTOMER).orderBy("valid_from")
    starts = ~F.lag("next_export").over(in_order).eqNullSafe(F.col("valid_from"))
    runs = parts.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(in_order))
    return runs.groupBy(*CUSTOMER, "run").agg(
        F.min("valid_from").alias("valid_from"), F.max_by("next_export", "valid_from").alias("next_export")).drop("run")


def start_customer_history(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    max_errors: int = extracts.DEFAULT_MAX_ERRORS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the customer history at ``table_path`` up to date with exports arriving under ``landing``.

    Exports arrive as Parquet files of lines ``(file_name, line_no, line)``, each of which holds whole export
    files. Progress is kept in ``checkpoint``; a batch repeated after a failure starts from the same
    history again, and an export that was merged before is not merged twice.
    """
    reader = spark.readStream.schema(SOURCE_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = session.createDataFrame([], HISTORY)
        if batch_id:
            before = session.read.schema(HISTORY).parquet(f"{table_path}/copy={(batch_id - 1) % COPIES}")
        customers, dates = exported_customers(batch, max_errors)
        # One date per export.
        known = [r.valid_from for r in before.where("cst_id IS NULL").select("valid_from").collect()]
        arrived = sorted({r.valid_from for r in dates.collect()} - set(known))
        versions = merge_exports(before.where("cst_id IS NOT NULL").drop("batch_id"), customers, arrived, known)
        covered = session.createDataFrame([(d,) for d in {*known, *arrived}], "valid_from date")
        merged = versions.unionByName(covered, allowMissingColumns=True).withColumn("batch_id", F.lit(batch_id).cast("long"))
        merged.write.mode("overwrite").parquet(f"{table_path}/copy={batch_id % COPIES}")

    writer = reader.parquet(landing).writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_customer_history(spark: SparkSession, table_path: str) -> DataFrame:
    """Every version of every customer, with the days it held: ``valid_to`` is the day before the first export
    without it, NULL for versions that the latest export holds."""
    copies = spark.read.schema(HISTORY).parquet(table_path)
    latest = copies.agg(F.max("batch_id")).first()[0]
    rows = copies.where((F.col("batch_id") == latest) & F.col("cst_id").isNotNull())
    return rows.select(*CUSTOMER, "valid_from", F.date_sub("next_export", 1).alias("valid_to"))
