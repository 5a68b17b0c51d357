"""Incremental maintenance of the silver customer table by merging batches of raw records.

The table is keyed by ``cst_id`` and holds, per id, the cleaned silver columns of the record that
ranks highest by the silver rule (later create date, NULL lowest, then the smaller raw values),
plus the raw values that ranking needs. It is partitioned into hash buckets of ``cst_id``; a merge
rewrites only the buckets its batch touches, so merge cost follows the batch, not the table.

Merging the same batch again changes nothing, and merging every batch gives the same table as a
full refresh with ``silver_customers``.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from strata.functions.cleanse import load_timestamp
from strata.operators.dimensional import keep_latest
from strata.operators.relational import drop_null_keys
from strata.plans.silver import DEFAULT_LOAD_TS, clean_customer_columns
from strata.schemas import SILVER
from strata.session import scratch_path
from strata.sources.tables import column_ddl

DEFAULT_BUCKETS = 64
BUCKETS_PROPERTY = "strata.buckets"

# Raw values kept beside the cleaned ones, for ranking later records against stored ones.
RAW_COLUMNS = ["cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
SILVER_COLUMNS = SILVER["crm_cust_info"].fieldNames()


def _state_schema() -> StructType:
    fields = list(SILVER["crm_cust_info"].fields)
    fields += [StructField(f"raw_{c}", StringType()) for c in RAW_COLUMNS]
    fields.append(StructField("bucket", IntegerType()))
    return StructType(fields)


def bucket_of(cst_id, buckets: int):
    return F.pmod(F.xxhash64(cst_id), F.lit(buckets)).cast("int")


def create_customer_table(spark: SparkSession, table: str, buckets: int = DEFAULT_BUCKETS) -> int:
    """Create the merge target, partitioned by bucket, unless it exists; returns its bucket count.

    The count is kept with the table, so every later merge finds a customer in the same bucket.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({column_ddl(_state_schema())}) USING parquet "
        f"PARTITIONED BY (bucket) TBLPROPERTIES ('{BUCKETS_PROPERTY}' = '{buckets}')"
    )
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return int(properties.get(BUCKETS_PROPERTY, DEFAULT_BUCKETS))


def _ranking_form(records: DataFrame) -> DataFrame:
    """Raw records as (id, key, raw values, create date): everything the ranking reads."""
    return records.select(
        "cst_id", "cst_key", *[F.col(c).alias(f"raw_{c}") for c in RAW_COLUMNS], "cst_create_date"
    )


def merge_customers(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    load_ts: dt.datetime = DEFAULT_LOAD_TS,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Merge a batch of raw ``crm_cust_info`` records into the customer table.

    Records without an id are ignored. A record inserts a new id, or replaces the stored record
    only when it ranks above it; stored records that stay keep their load time. ``buckets`` counts only
    when the table is created. Only the buckets the batch touches are read and rewritten; the
    merged buckets are pinned under the checkpoint folder before they replace the old ones.
    """
    buckets = create_customer_table(spark, table, buckets)
    incoming = _ranking_form(drop_null_keys(batch, ["cst_id"])).withColumn("loaded", load_timestamp(load_ts))
    # At most ``buckets`` values reach the driver.
    touched = [r[0] for r in incoming.select(bucket_of(F.col("cst_id"), buckets)).distinct().collect()]
    if not touched:
        return
    stored = spark.table(table).filter(F.col("bucket").isin(touched)).withColumn("loaded", F.col("dwh_create_date"))
    both = stored.select(*incoming.columns, F.lit(0).alias("is_new")).unionByName(incoming.withColumn("is_new", F.lit(1)))
    tie = ["cst_key", *[f"raw_{c}" for c in RAW_COLUMNS], "is_new"]
    best = keep_latest(both, ["cst_id"], "cst_create_date", tie)
    records = best.select(
        "cst_id", "cst_key", *[F.col(f"raw_{c}").alias(c) for c in RAW_COLUMNS], "cst_create_date",
        *[f"raw_{c}" for c in RAW_COLUMNS], "loaded",
    )
    state = clean_customer_columns(records, load_ts, keep=[*[f"raw_{c}" for c in RAW_COLUMNS], "loaded"])
    state = state.withColumn("dwh_create_date", F.col("loaded")).drop("loaded")
    state = state.withColumn("bucket", bucket_of(F.col("cst_id"), buckets))

    pinned_path = scratch_path(spark, "merge")
    state.write.parquet(pinned_path)
    pinned = spark.read.parquet(pinned_path).select(*_state_schema().fieldNames())
    with partition_overwrite(spark, "dynamic"):
        pinned.write.insertInto(table, overwrite=True)


@contextmanager
def partition_overwrite(spark: SparkSession, mode: str):
    """Overwrite only the partitions present in the written data (``dynamic``) for the duration
    of the block, then restore the session's setting."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def read_customers(spark: SparkSession, table: str) -> DataFrame:
    """The silver customer columns of the merged table."""
    return spark.table(table).select(*SILVER_COLUMNS)
