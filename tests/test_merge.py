"""Incremental customer merge against a full refresh."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from strata.plans import merge
from strata.plans.silver import silver_customers
from strata.session import scratch_path
from strata.sources import tables
from strata.sources.parquet import read_table
from strata.sources.tables import Warehouse
from tests.helpers import multiset

D = dt.date
CUST = ("cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date")


def new_table(spark) -> str:
    wh = Warehouse(location=scratch_path(spark, "test-merge"), prefix=f"m{uuid.uuid4().hex[:8]}_")
    tables.create_layer_tables(spark, wh, "silver", {})
    return wh.table("silver", "crm_cust_info")


def test_merge_keeps_the_higher_ranked_record(spark):
    table = new_table(spark)
    # Customer records made up for the test.
    batches = [
        [(1, "AW1", "Old ", "A", "S", "F", D(2020, 1, 1)), (2, "AW2", "Bo", "B", "M", "M", D(2020, 1, 1))],
        [(1, "AW1", "New", "A", "M", "F", D(2021, 1, 1)), (2, "AW2", "Al", "B", "M", "M", D(2020, 1, 1)),
         (None, "AW9", "No", "Id", "S", "F", D(2021, 1, 1))],
        [(1, "AW1", "Undated", "A", "S", "F", None), (3, "AW3", "Cy", "C", None, None, None)],
    ]
    frames = [spark.createDataFrame(b, CUST) for b in batches]
    for df in frames:
        merge.merge_customers(spark, table, df, buckets=4)
    merge.merge_customers(spark, table, frames[1], buckets=4)  # re-merging changes nothing
    everything = frames[0].unionByName(frames[1]).unionByName(frames[2])
    assert multiset(merge.read_customers(spark, table).collect()) == multiset(silver_customers(everything).collect())


def test_yearly_batches_equal_a_full_refresh(spark, sf0001):
    records = read_table(spark, sf0001, "crm_cust_info")
    table = new_table(spark)
    year = F.year("cst_create_date")
    for y in (2010, 2011, 2012, 2013, 2014):
        merge.merge_customers(spark, table, records.filter(year <= y).filter(year > y - 1), buckets=8)
    merge.merge_customers(spark, table, records.filter(year < 2010), buckets=8)
    merge.merge_customers(spark, table, records.filter(year > 2014), buckets=8)
    merge.merge_customers(spark, table, records.filter(F.col("cst_create_date").isNull()), buckets=8)
    assert multiset(merge.read_customers(spark, table).collect()) == multiset(silver_customers(records).collect())
