"""Invariants of the models on random inputs (rows are generated for the test)."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.cleanse import match_key
from strata.plans import silver

CUST = ("cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date")
PRD = ("prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
       "prd_start_dt date, prd_end_dt date")
SALES = ("sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
         "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")

text = st.one_of(st.none(), st.sampled_from(["", " a", "b ", "S", "m", "F "]))
day = st.one_of(st.none(), st.dates(dt.date(2010, 1, 1), dt.date(2010, 3, 1)))

customers = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 6)), st.sampled_from(["AW1", "AW2", "aw1 "]),
              text, text, text, text, day),
    max_size=40,
)


@settings(max_examples=6, deadline=None)
@given(rows=customers)
def test_one_silver_row_per_customer_id(spark, rows):
    df = spark.createDataFrame(rows, CUST)
    out = silver.silver_customers(df)
    ids = [r.cst_id for r in out.collect()]
    assert len(ids) == len(set(ids)) == len({r[0] for r in rows if r[0] is not None})


products = st.lists(
    st.tuples(st.integers(1, 50), st.sampled_from(["AA-BB-X1", "aa-bb-x1 ", "CC-DD-Y2", "CC-DD-Y2"]),
              text, st.one_of(st.none(), st.integers(-5, 50)), text,
              st.dates(dt.date(2010, 1, 1), dt.date(2012, 1, 1)), day),
    min_size=1, max_size=40,
)


@settings(max_examples=6, deadline=None)
@given(rows=products)
def test_one_open_version_per_product_key(spark, rows):
    df = spark.createDataFrame(rows, PRD)
    versions = silver.product_versions(df)
    open_per_key = versions.groupBy(match_key("prd_key").alias("k")).agg(
        F.count_if(F.col("prd_end_dt").isNull()).alias("open")
    )
    assert {r.open for r in open_per_key.collect()} == {1}
    assert versions.count() == len(rows)
