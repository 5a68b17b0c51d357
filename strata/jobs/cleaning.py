"""Silver cleaning jobs: one cleaned table per bronze extract."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.plans import silver
from strata.sources.parquet import read_table

LOAD_TS = silver.DEFAULT_LOAD_TS


def silver_customers(spark: SparkSession, tables_dir: str, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """One cleaned row per CRM customer id: newest record, trimmed names, decoded codes."""
    return silver.silver_customers(read_table(spark, tables_dir, "crm_cust_info"), load_ts)


def silver_products(spark: SparkSession, tables_dir: str, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Product versions with rebuilt validity dates, split key, filled cost and decoded line."""
    return silver.silver_products(read_table(spark, tables_dir, "crm_prd_info"), load_ts)


def silver_sales(spark: SparkSession, tables_dir: str, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Order lines with parsed dates and repaired sales amounts and unit prices."""
    return silver.silver_sales(read_table(spark, tables_dir, "crm_sales_details"), load_ts)


def silver_demographics(spark: SparkSession, tables_dir: str, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """ERP demographics with legacy prefixes stripped, future birth dates cleared, gender normalised."""
    return silver.silver_demographics(read_table(spark, tables_dir, "erp_cust_az12"), load_ts)


def silver_locations(spark: SparkSession, tables_dir: str, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """ERP locations with hyphen-free customer numbers and standardised countries."""
    return silver.silver_locations(read_table(spark, tables_dir, "erp_loc_a101"), load_ts)


def silver_categories(spark: SparkSession, tables_dir: str, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """The category extract as delivered, with the load timestamp."""
    return silver.silver_categories(read_table(spark, tables_dir, "erp_px_cat_g1v2"), load_ts)


def stamp_load_time(spark: SparkSession, tables_dir: str, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Every location row unchanged, plus one load timestamp column."""
    return silver.stamp_load_time(read_table(spark, tables_dir, "erp_loc_a101"), load_ts)


# The same results in DuckDB SQL, for cross-checking. trim(x, ' ') strips U+0020 only.
LOAD_TS_SQL = "TIMESTAMP '2025-01-01 00:00:00'"


def int_date_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(CAST({c} AS VARCHAR), '[0-9]{{8}}') "
            f"THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")


SILVER_CATEGORIES_SQL = f"""
SELECT id, cat, subcat, maintenance, {LOAD_TS_SQL} AS dwh_create_date FROM erp_px_cat_g1v2
"""

STAMP_LOAD_TIME_SQL = f"SELECT cid, cntry, {LOAD_TS_SQL} AS dwh_create_date FROM erp_loc_a101"
