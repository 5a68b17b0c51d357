"""Silver models: each cleans one bronze table. All are pure DataFrame functions; the load
timestamp is a parameter so that one run stamps every table alike."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from strata.functions.cleanse import (
    COUNTRY_CODES,
    GENDER,
    GENDER_SPELLINGS,
    MARITAL_STATUS,
    PRODUCT_LINE,
    decode_code,
    derive_unit_price,
    fill_null,
    key_head,
    key_tail,
    load_timestamp,
    map_synonyms,
    match_key,
    null_future_date,
    parse_int_date,
    reconcile_amount,
    standardize_values,
    strip_prefix,
    strip_separator,
    trim_text,
)
from strata.operators.dimensional import keep_latest, rebuild_validity
from strata.operators.relational import drop_null_keys

DEFAULT_LOAD_TS = dt.datetime(2025, 1, 1)

CUSTOMER_TIE_BREAK = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def as_of_date(load_ts: dt.datetime) -> dt.date:
    """The date that 'in the future' checks compare against: the day of the load."""
    return load_ts.date()


def latest_customer_records(crm_cust_info: DataFrame) -> DataFrame:
    """One raw record per customer id: the newest create date (NULL lowest), then the smallest
    raw values; rows without an id are dropped."""
    return keep_latest(
        drop_null_keys(crm_cust_info, ["cst_id"]), ["cst_id"], "cst_create_date", CUSTOMER_TIE_BREAK
    )


def clean_customer_columns(
    records: DataFrame, load_ts: dt.datetime = DEFAULT_LOAD_TS, keep: Sequence[str] = ()
) -> DataFrame:
    """The silver projection of raw customer records: trimmed names and decoded codes, followed
    by the columns ``keep`` unchanged."""
    return records.select(
        "cst_id",
        "cst_key",
        trim_text("cst_firstname").alias("cst_firstname"),
        trim_text("cst_lastname").alias("cst_lastname"),
        decode_code("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        decode_code("cst_gndr", GENDER).alias("cst_gndr"),
        "cst_create_date",
        load_timestamp(load_ts).alias("dwh_create_date"),
        *keep,
    )


def silver_customers(crm_cust_info: DataFrame, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """One cleaned row per customer id (see ``latest_customer_records``)."""
    return clean_customer_columns(latest_customer_records(crm_cust_info), load_ts)


def product_versions(crm_prd_info: DataFrame) -> DataFrame:
    """Raw product versions with ``prd_end_dt`` rebuilt from the start of the next version.

    Versions of a product share the raw key, compared ignoring case and trailing spaces, and are
    ordered by start date (NULL first), then ``prd_id``; the remaining columns only make the order
    total for repeated rows.
    """
    return rebuild_validity(
        crm_prd_info,
        [match_key("prd_key")],
        "prd_start_dt",
        "prd_end_dt",
        tie_break=["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"],
    )


def silver_products(crm_prd_info: DataFrame, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Every product version, with rebuilt validity, the key split into category id and product
    number, cost filled and product line decoded. The name is kept as delivered."""
    return product_versions(crm_prd_info).select(
        "prd_id",
        key_head("prd_key").alias("cat_id"),
        key_tail("prd_key").alias("prd_key"),
        "prd_nm",
        fill_null("prd_cost").alias("prd_cost"),
        decode_code("prd_line", PRODUCT_LINE).alias("prd_line"),
        "prd_start_dt",
        "prd_end_dt",
        load_timestamp(load_ts).alias("dwh_create_date"),
    )


def silver_sales(
    crm_sales_details: DataFrame, load_ts: dt.datetime = DEFAULT_LOAD_TS, keep: Sequence[str] = ()
) -> DataFrame:
    """Every order line with parsed dates and repaired amount and unit price, followed by the columns
    ``keep`` unchanged.

    One projection: both repairs read the raw row, never each other's result.
    """
    return crm_sales_details.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        parse_int_date("sls_order_dt").alias("sls_order_dt"),
        parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_int_date("sls_due_dt").alias("sls_due_dt"),
        reconcile_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        derive_unit_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
        load_timestamp(load_ts).alias("dwh_create_date"),
        *keep,
    )


def silver_demographics(
    erp_cust_az12: DataFrame,
    load_ts: dt.datetime = DEFAULT_LOAD_TS,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Demographics with the legacy id prefix stripped, future birth dates cleared and gender
    spellings normalised. No deduplication."""
    as_of = as_of or as_of_date(load_ts)
    return erp_cust_az12.select(
        strip_prefix("cid").alias("cid"),
        null_future_date("bdate", as_of).alias("bdate"),
        map_synonyms("gen", GENDER_SPELLINGS).alias("gen"),
        load_timestamp(load_ts).alias("dwh_create_date"),
    )


def silver_locations(erp_loc_a101: DataFrame, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Locations with hyphens removed from the customer number and countries standardised."""
    return erp_loc_a101.select(
        strip_separator("cid").alias("cid"),
        standardize_values("cntry", COUNTRY_CODES).alias("cntry"),
        load_timestamp(load_ts).alias("dwh_create_date"),
    )


def silver_categories(erp_px_cat_g1v2: DataFrame, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """The category extract unchanged, with the load timestamp."""
    return erp_px_cat_g1v2.select(
        "id", "cat", "subcat", "maintenance", load_timestamp(load_ts).alias("dwh_create_date")
    )


MODELS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}


def clean(name: str, bronze: DataFrame, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Apply the silver model of bronze table ``name``."""
    return MODELS[name](bronze, load_ts)


def stamp_load_time(df: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Append a ``dwh_create_date`` column equal to ``load_ts`` on every row."""
    return df.withColumn("dwh_create_date", load_timestamp(load_ts))


