"""Declared schemas of the three layers.

Schemas are fixed up front: nothing is inferred from the data. Delivered text fields may have
``MAX_TEXT_LENGTH`` characters; stored text has no limit.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MAX_TEXT_LENGTH = 50


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D = StringType(), IntegerType(), LongType(), DateType()

# Bronze: the column order is also the field order of the delivered CSV files.
BRONZE = {
    "crm_cust_info": _schema(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D),
    ),
    "crm_prd_info": _schema(
        ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", I), ("prd_line", S),
        ("prd_start_dt", D), ("prd_end_dt", D),
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", I),
        ("sls_ship_dt", I), ("sls_due_dt", I), ("sls_sales", I), ("sls_quantity", I),
        ("sls_price", I),
    ),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S)),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S)),
    "erp_px_cat_g1v2": _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S)),
}

# The delivered extract file of each bronze table, relative to a delivery folder.
SOURCE_FILES = {
    "crm_cust_info": "source_crm/cust_info.csv",
    "crm_prd_info": "source_crm/prd_info.csv",
    "crm_sales_details": "source_crm/sales_details.csv",
    "erp_loc_a101": "source_erp/LOC_A101.csv",
    "erp_cust_az12": "source_erp/CUST_AZ12.csv",
    "erp_px_cat_g1v2": "source_erp/PX_CAT_G1V2.csv",
}

# Bronze load order: the CRM files, then the ERP files.
BRONZE_ORDER = [
    "crm_cust_info", "crm_prd_info", "crm_sales_details",
    "erp_loc_a101", "erp_cust_az12", "erp_px_cat_g1v2",
]

# Silver refresh order.
SILVER_ORDER = [
    "crm_cust_info", "crm_prd_info", "crm_sales_details",
    "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2",
]

LOAD_TS = ("dwh_create_date", TimestampNTZType())


def _silver(name: str) -> StructType:
    fields = [(f.name, f.dataType) for f in BRONZE[name].fields]
    if name == "crm_prd_info":
        fields.insert(1, ("cat_id", S))
    if name == "crm_sales_details":
        fields = [(n, D if n in ("sls_order_dt", "sls_ship_dt", "sls_due_dt") else t) for n, t in fields]
    return _schema(*fields, LOAD_TS)


SILVER = {name: _silver(name) for name in BRONZE}

GOLD = {
    "dim_customers": _schema(
        ("customer_key", L), ("customer_id", L), ("customer_number", S), ("first_name", S),
        ("last_name", S), ("country", S), ("marital_status", S), ("gender", S),
        ("birthdate", D), ("create_date", D),
    ),
    "dim_products": _schema(
        ("product_key", L), ("product_id", L), ("product_number", S), ("product_name", S),
        ("category_id", S), ("category", S), ("subcategory", S), ("maintenance", S),
        ("cost", I), ("product_line", S), ("start_date", D),
    ),
    "fact_sales": _schema(
        ("order_number", S), ("product_key", L), ("customer_key", L), ("order_date", D),
        ("shipping_date", D), ("due_date", D), ("sales_amount", I), ("quantity", I),
        ("price", I),
    ),
}

# One row per text line of a delivered extract file.
SOURCE_LINES = _schema(("file_name", S), ("line_no", L), ("line", S))

# Rejected delivered lines with the fault: 'fields' (wrong field count) or 'value'; with the bronze table
# they were meant for and how its load ended, 'loaded' or 'failed' (NULL if it was not loaded).
QUARANTINE = _schema(("table_name", S), ("table_status", S), ("file_name", S), ("line_no", L), ("line", S), ("reason", S))
QUARANTINE_TABLE = "load_rejects"
