"""Silver models and previews against rows written by hand. All records are made up for the test."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from strata.plans import merge, pipeline, silver
from strata.schemas import BRONZE, SILVER
from strata.session import scratch_path
from strata.sources import tables
from strata.sources.tables import Warehouse

D = dt.date


def frame(spark, name, rows):
    return spark.createDataFrame(rows, BRONZE[name])


def rows(df):
    return sorted((tuple(r) for r in df.drop("dwh_create_date").collect()), key=str)


def test_customers_keep_the_newest_record_and_decode_codes(spark):
    given = frame(spark, "crm_cust_info", [
        (1, "AW1", " Ann ", "Lee", "S", "F", D(2020, 1, 1)),
        (1, "AW1", "Ann", "Ray ", " m", "f ", D(2021, 1, 1)),
        (2, "AW2", None, "Poe", "X", None, None),
        (None, "AW3", "No", "Id", "S", "M", D(2020, 1, 1)),
    ])
    assert rows(silver.silver_customers(given)) == [
        (1, "AW1", "Ann", "Ray", "Married", "Female", D(2021, 1, 1)),
        (2, "AW2", None, "Poe", "n/a", "n/a", None),
    ]


def test_products_split_keys_and_hold_until_the_next_version(spark):
    given = frame(spark, "crm_prd_info", [
        (1, "CO-RF-FR-1", "Frame ", None, "R ", D(2011, 7, 1), D(2007, 12, 28)),
        (2, "co-rf-FR-1 ", "Frame", 12, "s", D(2012, 7, 1), D(2008, 12, 27)),
        (3, "CO-RF-FR-1", "Frame", 13, "", D(2013, 7, 1), None),
        (4, "AC-HE-HL", "Helmet", 0, "T", None, D(2011, 1, 1)),
    ])
    assert rows(silver.silver_products(given)) == [
        (1, "CO_RF", "FR-1", "Frame ", 0, "Road", D(2011, 7, 1), D(2012, 6, 30)),
        (2, "co_rf", "FR-1 ", "Frame", 12, "Other Sales", D(2012, 7, 1), D(2013, 6, 30)),
        (3, "CO_RF", "FR-1", "Frame", 13, "n/a", D(2013, 7, 1), None),
        (4, "AC_HE", "HL", "Helmet", 0, "Touring", None, None),
    ]


def test_sales_repair_amounts_and_prices(spark):
    # A price is derived from the amount as delivered, so SO3 gets none.
    given = frame(spark, "crm_sales_details", [
        ("SO1", "P", 1, 20130105, 20130106, 20130107, 20, 2, 10),
        ("SO2", "P", 1, 0, 2013, None, 99, 2, 10),
        ("SO3", "P", 1, 20130105, 20130106, 20130107, None, 3, -5),
        ("SO4", "P", 1, 20130105, 20130106, 20130107, 30, 3, None),
        ("SO5", "P", 1, 20130105, 20130106, 20130107, 30, 0, None),
    ])
    found = silver.silver_sales(given).select("sls_ord_num", "sls_order_dt", "sls_sales", "sls_quantity", "sls_price")
    day = D(2013, 1, 5)
    assert rows(found) == [
        ("SO1", day, 20, 2, 10), ("SO2", None, 20, 2, 10), ("SO3", day, 15, 3, None), ("SO4", day, 30, 3, 10), ("SO5", day, 30, 0, None),
    ]


def test_demographics_and_locations(spark):
    given = frame(spark, "erp_cust_az12", [("NASAW1", D(1980, 1, 1), " f"), ("AW2", D(2999, 1, 1), "Male"), ("AW3", None, "")])
    assert rows(silver.silver_demographics(given)) == [
        ("AW1", D(1980, 1, 1), "Female"), ("AW2", None, "Male"), ("AW3", None, "n/a"),
    ]
    given = frame(spark, "erp_loc_a101", [("AW-1", " de"), ("AW-2", "USA"), ("AW-3", " "), ("AW-4", "Canada ")])
    assert rows(silver.silver_locations(given)) == [
        ("AW1", "Germany"), ("AW2", "United States"), ("AW3", "n/a"), ("AW4", "Canada"),
    ]


def warehouse(spark) -> Warehouse:
    return Warehouse(location=scratch_path(spark, "test-models"), prefix=f"t{uuid.uuid4().hex[:8]}_")


def test_stored_text_has_no_length_limit(spark):
    wh = warehouse(spark)
    tables.create_layer_tables(spark, wh, "silver", {"erp_loc_a101": SILVER["erp_loc_a101"]})
    name = wh.table("silver", "erp_loc_a101")
    long, padded = "x" * 51, "y" * 50 + "   "
    given = silver.silver_locations(frame(spark, "erp_loc_a101", [("AW1", "Canada")])).withColumn("cid", F.explode(F.array(F.lit(long), F.lit(padded))))
    tables.full_refresh(given, name)
    assert {r.cid for r in spark.table(name).collect()} == {long, padded}


def test_merge_keeps_buckets_load_times_and_long_names(spark):
    wh = warehouse(spark)
    tables.create_layer_tables(spark, wh, "silver", {})
    name = wh.table("silver", "crm_cust_info")
    first, second = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    old = frame(spark, "crm_cust_info", [(i, f"AW{i}", "n" * 60, "L", "S", "F", D(2020, 1, 1)) for i in range(20)])
    new = frame(spark, "crm_cust_info", [(3, "AW3", "New", "L", "S", "F", D(2021, 1, 1))])
    merge.merge_customers(spark, name, old, first, buckets=2)
    merge.merge_customers(spark, name, new, second, buckets=7)
    merge.merge_customers(spark, name, old.unionByName(new), dt.datetime(2024, 3, 1), buckets=5)
    found = {r.cst_id: (r.cst_firstname, r.dwh_create_date) for r in merge.read_customers(spark, name).collect()}
    assert spark.table(name).count() == 20
    assert found[3] == ("New", second)
    assert all(v == ("n" * 60, first) for k, v in found.items() if k != 3)


def test_files_in_either_layout_and_integers_with_a_stray_return(spark, tmp_path):
    header = "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\n"
    for folder in ("plain/source_crm", "several/day1/source_crm", "several/day2/source_crm"):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "cust_info.csv").write_text(header + "1,AW1,A,B,S,F,2020-01-01\n")
    assert pipeline.lines_from_folder(spark, str(tmp_path / "plain"))("crm_cust_info").count() == 2
    assert pipeline.lines_from_folder(spark, str(tmp_path / "several"))("crm_cust_info").count() == 4
    from strata.sources.extracts import INTEGER_PATTERN

    given = spark.createDataFrame([("25",), ("25\r",), ("25\n",)], "v string")
    assert [r[0] for r in given.select(F.col("v").rlike(INTEGER_PATTERN)).collect()] == [True, False, False]
