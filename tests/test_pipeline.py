"""Layer pipelines end to end: files to bronze, bronze to silver, silver to gold views; reruns
replace, failures stop the run and leave later tables untouched."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from strata.jobs import bronze as bronze_jobs
from strata.plans import pipeline, silver
from strata.schemas import BRONZE_ORDER, SOURCE_FILES
from strata.session import scratch_path
from strata.sources import extracts
from strata.sources.parquet import read_table
from strata.sources.tables import Warehouse
from tests.helpers import multiset


def fresh_warehouse(spark) -> Warehouse:
    return Warehouse(location=scratch_path(spark, "test-warehouse"), prefix=f"t{uuid.uuid4().hex[:8]}_")


def write_files(lines, root, skip=()):
    """Write the delivered lines back as text files under ``root``."""
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    for name, rows in by_file.items():
        if any(name.endswith(s) for s in skip):
            continue
        path = os.path.join(root, name.split("landing/", 1)[-1])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="\n") as f:
            f.write("\n".join(line for _, line in sorted(rows)) + "\n")


def test_bronze_from_files_matches_lines_and_reruns_replace(spark, sf0001, tmp_path):
    lines = bronze_jobs.source_lines(spark, sf0001)
    root = str(tmp_path / "landing")
    write_files(lines, root, skip=[SOURCE_FILES["crm_sales_details"]])
    wh = fresh_warehouse(spark)

    first = pipeline.load_bronze(spark, pipeline.lines_from_folder(spark, root), wh, on_error="report")
    assert [r.status for r in first.runs] == ["loaded", "loaded", "failed", "not run", "not run", "not run"]
    assert spark.table(wh.table("bronze", "crm_sales_details")).count() == 0

    write_files(lines.filter(F.col("file_name").endswith(SOURCE_FILES["crm_sales_details"])), root)
    for _ in range(2):
        again = pipeline.load_bronze(spark, pipeline.lines_from_folder(spark, root), wh, on_error="report")
        assert again.ok
    for name in BRONZE_ORDER:
        expected = extracts.accepted_rows(lines, name).collect()
        got = spark.table(wh.table("bronze", name)).collect()
        assert multiset(got) == multiset(expected), name


def test_silver_refresh_stamps_one_time_and_restarts(spark, sf0001):
    wh = fresh_warehouse(spark)

    def given(name):
        return read_table(spark, sf0001, name)

    def broken(name):
        if name == "crm_sales_details":
            raise FileNotFoundError("bronze sales table is missing")  # made-up failure for the test
        return given(name)

    first = pipeline.load_silver(spark, broken, wh, dt.datetime(2024, 1, 1), on_error="report")
    assert [r.status for r in first.runs] == ["loaded", "loaded", "failed", "not run", "not run", "not run"]
    second = pipeline.load_silver(spark, given, wh, dt.datetime(2025, 1, 1), on_error="report")
    assert second.ok
    for r in second.runs:
        stamps = spark.table(wh.table("silver", r.table_name)).select("dwh_create_date").distinct().collect()
        assert [s[0] for s in stamps] == [dt.datetime(2025, 1, 1)], r.table_name
        assert spark.table(wh.table("silver", r.table_name)).count() == r.rows


def star_rows(session, wh):
    """Every fact with attributes that its keys find, read by view name."""
    return session.sql(f"""
        SELECT f.order_number, f.sales_amount, c.customer_number, p.product_number
        FROM {wh.view('fact_sales')} f LEFT JOIN {wh.view('dim_customers')} c USING (customer_key)
        LEFT JOIN {wh.view('dim_products')} p USING (product_key)""").collect()


def test_a_failed_load_leaves_later_tables_alone(spark, sf0001):
    lines = bronze_jobs.source_lines(spark, sf0001)
    wh = fresh_warehouse(spark)
    assert pipeline.load_bronze(spark, pipeline.lines_from_table(lines), wh).ok
    held = {n: multiset(spark.table(wh.table("bronze", n)).collect()) for n in BRONZE_ORDER}
    reader = spark.table(wh.table("bronze", "crm_sales_details"))
    # Lines made up for the test: a sales file with too many malformed ones, and one customer.
    broken = [("x/source_crm/sales_details.csv", i, "header" if i == 1 else "bad") for i in range(1, 13)]
    broken += [("x/source_crm/cust_info.csv", 1, "header"), ("x/source_crm/cust_info.csv", 2, "7,AW7,Ann,Lee,S,F,2020-01-01")]
    broken += [("x/source_crm/prd_info.csv", 1, "header"), ("x/source_erp/LOC_A101.csv", 1, "header")]
    lines = pipeline.lines_from_table(spark.createDataFrame(broken, "file_name string, line_no long, line string"))
    for again in (False, True):
        audit = pipeline.load_bronze(spark, lines, wh, on_error="report", quarantine=True)
        if not again:
            assert multiset(reader.collect()) == held["crm_sales_details"]  # a query begun before keeps its rows
        assert [(r.status, r.rows, r.rows_rejected) for r in audit.runs] == [
            ("loaded", 1, 0), ("loaded", 0, 0), ("failed", 0, 11), *[("not run", None, None)] * 3]
        counts = [spark.table(wh.table("bronze", n)).count() for n in BRONZE_ORDER[:3]]
        assert counts == [1, 0, 0]
        for name in BRONZE_ORDER[3:]:
            assert multiset(spark.table(wh.table("bronze", name)).collect()) == held[name]
        rejects = spark.table(wh.table("bronze", "load_rejects")).collect()
        assert {(r.table_name, r.table_status, r.line, r.reason) for r in rejects} == {("crm_sales_details", "failed", "bad", "fields")}
        assert len(rejects) == 11


def test_quarantine_table_holds_rejects_and_reruns_replace(spark, sf0001):
    from strata.schemas import QUARANTINE_TABLE
    lines = bronze_jobs.source_lines(spark, sf0001)
    wh = fresh_warehouse(spark)
    first = pipeline.quarantine_rejects(spark, lines, wh)
    second = pipeline.quarantine_rejects(spark, lines, wh)
    stored = spark.table(wh.table("bronze", QUARANTINE_TABLE))
    assert first == second == stored.count()
    of_line = ["table_name", "file_name", "line_no", "line", "reason"]
    assert multiset(stored.select(of_line).collect()) == multiset(extracts.reject_lines(lines).select(of_line).collect())


def test_bronze_load_can_quarantine_its_rejects(spark, sf0001):
    from strata.schemas import QUARANTINE_TABLE
    lines = bronze_jobs.source_lines(spark, sf0001)
    wh = fresh_warehouse(spark)
    for _ in range(2):  # a rerun replaces the quarantined lines
        audit = pipeline.load_bronze(spark, pipeline.lines_from_table(lines), wh, quarantine=True)
    stored = spark.table(wh.table("bronze", QUARANTINE_TABLE))
    assert stored.count() == sum(r.rows_rejected for r in audit.runs)
    of_line = ["table_name", "file_name", "line_no", "line", "reason"]
    assert multiset(stored.select(of_line).collect()) == multiset(extracts.reject_lines(lines).select(of_line).collect())


def test_every_sales_line_is_traced(spark, sf0001):
    from strata.jobs import warehouse
    traced = warehouse.sales_line_trace(spark, sf0001)
    assert traced.columns == [c.split()[0] for c in warehouse.TRACE.split(", ")]
    found = traced.collect()
    lines = extracts.parse_extract(bronze_jobs.source_lines(spark, sf0001), "crm_sales_details").collect()
    given = {(r.file_name, r.line_no): r for r in lines}
    assert {(r.file_name, r.line_no) for r in found} == set(given)
    assert {k for k, r in given.items() if r.reason} == {(r.file_name, r.line_no) for r in found if r.reject_reason}
    for r in found:
        line = given[r.file_name, r.line_no]
        assert r.reject_reason == line.reason
        if line.reason is None:
            assert r.order_number == line.sls_ord_num
            assert r.repaired == ((r.sales_amount, r.price) != (line.sls_sales, line.sls_price))
    columns = ["order_number", "product_key", "customer_key", "sales_amount", "price"]
    facts = spark.table("gold.fact_sales").select(columns).collect()  # published by the trace
    assert multiset(traced.where("reject_reason IS NULL").select(columns).collect()) == multiset(facts)
