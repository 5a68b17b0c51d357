"""Star-schema edge cases on hand-written rows: shared product numbers, duplicate ERP keys,
missing locations and orphan sales."""

from __future__ import annotations

import datetime as dt

D = dt.date
PRD = ("prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
       "prd_start_dt date, prd_end_dt date")
CAT = "id string, cat string, subcat string, maintenance string"
CUST = ("cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date")
SALES = ("sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
         "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")


def test_previews_are_rows_of_their_views(spark, sf0001):
    from strata.jobs import star
    for preview, full, key in (
        (star.preview_top_dim_customers, star.dim_customers, "customer_key"),
        (star.preview_top_dim_products, star.dim_products, "product_key"),
    ):
        rows = preview(spark, sf0001).collect()
        everything = {tuple(r) for r in full(spark, sf0001).collect()}
        assert len(rows) == min(10, len(everything))
        assert all(tuple(r) in everything for r in rows)
        assert len({getattr(r, key) for r in rows}) == len(rows)
    fact = star.fact_sales(spark, sf0001)
    top = star.preview_top_fact_sales(spark, sf0001).collect()
    counts = {}
    for r in fact.collect():
        counts[tuple(r)] = counts.get(tuple(r), 0) + 1
    assert len(top) == 10
    for r in top:
        assert counts.get(tuple(r), 0) >= sum(1 for t in top if t == r)
