"""Reports against plain loops over the same cleaned rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from strata.jobs import cleaning, reports, star
from strata.operators.dimensional import share_bounds
from strata.plans.reports import profit_by_version
from strata.sources.parquet import read_table
from tests.helpers import multiset

FIRST, LAST = dt.date.min, dt.date.max


def total(values):
    """A sum that skips missing values, missing if all are."""
    there = [v for v in values if v is not None]
    return sum(there) if there else None


def key(text):
    return None if text is None else text.rstrip(" ").upper()


def profit(sales, products):
    by_key, groups = defaultdict(list), defaultdict(list)
    for p in products:
        by_key[key(p.prd_key)].append(p)
    for s in sales:
        day = s.sls_order_dt
        fit = [p for p in by_key[key(s.sls_prd_key)] if s.sls_prd_key is not None and day is not None
               and (p.prd_start_dt or FIRST) <= day <= (p.prd_end_dt or LAST)]
        best = max(fit, key=lambda p: (p.prd_start_dt or FIRST, p.prd_id is not None, p.prd_id or 0, p.prd_cost is not None, p.prd_cost or 0), default=None)
        groups[day and day.year, best and best.prd_id].append((s.sls_sales, s.sls_quantity, best and best.prd_cost))
    for (year, prd_id), lines in groups.items():
        cost = [None if None in (q, c) else q * c for _, q, c in lines]
        gain = [None if None in (s, c) else s - c for (s, _, _), c in zip(lines, cost)]
        yield year, prd_id, len(lines), total(s for s, _, _ in lines), total(cost), total(gain)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profit_by_version(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    want = profit(cleaning.silver_sales(spark, path).collect(), cleaning.silver_products(spark, path).collect())
    assert multiset(reports.profit_by_product_version(spark, path).collect()) == multiset(want)


def test_profit_with_overlapping_and_open_versions(spark):
    # Rows made up for the test: one number under several ids, open starts and ends, missing amounts.
    d = dt.date
    products = spark.createDataFrame([
        (1, "X1", 5, None, d(2012, 12, 31)), (2, "x1 ", 7, d(2012, 6, 1), None), (3, "X1", None, d(2012, 6, 1), None),
        (4, "X1", 1, d(2014, 1, 1), d(2013, 1, 1)), (4, "X1", 1, d(2014, 1, 1), d(2013, 1, 1)), (5, None, 9, None, None),
    ], "prd_id long, prd_key string, prd_cost int, prd_start_dt date, prd_end_dt date")
    sales = spark.createDataFrame([
        ("X1", d(2012, 1, 1), 10, 1), ("x1", d(2012, 1, 1), None, 2), ("X1 ", d(2012, 6, 1), 10, 1), ("X1", d(2015, 1, 1), 3, None),
        ("X1", None, 4, 4), (None, d(2012, 1, 1), 5, 5), ("none", d(2012, 1, 1), 6, 6),
    ], "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int")
    assert multiset(profit_by_version(sales, products).collect()) == multiset(profit(sales.collect(), products.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sales_cube(spark, data_root, folder):
    path, groups = os.path.join(data_root, folder), defaultdict(list)
    for r in star.sales_star_view(spark, path).collect():
        cell = (r.order_date and r.order_date.replace(day=1), r.country, r.category)
        for flags in product([False, True], repeat=3):
            groups[tuple(None if f else c for c, f in zip(cell, flags)) + flags].append(r)
    want = [(*k, len({r.order_number for r in rows} - {None}), total(r.quantity for r in rows), total(r.sales_amount for r in rows))
            for k, rows in groups.items()]
    assert multiset(reports.sales_cube(spark, path).collect()) == multiset(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customer_value_scores(spark, data_root, folder):
    path, buyers = os.path.join(data_root, folder), defaultdict(list)
    schema = star.build_star(spark, path)
    ids = {r.customer_key: r.customer_id for r in schema.dim_customers.collect()}
    for r in schema.fact_sales.collect():
        if r.customer_key is not None:
            buyers[r.customer_key].append(r)
    values = {k: (max((r.order_date for r in rows if r.order_date), default=None), len({r.order_number for r in rows} - {None}),
                  total(r.sales_amount for r in rows) or 0) for k, rows in buyers.items()}

    def score(i, value):
        below = sum((v[i] or FIRST if i == 0 else v[i]) < (value or FIRST if i == 0 else value) for v in values.values())
        return 1 + 5 * below // len(values)

    want = [(k, ids[k], *v, *[score(i, x) for i, x in enumerate(v)]) for k, v in values.items()]
    assert multiset(reports.customer_value_scores(spark, path).collect()) == multiset(want)


def test_share_bounds_of_few_equal_and_missing_values(spark):
    def bounds(values):
        return share_bounds(spark.createDataFrame([(v,) for v in values], "v long"), "v", 4)

    assert bounds([]) == bounds([None, None]) == bounds([7] * 9) == [None] * 3
    assert bounds([None, 1, 2, 3]) == [1, 2, 3]
    assert bounds([5, 5, 5, 9]) == [9, 9, 9]
    assert bounds(range(1000)) == [250, 500, 750]


def test_profit_joins_days_instead_of_lines(spark):
    from tests.helpers import plan_text
    sales = spark.range(10).select(F.lit("A").alias("sls_prd_key"), F.lit(dt.date(2012, 1, 1)).alias("sls_order_dt"),
                                   F.col("id").cast("int").alias("sls_sales"), F.lit(1).alias("sls_quantity"))
    products = spark.createDataFrame([], "prd_id long, prd_key string, prd_cost int, prd_start_dt date, prd_end_dt date")
    plan = plan_text(profit_by_version(sales.union(sales), products))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def retention(sales, customers):
    known, months = {c.cst_id for c in customers}, defaultdict(set)
    for s in sales:
        if s.sls_order_dt and s.sls_cust_id in known:
            months[s.sls_cust_id].add(s.sls_order_dt.replace(day=1))
    active = Counter((min(m), x) for m in months.values() for x in m)
    for (cohort, month), n in active.items():
        later = (month.year - cohort.year) * 12 + month.month - cohort.month
        yield cohort, month, later, active[cohort, cohort], n, n / active[cohort, cohort]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customer_retention(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    want = retention(cleaning.silver_sales(spark, path).collect(), cleaning.silver_customers(spark, path).collect())
    assert multiset(reports.customer_retention(spark, path).collect()) == multiset(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_products_bought_together(spark, data_root, folder):
    path, orders = os.path.join(data_root, folder), defaultdict(set)
    for s in read_table(spark, path, "crm_sales_details").collect():
        if s.sls_ord_num is not None and s.sls_prd_key is not None:
            orders[s.sls_ord_num].add(key(s.sls_prd_key))
    single = Counter(p for o in orders.values() for p in o)
    pairs = Counter(pair for o in orders.values() for pair in combinations(sorted(o), 2))
    want = [(a, b, n, single[a], single[b], n * len(orders) / (single[a] * single[b])) for (a, b), n in pairs.items()]
    assert multiset(reports.products_bought_together(spark, path).collect()) == multiset(want)
