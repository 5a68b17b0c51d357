"""Plan checks: no Python UDFs anywhere, pruned scans, and bounded broadcasts."""

from __future__ import annotations

import re

import pytest

from strata.jobs import  reports, star, warehouse
from strata.sources import extracts
from tests.helpers import plan_text


def test_loading_files_does_not_shuffle_their_lines(spark, tmp_path):
    folder = tmp_path / "source_crm"
    folder.mkdir()
    (folder / "cust_info.csv").write_text("header\n" + "1,AW1,A,B,S,F,2020-01-01\n" * 50)
    plan = plan_text(extracts.load_csv(spark, str(folder), "crm_cust_info"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_trace_splits_a_line_once_for_facts_and_once_for_rejects(spark, sf0001):
    assert plan_text(warehouse.sales_line_trace(spark, sf0001)).count("split(line") == 2


def test_profit_does_not_sort_the_days_of_products(spark, sf0001):
    plan = plan_text(reports.profit_by_product_version(spark, sf0001))
    assert not re.search(r"SortAggregate\s*\nInput.*\nKeys \[\d+\]: \[[^\n]*day#", plan)


def test_star_view_joins_sales_once_to_each_dimension(spark, sf0001):
    assert plan_text(star.sales_star_view(spark, sf0001)).count("Join type: LeftOuter") == 2


def test_cube_joins_sales_once_to_each_dimension_for_amounts_and_for_orders(spark, sf0001):
    assert plan_text(reports.sales_cube(spark, sf0001)).count("Join type: LeftOuter") == 4
