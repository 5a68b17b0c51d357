"""The customer history is the same for any order of arrival, and equals one built from all exports at once."""

from __future__ import annotations

import datetime as dt
import random
from itertools import permutations

from strata.plans.silver import silver_customers
from strata.schemas import SOURCE_LINES
from strata.session import scratch_path
from strata.sources import extracts
from strata.streaming import history
from tests.helpers import multiset

HEADER = "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"


def export(day, lines):
    name = f"exports/{day}/source_crm/cust_info.csv"
    return [(name, i, line) for i, line in enumerate([HEADER, *lines], 1)]


def made_up_exports(draw):
    """Exports made up for the test: customers join, leave, return and change; the last but one is refused."""
    days = [dt.date(2014, 1, 1) + dt.timedelta(days=30 * i) for i in range(6)]
    files = {}
    for day in days:
        lines = [f"{c},AW{c}, Ann{draw.choice(['', 'e'])},Lee,{draw.choice('SM')},F,2013-01-0{c % 9 + 1}" for c in range(12) if draw.random() < 0.7]
        lines += ["3,AW3,,,,,2012-01-01", ",AW,No,Id,S,F,2013-01-01", "bad"]
        files[day] = export(day, lines)
    files[days[-2]] = export(days[-2], ["bad"] * 11 + ["1,AW1,A,B,S,F,2013-01-01"])
    return files


def expected(spark, files):
    """Versions by walking through the accepted exports in order."""
    states, days = {}, []
    for day in sorted(files):
        lines = spark.createDataFrame(files[day], SOURCE_LINES)
        if extracts.files_over_limit(lines, "crm_cust_info"):
            continue
        days.append(day)
        for r in silver_customers(extracts.accepted_rows(lines, "crm_cust_info")).drop("dwh_create_date").collect():
            states.setdefault(r.cst_id, {})[day] = tuple(r)
    for seen in states.values():
        start = None
        for i, day in enumerate(days):
            if day not in seen:
                continue
            if i == 0 or seen.get(days[i - 1]) != seen[day]:
                start = day
            following = days[i + 1] if i + 1 < len(days) else None
            if following is None or seen.get(following) != seen[day]:
                yield (*seen[day], start, following and following - dt.timedelta(days=1))


def test_stream_gives_one_history_for_any_arrival(spark):
    draw = random.Random(3)
    files = made_up_exports(draw)
    want = multiset(expected(spark, files))
    days = list(files)
    for arrivals in ([days], [days[3:5], [days[0]], [days[5], days[1]], [days[2], days[3]], [days[0]]]):
        root = scratch_path(spark, "test-history")
        for arrival in arrivals:
            rows = [r for day in arrival for r in files[day]]
            spark.createDataFrame(rows, SOURCE_LINES).repartition("file_name").write.mode("append").parquet(f"{root}/landing")
            history.start_customer_history(spark, f"{root}/landing", f"{root}/table", f"{root}/checkpoint").awaitTermination()
        assert multiset(history.read_customer_history(spark, f"{root}/table").collect()) == want


def test_exports_merge_in_any_order(spark):
    # Made-up states of one customer over four exports: a, a, b, a.
    days = [dt.date(2014, m, 1) for m in (1, 2, 3, 4)]
    states = dict(zip(days, "aaba"))
    schema = spark.createDataFrame([], history.HISTORY).drop("batch_id").schema
    for order in list(permutations(days))[::5]:
        kept = spark.createDataFrame([], schema)
        for i, day in enumerate(order):
            row = spark.createDataFrame([(1, "AW1", states[day], None, "n/a", "n/a", None, day, None)], schema).drop("next_export")
            kept = history.merge_exports(kept, row, [day], list(order[:i])).checkpoint()
        found = sorted((r.cst_firstname, r.valid_from, r.next_export) for r in kept.collect())
        assert found == [("a", days[0], days[2]), ("a", days[3], None), ("b", days[2], days[3])]
