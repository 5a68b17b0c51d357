"""Newest record per key, validity rebuilding and surrogate keys, against brute force."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.dimensional import assign_surrogate_key, keep_latest, rebuild_validity
from strata.plans.silver import silver_customers
from tests.helpers import multiset, plan_text

D = dt.date
CUST = ("cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date")


def test_silver_customers_keeps_newest_whole_row(spark):
    # Customer records made up for the test.
    rows = [
        (1, "AW1", "Old", "A", "S", "M", D(2020, 1, 1)),
        (1, "AW1", None, None, "M", None, D(2020, 1, 3)),
        (1, "AW1", "Null", "Date", "S", "F", None),
        (2, "AW2", " Bo ", "B", None, "f", None),
        (None, "AW3", "No", "Id", "S", "M", D(2021, 1, 1)),
        # made-up tie on the date: the smaller raw values win
        (4, "AW4", "Zed", "Z", "S", "M", D(2022, 5, 5)),
        (4, "AW4", "Amy", "A", "S", "M", D(2022, 5, 5)),
    ]
    out = silver_customers(spark.createDataFrame(rows, CUST)).drop("dwh_create_date")
    assert multiset(out.collect()) == multiset([
        (1, "AW1", None, None, "Married", "n/a", D(2020, 1, 3)),
        (2, "AW2", "Bo", "B", "n/a", "Female", None),
        (4, "AW4", "Amy", "A", "Single", "Male", D(2022, 5, 5)),
    ])


def test_keep_latest_plans_a_group_limit_before_the_shuffle(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    plan = plan_text(keep_latest(df, ["k"], "v"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_rebuild_validity(spark):
    rows = [("K", D(2019, 3, 1), 1), ("K", D(2020, 3, 1), 2), ("K", D(2021, 3, 1), 3),
            ("k ", D(2022, 1, 1), 4),  # same product: case and trailing spaces are ignored
            ("S", D(2020, 1, 1), 5), ("S", D(2020, 1, 1), 6), (None, None, 7), (None, D(2020, 1, 1), 8)]
    df = spark.createDataFrame(rows, "k string, s date, id int").withColumn("e", F.lit(None).cast("date"))
    from strata.functions.cleanse import match_key
    out = rebuild_validity(df, [match_key("k")], "s", "e", ["id"]).select("id", "e").collect()
    assert dict((r.id, r.e) for r in out) == {
        1: D(2020, 2, 29), 2: D(2021, 2, 28), 3: D(2021, 12, 31), 4: None,
        5: D(2019, 12, 31), 6: None, 7: D(2019, 12, 31), 8: None,
    }


rows_strategy = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.one_of(st.none(), st.sampled_from(["a", "b", "B", ""]))),
    min_size=0, max_size=60,
)


@settings(max_examples=8, deadline=None)
@given(rows=rows_strategy, partitions=st.integers(1, 7))
def test_surrogate_key_equals_global_row_number(spark, rows, partitions):
    df = spark.createDataFrame(rows, "a int, b string").repartition(partitions)
    keyed = assign_surrogate_key(df, "key", ["a", "b"])
    w = Window.orderBy(F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first())
    brute = df.select(F.row_number().over(w).cast("long").alias("key"), "a", "b")
    got = multiset(keyed.collect())
    assert got == multiset(brute.collect())
    assert sorted(r[0] for r in got) == list(range(1, len(rows) + 1))


def test_surrogate_key_plan_has_no_single_partition_exchange(spark):
    df = spark.range(1000).select((F.col("id") % 17).alias("a"))
    plan = plan_text(assign_surrogate_key(df, "key", ["a"]))
    assert "SinglePartition" not in plan


version_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from(["A", "a ", "B", "C"])),
        st.one_of(st.none(), st.dates(D(2020, 1, 1), D(2020, 1, 20))),
        st.integers(0, 9),
    ),
    min_size=0, max_size=50,
)


@settings(max_examples=8, deadline=None)
@given(rows=version_rows, partitions=st.integers(1, 5))
def test_positional_validity_equals_window(spark, rows, partitions):
    from strata.functions.cleanse import match_key
    from strata.operators.dimensional import rebuild_validity_by_position
    df = spark.createDataFrame(rows, "k string, s date, id int").withColumn("e", F.lit(None).cast("date"))
    df = df.repartition(partitions)
    by_window = rebuild_validity(df, [match_key("k")], "s", "e", ["id", "k"])
    by_position = rebuild_validity_by_position(df, [match_key("k")], "s", "e", ["id", "k"])
    assert multiset(by_position.collect()) == multiset(by_window.collect())


def test_hot_key_takes_the_positional_path(spark):
    from strata.functions.cleanse import match_key
    # one key holds most rows; a tiny group limit forces the positional method
    rows = [("HOT", D(2020, 1, 1) + dt.timedelta(days=i % 40), i) for i in range(300)] + [("cold", D(2020, 1, 1), 0)]
    df = spark.createDataFrame(rows, "k string, s date, id int").withColumn("e", F.lit(None).cast("date"))
    got = rebuild_validity(df, [match_key("k")], "s", "e", ["id"], max_group_rows=10)
    w = Window.partitionBy(match_key("k")).orderBy("s", "id")
    want = df.withColumn("e", F.date_sub(F.lead("s").over(w), 1))
    assert multiset(got.collect()) == multiset(want.collect())


def test_left_join_split_hot_equals_left_join(spark):
    from strata.operators.dimensional import left_join_split_hot
    # rows made up for the test: key 1 is hot on the right, key 3 has no match, NULL never matches
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "d"), (1, "e")], "k int, l string")
    right = spark.createDataFrame([(1, i) for i in range(200)] + [(2, 7), (None, 9)], "rk int, r int")
    want = left.join(right, F.col("k") == F.col("rk"), "left")
    for limit in (10, None, 1000):  # split path, split path without the check, plain path
        got = left_join_split_hot(left, right, F.col("k"), F.col("rk"), max_key_rows=limit)
        assert got.columns == want.columns
        assert multiset(got.collect()) == multiset(want.collect())


def test_surrogate_keys_split_identical_rows(spark):
    df = spark.range(3000).select(F.lit(1).alias("a"))
    keyed = assign_surrogate_key(df.repartition(4), "key", ["a"])
    assert sorted(r.key for r in keyed.collect()) == list(range(1, 3001))
