"""Cleansing rules on hand-written values, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from strata.functions import cleanse as C


def values(spark, ddl, rows, expr):
    df = spark.createDataFrame(rows, ddl)
    return [r[0] for r in df.select(expr.alias("out")).collect()]


def test_trim_text_keeps_tabs(spark):
    out = values(spark, "s string", [("  Ada ",), ("Bo\t",), (None,)], C.trim_text("s"))
    assert out == ["Ada", "Bo\t", None]


@pytest.mark.parametrize(
    "mapping,rows,expected",
    [
        (C.MARITAL_STATUS, [" s", "M ", "Single", "", None], ["Single", "Married", "n/a", "n/a", "n/a"]),
        (C.GENDER, ["f", "M", "Male", None], ["Female", "Male", "n/a", "n/a"]),
        (C.PRODUCT_LINE, ["M ", "r", "S ", "T ", None], ["Mountain", "Road", "Other Sales", "Touring", "n/a"]),
    ],
)
def test_decode_code(spark, mapping, rows, expected):
    assert values(spark, "s string", [(r,) for r in rows], C.decode_code("s", mapping)) == expected


def test_map_synonyms(spark):
    rows = ["female ", "F", " m", "MALE", "", None, " ", "Mal"]
    out = values(spark, "s string", [(r,) for r in rows], C.map_synonyms("s", C.GENDER_SPELLINGS))
    assert out == ["Female", "Female", "Male", "Male", "n/a", "n/a", "n/a", "n/a"]


def test_standardize_values(spark):
    rows = ["DE", " de", "US", "USA ", "", " ", None, " Peru ", "CANADA", "Japan\t"]
    out = values(spark, "s string", [(r,) for r in rows], C.standardize_values("s", C.COUNTRY_CODES))
    assert out == ["Germany", "Germany", "United States", "United States", "n/a", "n/a", "n/a",
                   "Peru", "CANADA", "Japan\t"]


def test_split_composite_key(spark):
    df = spark.createDataFrame([("AA-BB-XY-100-L",), ("AB",), (None,)], "k string")
    head, tail = C.split_composite_key("k")
    assert [tuple(r) for r in df.select(head, tail).collect()] == [("AA_BB", "XY-100-L"), ("AB", ""), (None, None)]


def test_strip_prefix(spark):
    rows = ["NASK01", "NASNAS1", "K01", " NASK01", "nasK02", None]
    out = values(spark, "s string", [(r,) for r in rows], C.strip_prefix("s"))
    assert out == ["K01", "NAS1", "K01", " NASK01", "K02", None]


def test_strip_separator_and_fill_null(spark):
    assert values(spark, "s string", [("K-0-1",), (None,)], C.strip_separator("s")) == ["K01", None]
    assert values(spark, "n int", [(None,), (-5,), (7,)], C.fill_null("n")) == [0, -5, 7]


def test_parse_int_date(spark):
    rows = [20240229, 0, 5489, 201012290, None, 20231301, 20230230, -2023010, 10000101, 99991231]
    out = values(spark, "d int", [(r,) for r in rows], C.parse_int_date("d"))
    assert out == [dt.date(2024, 2, 29), None, None, None, None, None, None, None,
                   dt.date(1000, 1, 1), dt.date(9999, 12, 31)]


def test_parse_int_date_strict_raises(spark):
    df = spark.createDataFrame([(20231301,)], "d int")
    with pytest.raises(Exception):
        df.select(C.parse_int_date("d", strict=True)).collect()


def test_null_future_date(spark):
    as_of = dt.date(2025, 1, 1)
    rows = [(dt.date(2025, 1, 2),), (dt.date(2025, 1, 1),), (dt.date(1900, 1, 1),), (None,)]
    assert values(spark, "d date", rows, C.null_future_date("d", as_of)) == [None, as_of, dt.date(1900, 1, 1), None]


# (sales, quantity, price) -> (sales out, price out), as the source's repair rules give them.
SALES_CASES = [
    ((50, 2, 25), (50, 25)),
    ((None, 2, 25), (50, 25)),
    ((0, 2, 25), (50, 25)),
    ((-50, 2, 25), (50, 25)),
    ((40, 2, 25), (50, 25)),
    ((50, 2, None), (50, 25)),
    ((50, 2, -25), (50, 25)),
    ((40, 2, -25), (50, 20)),
    ((50, 2, 0), (0, 25)),
    ((None, 2, None), (None, None)),
    ((None, 2, -25), (50, None)),
    ((50, 0, None), (50, None)),
    ((50, 0, 25), (0, 25)),
    ((50, None, 25), (50, 25)),
    ((7, 2, None), (7, 3)),
    ((-7, 2, None), (None, -3)),
]


def test_sales_repairs_read_the_raw_row(spark):
    df = spark.createDataFrame([c[0] for c in SALES_CASES], "s int, q int, p int")
    out = df.select(C.reconcile_amount("s", "q", "p"), C.derive_unit_price("s", "q", "p")).collect()
    assert [tuple(r) for r in out] == [c[1] for c in SALES_CASES]


def test_prefer_source(spark):
    rows = [("Male", "Female"), ("n/a", "Female"), (None, "Male"), ("n/a", None)]
    out = values(spark, "p string, f string", rows, C.prefer_source("p", "f"))
    assert out == ["Male", "Female", "Male", "n/a"]


def test_match_key_ignores_case_and_trailing_spaces(spark):
    rows = [("ab  ",), (" Ab",), (None,)]
    assert values(spark, "s string", rows, C.match_key("s")) == ["AB", " AB", None]


def test_load_timestamp_is_ntz(spark):
    df = spark.range(1).select(C.load_timestamp(dt.datetime(2025, 1, 1)).alias("t"))
    assert df.schema["t"].dataType.typeName() == "timestamp_ntz"
    assert df.collect()[0].t == dt.datetime(2025, 1, 1)
