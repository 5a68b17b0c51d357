"""The approximate column profile against exact counts, within the promised error."""

from __future__ import annotations

import math
import os

import pytest


def test_profile_counts_empty_strings_and_handles_all_null(spark):
    from strata.operators.quality import column_profile
    df = spark.createDataFrame([("",), (" ",), (None,), ("",)], "s string")
    r = column_profile(df, "t").collect()[0]
    assert (r.row_count, r.null_count, r.approx_distinct) == (4, 1, 2)
    empty = spark.createDataFrame([(None,)], "s string")
    assert column_profile(empty, "t").collect()[0].approx_distinct == 0
