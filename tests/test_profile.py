"""Column profiles against figures worked out by hand, on made-up rows."""

from __future__ import annotations

import datetime as dt

from cardflow.plans.profile import column_profile

from .helpers import spark_rows


def test_nulls_blanks_lengths_and_distinct_values(spark):
    one, two = dt.date(2021, 3, 1), dt.date(2021, 3, 2)
    at = dt.datetime(2021, 3, 1, 5)
    rows = [(one, "", at, None), (one, "  ", at, None), (one, "жé𝄞", None, None), (one, None, at, None), (one, "", at, None), (two, "a", None, "x")]
    df = spark.createDataFrame(rows, "day date, t string, at timestamp_ntz, empty string")
    assert spark_rows(column_profile(df, "day")) == {
        (one, "t", 5, 1, 3, 3, 3): 1,
        (one, "at", 5, 1, 0, None, 1): 1,
        (one, "empty", 5, 5, 0, None, 0): 1,
        (two, "t", 1, 0, 0, 1, 1): 1,
        (two, "at", 1, 1, 0, None, 0): 1,
        (two, "empty", 1, 0, 0, 1, 1): 1,
    }


def test_many_values_are_counted_closely(spark):
    df = spark.range(200_000).selectExpr("date'2021-03-01' as day", "cast(id % 150000 as string) as v")
    assert abs(column_profile(df, "day").first().n_distinct / 150_000 - 1) < 0.05
