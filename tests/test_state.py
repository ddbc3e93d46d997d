"""Stored state reads back whole, also when a step leaves a table empty."""

from __future__ import annotations

import datetime as dt

from cardflow.session import new_work_dir
from cardflow.sources.state import StateStore


def test_write_reads_back_in_order_and_when_empty(spark):
    store = StateStore(spark, new_work_dir(spark, "test-state"))
    df = spark.createDataFrame(
        [("t1", dt.date(2021, 3, 1), "A"), ("t2", dt.date(2021, 3, 2), None)],
        "transaction_id string, batch_date date, city string",
    )
    full = store.write("facts", "all", df, partition_by="batch_date")
    assert full.columns == df.columns
    assert sorted(full.collect()) == sorted(df.collect())

    empty = store.write("facts", "none", df.limit(0), partition_by="batch_date")
    assert empty.columns == df.columns
    assert empty.count() == 0
