"""Steps that many jobs share deal their rows once and do no work that a job has no use for.

All ids and card numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cardflow import jobs
from cardflow.functions import columns as C
from cardflow.operators import history as H
from cardflow.plans import loads, mart, rules
from cardflow.session import configure, new_work_dir
from cardflow.sources.state import StateStore

from .small_feeds import feed_tables


def _shuffles(df, by: str = "") -> int:
    return df._jdf.queryExecution().executedPlan().toString().count(f"Exchange hashpartitioning({by}")


@pytest.fixture
def shuffled_joins(spark):
    configure(spark)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_history_deals_snapshots_once(spark, shuffled_joins):
    days = spark.createDataFrame([(dt.date(2021, 3, 1),), (dt.date(2021, 3, 2),)], "d date")
    daily = spark.createDataFrame([(dt.date(2021, 3, 1), "a", "x")], "d date, k string, v string")
    history = H.strict_history(daily, "d", "k", ["v"], days)
    assert _shuffles(history, "k#") == 1
    assert sorted(r[-1] for r in history.collect()) == [0, 1]


def test_card_rules_deal_rows_once(spark, shuffled_joins):
    """The rows themselves tell which (batch, card, span) cells there are, so nothing else is shuffled."""
    names = ", ".join(f"{c} string" for c in ("transaction_id", "card_num", "client_id", "oper_result", "last_name", "first_name"))
    rows = spark.createDataFrame(
        [],
        f"_own boolean, batch_date date, transaction_ts timestamp_ntz, amount decimal(18,2), {names}, "
        "patronymic string, phone string, passport_num string, terminal_city string",
    )
    assert _shuffles(rules.card_findings(rows, 3600)) == 1


def test_failures_and_histories_need_no_enriched_rows(spark, monkeypatch):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    month = jobs.strict_month_state(spark, root)

    def refuse(*_, **__):
        raise AssertionError("transactions were enriched")

    monkeypatch.setattr(mart, "strict_mart", refuse)
    monkeypatch.setattr(jobs, "_months", {})
    failures = jobs.load_failure_report(spark, root)
    assert sorted(map(tuple, failures.collect())) == sorted(map(tuple, month.failures.collect()))
    for name, history in jobs.strict_histories(spark, root).items():
        assert history.exceptAll(month.histories[name]).isEmpty() and history.count() == month.histories[name].count()


@pytest.mark.parametrize("sent", [0, 1000])
def test_only_repeated_ids_are_grouped(spark, monkeypatch, sent):
    monkeypatch.setattr(loads, "SENT_IDS", sent)
    configure(spark)
    lines = feed_tables(spark, n_days=3).transactions.withColumn("batch_date", C.feed_date("feed_file"))
    nameless = lines.limit(4).withColumn("transaction_id", F.lit(None).cast("string"))
    rows = loads.typed_fact_rows(lines.unionByName(lines.limit(30)).unionByName(nameless).unionByName(nameless)).localCheckpoint()
    repeated = loads.repeated_ids(rows, StateStore(spark, new_work_dir(spark, "test-repeats")))
    assert repeated.count() == 31
    got, want = loads.distinct_rows_of(rows, repeated), loads.distinct_fact_rows(rows)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_rows_with_new_ids_are_not_matched_with_the_fact(spark, shuffled_joins):
    lines = feed_tables(spark, n_days=3).transactions.withColumn("batch_date", C.feed_date("feed_file"))
    rows = loads.typed_fact_rows(lines).localCheckpoint()
    loaded = rows.orderBy("transaction_id").limit(20).localCheckpoint()
    repeated = loads.repeated_ids(rows.unionByName(loaded), StateStore(spark, new_work_dir(spark, "test-loaded")))
    got, want = loads.distinct_rows_of(rows, repeated, loaded), loads.without_loaded(loads.distinct_fact_rows(rows), loaded)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    once = loads.distinct_rows_of(rows, repeated)
    assert got.count() == once.count() - 20
    # Only rows with repeated ids and the fact's rows with such ids are dealt by id.
    assert _shuffles(got, "coalesce(transaction_id#") == 2


def test_shuffles_are_cut_finely(spark):
    """Rows are dealt to as many tasks as their size needs, even if few partitions are set."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        rows = configure(spark).range(400_000).withColumn("text", F.sha2(F.col("id").cast("string"), 256)).repartition("id")
        assert rows.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
