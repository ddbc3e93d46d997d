"""The one-pass month computations against day-by-day runs on stored state."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from dataclasses import replace

from pyspark.sql import functions as F

from cardflow import jobs
from cardflow.plans import daily, rules
from cardflow.plans.replay import day_full_mart, month_fanout, reference_month
from cardflow.session import configure, new_work_dir
from cardflow.sources.state import StateStore
from cardflow.sources.tables import read_feed_tables
from cardflow.sources.versions import VersionedTables
from tests.helpers import data_dir, spark_rows
from tests.small_feeds import day, feed_tables

LAST = dt.date(2021, 3, 3)


def _strip_ids(rows):
    return Counter(tuple(r[1:]) for r in rows)


def _block_starts(rows):
    starts: dict = {}
    for r in rows:
        key = (r["report_dt"], r["event_type"])
        starts[key] = min(starts.get(key, r["id"]), r["id"])
    return starts


def test_reference_month_equals_daily_runs(spark):
    root = data_dir("sf0.001")
    tables = read_feed_tables(spark, root)
    month = reference_month(spark, tables, StateStore(spark, new_work_dir(spark, "test-month")), through=LAST)
    # Each day goes on from what the one before left on disk.
    state = new_work_dir(spark, "test-daily")
    for d in month.days:
        appended = jobs.reference_day_on_state(spark, root, state, d).collect()
        assert {r.report_dt.date() for r in appended} <= {d}
        left = VersionedTables(spark, state).read()
        # The fact holds this day's rows only, and so does the mart, multiplied by all versions.
        assert spark_rows(month.day(month.facts, d)) == spark_rows(left["fact"]), d
        assert spark_rows(month.day(month.marts, d)) == spark_rows(left["mart"].distinct()), d
    slow, fast = left["report"].collect(), month.report.collect()
    # Same findings; ids are 1..n in (day, rule) blocks either way.
    assert _strip_ids(fast) == _strip_ids(slow)
    for rows in (fast, slow):
        assert sorted(r["id"] for r in rows) == list(range(1, len(rows) + 1))
    assert _block_starts(fast) == _block_starts(slow)
    for name, history in month.histories.items():
        assert spark_rows(left[name].select(*history.columns)) == spark_rows(history), name

    # Loading the last day again appends its findings again and changes no history.
    again = jobs.reference_day_on_state(spark, root, state, d).collect()
    after = VersionedTables(spark, state).read()
    assert _strip_ids(again) == _strip_ids([r for r in slow if r.report_dt.date() == d])
    assert after["report"].count() == len(slow) + len(again)
    assert spark_rows(after["clients"]) == spark_rows(left["clients"])


def test_rejected_deliveries_are_kept_by_key(spark):
    """A repeated transaction id empties the fact; a new passport listed twice stops the day."""
    configure(spark)
    tables = feed_tables(spark, 2, seed=2)
    first, second = day(0), day(1)
    twice = tables.transactions.where(f"feed_file like '%{first:%d%m%Y}%'").limit(1)
    passport = f"'777' passport_num, DATE'{first}' entry_dt, 'passport_blacklist_{second:%d%m%Y}.xlsx' feed_file"
    tables = replace(
        tables,
        transactions=tables.transactions.unionByName(twice),
        blacklist=tables.blacklist.unionByName(spark.range(2).selectExpr(*passport.split(", "))),
    )
    versions = VersionedTables(spark, new_work_dir(spark, "test-rejected"))
    assert daily.run_reference_day(spark, tables, versions, first).count() == 0
    state = versions.read()
    assert state["fact"].count() == 0 and state["clients"].count() > 0
    assert daily.run_reference_day(spark, tables, versions, second).count() == 0
    after = versions.read()
    assert spark_rows(after["clients"]) == spark_rows(state["clients"])
    assert spark_rows(after["rejected_keys"]) == {
        (first, "transactions", twice.first().transaction_id): 1,
        (second, "blacklist", "777"): 1,
    }


def test_piled_up_cities_and_versions_are_counted_not_listed(spark):
    """City changes are stored once per person and time, and no version is joined for the fan-out audit."""
    configure(spark)
    store = StateStore(spark, new_work_dir(spark, "test-counts"))
    month = reference_month(spark, feed_tables(spark, 4, seed=3), store)
    listed = month.findings["city_change"]
    key = ["_day", "card_num", "event_dt", "fio", "phone", "passport_num"]
    counted = rules.city_change_counts(month.marts, month.facts, month.histories["terminals"])
    assert spark_rows(counted) == spark_rows(listed.groupBy(*key).count())
    stored = store.read("findings", "all").where("_rule = 2")
    assert stored.count() == counted.count() < listed.count()
    ids = sorted(r.id for r in month.report.collect())
    assert ids == list(range(1, len(ids) + 1))

    fanout = month_fanout(month.facts, month.histories)
    person = F.struct("client_id", "last_name", "first_name", "patronymic", "passport_num", "phone")
    want = Counter()
    for d in month.days:
        rows = day_full_mart(month.facts, month.histories, d).groupBy(F.lit(d), "transaction_id")
        want += spark_rows(rows.agg(F.count("*").alias("n"), F.count_distinct(person)).where("n >= 2"))
    assert want and spark_rows(fanout) == want
    plan = fanout._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join " in line and "<=" in line]
