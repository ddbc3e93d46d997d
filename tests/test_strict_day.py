"""A strict day stopped after any step and started again ends as an uninterrupted day."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cardflow.plans import strict_day
from cardflow.plans.strict import strict_month
from cardflow.session import configure, new_work_dir
from cardflow.sources.state import StateStore
from cardflow.sources.tables import read_feed_tables

from .helpers import data_dir, spark_rows


class Stop(Exception):
    pass


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _stop_after(run: strict_day.StrictDayRun, day, step: str):
    order = list(strict_day.STEPS)

    def hook(done: str, path: str) -> None:
        if done != step:
            return
        i = order.index(done)
        if i + 1 < len(order):
            # A folder a lost task left unfinished: one stray file, no marker.
            nxt = _local(run.step_path(day, order[i + 1]))
            os.makedirs(nxt, exist_ok=True)
            with open(os.path.join(nxt, "part-00000-stray.parquet"), "wb") as f:
                f.write(b"PAR1 unfinished")
        raise Stop(done)

    return hook


@pytest.fixture(scope="module")
def setup(spark):
    configure(spark)
    tables = read_feed_tables(spark, data_dir("sf0.001"))
    full = strict_month(spark, tables, _store(spark))
    applied = [d for d in full.days if d not in full.failed_days]
    day = applied[3]
    prior = strict_day.state_before(spark, tables, _store(spark), day)
    through = strict_month(spark, tables, _store(spark), day)
    return tables, full, day, prior, through


def _store(spark) -> StateStore:
    """A state folder of its own for each month run, which writes fixed table names."""
    return StateStore(spark, new_work_dir(spark, "test-strict-state"))


def _restart(spark, tables, day, prior, step):
    root = new_work_dir(spark, "test-day-run")
    first = strict_day.StrictDayRun(spark, tables, root, prior)
    first.progress = _stop_after(first, day, step)
    with pytest.raises(Stop):
        first.run(day)
    assert not first.committed(day)
    visible = first.published([day])
    assert spark_rows(visible.report) == spark_rows(prior.report)
    assert spark_rows(visible.facts) == spark_rows(prior.facts)
    again = strict_day.StrictDayRun(spark, tables, root, prior)
    return again, again.run(day)


@pytest.mark.parametrize("step", ["clients", "blacklist", "facts", "marts", "report"])
def test_restart_ends_as_one_run(spark, setup, step):
    tables, full, day, prior, through = setup
    run, outcome = _restart(spark, tables, day, prior, step)
    assert outcome.failure is None
    want = full.report.where(F.to_date("report_dt") == F.lit(day))
    assert spark_rows(outcome.report) == spark_rows(want)

    state = run.published([day])
    for name, hist in through.histories.items():
        assert spark_rows(state.histories[name].select(*hist.columns)) == spark_rows(hist), name
    assert spark_rows(state.facts.select(*through.facts.columns)) == spark_rows(through.facts)
    assert spark_rows(state.marts.select(*through.marts.columns)) == spark_rows(through.marts)
    assert spark_rows(state.report) == spark_rows(through.report)

    # Running the day again after it completed changes nothing.
    again = run.run(day)
    assert spark_rows(again.report) == spark_rows(outcome.report)


def test_failed_day_writes_nothing(spark, setup):
    tables, full = setup[:2]
    if not full.failed_days:
        pytest.skip("no failing day in this data")
    day = min(full.failed_days)
    prior = strict_day.state_before(spark, tables, _store(spark), day)
    run = strict_day.StrictDayRun(spark, tables, new_work_dir(spark, "test-day-fail"), prior)
    outcome = run.run(day)
    assert outcome.failure and outcome.failure.split(":")[0] == full.failed_days[day].split(":")[0]
    assert outcome.report.count() == 0
    assert not run.committed(day)
    assert not os.path.exists(_local(run.step_path(day, strict_day.STEPS[0])))


def test_rules_equal_without_broadcast(spark, setup):
    from cardflow.plans.rules import strict_findings
    from cardflow.plans.strict import findings_of

    full = setup[1]
    want = {name: spark_rows(df) for name, df in full.findings.items()}
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = strict_findings(full.marts, full.histories["blacklist"])
        for name, rows in want.items():
            assert spark_rows(findings_of(got, name)) == rows, name
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_consecutive_days_build_on_published_state(spark, setup):
    tables, full, day, prior, _ = setup
    following = [d for d in full.days if d > day][:2]
    root = new_work_dir(spark, "test-day-chain")
    state = prior
    for d in [day, *following]:
        run = strict_day.StrictDayRun(spark, tables, root, state)
        outcome = run.run(d)
        assert (outcome.failure is None) == (d not in full.failed_days), d
        state = run.published([d])
    want = strict_month(spark, tables, _store(spark), following[-1])
    assert spark_rows(state.report) == spark_rows(want.report)
    for name, hist in want.histories.items():
        assert spark_rows(state.histories[name].select(*hist.columns)) == spark_rows(hist), name
    assert spark_rows(state.marts.select(*want.marts.columns)) == spark_rows(want.marts)


def test_daily_schedule_on_one_state_folder(spark, setup):
    tables, full = setup[:2]
    first_days = full.days[:3]
    root = new_work_dir(spark, "test-day-schedule")
    for d in first_days:
        strict_day.run_day_on_stored_state(spark, tables, root, d)
    run = strict_day.StrictDayRun(spark, tables, root, strict_day.empty_state(spark, tables))
    committed = run.committed_days()
    assert committed == [d for d in first_days if d not in full.failed_days]
    want = full.report.where(F.to_date("report_dt") <= F.lit(first_days[-1]))
    assert spark_rows(run.published(committed).report) == spark_rows(want)
