"""Correcting a past day gives what the month would have given with the corrected files."""

from __future__ import annotations

from dataclasses import replace

import pytest

from cardflow import config
from cardflow.plans import strict
from cardflow.plans.correction import correct_day, publish_days, published_state
from cardflow.session import configure, new_work_dir
from cardflow.sources.state import StateStore
from cardflow.sources.versions import VersionedTables

from .helpers import spark_rows
from .small_feeds import day, feed_tables

BAD = day(1)


def _store(spark) -> StateStore:
    return StateStore(spark, new_work_dir(spark, "test-correction"))


def _all_rows(state: strict.StrictState) -> dict:
    rows = {name: spark_rows(h.select(*sorted(h.columns))) for name, h in state.histories.items()}
    return rows | {"facts": spark_rows(state.facts), "marts": spark_rows(state.marts), "report": spark_rows(state.report.drop("id"))}


@pytest.fixture(scope="module")
def deliveries(spark):
    """The corrected files, and the same with lines that conflict on one day.

    The first of them also conflicts with a row of a later day, which so fails only once the day is corrected.
    """
    configure(spark)
    good = feed_tables(spark, seed=4)
    own = good.transactions.where(f"feed_file like '%{BAD:%d%m%Y}%'")
    later = own.limit(1).selectExpr("transaction_id", "transaction_date", "'7,00' amount", "card_num", "oper_type", "oper_result", "terminal", f"'transactions_{day(3):%d%m%Y}.txt' feed_file")
    good = replace(good, transactions=good.transactions.unionByName(later))
    bad = own.orderBy("transaction_id").limit(3).selectExpr("'x' transaction_id", *own.columns[1:])
    return good, replace(good, transactions=good.transactions.unionByName(bad))


@pytest.fixture(scope="module")
def wanted(spark, deliveries):
    return strict.strict_month(spark, deliveries[0], _store(spark))


def _published(spark, tables) -> VersionedTables:
    versions = VersionedTables(spark, new_work_dir(spark, "test-versions"))
    publish_days(versions, strict.strict_month(spark, tables, _store(spark)))
    return versions


class StoppingStore(StateStore):
    """Stops the run at its ``left``-th write."""

    left = 0

    def write(self, table, tag, df, partition_by=None):
        if not self.left:
            raise InterruptedError(table)
        self.left -= 1
        return super().write(table, tag, df, partition_by)


def test_corrected_day_equals_corrected_month(spark, deliveries, wanted):
    corrected, delivered = deliveries
    versions = _published(spark, delivered)
    before = _all_rows(published_state(versions))
    assert BAD in strict.strict_facts(spark, delivered, _store(spark)).failed_days
    assert day(3) in wanted.failed_days and BAD not in wanted.failed_days

    # With the files as they were, the day fails again and nothing changes.
    correct_day(spark, delivered, versions, _store(spark), BAD)
    assert versions.latest()[0] == 1

    # Stopped anywhere, the old state stays visible.
    for writes in (0, 4, 11):
        store = StoppingStore(spark, new_work_dir(spark, "test-stopped"))
        store.left = writes
        with pytest.raises(InterruptedError):
            correct_day(spark, corrected, versions, store, BAD)
    assert versions.latest()[0] == 1 and _all_rows(published_state(versions)) == before

    report = correct_day(spark, corrected, versions, _store(spark), BAD)
    after = _all_rows(published_state(versions))
    want = _all_rows(wanted)
    assert after != before
    for name, rows in want.items():
        assert after[name] == rows, name
    ids = [r.id for r in report.select("id").collect()]
    assert len(set(ids)) == len(ids) == sum(want["report"].values())

    # Running it again changes nothing.
    correct_day(spark, corrected, versions, _store(spark), BAD)
    assert versions.latest()[0] == 2


def test_days_on_a_state_equal_the_whole_month(spark, deliveries, wanted):
    before = wanted.before(day(2))
    rest = strict.strict_days(spark, deliveries[0], _store(spark), since=day(2), prior=before)
    whole = strict.StrictState(
        rest.histories, before.facts.unionByName(rest.facts), before.marts.unionByName(rest.marts), before.report.unionByName(rest.report)
    )
    assert _all_rows(whole) == _all_rows(wanted)
    assert set(rest.histories) == set(config.ENTITIES)


def test_batch_of_a_day_on_which_another_load_fails(spark, deliveries, wanted):
    """One bad client row keeps the day out of the month, not its transactions out of the mart."""
    good = deliveries[0]
    last = day(4)
    twice = good.clients.where(f"snapshot_date = DATE'{last}'").limit(1).selectExpr(
        "client_id", "'Other' last_name", *good.clients.columns[2:]
    )
    tables = replace(good, clients=good.clients.unionByName(twice))
    month = strict.strict_month(spark, tables, _store(spark))
    assert "clients" in month.failed_days[last]
    assert month.batch(month.report.withColumnRenamed("report_dt", "batch_date"), last).count() == 0
    marts, flagged = strict.batch_on_month(month, tables, last)
    rows = strict.loads.strict_fact_batch(tables.transactions, last, month.facts).rows
    h = month.histories
    want = strict.mart.strict_mart(rows, h["terminals"], h["cards"], h["accounts"], h["clients"])
    assert marts.count() > 0 and spark_rows(marts) == spark_rows(want)
    assert flagged.count() > 0
