"""Bring a strict warehouse up to date after a past day's delivery was corrected.

Everything from that day on may change: the day was perhaps skipped as a whole, and a later day
may now load, or fail, where it didn't before.  So the state is taken back to where the day
started, and all days from there on run again in one pass.  Earlier batches stay in their folders.
The outcome becomes visible with one new version of all tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cardflow import config
from cardflow.plans.failures import BATCH
from cardflow.plans.strict import StrictMonth, StrictState, strict_days, strict_facts
from cardflow.sources.state import StateStore
from cardflow.sources.tables import FeedTables
from cardflow.sources.versions import Part, VersionedTables

#: Where a run's outputs lie in its store, and what tells their days apart.
_DATED = {"facts": BATCH, "marts": BATCH, "flagged": BATCH, "failures": BATCH, "report": "to_date(report_dt)"}


def _parts(outcome: StrictMonth) -> list[Part]:
    """The folders that strict days wrote."""
    tables = {name: (getattr(outcome, name), "all") for name in _DATED}
    tables |= {name: (history, "final") for name, history in outcome.histories.items()}
    return [Part(name, outcome.store.path(name, tag), df.schema.json()) for name, (df, tag) in tables.items()]


def publish_days(versions: VersionedTables, outcome: StrictMonth, since: dt.date | None = None) -> int:
    """Publish what strict days from ``since`` on left, keeping published rows of earlier days."""
    kept = []
    if since:
        kept = [p.only(f"{_DATED[p.table]} < DATE'{since}'") for p in versions.latest()[1] if p.table in _DATED]
    return versions.publish(kept + _parts(outcome))


def published_state(versions: VersionedTables) -> StrictState:
    tables = versions.read()
    histories = {name: tables[name] for name in config.ENTITIES}
    return StrictState(histories, tables["facts"], tables["marts"], tables["report"])


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def correct_day(
    spark: SparkSession, tables: FeedTables, versions: VersionedTables, store: StateStore, day: dt.date
) -> DataFrame:
    """Load ``day`` again from ``tables``, which hold its corrected files; the whole report afterwards.

    ``versions`` hold the strict state after the last day, and ``store`` is an empty work folder.
    Nothing changes if the day still fails, or if it was loaded before with the same rows.
    """
    state = published_state(versions)
    prior = state.before(day)
    again = strict_facts(spark, tables, StateStore(spark, store.path("check", "day")), day, day, prior.facts)
    failed_before = not versions.read()["failures"].where(f"{BATCH} = DATE'{day}'").isEmpty()
    loaded = state.facts.where(f"{BATCH} = DATE'{day}'")
    if day in again.failed_days or (not failed_before and _same_rows(again.facts, loaded)):
        return state.report
    publish_days(versions, strict_days(spark, tables, store, since=day, prior=prior), day)
    return published_state(versions).report
