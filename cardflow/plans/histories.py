"""History loads: apply the daily snapshots of one entity in date order."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow import config
from cardflow.config import EntitySpec
from cardflow.functions import columns as C
from cardflow.operators import history as H
from cardflow.plans.loads import files_of_day
from cardflow.sources.state import StateStore
from cardflow.sources.tables import FeedTables

DAY = "_day"


def entity_snapshots(tables: FeedTables, spec: EntitySpec, strip_card_spaces: bool = False) -> DataFrame:
    """The entity's daily rows with their business day in ``_day``.

    Terminal lists and blacklist files carry the day in the file name;
    table snapshots carry ``snapshot_date``.
    """
    if spec.name == "clients":
        df, day = tables.clients, F.col("snapshot_date")
    elif spec.name == "accounts":
        df, day = tables.accounts, F.col("snapshot_date")
    elif spec.name == "cards":
        df, day = tables.cards, F.col("snapshot_date")
    elif spec.name == "terminals":
        df, day = tables.terminals, C.feed_date("feed_file")
    else:
        df, day = tables.blacklist, C.feed_date("feed_file")
    cols = [F.col(c) for c in spec.columns]
    if strip_card_spaces and spec.name == "cards":
        cols = [C.strip_spaces("card_num").alias("card_num"), F.col("account")]
    return df.select(day.alias(DAY), *cols)


def business_days(df: DataFrame, day: str = DAY) -> list[dt.date]:
    """The distinct business days of a table, in order (one value per calendar day)."""
    return [r[0] for r in df.select(day).where(F.col(day).isNotNull()).distinct().orderBy(day).collect()]


def day_snapshot(tables: FeedTables, spec: EntitySpec, day: dt.date) -> DataFrame:
    """The entity's rows of one business day."""
    if spec.name in ("terminals", "blacklist"):
        # The day in the name of a file can be tested in the scan, the date taken from it can't.
        tables = replace(tables, **{spec.name: files_of_day(getattr(tables, spec.name), day)})
    return entity_snapshots(tables, spec).where(F.col(DAY) == F.lit(day)).select(*spec.columns)


def strict_failed_days(daily: DataFrame, spec: EntitySpec) -> DataFrame:
    """Days on which some key has two different rows; the strict load skips them."""
    conflicts = H.strict_conflicts(daily, DAY, spec.strict_key, spec.strict_values)
    return conflicts.select(DAY).distinct()


def strict_entity_history(daily: DataFrame, spec: EntitySpec, skip_days: DataFrame | None = None) -> DataFrame:
    """The strict history of one entity after all days, skipping days that fail."""
    failed = strict_failed_days(daily, spec)
    if skip_days is not None:
        failed = failed.unionByName(skip_days.select(DAY)).distinct()
    days = daily.select(DAY).distinct().join(F.broadcast(failed), DAY, "left_anti")
    return H.strict_history(daily, DAY, spec.strict_key, spec.strict_values, days, spec.tombstone)


def reference_history_job(spark, tables: FeedTables, spec: EntitySpec, store: StateStore) -> DataFrame:
    """The reference history of one entity after all of its days.

    Entities that close versions by their own key are replayed key by key in
    one pass; cards, closed by account, have a plan of their own.
    """
    from cardflow.plans.card_history import reference_card_history
    from cardflow.plans.replay import blacklist_failed_days

    daily = entity_snapshots(tables, spec)
    days = business_days(daily)
    if spec.name == "cards":
        return reference_card_history(store, daily, days, strip_after_day=False)
    if spec.fail_on_repeated_new:
        failed = blacklist_failed_days(daily, days)
        days = [d for d in days if d not in failed]
    return H.reference_history_all_days(daily, spec, DAY, days)


def strict_history_job(tables: FeedTables, spec: EntitySpec) -> DataFrame:
    daily = entity_snapshots(tables, spec, strip_card_spaces=True)
    return strict_entity_history(daily, spec)
