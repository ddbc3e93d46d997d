"""History operators: closed forms against day-by-day folds, and the strict laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cardflow import config
from cardflow.operators import history as H
from cardflow.plans.histories import DAY, business_days, entity_snapshots
from cardflow.sources.tables import read_feed_tables
from tests.helpers import data_dir, spark_rows

DAYS = 6


def _daily(spark, entity, strict=False, scale="odd"):
    tables = read_feed_tables(spark, data_dir(scale))
    spec = config.ENTITIES[entity]
    daily = entity_snapshots(tables, spec, strip_card_spaces=strict)
    days = business_days(daily)[:DAYS]
    return spec, daily.where(F.col(DAY).isin(days)), days


def _fold_reference(spark, spec, daily, days):
    hist = H.empty_history(spark, daily, spec)
    for d in days:
        snap = daily.where(F.col(DAY) == F.lit(d)).select(*spec.columns)
        hist = H.apply_reference_day(hist, snap, spec, d).checkpoint(eager=True)
    return hist


def test_reference_key_replay_equals_daily_fold(spark):
    for entity in ("clients", "terminals", "accounts"):
        spec, daily, days = _daily(spark, entity)
        fast = H.reference_history_all_days(daily, spec, DAY, days)
        slow = _fold_reference(spark, spec, daily, days)
        assert spark_rows(fast) == spark_rows(slow.select(*fast.columns)), entity


def test_strict_closed_form_equals_daily_fold(spark):
    for entity in ("clients", "cards", "accounts", "terminals", "blacklist"):
        spec, daily, days = _daily(spark, entity, strict=True)
        k, vals = spec.strict_key, list(spec.strict_values)
        bad = {r[0] for r in H.strict_conflicts(daily, DAY, k, vals).select(DAY).distinct().collect()}
        applied = [d for d in days if d not in bad]
        applied_df = spark.createDataFrame([(d,) for d in applied], f"{DAY} date")
        fast = H.strict_history(daily, DAY, k, vals, applied_df, spec.tombstone)
        hist = fast.limit(0)
        for d in applied:
            snap = daily.where(F.col(DAY) == F.lit(d))
            hist = H.apply_strict_day(hist, snap, k, vals, dt.datetime(d.year, d.month, d.day), spec.tombstone).checkpoint(eager=True)
        assert spark_rows(fast) == spark_rows(hist.select(*fast.columns)), entity


def test_strict_history_laws(spark):
    spec, daily, days = _daily(spark, "clients", strict=True, scale="sf0.001")
    k, vals = spec.strict_key, list(spec.strict_values)
    applied_df = spark.createDataFrame([(d,) for d in days], f"{DAY} date")
    bad = {r[0] for r in H.strict_conflicts(daily, DAY, k, vals).select(DAY).distinct().collect()}
    applied_df = applied_df.where(~F.col(DAY).isin(list(bad))) if bad else applied_df
    hist = H.strict_history(daily, DAY, k, vals, applied_df).cache()
    # Per key, versions never overlap, meet end to start, and at most one is open.
    per_key = hist.groupBy(k).agg(F.sum((F.col("effective_to") == H.open_ts()).cast("int")).alias("n_open"))
    assert per_key.where(F.col("n_open") > 1).count() == 0
    for d in days:
        if d in bad:
            continue
        run = dt.datetime(d.year, d.month, d.day)
        live = H.live_at(hist, H.ts_lit(run)).select(k, *vals)
        snap = daily.where(F.col(DAY) == F.lit(d)).select(k, *vals).distinct()
        assert spark_rows(live) == spark_rows(snap), d
    # Re-applying the last applied day changes nothing.
    last = [d for d in days if d not in bad][-1]
    again = H.apply_strict_day(hist, daily.where(F.col(DAY) == F.lit(last)), k, vals, dt.datetime(last.year, last.month, last.day))
    assert spark_rows(again) == spark_rows(hist)


def test_delisted_passport_is_covered_by_no_version(spark):
    """Listed on the 1st, missing on the 2nd, listed again on the 3rd and 4th."""
    day = [dt.date(2021, 3, d) for d in (1, 2, 3, 4)]
    listed = dt.date(2021, 2, 20)
    rows = [(day[0], "1111111111", listed), (day[2], "1111111111", listed), (day[3], "1111111111", listed)]
    rows += [(d, "2222222222", None) for d in day[:2]] + [(day[0], "2222222222", None)]
    daily = spark.createDataFrame(rows, f"{DAY} date, passport_num string, entry_dt date")
    days = spark.createDataFrame([(d,) for d in day], f"{DAY} date")
    spec = config.ENTITIES["blacklist"]
    at = [dt.datetime(2021, 3, d) for d in (1, 2, 3, 4)]
    expected = {
        ("1111111111", listed, at[0], at[1], 0),
        ("1111111111", listed, at[2], dt.datetime(2999, 12, 31), 0),
        ("2222222222", None, at[0], at[2], 0),
    }
    whole = H.strict_history(daily, DAY, spec.strict_key, spec.strict_values, days, spec.tombstone)
    assert {tuple(r) for r in whole.collect()} == expected
    step = whole.limit(0)
    for d, ts in zip(day, at, strict=True):
        step = H.apply_strict_day(
            step, daily.where(F.col(DAY) == F.lit(d)), spec.strict_key, spec.strict_values, ts, spec.tombstone
        )
    assert {tuple(r) for r in step.collect()} == expected
