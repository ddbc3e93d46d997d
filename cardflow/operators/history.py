"""Slowly changing (type 2) histories built from full daily snapshots.

Two forms are provided:

* ``apply_reference_day`` applies one snapshot to a history the way the
  original daily job does (versions closed 86 s before the run, "new" tested
  against current or all rows, optional tombstones, cards closed by account,
  repeated rows inserted repeatedly).  Its result depends on the path, so a
  month is a fold over the days.
* ``strict_history`` builds the corrected, gap-free history of any number of
  days in one pass: after equal rows collapse, each key has at most one row
  per day, and versions are the runs of equal state along the days
  ("gaps and islands" with window functions partitioned by key).
  ``apply_strict_day`` is the same rule for one day on top of a stored history;
  both agree by construction and the tests check it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow import config
from cardflow.config import EntitySpec

FROM, TO, FLAG = config.HISTORY_COLUMNS


def ts_lit(value: dt.datetime | dt.date) -> Column:
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value).cast("timestamp_ntz")


def open_ts() -> Column:
    return ts_lit(config.OPEN_TS)


def current_rows(history: DataFrame, as_of: Column) -> DataFrame:
    """Versions the reference preset treats as current at ``as_of`` (bounds inclusive)."""
    return history.where(
        (F.col(FLAG) == 0) & (F.col(FROM) <= as_of) & (as_of <= F.col(TO))
    )


def live_at(history: DataFrame, as_of: Column) -> DataFrame:
    """Live versions of a strict history at ``as_of``: ``[from, to)`` and not deleted."""
    return history.where((F.col(FLAG) == 0) & (F.col(FROM) <= as_of) & (as_of < F.col(TO)))


def empty_history(spark, snapshot_schema_df: DataFrame, spec: EntitySpec) -> DataFrame:
    """An empty history with the entity's columns and the three version columns."""
    cols = [F.col(c) for c in spec.columns]
    base = snapshot_schema_df.select(*cols).limit(0)
    return base.select(
        *spec.columns,
        F.lit(None).cast("timestamp_ntz").alias(FROM),
        F.lit(None).cast("timestamp_ntz").alias(TO),
        F.lit(None).cast("int").alias(FLAG),
    )


def _versions(rows: DataFrame, spec: EntitySpec, start: Column, flag: int) -> DataFrame:
    return rows.select(
        *[F.col(c) for c in spec.columns],
        start.alias(FROM),
        open_ts().alias(TO),
        F.lit(flag).cast("int").alias(FLAG),
    )


@dataclass
class DayResult:
    """A history after one day, with the keys that made the day fail (if it did)."""

    history: DataFrame
    failed_keys: DataFrame | None = None


def reference_failed_keys(history: DataFrame, snapshot: DataFrame, spec: EntitySpec) -> DataFrame:
    """Never-seen keys on two or more snapshot lines; any such key fails the reference load."""
    k = spec.match_key
    unseen = snapshot.join(history.select(k), k, "left_anti")
    return unseen.groupBy(k).count().where(F.col("count") >= 2).select(k)


def apply_reference_day(
    history: DataFrame,
    snapshot: DataFrame,
    spec: EntitySpec,
    run_ts: dt.datetime,
) -> DataFrame:
    """Apply one day's full snapshot to a history under the reference rules.

    Deltas are taken from the history before any change; closes precede
    inserts.  ``snapshot`` holds the entity's columns only.  The result is a
    lazy plan over ``history`` and ``snapshot``; callers store it before the
    next day so lineage stays one day long.
    """
    k = spec.match_key
    run = ts_lit(run_ts)
    snap = snapshot.select(*spec.columns)
    cur = current_rows(history, run).select(*spec.columns)

    seen = history if spec.new_against_all else cur
    new = snap.join(seen.select(k), k, "left_anti")
    deleted = cur.join(snap.select(k), k, "left_anti")

    close_keys = deleted.select(F.col(spec.close_key).alias("_close"))
    inserts = _versions(new, spec, run, 0)

    if spec.tracked:
        s, c = snap.alias("s"), cur.alias("c")
        differs = None
        for t in spec.tracked:
            d = F.col(f"s.{t}") != F.col(f"c.{t}")
            differs = d if differs is None else (differs | d)
        changed = s.join(c, F.col(f"s.{k}") == F.col(f"c.{k}")).where(differs).select(
            *[F.col(f"s.{x}").alias(x) for x in spec.columns]
        )
        close_keys = close_keys.unionByName(changed.select(F.col(spec.close_key).alias("_close")))
        inserts = inserts.unionByName(_versions(changed, spec, run, 0))

    if spec.tombstone:
        inserts = inserts.unionByName(_versions(deleted, spec, run, 1))

    closing = close_keys.where(F.col("_close").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    close_ts = run - F.expr(f"INTERVAL {config.REFERENCE_CLOSE_GAP_SECONDS} SECONDS")
    closed = history.join(closing, history[spec.close_key] == closing["_close"], "left").select(
        *spec.columns,
        FROM,
        F.when(F.col("_hit") & (F.col(TO) == open_ts()), close_ts).otherwise(F.col(TO)).alias(TO),
        FLAG,
    )
    return closed.unionByName(inserts)


# ---------------------------------------------------------------------------
# Strict, gap-free histories
# ---------------------------------------------------------------------------


def strict_conflicts(snapshots: DataFrame, day: str, key: str, values: Sequence[str]) -> DataFrame:
    """(day, key) pairs with two or more different value rows and their number: such a day fails."""
    vals = F.struct(*[F.col(v) for v in values])
    return (
        snapshots.groupBy(day, key)
        .agg(F.count_distinct(vals).alias("n_versions"))
        .where(F.col("n_versions") >= 2)
    )


def strict_history(
    snapshots: DataFrame,
    day: str,
    key: str,
    values: Sequence[str],
    days: DataFrame,
    tombstone: bool = True,
) -> DataFrame:
    """The strict history after applying every day in ``days`` in date order.

    ``snapshots`` has the day column, the key and the values; rows of days
    not listed in ``days`` (failed days) are ignored.  ``days`` is a one-column
    DataFrame of applied days, one row per calendar day, so it is broadcast.

    Snapshots are dealt once, by key, for all that follows.  Per key the rows of applied days form a sequence.  A version starts on a
    key's first day, after an absence, or when values change; an absence (the
    next applied day lacks the key) starts a tombstone holding the last
    values.  Each version ends where the key's next version starts.  Without
    ``tombstone``, an absence only ends the version: no row covers it.
    """
    values = list(values)
    applied = days.select(F.col(day).alias("_d")).distinct()
    steps = F.broadcast(
        applied.select(
            F.col("_d"), F.lead("_d").over(Window.orderBy("_d")).alias("_next_applied")
        )
    )
    rows = (
        snapshots.select(day, key, *values)
        .join(steps, F.col(day) == F.col("_d"))
        .drop("_d")
        .repartition(F.col(key))
        .distinct()
    )
    w = Window.partitionBy(key).orderBy(day)
    vals = F.struct(*[F.col(v) for v in values])
    seq = rows.select(
        "*",
        vals.alias("_vals"),
        F.lag(vals).over(w).alias("_prev_vals"),
        F.lag(F.col("_next_applied")).over(w).alias("_prev_next_applied"),
        F.lead(F.col(day)).over(w).alias("_next_present"),
    )
    starts_live = (
        F.col("_prev_vals").isNull()
        | (F.col("_prev_next_applied") != F.col(day))
        | ~F.col("_prev_vals").eqNullSafe(F.col("_vals"))
    )
    gap = F.col("_next_applied").isNotNull() & (
        F.col("_next_present").isNull() | (F.col("_next_present") != F.col("_next_applied"))
    )

    def event(happens: Column, when: str, flag: int) -> Column:
        return F.when(happens, F.struct(F.col(when).cast("timestamp_ntz").alias(FROM), F.lit(flag).alias(FLAG)))

    both = F.array(event(starts_live, day, 0), event(gap, "_next_applied", 1))
    events = seq.select(key, *values, F.explode(F.array_compact(both)).alias("_event")).select(key, *values, "_event.*")
    w_ev = Window.partitionBy(key).orderBy(FROM)
    versions = events.select(
        key,
        *values,
        FROM,
        F.coalesce(F.lead(FROM).over(w_ev), open_ts()).alias(TO),
        F.col(FLAG).cast("int").alias(FLAG),
    )
    return versions if tombstone else versions.where(F.col(FLAG) == 0)


def strict_history_before(history: DataFrame, day: dt.date) -> DataFrame:
    """A strict history as it stood before ``day`` was applied: later versions are gone, and
    versions that ended later are open again.
    """
    start = F.lit(day).cast("timestamp_ntz")
    end = F.when(F.col(TO) < start, F.col(TO)).otherwise(open_ts())
    return history.where(F.col(FROM) < start).withColumn(TO, end)


def continued_strict_history(
    history: DataFrame,
    snapshots: DataFrame,
    day: str,
    key: str,
    values: Sequence[str],
    days: DataFrame,
    tombstone: bool = True,
) -> DataFrame:
    """``history`` after applying every day in ``days``, all later than what it holds.

    Takes the same arguments as :func:`strict_history` and gives what that would have given over
    all days, but reads the snapshots of ``days`` only.  The open versions stand in for the
    days before: their live rows act as one more snapshot, from which the new days go on.
    """
    values = list(values)
    opened = history.where(F.col(TO) == open_ts())
    start = F.lit(dt.date(1900, 1, 1))
    before = opened.where(F.col(FLAG) == 0).select(start.alias(day), key, *values)
    all_days = days.select(day).unionByName(history.sparkSession.range(1).select(start.alias(day)))
    run = strict_history(snapshots.select(day, key, *values).unionByName(before), day, key, values, all_days)
    later = run.where(F.col(FROM) > start.cast("timestamp_ntz"))
    columns = [key, *values, FROM, FLAG]
    w = Window.partitionBy(key).orderBy(FROM)
    versions = opened.select(*columns).unionByName(later.select(*columns)).select(
        key, *values, FROM, F.coalesce(F.lead(FROM).over(w), open_ts()).alias(TO), FLAG
    )
    kept = versions if tombstone else versions.where(F.col(FLAG) == 0)
    return history.where(F.col(TO) != open_ts()).select(*versions.columns).unionByName(kept)


def apply_strict_day(
    history: DataFrame,
    snapshot: DataFrame,
    key: str,
    values: Sequence[str],
    run_ts: dt.datetime,
    tombstone: bool = True,
) -> DataFrame:
    """Apply one day's (already conflict-checked) snapshot to a strict history.

    Closed versions pass through untouched.  Open versions meet the distinct
    snapshot rows in one full outer join on the key: an unchanged live key
    keeps its version; a changed, returning or new key ends its open version
    at ``run_ts`` and opens a live one; a vanished live key ends at ``run_ts``
    and, with ``tombstone``, opens one with its last values.
    """
    values = list(values)
    run = ts_lit(run_ts)
    closed = history.where(F.col(TO) != open_ts())
    opened = history.where(F.col(TO) == open_ts())
    snap = snapshot.select(key, *values).distinct()
    o = opened.select(
        F.col(key).alias("_k"),
        F.struct(*[F.col(v) for v in values]).alias("_ov"),
        F.col(FROM).alias("_of"),
        F.col(FLAG).alias("_oflag"),
    )
    s = snap.select(F.col(key).alias("_k"), F.struct(*[F.col(v) for v in values]).alias("_sv"))
    j = o.join(s, "_k", "full_outer")
    present = F.col("_sv").isNotNull()
    has_open = F.col("_ov").isNotNull()
    unchanged = present & has_open & (F.col("_oflag") == 0) & F.col("_ov").eqNullSafe(F.col("_sv"))
    vanished = ~present & has_open & (F.col("_oflag") == 0)
    keep_open = unchanged | (~present & has_open & (F.col("_oflag") == 1))
    end_open = has_open & ~keep_open

    def shape(struct_col: str, start: Column, end: Column, flag: Column) -> list[Column]:
        return [
            F.col("_k").alias(key),
            *[F.col(f"{struct_col}.{v}").alias(v) for v in values],
            start.alias(FROM),
            end.alias(TO),
            flag.cast("int").alias(FLAG),
        ]

    kept = j.where(keep_open).select(*shape("_ov", F.col("_of"), open_ts(), F.col("_oflag")))
    ended = j.where(end_open).select(*shape("_ov", F.col("_of"), run, F.col("_oflag")))
    fresh = j.where(present & ~unchanged).select(*shape("_sv", run, open_ts(), F.lit(0)))
    tomb = j.where(vanished).select(*shape("_ov", run, open_ts(), F.lit(1)))
    cols = [key, *values, FROM, TO, FLAG]
    after = closed.select(*cols).unionByName(kept).unionByName(ended).unionByName(fresh)
    return after.unionByName(tomb) if tombstone else after


# ---------------------------------------------------------------------------
# Reference histories of all days at once, key by key
# ---------------------------------------------------------------------------


def applied_rows(daily: DataFrame, day: str, days: Sequence[dt.date]) -> DataFrame:
    """The rows of ``days``, with the place of their day among these in ``_i``."""
    calendar = daily.sparkSession.createDataFrame([(d, i) for i, d in enumerate(days)], "_d date, _i int")
    return daily.join(F.broadcast(calendar), F.col(day) == F.col("_d")).drop("_d")


def key_presence(rows: DataFrame, day: str, key: str, spec: EntitySpec, n_days: int) -> DataFrame:
    """One line per non-null ``key`` of ``rows`` (from :func:`applied_rows`).

    ``_steady`` tells whether the key is on exactly one row of every day from its first
    to the last, always with the same tracked values.  Most keys are, and such a key has one
    version: ``_row`` from ``_first`` on.  Arrays hold a key's days, never its rows.
    """
    tracked = F.struct(*spec.tracked) if spec.tracked else F.lit(0)
    seen = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.size(F.collect_set("_i")).alias("_n_days"),
        F.min("_i").alias("_first_i"),
        F.min(day).alias("_first"),
        F.min(tracked).eqNullSafe(F.max(tracked)).alias("_same"),
        F.min_by(F.struct(*spec.columns), "_i").alias("_row"),
    )
    every_day = (F.col("_n") == F.col("_n_days")) & (F.col("_n") == n_days - F.col("_first_i"))
    return seen.select("_key", "_first", "_row", (every_day & F.col("_same")).alias("_steady"))


def steady_versions(presence: DataFrame) -> DataFrame:
    """The only version of each steady key, open since its first day."""
    return presence.where("_steady").select(
        "_row.*", F.col("_first").cast("timestamp_ntz").alias(FROM), open_ts().alias(TO), F.lit(0).alias(FLAG)
    )


def _reference_key_replay(
    cols: list[str], tracked: list[int], new_against_all: bool, tombstone: bool, days: list[dt.date]
):
    """The reference daily rules for one key, over all applied days, in pandas.

    Only valid when the match key is also the close key: then a key's
    versions depend on nothing but that key's own snapshot rows.  Values
    arrive as text so that equality is exact and far-future dates survive.
    The function closes over plain values only, so executors can run it
    without this package installed.
    """
    import pandas as pd

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        by_day: dict = {}
        for row in pdf.itertuples(index=False):
            vals = tuple(None if (v is None or (isinstance(v, float) and v != v)) else v for v in row[1:])
            by_day.setdefault(row[0], []).append(vals)
        hist: list[list] = []  # [values, from_day, close_day or None, flag]
        for day in days:
            snap = by_day.get(day, [])
            cur = [h for h in hist if h[3] == 0 and h[1] <= day and (h[2] is None or day < h[2])]
            seen = bool(hist) if new_against_all else bool(cur)
            new = [] if seen else snap
            deleted = [h[0] for h in cur] if not snap else []
            changed = []
            if tracked and snap and cur:
                for s in snap:
                    for c in (h[0] for h in cur):
                        if any(s[i] is not None and c[i] is not None and s[i] != c[i] for i in tracked):
                            changed.append(s)
            if deleted or changed:
                for h in hist:
                    if h[2] is None:
                        h[2] = day
            hist += [[v, day, None, 0] for v in new + changed]
            if tombstone:
                hist += [[v, day, None, 1] for v in deleted]
        rows = [list(h[0]) + [h[1], h[2], h[3]] for h in hist]
        return pd.DataFrame(rows, columns=cols + ["_from", "_close", "_flag"])

    return run


def reference_history_all_days(daily: DataFrame, spec: EntitySpec, day: str, days: list[dt.date]) -> DataFrame:
    """The reference history after ``days`` (applied in order), built per key in one pass.

    Steady keys get their one version from an aggregation.  Only the rows of the others
    are grouped by key, and each group replays the daily rules in a small pandas function.
    Rows whose key is NULL never match anything, so each such row is simply inserted on its
    day and, where tombstones apply, tombstoned again on every later day.
    """
    if spec.match_key != spec.close_key:
        raise ValueError(f"{spec.name}: versions close by another key")
    k = spec.match_key
    cols = list(spec.columns)
    rows = applied_rows(daily, day, days)
    presence = key_presence(rows, day, k, spec, len(days))
    restless = presence.where("not _steady").select("_key")
    text = rows.select(F.col(day), *[F.col(c).cast("string").alias(c) for c in cols])
    schema = ", ".join([f"{c} string" for c in cols] + ["_from date", "_close date", "_flag int"])
    replayed = (
        text.join(restless, F.col(k) == F.col("_key").cast("string"), "left_semi")
        .groupBy(k)
        .applyInPandas(
            _reference_key_replay(
                cols,
                [cols.index(t) for t in spec.tracked],
                spec.new_against_all,
                spec.tombstone,
                list(days),
            ),
            schema,
        )
    )
    nulls = text.where(F.col(k).isNull())
    null_rows = nulls.select(*cols, F.col(day).alias("_from"), F.lit(None).cast("date").alias("_close"), F.lit(0).alias("_flag"))
    if spec.tombstone:
        applied = daily.sparkSession.createDataFrame([(d,) for d in days], "_d date")
        later = nulls.join(F.broadcast(applied), F.col("_d") > F.col(day))
        null_rows = null_rows.unionByName(
            later.select(*cols, F.col("_d").alias("_from"), F.lit(None).cast("date").alias("_close"), F.lit(1).alias("_flag"))
        )
    types = dict(daily.select(*cols).dtypes)
    close = F.col("_close").cast("timestamp_ntz") - F.expr(f"INTERVAL {config.REFERENCE_CLOSE_GAP_SECONDS} SECONDS")
    return steady_versions(presence).unionByName(
        replayed.unionByName(null_rows).select(
            *[F.col(c).cast(types[c]).alias(c) for c in cols],
            F.col("_from").cast("timestamp_ntz").alias(FROM),
            F.coalesce(close, open_ts()).alias(TO),
            F.col("_flag").cast("int").alias(FLAG),
        )
    )
