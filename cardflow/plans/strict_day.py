"""One strict business day applied to the stored state of the earlier days, restartable.

The day's writes go step by step into folders of their own under the run
root (``<root>/days/<tag>/<step>``): the five histories as they stand after
the day, the day's fact batch, its enriched batch and its report rows.
Spark's job commit makes each folder complete or unfinished: the
``_SUCCESS`` marker appears only after all of its files are in place.  The
day joins the published state only when its commit record
(``<root>/committed/<tag>``) is written, last of all; until then readers
see the state of the earlier days, so a run stopped at any point leaves no
partial output visible.

Starting the day again with the same inputs and ``run_ts`` resumes it:
folders with a marker are read back, anything else (also a folder a stopped
task left half-written) is written over.  Every step depends only on the
earlier state, the inputs and the steps before it, so the resumed day ends
exactly as an uninterrupted one.  A day whose commit record exists is
returned as it stands, so running it again changes nothing.

All of the day's inputs are checked before the first write: a snapshot with
two different rows for one key, or a transaction id whose values differ
within the day or from a loaded row, fails the whole day.  It then changes no
state and leaves only a table of every failing key of every load
(``<root>/failures/<tag>``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow import config
from cardflow.functions import columns as C
from cardflow.operators import history as H
from cardflow.plans import failures, loads, mart
from cardflow.plans.histories import DAY, business_days, entity_snapshots
from cardflow.plans.report import REPORT_SCHEMA
from cardflow.plans.strict import BATCH, StrictState, flagged_since, last_id, strict_month, strict_report
from cardflow.sources.state import StateStore, day_tag
from cardflow.sources.tables import FeedTables

STEPS = (*config.ENTITIES, "facts", "marts", "report")


@dataclass
class DayOutcome:
    day: dt.date
    report: DataFrame
    failure: str | None = None
    failures: DataFrame | None = None


def empty_state(spark: SparkSession, tables: FeedTables) -> StrictState:
    """The state before the first business day: every table empty, with its schema."""
    no_days = spark.createDataFrame([], f"{DAY} date")
    histories = {
        name: H.strict_history(
            entity_snapshots(tables, spec, strip_card_spaces=True), DAY, spec.strict_key, spec.strict_values, no_days
        )
        for name, spec in config.ENTITIES.items()
    }
    lines = tables.transactions.select(*config.FEED_COLUMNS).limit(0)
    facts = loads.typed_fact_rows(lines.withColumn(BATCH, F.lit(None).cast("date")))
    h = histories
    marts = mart.strict_mart(facts, h["terminals"], h["cards"], h["accounts"], h["clients"])
    return StrictState(histories, facts, marts, spark.createDataFrame([], REPORT_SCHEMA))


def state_before(spark: SparkSession, tables: FeedTables, store: StateStore, day: dt.date) -> StrictState:
    """The state strict runs leave after every business day before ``day``."""
    earlier = [
        d
        for d in business_days(tables.transactions.select(C.feed_date("feed_file").alias(DAY)))
        if d < day
    ]
    for spec in config.ENTITIES.values():
        earlier += [d for d in business_days(entity_snapshots(tables, spec)) if d < day]
    if not earlier:
        return empty_state(spark, tables)
    return strict_month(spark, tables, store, max(earlier))


class StrictDayRun:
    """Applies strict business days to ``prior`` with every write under ``root``.

    ``progress(step, path)`` is called after each step this run writes, for
    logging or tests; the steps read back from an earlier attempt skip it.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: FeedTables,
        root: str,
        prior: StrictState,
        progress: Callable[[str, str], None] | None = None,
    ):
        self.spark = spark
        self.tables = tables
        self.root = root.rstrip("/")
        self.prior = prior
        self.progress = progress

    # -- layout ---------------------------------------------------------------

    def step_path(self, day: dt.date, step: str) -> str:
        return f"{self.root}/days/{day_tag(day)}/{step}"

    def commit_path(self, day: dt.date) -> str:
        return f"{self.root}/committed/{day_tag(day)}"

    def failures_path(self, day: dt.date) -> str:
        return f"{self.root}/failures/{day_tag(day)}"

    def _complete(self, path: str) -> bool:
        """Whether a write to ``path`` finished: its job commit left the marker."""
        try:
            self.spark.read.text(f"{path}/_SUCCESS")
        except AnalysisException:
            return False
        return True

    def committed(self, day: dt.date) -> bool:
        return self._complete(self.commit_path(day))

    def _step(self, day: dt.date, step: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stored output of ``step``: read back when complete, else written now."""
        path = self.step_path(day, step)
        df = build()
        if not self._complete(path):
            df.write.mode("overwrite").parquet(path)
            if self.progress is not None:
                self.progress(step, path)
        return self.spark.read.schema(df.schema).parquet(path)

    # -- inputs ---------------------------------------------------------------

    def _snapshot(self, name: str, day: dt.date) -> DataFrame:
        spec = config.ENTITIES[name]
        daily = entity_snapshots(self.tables, spec, strip_card_spaces=True)
        return daily.where(F.col(DAY) == F.lit(day))

    def validate(self, day: dt.date) -> tuple[DataFrame, loads.FactLoad]:
        """Check all of the day's inputs before any state is written; all failing keys, as stored."""
        snapshots = failures.snapshot_failures({name: self._snapshot(name, day) for name in config.ENTITIES})
        batch = loads.strict_fact_batch(self.tables.transactions, day, self.prior.facts)
        found = snapshots.unionByName(failures.batch_failures(batch.rejected_ids, day))
        found.write.mode("overwrite").parquet(self.failures_path(day))
        return self.spark.read.schema(found.schema).parquet(self.failures_path(day)), batch

    # -- the day ----------------------------------------------------------------

    def run(self, day: dt.date, run_ts: dt.datetime | None = None) -> DayOutcome:
        """Apply ``day`` (or resume it); the day's report rows, empty for a failed day."""
        run_ts = run_ts or dt.datetime(day.year, day.month, day.day)
        if self.committed(day):
            return DayOutcome(day, self._read_report(day))
        bad, batch = self.validate(day)
        failure = failures.failed_loads(bad).get(day)
        if failure is not None:
            return DayOutcome(day, self.spark.createDataFrame([], REPORT_SCHEMA), failure, bad)

        h: dict[str, DataFrame] = {}
        for name, spec in config.ENTITIES.items():
            h[name] = self._step(
                day,
                name,
                lambda name=name, spec=spec: H.apply_strict_day(
                    self.prior.histories[name], self._snapshot(name, day),
                    spec.strict_key, spec.strict_values, run_ts, spec.tombstone,
                ),
            )
        facts = self._step(day, "facts", lambda: batch.rows)
        marts = self._step(
            day, "marts", lambda: mart.strict_mart(facts, h["terminals"], h["cards"], h["accounts"], h["clients"])
        )
        report = self._step(day, "report", lambda: self._report(day, run_ts, marts, h["blacklist"]))
        self._commit(day, run_ts)
        return DayOutcome(day, report)

    def _report(self, day: dt.date, run_ts: dt.datetime, marts: DataFrame, blacklist: DataFrame) -> DataFrame:
        """The day's report rows: ids continue from the largest in the report, one block per rule."""
        flagged = flagged_since(marts, blacklist, day, self.prior)
        return strict_report(flagged, last_id(self.prior.report)).withColumn("report_dt", H.ts_lit(run_ts))

    def _commit(self, day: dt.date, run_ts: dt.datetime) -> None:
        record = self.spark.createDataFrame([(day, run_ts)], "business_day date, run_ts timestamp_ntz")
        record.coalesce(1).write.mode("overwrite").parquet(self.commit_path(day))

    def _read_report(self, day: dt.date) -> DataFrame:
        return self.spark.read.schema(REPORT_SCHEMA).parquet(self.step_path(day, "report"))

    # -- published state --------------------------------------------------------

    def committed_days(self) -> list[dt.date]:
        """Business days whose commit record exists under the run root, in order."""
        try:
            records = self.spark.read.schema("business_day date, run_ts timestamp_ntz").parquet(
                f"{self.root}/committed/*"
            )
        except AnalysisException:  # nothing committed yet
            return []
        return sorted(d for (d,) in records.select("business_day").distinct().collect())

    def published(self, days: list[dt.date]) -> StrictState:
        """The state readers see: ``prior`` with those of ``days`` that committed, in order."""
        state = self.prior
        for day in days:
            if not self.committed(day):
                continue
            read = lambda step, like: self.spark.read.schema(like.schema).parquet(self.step_path(day, step))
            state = StrictState(
                {n: read(n, state.histories[n]) for n in config.ENTITIES},
                state.facts.unionByName(read("facts", state.facts)),
                state.marts.unionByName(read("marts", state.marts)),
                state.report.unionByName(self._read_report(day)),
            )
        return state


def run_day_on_stored_state(
    spark: SparkSession, tables: FeedTables, root: str, day: dt.date, run_ts: dt.datetime | None = None
) -> DayOutcome:
    """Apply ``day`` on top of the days already committed under ``root`` (a daily schedule).

    The earlier state is what those days published: the histories of the last
    of them and the fact, enriched and report rows of all of them.
    """
    base = StrictDayRun(spark, tables, root, empty_state(spark, tables))
    prior = base.published([d for d in base.committed_days() if d < day])
    return StrictDayRun(spark, tables, root, prior).run(day, run_ts)
