"""Strict-preset runs over many business days, computed for all days at once.

A strict day either applies completely or not at all, so the days that fail
are found first: a snapshot with two different rows for one key fails its
day on its own, and a transaction file fails when an id conflicts within the
day or with a row loaded on an earlier applied day (found earliest first).
Every other output then follows from the applied days in one plan:

* histories are gap-free runs of equal state (``strict_history``);
* each distinct transaction row belongs to the batch of the first applied day that
  carries it;
* a batch joins the versions live at each transaction's time as the history
  stood on the batch day;
* rules that look at other transactions see only batches up to their own
  (``plans.rules``), so no rule runs once per day.

Days can also be run on top of a stored state: then only their own inputs are read, and
of the state only what they touch.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow import config
from cardflow.functions import columns as C
from cardflow.operators import history as H
from cardflow.operators.history import FLAG, FROM, TO
from cardflow.operators.ids import assign_block_ids
from cardflow.plans import failures, loads, mart, rules
from cardflow.plans.failures import BATCH
from cardflow.plans.histories import DAY, business_days, entity_snapshots
from cardflow.sources.state import StateStore
from cardflow.sources.tables import FeedTables

RULES = dict(
    zip(("blacklisted_passport", "expired_account", "city_change", "amount_guessing"), config.RULE_LABELS, strict=True)
)


@dataclass
class StrictState:
    """What strict days leave: five histories, all fact and enriched batches, the report."""

    histories: dict[str, DataFrame]
    facts: DataFrame
    marts: DataFrame
    report: DataFrame

    def before(self, day: dt.date) -> StrictState:
        """The state that the days before ``day`` had left."""
        earlier = F.col(BATCH) < F.lit(day)
        return StrictState(
            {name: H.strict_history_before(h, day) for name, h in self.histories.items()},
            self.facts.where(earlier),
            self.marts.where(earlier),
            self.report.where(F.to_date("report_dt") < F.lit(day)),
        )


@dataclass
class StrictMonth(StrictState):
    """The outcome of strict days.

    ``facts``, ``marts``, ``flagged`` and ``report`` hold what these days added; the histories are whole.
    All of them are written to ``store``.
    """

    flagged: DataFrame
    days: list[dt.date]
    failures: DataFrame
    failed_days: dict[dt.date, str]
    store: StateStore

    def batch(self, table: DataFrame, day: dt.date) -> DataFrame:
        return table.where(F.col(BATCH) == F.lit(day))

    @property
    def findings(self) -> dict[str, DataFrame]:
        """Findings of each rule by its name."""
        return {name: findings_of(self.flagged, name) for name in RULES}


@dataclass
class CheckedDays:
    """Strict days, every key that makes one of them fail, and their transactions as delivered."""

    days: list[dt.date]
    failures: DataFrame
    failed_days: dict[dt.date, str]
    rows: DataFrame
    repeated: DataFrame


@dataclass
class StrictFacts:
    """The fact rows of strict days, and every key that made one of the days fail."""

    facts: DataFrame
    days: list[dt.date]
    failures: DataFrame
    failed_days: dict[dt.date, str]


def findings_of(flagged: DataFrame, rule: str) -> DataFrame:
    """The findings of one rule, keyed by batch."""
    return flagged.where(F.col("event_type") == RULES[rule]).select(BATCH, *rules.strict_finding_columns())


def _dailies(tables: FeedTables, days: list[dt.date] | None = None) -> dict[str, DataFrame]:
    """The daily rows of every entity; with ``days``, in order, those from the first to the last of them.

    These bounds reach the scan of the snapshots, which a join with the days can't.
    """
    dailies = {n: entity_snapshots(tables, s, strip_card_spaces=True) for n, s in config.ENTITIES.items()}
    return {n: df.where(F.col(DAY).between(days[0], days[-1])) for n, df in dailies.items()} if days else dailies


def _applied(spark: SparkSession, days: list[dt.date], failed: dict[dt.date, str]) -> DataFrame:
    return F.broadcast(spark.createDataFrame([(d,) for d in days if d not in failed], f"{DAY} date"))


def checked_days(
    spark: SparkSession,
    tables: FeedTables,
    store: StateStore,
    through: dt.date | None = None,
    since: dt.date | None = None,
    loaded: DataFrame | None = None,
) -> CheckedDays:
    """Check every load of the days from ``since`` to ``through``.

    ``loaded`` is the fact that earlier days left.
    """
    dailies = _dailies(tables)
    names = tables.transactions.select("feed_file").distinct()
    files = store.write("facts", "files", names.withColumn(DAY, C.feed_date("feed_file")))
    all_days = files.select(DAY)
    for df in dailies.values():
        all_days = all_days.unionByName(df.select(DAY))
    days = [d for d in business_days(all_days) if (since or d) <= d <= (through or d)]
    run = F.broadcast(spark.createDataFrame([(d,) for d in days], f"{DAY} date"))

    bad = store.write(
        "failures", "snapshots", failures.snapshot_failures({n: df.join(run, DAY) for n, df in _dailies(tables, days).items()})
    )
    failed = [d for (d,) in bad.select(BATCH).distinct().collect()]
    wanted = files.join(run, DAY)
    feed = tables.transactions
    if since or through:  # The names of the files, a few for each day, can be tested in the scan.
        feed = feed.where(F.col("feed_file").isin([name for (name,) in wanted.select("feed_file").collect()]))
    lines = feed.join(F.broadcast(wanted), "feed_file")
    rows = loads.typed_fact_rows(lines.withColumnRenamed(DAY, BATCH))
    seen = rows
    if loaded is not None:
        ids = rows.select(F.col("transaction_id").alias("_id")).distinct()
        seen = rows.unionByName(loaded.join(ids, F.col("transaction_id").eqNullSafe(F.col("_id")), "left_semi"))
    repeated = loads.repeated_ids(seen, store)
    if loaded is not None:  # Repeated ids are few and all on new rows, so the fact needn't be matched with every new id again.
        seen = rows.unionByName(loaded)
    unlike = failures.transaction_failures(seen, repeated, store, failed)
    bad = store.write("failures", "all", bad.unionByName(unlike))
    return CheckedDays(days, bad, failures.failed_loads(bad), rows, repeated)


def strict_facts(
    spark: SparkSession,
    tables: FeedTables,
    store: StateStore,
    through: dt.date | None = None,
    since: dt.date | None = None,
    loaded: DataFrame | None = None,
) -> StrictFacts:
    """Find the days that apply from ``since`` to ``through`` and load their transactions.

    ``loaded`` is the fact that earlier days left.
    """
    c = checked_days(spark, tables, store, through, since, loaded)
    applied = c.rows.join(_applied(spark, c.days, c.failed_days), F.col(BATCH) == F.col(DAY), "left_semi")
    fresh = loads.distinct_rows_of(applied, c.repeated, loaded)
    return StrictFacts(store.write("facts", "all", fresh, partition_by=BATCH), c.days, c.failures, c.failed_days)


def strict_month(
    spark: SparkSession, tables: FeedTables, store: StateStore, through: dt.date | None = None
) -> StrictMonth:
    """Every strict daily run from empty state up to ``through`` (default: the last day)."""
    return strict_days(spark, tables, store, through)


def stored_histories(
    spark: SparkSession,
    tables: FeedTables,
    store: StateStore,
    days: list[dt.date],
    failed_days: dict[dt.date, str],
    prior: StrictState | None = None,
) -> dict[str, DataFrame]:
    """The five histories after those of ``days`` that did not fail, on top of ``prior``."""
    applied, dailies, h = _applied(spark, days, failed_days), _dailies(tables, days), {}
    for name, spec in config.ENTITIES.items():
        how = (DAY, spec.strict_key, spec.strict_values, applied, spec.tombstone)
        if prior:
            history = H.continued_strict_history(prior.histories[name], dailies[name].join(applied, DAY, "left_semi"), *how)
        else:
            history = H.strict_history(dailies[name], *how)
        h[name] = store.write(name, "final", history)
    return h


def strict_days(
    spark: SparkSession,
    tables: FeedTables,
    store: StateStore,
    through: dt.date | None = None,
    since: dt.date | None = None,
    prior: StrictState | None = None,
) -> StrictMonth:
    """The strict daily runs from ``since`` to ``through`` on top of ``prior``, the state before them.

    Outputs are written to ``store``.  Without ``prior`` the runs start from empty state.
    """
    loaded = strict_facts(spark, tables, store, through, since, prior.facts if prior else None)
    days = loaded.days
    h = stored_histories(spark, tables, store, days, loaded.failed_days, prior)
    marts = store.write(
        "marts",
        "all",
        mart.strict_mart(loaded.facts, h["terminals"], h["cards"], h["accounts"], h["clients"], as_of_batch_day=True),
        partition_by=BATCH,
    )
    flagged = store.write("flagged", "all", flagged_since(marts, h["blacklist"], since, prior))
    report = store.write("report", "all", strict_report(flagged, last_id(prior.report) if prior else 0))
    return StrictMonth(h, loaded.facts, marts, report, flagged, days, loaded.failures, loaded.failed_days, store)


def flagged_since(marts: DataFrame, blacklist: DataFrame, since: dt.date | None, prior: StrictState | None) -> DataFrame:
    """What the rules flag in ``marts``, looking back into the batches of ``prior``."""
    if prior is None:
        return rules.strict_findings(marts, blacklist)
    longest = max(config.CITY_CHANGE_WINDOW_SECONDS, config.AMOUNT_GUESS_WINDOW_SECONDS)
    rows = rules.lookback_rows(prior.marts.unionByName(marts), since, longest)
    return rules.strict_findings(rows, blacklist, F.col(BATCH) >= F.lit(since))


def batch_on_month(month: StrictMonth, tables: FeedTables, day: dt.date) -> tuple[DataFrame, DataFrame]:
    """Batch ``day``, the last of ``month``, enriched, and what the rules flag in it.

    The month leaves out a day on which any load fails.  If the transactions themselves could be
    loaded, they are enriched here with the histories as the month left them.
    """
    if day not in month.failed_days:
        return month.batch(month.marts, day), month.batch(month.flagged, day)
    h = month.histories
    rows = loads.strict_fact_batch(tables.transactions, day, month.facts).rows
    marts = mart.strict_mart(rows, h["terminals"], h["cards"], h["accounts"], h["clients"], as_of_batch_day=True)
    return marts, flagged_since(marts, h["blacklist"], day, month)


def last_id(report: DataFrame) -> int:
    return report.agg(F.max("id")).first()[0] or 0


def strict_report(flagged: DataFrame, last: int = 0) -> DataFrame:
    """Report rows of every batch: one row per (rule, transaction), ids from ``last`` on in (day, rule) blocks."""
    labels = F.array(*map(F.lit, config.RULE_LABELS))
    rows = flagged.select(
        *rules.strict_finding_columns(),
        "event_type",
        F.col(BATCH).cast("timestamp_ntz").alias("report_dt"),
        (F.unix_date(BATCH) * F.lit(len(RULES)) + F.array_position(labels, F.col("event_type"))).alias("_block"),
    )
    numbered = assign_block_ids(rows, "_block", ["transaction_id", "event_type"], F.lit(last).cast("long"))
    return numbered.select("id", "event_dt", "fio", "phone", "passport_num", "event_type", "report_dt")


def as_of_versions(history: DataFrame, as_of: Column) -> DataFrame:
    """Versions live at ``as_of``: not deleted and ``effective_from <= as_of < effective_to``."""
    return history.where((F.col(FLAG) == 0) & (F.col(FROM) <= as_of) & (as_of < F.col(TO)))


def client_version_as_of(clients: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each client's attributes as they were at ``as_of``."""
    cols = ["client_id", *config.CLIENTS.strict_values, FROM]
    return as_of_versions(clients, H.ts_lit(as_of)).select(*cols)


def card_owner_as_of(cards: DataFrame, accounts: DataFrame, clients: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each card live at ``as_of`` with its account's contract end and holder as they were then."""
    t = H.ts_lit(as_of)
    c = as_of_versions(cards, t).select("card_num", "account")
    a = as_of_versions(accounts, t).select("account", "valid_to", "client")
    k = as_of_versions(clients, t).select(
        F.col("client_id").alias("client"), "last_name", "first_name", "patronymic", "passport_num", "phone"
    )
    return c.join(a, "account", "left").join(k, "client", "left").select(
        "card_num", "account", "valid_to", "client", "last_name", "first_name", "patronymic", "passport_num", "phone"
    )
