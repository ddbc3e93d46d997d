"""Ready-to-run jobs: each takes a session and the folder holding the landed tables.

These are the entry points a scheduler calls.  They open the inputs lazily,
apply one plan with its default parameters and return the result DataFrame;
nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as _dt
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow import config
from cardflow.plans import features, feeds, snapshots
from cardflow.session import configure, new_work_dir
from cardflow.sources.tables import TABLE_NAMES, FeedTables, read_feed_tables

if TYPE_CHECKING:
    from cardflow.plans.strict import StrictMonth


def _inputs(spark: SparkSession, root: str):
    configure(spark)
    return read_feed_tables(spark, root)


def transaction_feed_parse(spark: SparkSession, root: str) -> DataFrame:
    return feeds.parse_transactions(_inputs(spark, root).transactions)


def transaction_feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return feeds.quarantine_transactions(_inputs(spark, root).transactions)


def transaction_key_check(spark: SparkSession, root: str) -> DataFrame:
    return feeds.transaction_id_repeats(_inputs(spark, root).transactions)


def late_transactions(spark: SparkSession, root: str) -> DataFrame:
    return feeds.late_transactions(_inputs(spark, root).transactions)


def feed_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    t = _inputs(spark, root)
    return feeds.feed_manifest(t.transactions, t.terminals, t.blacklist)


def blacklist_key_check(spark: SparkSession, root: str) -> DataFrame:
    return feeds.blacklist_repeats(_inputs(spark, root).blacklist)


def snapshot_key_check(spark: SparkSession, root: str) -> DataFrame:
    t = _inputs(spark, root)
    return snapshots.snapshot_repeats(t.clients, t.accounts, t.cards)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    t = _inputs(spark, root)
    return snapshots.orphan_references(t.clients, t.accounts, t.cards)


def unmatched_transactions(spark: SparkSession, root: str) -> DataFrame:
    t = _inputs(spark, root)
    return snapshots.unmatched_transactions(
        t.transactions, t.terminals, t.clients, t.accounts, t.cards
    )


def client_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.client_changes(_inputs(spark, root).clients)


def account_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.account_changes(_inputs(spark, root).accounts)


def card_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.card_changes(_inputs(spark, root).cards)


def terminal_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.terminal_changes(_inputs(spark, root).terminals)


def blacklist_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.blacklist_changes(_inputs(spark, root).blacklist)


def card_previous_operations(spark: SparkSession, root: str) -> DataFrame:
    return features.previous_operations(_inputs(spark, root).transactions)


# --- histories -------------------------------------------------------------


def _store(spark: SparkSession, label: str):
    from cardflow.session import new_work_dir
    from cardflow.sources.state import StateStore

    return StateStore(spark, new_work_dir(spark, label))


def _reference_history(spark: SparkSession, root: str, entity: str) -> DataFrame:
    from cardflow.plans import histories

    store = _store(spark, f"{entity}-history")
    rows = histories.reference_history_job(spark, _inputs(spark, root), config.ENTITIES[entity], store)
    return store.write(f"{entity}_history", "loaded", rows)


def _strict_history(spark: SparkSession, root: str, entity: str) -> DataFrame:
    from cardflow.plans import histories

    rows = histories.strict_history_job(_inputs(spark, root), config.ENTITIES[entity])
    return _store(spark, f"{entity}-history").write(f"{entity}_history", "loaded", rows)


def client_history_load(spark: SparkSession, root: str) -> DataFrame:
    return _reference_history(spark, root, "clients")


def card_history_load(spark: SparkSession, root: str) -> DataFrame:
    return _reference_history(spark, root, "cards")


def account_history_load(spark: SparkSession, root: str) -> DataFrame:
    return _reference_history(spark, root, "accounts")


def terminal_history_load(spark: SparkSession, root: str) -> DataFrame:
    return _reference_history(spark, root, "terminals")


def blacklist_history_load(spark: SparkSession, root: str) -> DataFrame:
    return _reference_history(spark, root, "blacklist")


def client_history_load_strict(spark: SparkSession, root: str) -> DataFrame:
    return _strict_history(spark, root, "clients")


def card_history_load_strict(spark: SparkSession, root: str) -> DataFrame:
    return _strict_history(spark, root, "cards")


def account_history_load_strict(spark: SparkSession, root: str) -> DataFrame:
    return _strict_history(spark, root, "accounts")


def terminal_history_load_strict(spark: SparkSession, root: str) -> DataFrame:
    return _strict_history(spark, root, "terminals")


def blacklist_history_load_strict(spark: SparkSession, root: str) -> DataFrame:
    return _strict_history(spark, root, "blacklist")


def land_delivered_files(spark: SparkSession, folder: str, state_root: str, archive: str) -> int:
    """Land new transaction files and workbooks of ``folder`` in the feed tables below ``state_root``.

    Landed files move to ``archive``.  Returns the number of new files.
    """
    from cardflow.sources.landing import land_files
    from cardflow.sources.versions import VersionedTables

    return land_files(configure(spark), folder, VersionedTables(spark, state_root), archive)


# --- reference daily runs ----------------------------------------------------

FIRST_DAY = _dt.date(2021, 3, 1)

_months: dict = {}


def run_key(spark: SparkSession, root: str, through: _dt.date | None) -> tuple:
    """Tells runs apart by session, end day and the files in ``root`` as they are now."""
    paths = [f"{root.rstrip('/')}/{name}.parquet" for name in TABLE_NAMES]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    seen = files.agg(F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))).first()[0]
    return spark.sparkContext.applicationId, root, through, seen


def _reference_month(spark: SparkSession, root: str, through: _dt.date | None):
    """Reference runs over ``root`` from empty state through ``through`` (all days if None).

    Results are kept per session, end day and state of the input files, so the
    reports over one month share the state written once, and new files start a
    new run.
    """
    from cardflow.plans.replay import reference_month

    key = run_key(spark, root, through)
    if key not in _months:
        _months[key] = reference_month(spark, _inputs(spark, root), _store(spark, "reference-month"), through)
    return _months[key]


def transaction_feed_load(spark: SparkSession, root: str, day: _dt.date = FIRST_DAY) -> DataFrame:
    """The fact after loading the day's transaction file in place of what it held."""
    from cardflow.plans.daily import replace_fact
    from cardflow.sources.versions import VersionedTables

    feed = _inputs(spark, root).transactions
    return replace_fact(VersionedTables(spark, new_work_dir(spark, "reference-fact")), feed, day)


def transaction_mart_build(spark: SparkSession, root: str, day: _dt.date = FIRST_DAY) -> DataFrame:
    from cardflow.plans.replay import day_full_mart

    m = _reference_month(spark, root, day)
    return _store(spark, "reference-mart").write("mart", "current", day_full_mart(m.facts, m.histories, day))


def _finding(spark: SparkSession, root: str, day: _dt.date, rule: str) -> DataFrame:
    m = _reference_month(spark, root, day)
    return m.day(m.findings[rule], day)


def fraud_blacklisted_passport(spark: SparkSession, root: str, day: _dt.date = FIRST_DAY) -> DataFrame:
    return _finding(spark, root, day, "blacklisted_passport")


def fraud_expired_account(spark: SparkSession, root: str, day: _dt.date = FIRST_DAY) -> DataFrame:
    return _finding(spark, root, day, "expired_account")


def fraud_city_change(spark: SparkSession, root: str, day: _dt.date = FIRST_DAY) -> DataFrame:
    return _finding(spark, root, day, "city_change")


def fraud_amount_guessing(spark: SparkSession, root: str, day: _dt.date = FIRST_DAY) -> DataFrame:
    return _finding(spark, root, day, "amount_guessing")


def fraud_report_build(spark: SparkSession, root: str, day: _dt.date = FIRST_DAY) -> DataFrame:
    """The rows that the run of ``day`` appends to the report."""
    return daily_etl_run(spark, root, day)


def daily_etl_run(spark: SparkSession, root: str, day: _dt.date = FIRST_DAY) -> DataFrame:
    """Run ``day`` on the state that the month's earlier days left; the report rows it appends."""
    from cardflow.plans.daily import publish_month
    from cardflow.sources.versions import VersionedTables

    state = new_work_dir(spark, "reference-warehouse")
    if day > FIRST_DAY:
        publish_month(VersionedTables(spark, state), _reference_month(spark, root, day - _dt.timedelta(days=1)))
    return reference_day_on_state(spark, root, state, day)


def reference_day_on_state(
    spark: SparkSession, root: str, state_root: str, day: _dt.date, cutoff: _dt.datetime = config.REFERENCE_EXPIRY_CUTOFF
) -> DataFrame:
    """One reference business day on top of the tables below ``state_root``, as a daily schedule runs it.

    ``cutoff`` is the contract end before which accounts count as expired.  Returns the appended report rows.
    """
    from cardflow.plans.daily import run_reference_day
    from cardflow.sources.versions import VersionedTables

    return run_reference_day(spark, _inputs(spark, root), VersionedTables(spark, state_root), day, cutoff)


def month_replay_run(spark: SparkSession, root: str) -> DataFrame:
    return _reference_month(spark, root, None).report


def fraud_report_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    from cardflow.plans import report

    return report.daily_summary(month_replay_run(spark, root))


def mart_fanout_audit(spark: SparkSession, root: str) -> DataFrame:
    from cardflow.plans.replay import month_fanout

    m = _reference_month(spark, root, None)
    return month_fanout(m.facts, m.histories)


def history_interval_audit(spark: SparkSession, root: str) -> DataFrame:
    from cardflow.plans import audits

    return audits.history_intervals(_reference_month(spark, root, None).histories)


# --- strict runs ---------------------------------------------------------------

AS_OF = _dt.datetime(2021, 3, 15, 12, 0, 0)


def _strict_month(spark: SparkSession, root: str, through: _dt.date | None):
    from cardflow.plans.strict import strict_month

    key = ("strict", *run_key(spark, root, through))
    if key not in _months:
        _months[key] = strict_month(spark, _inputs(spark, root), _store(spark, "strict-month"), through)
    return _months[key]


def transaction_feed_load_strict(spark: SparkSession, root: str, day: _dt.date = FIRST_DAY) -> DataFrame:
    """Batch ``day`` on top of the fact that strict runs leave after the days before it.

    Only a transaction id with different rows empties the batch, whatever the other loads of
    the day do; such ids are written beside it, as are rows whose time or amount can't be read.
    """
    from cardflow.plans import failures, loads
    from cardflow.plans.strict import strict_facts

    store = _store(spark, "strict-fact-load")
    t = _inputs(spark, root)
    earlier = strict_facts(spark, t, store, day - _dt.timedelta(days=1))
    load = loads.strict_fact_batch(t.transactions, day, earlier.facts)
    store.write("failures", "batch", failures.batch_failures(load.rejected_ids, day))
    store.write("failures", "unparsed", loads.unparsed_rows(load.rows))
    return store.write("fact", "batch", load.rows, partition_by="batch_date")


def _strict_batch(spark: SparkSession, root: str, day: _dt.date) -> tuple[DataFrame, DataFrame]:
    from cardflow.plans.strict import batch_on_month

    return batch_on_month(_strict_month(spark, root, day), _inputs(spark, root), day)


def transaction_mart_build_strict(spark: SparkSession, root: str, day: _dt.date = FIRST_DAY) -> DataFrame:
    """Batch ``day`` enriched, also when only another load of the day fails."""
    return _store(spark, "strict-mart").write("marts", "batch", _strict_batch(spark, root, day)[0], "batch_date")


def _strict_finding(spark: SparkSession, root: str, day: _dt.date, rule: str) -> DataFrame:
    from cardflow.plans.strict import findings_of

    return findings_of(_strict_batch(spark, root, day)[1], rule).drop("batch_date")


def fraud_blacklisted_passport_strict(spark: SparkSession, root: str, day: _dt.date = FIRST_DAY) -> DataFrame:
    return _strict_finding(spark, root, day, "blacklisted_passport")


def fraud_expired_account_strict(spark: SparkSession, root: str, day: _dt.date = FIRST_DAY) -> DataFrame:
    return _strict_finding(spark, root, day, "expired_account")


def fraud_city_change_strict(spark: SparkSession, root: str, day: _dt.date = FIRST_DAY) -> DataFrame:
    return _strict_finding(spark, root, day, "city_change")


def fraud_amount_guessing_strict(spark: SparkSession, root: str, day: _dt.date = FIRST_DAY) -> DataFrame:
    return _strict_finding(spark, root, day, "amount_guessing")


def fraud_report_build_strict(spark: SparkSession, root: str, day: _dt.date = FIRST_DAY) -> DataFrame:
    """The report rows of batch ``day``, also when only another load of the day fails."""
    from cardflow.plans import strict

    m = _strict_month(spark, root, day)
    if day not in m.failed_days:
        return daily_etl_run_strict(spark, root, day)
    flagged = strict.batch_on_month(m, _inputs(spark, root), day)[1]
    return _store(spark, "strict-report").write("report", "batch", strict.strict_report(flagged, strict.last_id(m.report)))


def daily_etl_run_strict(spark: SparkSession, root: str, day: _dt.date = FIRST_DAY) -> DataFrame:
    """The report rows of ``day``; none if any of its loads fails."""
    return _strict_month(spark, root, day).report.where(F.to_date("report_dt") == F.lit(day))


def strict_day_on_state(spark: SparkSession, root: str, state_root: str, day: _dt.date) -> DataFrame:
    """One strict business day applied on the days already committed under ``state_root``.

    This is the call a daily schedule makes.  A stopped run is simply called
    again: finished steps are read back, and nothing of the day is visible
    until it commits.  Returns the day's report rows (empty for a failed day).
    """
    from cardflow.plans import strict_day

    return strict_day.run_day_on_stored_state(spark, _inputs(spark, root), state_root, day).report


def load_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Every key that makes a load of a strict day fail, over all days."""
    from cardflow.plans.strict import checked_days

    return checked_days(spark, _inputs(spark, root), _store(spark, "strict-check")).failures


def publish_strict_month(spark: SparkSession, root: str, state_root: str) -> StrictMonth:
    """Run all strict days and publish what they leave as a version of the tables below ``state_root``."""
    from cardflow.plans.correction import publish_days
    from cardflow.sources.versions import VersionedTables

    month = _strict_month(spark, root, None)
    publish_days(VersionedTables(spark, state_root), month)
    return month


def correct_strict_day(spark: SparkSession, tables: FeedTables, state_root: str, day: _dt.date) -> DataFrame:
    """Load ``day`` again from its corrected files and bring the tables below ``state_root`` up to date.

    ``tables`` are all deliveries with the corrected files in place.  Returns the whole report.
    """
    from cardflow.plans.correction import correct_day
    from cardflow.sources.versions import VersionedTables

    configure(spark)
    return correct_day(spark, tables, VersionedTables(spark, state_root), _store(spark, "correction"), day)


def month_replay_run_strict(spark: SparkSession, root: str) -> DataFrame:
    return _strict_month(spark, root, None).report


def client_version_as_of(spark: SparkSession, root: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    from cardflow.plans import histories, strict

    h = histories.strict_history_job(_inputs(spark, root), config.CLIENTS)
    return strict.client_version_as_of(h, as_of)


def card_owner_as_of(spark: SparkSession, root: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    from cardflow.plans import histories, strict

    t = _inputs(spark, root)
    return strict.card_owner_as_of(
        histories.strict_history_job(t, config.CARDS),
        histories.strict_history_job(t, config.ACCOUNTS),
        histories.strict_history_job(t, config.CLIENTS),
        as_of,
    )


def strict_histories(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five histories after all strict days, without loading or judging any transaction."""
    from cardflow.plans.strict import checked_days, stored_histories

    tables, store = _inputs(spark, root), _store(spark, "strict-histories")
    checked = checked_days(spark, tables, store)
    return stored_histories(spark, tables, store, checked.days, checked.failed_days)


def strict_month_state(spark: SparkSession, root: str):
    """The strict month run over ``root`` (histories, facts, enriched batches, report)."""
    return _strict_month(spark, root, None)


# --- questions about a month's findings ----------------------------------------


def fraud_window_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Findings of the two card rules over the strict month with other time windows."""
    from cardflow.plans import investigations

    return investigations.window_backtest(_strict_month(spark, root, None).marts)


def fraud_case_list(spark: SparkSession, root: str) -> DataFrame:
    """Flagged transactions of the strict month, grouped into cases per client."""
    from cardflow.plans import investigations

    return investigations.fraud_cases(_strict_month(spark, root, None).flagged)


def common_terminal_search(spark: SparkSession, root: str) -> DataFrame:
    """Terminals where cards hit by fraud in the strict month had been used before."""
    from cardflow.plans import investigations

    m = _strict_month(spark, root, None)
    return investigations.common_terminals(m.marts, m.flagged)


def fraud_report_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The month's findings under the reference rules beside those under the strict ones."""
    from cardflow.plans import investigations

    return investigations.compare_reports(month_replay_run(spark, root), month_replay_run_strict(spark, root))


def late_findings_report(spark: SparkSession, root: str) -> DataFrame:
    """What the strict month's daily reports missed or wrongly flagged, seen from its end."""
    from cardflow.plans import investigations

    m = _strict_month(spark, root, None)
    return investigations.late_findings(m.marts, m.flagged, m.histories["blacklist"])


def card_activity_features(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction of the strict month by what its card did before it."""
    return features.card_activity(_strict_month(spark, root, None).marts)


def delivery_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, blanks, lengths and distinct values of every delivered column, day by day."""
    from cardflow.plans import profile

    return profile.delivery_profile(_inputs(spark, root))
