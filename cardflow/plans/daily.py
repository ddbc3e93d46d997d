"""The daily run, reference preset, on the state that earlier runs left.

A run reads the day's deliveries and the published tables: five histories, the fact, the enriched
table and the report.  It replaces the fact and the enriched table, brings the histories up to date
and appends to the report.  All of this becomes visible with one new version of the tables, so a
stopped run is simply started again.  Running a day twice appends its findings twice, as this
preset does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow import config
from cardflow.functions import columns as C
from cardflow.operators import history as H
from cardflow.plans import loads, mart, report, rules
from cardflow.plans.histories import DAY, day_snapshot
from cardflow.plans.replay import ReferenceMonth
from cardflow.sources.tables import FeedTables
from cardflow.sources.versions import Part, VersionedTables

FACT, MART, FINDINGS = "fact", "mart", "findings"
REPORT, REJECTED, CONSUMED = "report", "rejected_keys", "consumed_files"
_APPENDED = (REPORT, REJECTED, CONSUMED)


def _rejected(keys: DataFrame, day: dt.date, load: str, key: str) -> DataFrame:
    """Keys that made a load fail, as they are kept for those who correct the delivery."""
    return keys.select(
        F.lit(day).alias("business_day"), F.lit(load).alias("load_name"), F.col(key).alias("key_value")
    )


def _changed(versions: VersionedTables, new: list[Part]) -> list[Part]:
    """The latest parts with ``new`` ones: added to tables that grow, in place of others."""
    replaced = {p.table for p in new} - set(_APPENDED)
    return [p for p in versions.latest()[1] if p.table not in replaced] + new


def _fact_parts(versions: VersionedTables, feed: DataFrame, day: dt.date) -> list[Part]:
    load = loads.reference_fact_load(feed, day)
    files = loads.reference_pick(feed, day).select(F.lit(day).alias("business_day"), "feed_file").distinct()
    return [
        versions.write(FACT, load.rows),
        versions.write(CONSUMED, files),
        versions.write(REJECTED, _rejected(load.rejected_ids, day, "transactions", "transaction_id")),
    ]


def replace_fact(versions: VersionedTables, feed: DataFrame, day: dt.date) -> DataFrame:
    """Load the day's transaction file in place of all that the fact held.

    A null or repeated id rejects the file: the fact is then empty, and the ids are kept.
    """
    versions.publish(_changed(versions, _fact_parts(versions, feed, day)))
    return versions.read()[FACT]


def publish_month(versions: VersionedTables, month: ReferenceMonth) -> None:
    """Let daily runs go on from what a month of runs left."""
    tables = month.histories | {REPORT: month.report}
    versions.publish([versions.write(name, rows) for name, rows in tables.items()])


def run_reference_day(
    spark: SparkSession,
    tables: FeedTables,
    versions: VersionedTables,
    day: dt.date,
    cutoff: dt.datetime = config.REFERENCE_EXPIRY_CUTOFF,
) -> DataFrame:
    """Run ``day`` on the published state (empty before the first run); the report rows it appends."""
    state = versions.read()
    snapshots = {name: day_snapshot(tables, spec, day) for name, spec in config.ENTITIES.items()}
    before = {n: state[n] if n in state else H.empty_history(spark, snapshots[n], s) for n, s in config.ENTITIES.items()}

    failing = H.reference_failed_keys(before["blacklist"], snapshots["blacklist"], config.BLACKLIST)
    if not failing.isEmpty():  # then nothing else runs
        versions.publish(_changed(versions, [versions.write(REJECTED, _rejected(failing, day, "blacklist", "passport_num"))]))
        return spark.createDataFrame([], report.REPORT_SCHEMA)

    new, h = [], {}
    for name, spec in config.ENTITIES.items():
        history = H.apply_reference_day(before[name], snapshots[name], spec, day)
        if name == "cards":
            # The mart step strips spaces from card numbers stored in the card history.
            history = history.withColumn("card_num", C.strip_spaces("card_num"))
        new.append(versions.write(name, history))
        h[name] = versions.rows(new[-1])
    new += _fact_parts(versions, tables.transactions, day)
    fact = versions.rows(new[-3])
    new.append(versions.write(MART, mart.reference_mart(fact, h["terminals"], h["cards"], h["accounts"], h["clients"])))

    dated = {"marts": versions.rows(new[-1]), "facts": fact}
    dated = {name: df.withColumn(DAY, F.lit(day)) for name, df in dated.items()}
    found = rules.reference_findings(**dated, histories=h, cutoff=cutoff)
    new.append(versions.write(FINDINGS, report.labelled([f.drop(DAY) for f in found.values()])))
    rows = report.build_report(versions.rows(new[-1]), day, report.max_id(state.get(REPORT)))
    new.append(versions.write(REPORT, rows))
    versions.publish(_changed(versions, new))
    return versions.rows(new[-1])
