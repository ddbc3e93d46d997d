"""The fraud report: labelled findings with ids and the report time."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow import config
from cardflow.operators.history import ts_lit
from cardflow.operators.ids import assign_block_ids

REPORT_SCHEMA = (
    "id long, event_dt string, fio string, phone string, passport_num string, "
    "event_type string, report_dt timestamp_ntz"
)
REPORT_COLUMNS = ("id", "event_dt", "fio", "phone", "passport_num", "event_type", "report_dt")
_FINDING = ("event_dt", "fio", "phone", "passport_num")


def labelled(findings: Sequence[DataFrame], labels: Sequence[str] = config.RULE_LABELS) -> DataFrame:
    """Union of the rules' findings, each labelled and tagged with its block index."""
    parts = [
        f.select(*_FINDING, F.lit(label).alias("event_type"), F.lit(i).alias("_block"))
        for i, (f, label) in enumerate(zip(findings, labels))
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_report(rows: DataFrame, run_ts: dt.datetime, last_id: Column) -> DataFrame:
    """Report rows for one run: one block of ids per rule in rule order, continuing after
    ``last_id`` without gaps; ``report_dt`` is the run time.

    ``rows`` come from :func:`labelled`.  They are read twice and should be stored.
    """
    numbered = assign_block_ids(rows, "_block", [*_FINDING, "event_type"], last_id)
    return numbered.select(
        "id", *_FINDING, "event_type", ts_lit(run_ts).alias("report_dt")
    )


def max_id(report: DataFrame | None) -> Column:
    """The largest id in a report (0 when there is none), as a scalar subquery-free literal."""
    if report is None:
        return F.lit(0).cast("long")
    value = report.agg(F.max("id")).collect()[0][0]
    return F.lit(value or 0).cast("long")


def daily_summary(report: DataFrame) -> DataFrame:
    """Rows and distinct people per report day and rule."""
    person = F.struct("fio", "phone", "passport_num")
    return report.groupBy("report_dt", "event_type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(person).alias("n_people")
    )
