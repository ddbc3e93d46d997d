"""The strict card rules and the reports on findings against plain loops over a busy card's rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from cardflow import config
from cardflow.plans import investigations, rules
from cardflow.plans.strict import strict_month
from cardflow.session import configure, new_work_dir
from cardflow.sources.state import StateStore

from .helpers import spark_rows
from .small_feeds import feed_tables

CITY, GUESS = config.LABEL_CITY_CHANGE, config.LABEL_AMOUNT_GUESSING


@pytest.fixture(scope="module")
def month(spark):
    configure(spark)
    return strict_month(spark, feed_tables(spark, 4, seed=9, per_day=120), StateStore(spark, new_work_dir(spark, "test-cases")))


@pytest.fixture(scope="module")
def rows(month):
    return month.marts.collect()


def _flagged(rows, minutes: dict[str, int]) -> set[tuple[str, str]]:
    """(rule, transaction) pairs by comparing every row with all that its batch may see."""
    found = set()
    for r in rows:
        seen = [o for o in rows if o.card_num == r.card_num and o.batch_date <= r.batch_date]
        since = r.transaction_ts - dt.timedelta(minutes=minutes[CITY])
        cities = {o.terminal_city for o in seen if since <= o.transaction_ts <= r.transaction_ts} - {None}
        if r.terminal_city and cities - {r.terminal_city}:
            found.add((CITY, r.transaction_id))
        before = sorted((o.transaction_ts, o.transaction_id, o.oper_result, o.amount) for o in seen)
        at = [o[1] for o in before].index(r.transaction_id)
        four = before[max(0, at - 3) : at + 1]
        falling = len(four) == 4 and four[0][3] > four[1][3] > four[2][3] > four[3][3]
        if falling and [o[2] for o in four] == ["REJECT"] * 3 + ["SUCCESS"]:
            if four[3][0] - four[0][0] <= dt.timedelta(minutes=minutes[GUESS]):
                found.add((GUESS, r.transaction_id))
    return found


def _in_batch(row: Row, day: dt.date) -> Row:
    return Row(**(row.asDict() | {"batch_date": day}))


def test_rules_match_pairs(month, rows):
    got = {(r.event_type, r.transaction_id) for r in month.flagged.collect() if r.event_type in (CITY, GUESS)}
    want = _flagged(rows, {CITY: 60, GUESS: 20})
    assert got == want and {rule for rule, _ in want} == {CITY, GUESS}


def test_backtest_equals_the_rules_with_each_window(month, rows):
    by_id = {r.transaction_id: r for r in rows}
    got = {(r.event_type, r.window_minutes): tuple(r)[2:] for r in investigations.window_backtest(month.marts, [1, 7, 60, 90]).collect()}
    assert len(got) == 8
    for minutes in (1, 7, 60, 90):
        found = _flagged(rows, {CITY: minutes, GUESS: minutes})
        for rule in (CITY, GUESS):
            own = [by_id[i] for r, i in found if r == rule]
            amount = sum((r.amount for r in own if r.oper_result == "SUCCESS"), Decimal("0.00"))
            assert got[rule, minutes] == (len(own), len({r.client_id for r in own}), amount)


def test_backtest_lists_windows_without_findings(month):
    rows = investigations.window_backtest(month.marts.limit(0)).collect()
    assert len(rows) == 10 and all(tuple(r)[2:] == (0, 0, Decimal("0.00")) for r in rows)


@pytest.mark.parametrize("hours", [1, 24])
def test_cases_match_a_loop(month, hours):
    flagged = month.flagged.collect()
    by_client = defaultdict(dict)
    for r in flagged:
        by_client[r.client_id].setdefault(r.transaction_id, (r, set()))[1].add(r.event_type)
    want = []
    for client, own in by_client.items():
        case = []
        for r, labels in sorted(own.values(), key=lambda x: x[0].transaction_ts):
            if case and r.transaction_ts - case[-1][0].transaction_ts > dt.timedelta(hours=hours):
                want.append((client, case))
                case = []
            case.append((r, labels))
        want.append((client, case))
    got = {(r.client_id, r.case_start): tuple(r)[2:] for r in investigations.fraud_cases(month.flagged, hours).collect()}
    assert len(got) == len(want)
    for client, case in want:
        rows = [r for r, _ in case]
        amount = sum((r.amount for r in rows if r.oper_result == "SUCCESS"), Decimal("0.00"))
        labels = sorted(set().union(*(labels for _, labels in case)))
        end = rows[-1].transaction_ts
        assert got[client, rows[0].transaction_ts] == (end, len(rows), len({r.card_num for r in rows}), labels, amount)


def _uses(spark, rows):
    """Made-up uses of cards: (card, terminal, minute)."""
    start = dt.datetime(2021, 3, 1)
    return spark.createDataFrame([(c, t, start + dt.timedelta(minutes=m)) for c, t, m in rows], "card_num string, terminal string, transaction_ts timestamp_ntz")


def test_common_terminals_by_hand(spark):
    marts = _uses(spark, [("a", "T", 0), ("a", "U", 40), ("a", "V", 101), ("b", "T", 300), ("b", "U", 10), ("c", "U", 0), ("a", "T", 500)])
    hits = _uses(spark, [("a", "V", 101), ("a", "V", 90), ("b", "T", 70)]).withColumn("event_type", F.lit(CITY))
    other = _uses(spark, [("c", "U", 900)]).withColumn("event_type", F.lit(config.LABEL_EXPIRED_ACCOUNT))
    # Card a is hit at minute 90: T was used 90 minutes before, U only 50.  b is hit at 70: U exactly 60 before.
    assert spark_rows(investigations.common_terminals(marts, hits.unionByName(other))) == {("T", 1, 2, 0.5): 1}


def test_reports_compare_as_bags(spark):
    schema = "event_type string, event_dt string, passport_num string, id long"
    one = spark.createDataFrame([("x", None, None, 1), ("x", None, None, 2), ("y", "d", "p", 3)], schema)
    two = spark.createDataFrame([("x", None, None, 1), ("y", "d", None, 2)], schema)
    want = {("x", None, None, 2, 1): 1, ("y", "d", "p", 1, 0): 1, ("y", "d", None, 0, 1): 1}
    assert spark_rows(investigations.compare_reports(one, two)) == want


def test_late_findings_see_all_batches(month):
    # Every third transaction comes a day later than it did.
    late = F.when(F.col("transaction_id").cast("int") % 3 == 0, F.date_add("batch_date", 1)).otherwise(F.col("batch_date"))
    marts, blacklist = month.marts.withColumn("batch_date", late), month.histories["blacklist"]
    minutes = {CITY: 60, GUESS: 20}
    guess = min(i for rule, i in _flagged(marts.collect(), minutes) if rule == GUESS)
    # Made up: a purchase right before a flagged one, delivered a day later.
    between = {"transaction_id": F.lit("late"), "batch_date": F.date_add("batch_date", 1)}
    between["transaction_ts"] = F.col("transaction_ts") - F.expr("INTERVAL 1 SECOND")
    marts = marts.unionByName(marts.where(F.col("transaction_id") == guess).withColumns(between))
    rows = marts.collect()
    by_id, last = {r.transaction_id: r for r in rows}, max(r.batch_date for r in rows)
    daily, at_once = _flagged(rows, minutes), _flagged([_in_batch(r, last) for r in rows], minutes)
    got = investigations.late_findings(marts, rules.strict_findings(marts, blacklist), blacklist).collect()
    assert all(r.batch_date == by_id[r.transaction_id].batch_date for r in got)
    for change, want in (("missed", at_once - daily), ("withdrawn", daily - at_once)):
        assert {(r.event_type, r.transaction_id) for r in got if r.change == change and r.event_type in minutes} == want
        assert want
