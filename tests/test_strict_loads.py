"""Strict transaction loads: which lines are the same row, and which keys fail a day.

All ids, card numbers and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cardflow import jobs
from cardflow.plans import loads, strict_day
from cardflow.plans.strict import strict_facts
from cardflow.session import configure, new_work_dir
from cardflow.sources.state import StateStore
from cardflow.sources.tables import TABLE_NAMES, FeedTables

FIRST, SECOND, THIRD = (dt.date(2021, 3, d) for d in (1, 2, 3))


def _line(id_, amount, day, card="4000 0000 0000 0001", time="10:00:00"):
    return (id_, f"2021-03-01 {time}", amount, card, "PAYMENT", "SUCCESS", "T1", f"transactions_{day:%d%m%Y}.txt")


def tables(spark, lines, clients=()) -> FeedTables:
    """Tables with the given feed lines and (id, last name, day) of clients, all else empty."""
    configure(spark)
    s = spark.createDataFrame
    people = [(i, name, None, None, None, None, None, None, None, None, day) for i, name, day in clients]
    return FeedTables(
        transactions=s(lines, "transaction_id string, transaction_date string, amount string, card_num string, oper_type string, oper_result string, terminal string, feed_file string"),
        terminals=s([], "terminal_id string, terminal_type string, terminal_city string, terminal_address string, feed_file string"),
        blacklist=s([], "passport_num string, entry_dt date, feed_file string"),
        clients=s(people, "client_id string, last_name string, first_name string, patronymic string, date_of_birth date, passport_num string, passport_valid_to date, phone string, create_dt timestamp_ntz, update_dt timestamp_ntz, snapshot_date date"),
        accounts=s([], "account string, valid_to timestamp_ntz, client string, create_dt timestamp_ntz, update_dt timestamp_ntz, snapshot_date date"),
        cards=s([], "card_num string, account string, create_dt timestamp_ntz, update_dt timestamp_ntz, snapshot_date date"),
    )


def store(spark) -> StateStore:
    return StateStore(spark, new_work_dir(spark, "test-strict-loads"))


@pytest.fixture(scope="module")
def respelled(spark):
    """One row written in several ways, and an id whose amount really changes on the third day."""
    return tables(
        spark,
        [
            _line("a", "1234,50", FIRST),
            _line("a", "1234.5", FIRST, card="4000000000000001"),
            _line("a", "1234.50", SECOND),
            _line("b", "7,00", SECOND),
            _line("b", "8,00", THIRD),
            _line("c", "9,00", THIRD),
        ],
    )


def test_month_counts_respelled_lines_once(spark, respelled):
    got = strict_facts(spark, respelled, store(spark))
    rows = {tuple(r) for r in got.facts.select("transaction_id", "amount", "amount_text", "batch_date").collect()}
    assert rows == {("a", Decimal("1234.50"), "1234.5", FIRST), ("b", Decimal("7.00"), "7.00", SECOND)}
    assert list(got.failed_days) == [THIRD]
    assert [tuple(r) for r in got.failures.collect()] == [(THIRD, "transactions", "b", 2)]


def test_day_counts_respelled_lines_once(spark, respelled):
    first = loads.strict_fact_batch(respelled.transactions, FIRST, None)
    assert [(r.transaction_id, r.amount_text) for r in first.rows.collect()] == [("a", "1234.5")]
    second = loads.strict_fact_batch(respelled.transactions, SECOND, first.rows)
    assert [r.transaction_id for r in second.rows.collect()] == ["b"]
    third = loads.strict_fact_batch(respelled.transactions, THIRD, first.rows.unionByName(second.rows))
    assert third.rejected and third.rows.count() == 0
    assert [tuple(r) for r in third.rejected_ids.collect()] == [("b", 2)]


@pytest.fixture(scope="module")
def many_bad_keys(spark):
    """Thirty clients with two names each, one good transaction and one with two amounts a day later."""
    people = [(f"c{i:02d}", name, day) for i in range(30) for name in ("One", "Other") for day in (FIRST, SECOND)]
    return tables(spark, [_line("a", "1,00", FIRST), _line("b", "2,00", SECOND), _line("b", "3,00", SECOND)], people)


def test_a_bad_client_leaves_the_transaction_batch(spark, many_bad_keys, tmp_path):
    t = many_bad_keys
    for name, df in zip(TABLE_NAMES, (t.transactions, t.terminals, t.blacklist, t.clients, t.accounts, t.cards), strict=True):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert [r.transaction_id for r in jobs.transaction_feed_load_strict(spark, str(tmp_path), FIRST).collect()] == ["a"]


def test_failed_day_keeps_every_key_of_every_load(spark, many_bad_keys):
    run = strict_day.StrictDayRun(
        spark, many_bad_keys, new_work_dir(spark, "test-failures"), strict_day.empty_state(spark, many_bad_keys)
    )
    outcome = run.run(SECOND)
    want = {(SECOND, "clients", f"c{i:02d}", 2) for i in range(30)} | {(SECOND, "transactions", "b", 2)}
    assert {tuple(r) for r in outcome.failures.collect()} == want
    assert "clients" in outcome.failure and "transactions" in outcome.failure
    assert not run.committed(SECOND)
