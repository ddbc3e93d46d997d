"""Hand-worked cases run end to end through both presets on tiny inputs.

All names, numbers and cities below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cardflow.plans.replay import reference_month
from cardflow.plans.strict import strict_month
from cardflow.session import new_work_dir
from cardflow.sources.state import StateStore
from cardflow.sources.tables import FeedTables

DAY = dt.date(2021, 3, 1)
FILE = "transactions_01032021.txt"

# (case, [(minute, result, amount text)], terminal) -- one card and client per case.
AMOUNT_CASES = {
    "plain": [(0, "REJECT", "4000,00"), (5, "REJECT", "3000,00"), (10, "REJECT", "2000,00"), (15, "SUCCESS", "1000,00")],
    "slow": [(0, "REJECT", "4000,00"), (10, "REJECT", "3000,00"), (20, "REJECT", "2000,00"), (30, "SUCCESS", "1000,00")],
    "late": [(0, "REJECT", "4000,00"), (5, "REJECT", "3000,00"), (10, "REJECT", "2000,00"), (31, "SUCCESS", "1000,00")],
    "text": [(0, "REJECT", "1200,00"), (5, "REJECT", "1100,00"), (10, "REJECT", "1000,00"), (15, "SUCCESS", "900,00")],
    "two": [(0, "REJECT", "3000,00"), (5, "REJECT", "2000,00"), (10, "SUCCESS", "1000,00")],
    "equal": [(0, "REJECT", "4000,00"), (5, "REJECT", "3000,00"), (10, "REJECT", "3000,00"), (15, "SUCCESS", "1000,00")],
}
# City change: one card, times and terminal (TA is in city A, TB in city B).
CITY_CASE = [("10:00:00", "TA"), ("11:00:00", "TB"), ("15:00:00", "TA"), ("20:00:00", "TB")]


def _tables(spark) -> FeedTables:
    txn, cards, accounts, clients = [], [], [], []
    seq = 0

    def client(i, name, patronymic="P"):
        cid = f"{i:09d}"
        clients.append((cid, name, "First", patronymic, dt.date(1980, 1, 1), f"{1000000000 + i}", dt.date(2030, 1, 1), f"+7 900 000 {i:04d}", None, None, DAY))
        acc = f"4081781000000000{i:04d}"
        accounts.append((acc, dt.datetime(2030, 1, 1), cid, None, None, DAY))
        card = f"4000 0000 0000 {i:04d}"
        cards.append((card, acc, None, None, DAY))
        return card

    for i, (case, steps) in enumerate(AMOUNT_CASES.items(), start=1):
        card = client(i, case.capitalize())
        for minute, result, amount in steps:
            seq += 1
            ts = dt.datetime(2021, 3, 1, 12, 0) + dt.timedelta(minutes=minute)
            txn.append((f"1000000{seq:05d}", ts.strftime("%Y-%m-%d %H:%M:%S"), amount, card, "purchase", result, "TA", FILE))
    city_card = client(90, "Traveller", patronymic=None)
    for hhmmss, terminal in CITY_CASE:
        seq += 1
        txn.append((f"1000000{seq:05d}", f"2021-03-01 {hhmmss}", "10,00", city_card, "purchase", "SUCCESS", terminal, FILE))
    # A blacklisted client whose only transaction is rejected: no blacklist finding.
    listed_card = client(91, "Listed")
    seq += 1
    txn.append((f"1000000{seq:05d}", "2021-03-01 09:00:00", "5,00", listed_card, "purchase", "REJECT", "TA", FILE))

    terminals = [("TA", "POS", "A", "addr a", "terminals_01032021.xlsx"), ("TB", "POS", "B", "addr b", "terminals_01032021.xlsx")]
    blacklist = [(f"{1000000000 + 91}", dt.date(2021, 1, 1), "passport_blacklist_01032021.xlsx")]
    s = spark.createDataFrame
    return FeedTables(
        transactions=s(txn, "transaction_id string, transaction_date string, amount string, card_num string, oper_type string, oper_result string, terminal string, feed_file string"),
        terminals=s(terminals, "terminal_id string, terminal_type string, terminal_city string, terminal_address string, feed_file string"),
        blacklist=s(blacklist, "passport_num string, entry_dt date, feed_file string"),
        clients=s(clients, "client_id string, last_name string, first_name string, patronymic string, date_of_birth date, passport_num string, passport_valid_to date, phone string, create_dt timestamp_ntz, update_dt timestamp_ntz, snapshot_date date"),
        accounts=s(accounts, "account string, valid_to timestamp_ntz, client string, create_dt timestamp_ntz, update_dt timestamp_ntz, snapshot_date date"),
        cards=s(cards, "card_num string, account string, create_dt timestamp_ntz, update_dt timestamp_ntz, snapshot_date date"),
    )


@pytest.fixture(scope="module")
def months(spark):
    t = _tables(spark)
    ref = reference_month(spark, t, StateStore(spark, new_work_dir(spark, "golden-ref")))
    strict = strict_month(spark, t, StateStore(spark, new_work_dir(spark, "golden-strict")))
    return ref, strict


def _names(rows, column="fio"):
    return {r[column].split(" ")[0] for r in rows}


def test_amount_guessing(months):
    ref, strict = months
    assert _names(ref.findings["amount_guessing"].collect()) == {"Plain", "Slow"}
    assert _names(strict.findings["amount_guessing"].collect()) == {"Plain", "Text"}


def test_city_change(months):
    ref, strict = months
    got = {(r["event_dt"][11:], r["other_city"]) for r in ref.findings["city_change"].collect()}
    assert got == {("10:00:00", "B"), ("11:00:00", "A"), ("15:00:00", "B")}
    assert {r["event_dt"][11:] for r in strict.findings["city_change"].collect()} == {"11:00:00"}


def test_names_and_rejected_blacklist_rows(months):
    ref, strict = months
    ref_fio = {r["fio"] for r in ref.findings["city_change"].collect()}
    strict_fio = {r["fio"] for r in strict.findings["city_change"].collect()}
    assert ref_fio == {"Traveller First "}
    assert strict_fio == {"Traveller First"}
    assert ref.findings["blacklisted_passport"].count() == 0
    assert strict.findings["blacklisted_passport"].count() == 0


def test_report_ids_are_blocks(months):
    ref, _ = months
    rows = sorted(ref.report.collect(), key=lambda r: r["id"])
    assert [r["id"] for r in rows] == list(range(1, len(rows) + 1))
    order = [r["event_type"] for r in rows]
    assert order == sorted(order, key=lambda e: ["Pass in blacklist", "Операции при недействующем договоре", "Операции в разных городах", "Попытка подбора суммы"].index(e))
