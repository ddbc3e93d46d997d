"""Lookups, audits and spreadsheet decoding with expected rows written by hand.

All names, numbers and cities are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd

from cardflow.plans.audits import history_intervals
from cardflow.plans.histories import DAY
from cardflow.plans.replay import month_fanout
from cardflow.plans.report import daily_summary
from cardflow.plans.strict import card_owner_as_of, client_version_as_of
from cardflow.sources.xlsx import _decoder, decode_blacklist_workbooks, decode_terminal_workbooks

from .helpers import workbook

OPEN = dt.datetime(2999, 12, 31)
_VERSION = "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg int"
_CLIENT = (
    "client_id string, last_name string, first_name string, patronymic string, date_of_birth date, "
    f"passport_num string, passport_valid_to date, phone string, {_VERSION}"
)
BORN, VALID = dt.date(1980, 1, 1), dt.date(2030, 1, 1)


def _at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2021, 3, day, hour)


def _client(client: str, last: str, start, end, flag: int = 0):
    return (client, last, "F", None, BORN, "1", VALID, "7", start, end, flag)


def _histories(spark):
    make = spark.createDataFrame
    return {
        "clients": make([_client("c1", "Old", _at(1), _at(3)), _client("c1", "New", _at(3), OPEN)], _CLIENT),
        "accounts": make([("a1", dt.datetime(2030, 1, 1), "c1", _at(1), OPEN, 0)], f"account string, valid_to timestamp_ntz, client string, {_VERSION}"),
        "cards": make([("1", "a1", _at(1), OPEN, 0), ("2", "a9", _at(1), OPEN, 0)], f"card_num string, account string, {_VERSION}"),
        "terminals": make(
            [("t1", "POS", "A", "x", _at(1), OPEN, 0), ("t1", "POS", "B", "x", _at(2), OPEN, 0)],
            f"terminal_id string, terminal_type string, terminal_city string, terminal_address string, {_VERSION}",
        ),
        "blacklist": make([("9", BORN, _at(1), _at(2), 0), ("9", BORN, _at(4), OPEN, 0)], f"passport_num string, entry_dt date, {_VERSION}"),
    }


def test_lookups_at_a_moment(spark):
    h = _histories(spark)
    for when, name in ((_at(2, 23), "Old"), (_at(3), "New")):
        assert [r["last_name"] for r in client_version_as_of(h["clients"], when).collect()] == [name]
        owners = card_owner_as_of(h["cards"], h["accounts"], h["clients"], when).collect()
        assert {(r["card_num"], r["client"], r["last_name"]) for r in owners} == {("1", "c1", name), ("2", None, None)}
    assert client_version_as_of(h["clients"], dt.datetime(2021, 2, 28)).count() == 0


def test_history_intervals(spark):
    found = {tuple(r) for r in history_intervals(_histories(spark)).collect()}
    before_open = int((_at(2) - OPEN).total_seconds())
    assert found == {
        ("terminals", "t1", "overlap", _at(2), before_open),
        ("terminals", "t1", "several_open", None, None),
        ("blacklist", "9", "gap", _at(4), 2 * 86400),
    }


def test_fanout_counts_versions_known_on_the_day(spark):
    facts = [(dt.date(2021, 3, d), f"x{d}", "1", "t1") for d in (1, 2, 3)]
    facts = spark.createDataFrame(facts, f"{DAY} date, transaction_id string, card_num string, terminal string")
    found = {tuple(r) for r in month_fanout(facts, _histories(spark)).collect()}
    assert found == {(dt.date(2021, 3, 2), "x2", 2, 1), (dt.date(2021, 3, 3), "x3", 4, 2)}


def test_daily_summary(spark):
    rows = [(_at(1), "rule", "A", "7", "1"), (_at(1), "rule", "A", "7", "1"), (_at(1), "rule", "B", None, "2"), (_at(2), "rule", "A", "7", "1")]
    report = spark.createDataFrame(rows, "report_dt timestamp_ntz, event_type string, fio string, phone string, passport_num string")
    assert {tuple(r) for r in daily_summary(report).collect()} == {(_at(1), "rule", 3, 2), (_at(2), "rule", 1, 1)}


def test_workbooks(spark):
    header = '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
    terminal = '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="C3" t="inlineStr"><is><t>City</t></is></c></row>'
    listed = '<row r="2"><c r="A2"><v>44256</v></c><c r="B2" t="s"><v>1</v></c></row>'

    def files(name, row, value):
        return spark.createDataFrame([(f"/in/{name}", workbook([header, row], ["head", value]))], "path string, content binary")

    terminals = decode_terminal_workbooks(files("terminals.xlsx", terminal, "T1"))
    assert {tuple(r) for r in terminals.collect()} == {
        (None, None, None, None, "terminals.xlsx", 1),
        ("T1", None, "City", None, "terminals.xlsx", 2),
    }
    blacklist = decode_blacklist_workbooks(files("blacklist.xlsx", listed, "0011 223344"))
    assert [tuple(r) for r in blacklist.collect()] == [(dt.date(2021, 3, 1), "0011 223344", "blacklist.xlsx", 1)]


def test_workbooks_are_decoded_one_by_one():
    """No more than one workbook's rows are held at a time, however many come in a batch."""
    row = '<row r="{}"><c r="A{}" t="s"><v>0</v></c></row>'
    content = workbook([row.format(i, i) for i in (1, 2, 3)], ["T1"])
    batch = pd.DataFrame({"path": ["/in/a.xlsx", "/in/b.xlsx"], "content": [content, content]})
    frames = [f.values.tolist() for f in _decoder(1)(iter([batch]))]
    assert frames == [[[name, 1, "T1"], [name, 2, "T1"]] for name in ("a.xlsx", "b.xlsx")]
