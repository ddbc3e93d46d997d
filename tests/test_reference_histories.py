"""Reference histories of many days at once against the daily rules applied one day at a time.

All keys and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cardflow import config
from cardflow.functions import columns as C
from cardflow.operators import history as H
from cardflow.plans.card_history import reference_card_history
from cardflow.plans.histories import DAY
from cardflow.session import new_work_dir
from cardflow.sources.state import StateStore
from tests.helpers import diff_report, spark_rows

DAYS = [dt.date(2021, 3, d) for d in range(1, 7)]
OPEN = dt.datetime(2999, 12, 31)


def _at(day: int) -> dt.datetime:
    return dt.datetime(2021, 3, day)


def _closed(day: int) -> dt.datetime:
    return _at(day) - dt.timedelta(seconds=86)


def _cards(spark, rows):
    return spark.createDataFrame(rows, f"{DAY} date, card_num string, account string")


def _history(spark, rows, days, strip=False):
    store = StateStore(spark, new_work_dir(spark, "test-cards"))
    return reference_card_history(store, _cards(spark, rows), days, strip)


def test_vanished_card_closes_the_others_on_its_account(spark):
    rows = [(DAYS[0], c, a) for c, a in (("1", "A"), ("2", "A"), ("3", "B"))]
    rows += [(d, c, a) for d in DAYS[1:3] for c, a in (("1", "A"), ("3", "B"))]
    assert {tuple(r) for r in _history(spark, rows, DAYS[:3]).collect()} == {
        ("1", "A", _at(1), _closed(2), 0),
        ("2", "A", _at(1), _closed(2), 0),
        ("2", "A", _at(2), OPEN, 1),
        ("1", "A", _at(3), OPEN, 0),
        ("3", "B", _at(1), OPEN, 0),
    }


def _random_days(seed: int):
    """Cards that come, go, move, repeat, lack a number or an account, with and without spaces."""
    rnd, rows = random.Random(seed), []
    cards = {f"4{i:03d} {i:04d}": f"acc{i // 2}" for i in range(24)}
    plain = {c for c in cards if rnd.random() < 0.3}
    eventful = {c for c in cards if rnd.random() < 0.4}
    for day in DAYS:
        for card, account in cards.items():
            luck = rnd.random() if card in eventful else 1
            if luck < 0.15:
                continue
            if luck < 0.3:
                cards[card] = account = rnd.choice([None, *(f"acc{i}" for i in range(12))])
            number = card.replace(" ", "") if card in plain or luck < 0.35 else card
            rows += [(day, None if luck > 0.97 and luck < 1 else number, account)] * (2 if 0.35 < luck < 0.4 else 1)
    return rows


@pytest.mark.parametrize("strip", [False, True])
def test_card_history_equals_daily_rules(spark, strip):
    rows = _random_days(7)
    daily = _cards(spark, rows)
    slow = H.empty_history(spark, daily, config.CARDS)
    for day in DAYS:
        slow = H.apply_reference_day(slow, daily.where(F.col(DAY) == F.lit(day)), config.CARDS, day)
        if strip:
            slow = slow.withColumn("card_num", C.strip_spaces("card_num"))
        slow = slow.checkpoint()
    got, expected = spark_rows(_history(spark, rows, DAYS, strip)), spark_rows(slow)
    assert got == expected, diff_report(got, expected)


def test_empty_card_history(spark):
    assert _history(spark, [], []).count() == 0


def test_client_history_of_steady_and_changing_keys(spark):
    spec = config.CLIENTS
    born, valid = dt.date(1980, 1, 1), dt.date(2030, 1, 1)

    def row(day, client, last, patronymic="P"):
        return (DAYS[day], client, last, "F", patronymic, born, "1", valid, "7")

    def version(client, last, start, end, flag=0, patronymic="P"):
        return (client, last, "F", patronymic, born, "1", valid, "7", start, end, flag)

    rows = [row(0, "steady", "S"), row(1, "steady", "S", "Q"), row(2, "steady", "S")]
    rows += [row(0, "moved", "M"), row(1, "moved", "N"), row(2, "moved", "N")]
    rows += [row(0, "gone", "G"), row(1, "gone", "G"), row(1, None, "X")]
    schema = f"{DAY} date, client_id string, last_name string, first_name string, patronymic string, date_of_birth date, passport_num string, passport_valid_to date, phone string"
    got = H.reference_history_all_days(spark.createDataFrame(rows, schema), spec, DAY, DAYS[:3])
    assert spark_rows(got) == {
        version("steady", "S", _at(1), OPEN): 1,
        version("moved", "M", _at(1), _closed(2)): 1,
        version("moved", "N", _at(2), OPEN): 1,
        version("gone", "G", _at(1), _closed(3)): 1,
        version("gone", "G", _at(3), OPEN, 1): 1,
        version(None, "X", _at(2), OPEN): 1,
        version(None, "X", _at(3), OPEN, 1): 1,
    }
