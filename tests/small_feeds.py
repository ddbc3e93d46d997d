"""Small deliveries of several days for tests, drawn at random.  All content is made up."""

from __future__ import annotations

import datetime as dt
import random

from cardflow.sources.tables import FeedTables

FIRST = dt.date(2021, 3, 1)
FEED = (
    "transaction_id string, transaction_date string, amount string, card_num string, oper_type string, "
    "oper_result string, terminal string, feed_file string"
)
CITIES = ["A", "a", "B", None]


def day(i: int) -> dt.date:
    return FIRST + dt.timedelta(days=i)


def _stamp(d: dt.date) -> str:
    return d.strftime("%d%m%Y")


def feed_tables(spark, n_days: int = 5, seed: int = 1, n_cards: int = 6, per_day: int = 60, busy: float = 0.4) -> FeedTables:
    """Deliveries in which keys come, change, go and return; card 0 has the share ``busy`` of all rows.

    Transactions of one card are minutes apart, some are delivered a day late, and results and amounts
    often make the patterns that the rules look for.
    """
    rng = random.Random(seed)
    txn, clients, accounts, cards, terminals, blacklist = [], [], [], [], [], []
    state = {c: {"last": f"L{c}", "passport": f"{100 + c}", "to": dt.datetime(2021, 3, 1 + 2 * c % 9), "here": True} for c in range(n_cards)}
    number = 0
    for i in range(n_days):
        d = day(i)
        for c, s in state.items():
            if rng.random() < 0.15:
                s["last"] += "x"
            if rng.random() < 0.1:
                s["to"] += dt.timedelta(days=rng.choice([1, 30]))
            s["here"] = rng.random() > 0.15
            if s["here"]:
                client, account = f"{c // 2:03d}", f"acc{c}"
                if c % 2 == 0:
                    clients.append((client, s["last"], "F", None, dt.date(1980, 1, 1), s["passport"], None, "+7", None, None, d))
                accounts.append((account, s["to"], client, None, None, d))
                cards.append((f"40 {c:02d}", account, None, None, d))
        for t in range(5):
            if rng.random() > 0.1:
                city = CITIES[t % len(CITIES)] if rng.random() > 0.1 else "C"
                terminals.append((f"T{t}", "POS", city, "x", f"terminals_{_stamp(d)}.xlsx"))
        for c in range(0, n_cards, 2):
            if rng.random() > 0.4:
                blacklist.append((f"{100 + c}", d - dt.timedelta(days=rng.choice([-1, 0, 9])), f"passport_blacklist_{_stamp(d)}.xlsx"))
        at = dt.datetime.combine(d, dt.time(22)) - dt.timedelta(days=rng.random() < 0.2)
        amount = 1000
        for _ in range(per_day):
            number += 1
            at += dt.timedelta(seconds=rng.choice([0, 60, 240, 600, 1200, 3600]) // 4)
            c = 0 if rng.random() < busy else rng.randrange(n_cards)
            amount = amount - 10 if rng.random() < 0.8 else 1000
            result = "SUCCESS" if rng.random() < 0.35 else "REJECT"
            when = at - dt.timedelta(days=rng.random() < 0.05)
            txn.append((f"{number:06d}", f"{when:%Y-%m-%d %H:%M:%S}", f"{amount},50", f"40{c:02d}", "p", result, f"T{rng.randrange(5)}", f"transactions_{_stamp(d)}.txt"))
    create = spark.createDataFrame
    times = "create_dt timestamp_ntz, update_dt timestamp_ntz, snapshot_date date"
    person = "last_name string, first_name string, patronymic string, date_of_birth date, passport_num string, passport_valid_to date"
    return FeedTables(
        transactions=create(txn, FEED),
        terminals=create(terminals, "terminal_id string, terminal_type string, terminal_city string, terminal_address string, feed_file string"),
        blacklist=create(blacklist, "passport_num string, entry_dt date, feed_file string"),
        clients=create(clients, f"client_id string, {person}, phone string, {times}"),
        accounts=create(accounts, f"account string, valid_to timestamp_ntz, client string, {times}"),
        cards=create(cards, f"card_num string, account string, {times}"),
    )
