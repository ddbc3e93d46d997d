"""The card history under the reference rules, which close versions by account.

A card that vanishes or moves closes the versions of all cards on its account, so cards
can't be replayed one by one.  Few are touched by this, though, and the history is put
together from three parts that share no account:

* **steady** cards, on whose accounts nothing ever happens: one version each;
* **rewritten** cards, only when stored numbers lose their spaces after each day: numbers that
  always arrive with spaces match nothing stored, so every day ends and re-adds them all;
* the **coupled** rest, replayed number by number until the ends that cards cause on each
  other's accounts stay the same.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow import config
from cardflow.functions import columns as C
from cardflow.operators import history as H
from cardflow.operators.history import FLAG, FROM, TO
from cardflow.plans.histories import DAY
from cardflow.sources.state import StateStore

_SPEC = config.CARDS


def _rewritten(rows: DataFrame, days: list[dt.date]) -> DataFrame:
    """Versions of cards that are new every day and gone the next.

    A row's live version ends on the next day, which adds a tombstone; the tombstone ends
    on the day after its account's next appearance.
    """
    following = F.array(*[F.lit(d) for d in days[1:]], F.lit(None).cast("date"))

    def day_after(i) -> F.Column:
        return F.get(following, i).cast("timestamp_ntz")

    def end(i) -> F.Column:
        gap = F.expr(f"INTERVAL {config.REFERENCE_CLOSE_GAP_SECONDS} SECONDS")
        return F.coalesce(day_after(i) - gap, H.open_ts())

    seen = rows.select("account", "_i").distinct()
    nexts = seen.select(
        "account", "_i", F.lead("_i").over(Window.partitionBy("account").orderBy("_i")).alias("_again")
    )
    dated = rows.join(nexts, ["account", "_i"])
    live = dated.select("card_num", "account", F.col(DAY).cast("timestamp_ntz").alias(FROM), end(F.col("_i")).alias(TO), F.lit(0).alias(FLAG))
    gone = dated.where(day_after(F.col("_i")).isNotNull()).select(
        "card_num", "account", day_after(F.col("_i")).alias(FROM), end(F.col("_again")).alias(TO), F.lit(1).alias(FLAG)
    )
    return live.unionByName(gone)


def _replay_card(n_days: int):
    """The daily rules for the rows of one number, given on which days its accounts' versions end.

    Returns its versions and, as rows without a start, the ends that the number itself
    causes.  The function closes over plain values only.
    """
    import pandas as pd

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        by_day, ends = {}, {}
        for i, card, number, account, known in zip(
            rows["_i"], rows["card_num"], rows["_number"], rows["account"], rows["_ends"], strict=True
        ):
            by_day.setdefault(i, []).append((card is not None and card == number, account))
            ends[account] = set() if known is None else set(known)
        number, versions, caused = rows["_number"].iloc[0], [], []
        for i in range(n_days):
            today = by_day.get(i, [])
            current = [v for v in versions if v[2] is None and v[3] == 0]
            same = [account for matches, account in today if matches]
            added = [account for matches, account in today if not (matches and current)]
            gone = [] if same else [v[0] for v in current]
            moved = [a for a in same for v in current if None not in (a, v[0]) and a != v[0]]
            own = {a for a in gone + moved if a is not None}
            caused += [(a, i) for a in own]
            for v in versions:
                if v[2] is None and v[0] is not None and (v[0] in own or i in ends[v[0]]):
                    v[2] = i
            versions += [[a, i, None, 0] for a in added + moved] + [[a, i, None, 1] for a in gone]
        out = [(number, *v) for v in versions] + [(None, a, None, i, None) for a, i in caused]
        table = pd.DataFrame(out, columns=["card_num", "account", "_from", "_end", FLAG])
        return table.astype({"_from": "Int32", "_end": "Int32", FLAG: "Int32"})

    return run


def _coupled(store: StateStore, rows: DataFrame, days: list[dt.date]) -> DataFrame:
    """Versions of cards that end each other's through their accounts.

    Every number is replayed by itself, given the days on which versions of its accounts end
    because of other cards; this yields new such days, and so on until they stay the same.
    What ends on a day follows from earlier days alone, so this state is unique, and it takes
    as many rounds as ends cause one another in a row, at most one per day.
    """
    ends = rows.select("account", "_i").limit(0)
    before, turn = None, 0
    while True:
        known = ends.groupBy(F.col("account").alias("_a")).agg(F.collect_set("_i").alias("_ends"))
        result = store.write(
            "cards",
            f"round{turn}",
            rows.join(known, F.col("account") == F.col("_a"), "left")
            .groupBy("_group")
            .applyInPandas(
                _replay_card(len(days)), f"card_num string, account string, _from int, _end int, {FLAG} int"
            ),
        )
        ends = result.where("_from is null").select("account", F.col("_end").alias("_i")).distinct()
        state = ends.agg(F.count(F.lit(1)), F.sum(F.xxhash64("account", "_i").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, turn = state, turn + 1
    dates = F.array(*[F.lit(d) for d in days])
    gap = F.expr(f"INTERVAL {config.REFERENCE_CLOSE_GAP_SECONDS} SECONDS")
    return result.where("_from is not null").select(
        "card_num",
        "account",
        F.get(dates, F.col("_from")).cast("timestamp_ntz").alias(FROM),
        F.coalesce(F.get(dates, F.col("_end")).cast("timestamp_ntz") - gap, H.open_ts()).alias(TO),
        FLAG,
    )


def reference_card_history(
    store: StateStore, cards_daily: DataFrame, days: list[dt.date], strip_after_day: bool
) -> DataFrame:
    """The card history after ``days``, optionally stripping spaces from stored numbers after
    each day (as the daily run's enrichment step does).
    """
    rows = H.applied_rows(cards_daily, DAY, days).withColumn(
        "_number", C.strip_spaces("card_num") if strip_after_day else F.col("card_num")
    )
    parts = []
    if strip_after_day:
        plain = rows.where(F.col("card_num") == F.col("_number")).select("_number").distinct()
        matched = rows.join(plain, "_number", "left_semi").select("account").distinct()
        apart = rows.where(F.col("account").isNotNull()).join(matched, "account", "left_anti")
        parts.append(_rewritten(apart.withColumn("card_num", F.col("_number")), days))
        rows = rows.join(matched, "account", "left_semi").unionByName(rows.where(F.col("account").isNull()))
    rows = store.write("cards_input", "matched", rows)

    presence = H.key_presence(rows, DAY, "_number", _SPEC, len(days))
    steady = F.col("_steady")
    if strip_after_day:
        spaced = rows.where(F.col("card_num") != F.col("_number")).select(F.col("_number").alias("_key")).distinct()
        presence = presence.join(spaced.withColumn("_spaced", F.lit(True)), "_key", "left")
        steady = steady & F.col("_spaced").isNull()
    calm = presence.where(steady).select("_key", "_first", "_row", "_steady")
    # An account with any card that is not calm couples all cards on it.
    busy = rows.join(calm, F.col("_number") == F.col("_key"), "left_anti").select("account").distinct()
    calm = store.write(
        "cards_input", "steady", calm.join(busy, F.col("_row.account") == busy["account"], "left_anti")
    )
    parts.append(H.steady_versions(calm))

    # A missing number matches nothing, so each such row is a group of its own.
    rest = rows.join(calm, F.col("_number") == F.col("_key"), "left_anti")
    coupled = store.write("cards_input", "coupled", rest.withColumn("_group", F.coalesce("_number", F.uuid())))
    if not coupled.isEmpty():
        parts.append(_coupled(store, coupled, days))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return store.write("cards", "final", whole)
