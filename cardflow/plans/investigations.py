"""What investigators and rule owners ask about the findings of a month of strict days."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow import config
from cardflow.operators.sequence import session_starts
from cardflow.plans import rules

WINDOWS = (10, 20, 30, 60, 120)
_CARD_RULES = (config.LABEL_CITY_CHANGE, config.LABEL_AMOUNT_GUESSING)


def _succeeded_amount() -> Column:
    """The sum of the amounts that really changed hands."""
    amount = F.sum(F.when(F.col("oper_result") == config.RESULT_SUCCESS, F.col("amount")))
    return F.coalesce(amount, F.lit(0)).cast("decimal(28,2)").alias("amount")


def window_backtest(marts: DataFrame, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """What the city-change and amount-guessing rules would flag with other time windows.

    Both rules tell, for each transaction, the shortest window that flags it.  So the batches are
    searched once, with the longest window, whatever the number of windows.  One row per rule
    and window (in minutes), also without findings: transactions, clients and amount.
    """
    spark = marts.sparkSession
    found = rules.card_findings(marts.withColumn("_own", F.lit(True)), 60 * max(windows))
    fits = F.filter(F.array(*map(F.lit, windows)), lambda w: w.cast("long") * 60_000_000 >= F.col("gap_micros"))
    counted = (
        found.withColumn("window_minutes", F.explode(fits))
        .groupBy("event_type", "window_minutes")
        .agg(F.count(F.lit(1)).alias("n_findings"), F.count_distinct("client_id").alias("n_clients"), _succeeded_amount())
    )
    asked = spark.createDataFrame([(r, w) for r in _CARD_RULES for w in dict.fromkeys(windows)], "event_type string, window_minutes int")
    return asked.join(counted, ["event_type", "window_minutes"], "left").fillna(0, ["n_findings", "n_clients"]).withColumn(
        "amount", F.coalesce("amount", F.lit(0).cast("decimal(28,2)"))
    )


def fraud_cases(flagged: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Flagged transactions of each client grouped into cases.

    A transaction more than ``gap_hours`` after the client's one before it opens a new case.  One
    flagged by several rules counts once.
    """
    columns = ("client_id", "transaction_id", "transaction_ts", "card_num", "oper_result", "amount")
    once = flagged.groupBy(*columns).agg(F.collect_set("event_type").alias("rules"))
    dated = once.withColumn("day", F.to_date("transaction_ts"))
    cases = session_starts(dated, ["client_id"], "transaction_ts", F.expr(f"INTERVAL {gap_hours} HOURS"), "day", "case_start")
    return cases.groupBy("client_id", "case_start").agg(
        F.max("transaction_ts").alias("case_end"),
        F.count(F.lit(1)).alias("n_transactions"),
        F.count_distinct("card_num").alias("n_cards"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("rules")))).alias("event_types"),
        _succeeded_amount(),
    )


def common_terminals(marts: DataFrame, flagged: DataFrame) -> DataFrame:
    """Terminals where cards had been used before fraud hit them.

    A card is hit at its first transaction that the city-change or amount-guessing rule flags;
    uses in the 60 minutes before belong to the fraud itself.  Per terminal with an earlier use:
    cards hit later, all cards seen there, and the share of the first in the second.

    The first use of each card at each terminal decides, so that a busy terminal or card is
    reduced where its rows are read.
    """
    hits = flagged.where(F.col("event_type").isin(*_CARD_RULES)).groupBy("card_num").agg(F.min("transaction_ts").alias("hit"))
    uses = marts.groupBy("terminal", "card_num").agg(F.min("transaction_ts").alias("first_use"))
    earlier = F.col("first_use") < F.col("hit") - F.expr("INTERVAL 60 MINUTES")
    return (
        uses.join(hits, "card_num", "left")
        .groupBy("terminal")
        .agg(F.count_if(earlier).alias("n_hit_cards"), F.count(F.lit(1)).alias("n_cards"))
        .where("n_hit_cards > 0")
        .withColumn("hit_share", F.col("n_hit_cards") / F.col("n_cards"))
    )


def compare_reports(reference: DataFrame, strict: DataFrame) -> DataFrame:
    """How often each finding is in either report; nulls are values like any other."""
    key = ("event_type", "event_dt", "passport_num")
    one, none = F.lit(1), F.lit(0)
    rows = reference.select(*key, one.alias("r"), none.alias("s")).unionByName(strict.select(*key, none.alias("r"), one.alias("s")))
    return rows.groupBy(*key).agg(F.sum("r").alias("n_reference"), F.sum("s").alias("n_strict"))


def late_findings(marts: DataFrame, flagged: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Where the strict rules, applied now that everything has been delivered, differ from the daily reports.

    A day's report sees only batches up to its own and the blacklist of that day.  ``missed`` are findings
    that need what came later, ``withdrawn`` those that it clears: a delisting, or a
    transaction between the rejects and the success.
    """
    key = ("transaction_id", "event_type")
    at_once = marts.withColumn("batch_date", F.lit(dt.date(9999, 12, 31)))  # all one batch, the last
    now = rules.strict_findings(at_once, blacklist).select(*key, F.lit(True).alias("now"))
    then = flagged.select(*key, F.lit(False).alias("now"))
    differ = now.unionByName(then).groupBy(*key).agg(F.every("now").alias("missed"), F.some("now").alias("stands"))
    changed = differ.where("missed or not stands").select(
        *key, F.when(F.col("missed"), "missed").otherwise("withdrawn").alias("change")
    )
    told = marts.select("batch_date", *rules.strict_finding_columns())
    return told.join(changed, "transaction_id").select(
        *key, "change", "batch_date", "event_dt", "fio", "phone", "passport_num"
    )
