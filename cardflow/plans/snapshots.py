"""Jobs over the daily snapshots and lists: key checks, references, day-over-day changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow import config
from cardflow.functions import columns as C
from cardflow.operators.diff import snapshot_changes
from cardflow.operators.quality import repeated_keys

_TIMES = ("snapshot_date", "create_dt", "update_dt")


def snapshot_repeats(clients: DataFrame, accounts: DataFrame, cards: DataFrame) -> DataFrame:
    """Keys on two or more rows of one day's snapshot, telling repeats from conflicts.

    Card numbers are keyed without spaces but compared as written, so two
    spellings of one card count as two versions.
    """

    def check(df: DataFrame, source: str, key) -> DataFrame:
        versions = [c for c in df.columns if c not in _TIMES]
        out = repeated_keys(df, ["snapshot_date", key.alias("key_value")], versions)
        return out.select(
            F.lit(source).alias("source"), "snapshot_date", "key_value", "n_rows", "n_versions"
        )

    return (
        check(clients, "client_snapshot", F.col("client_id"))
        .unionByName(check(accounts, "account_snapshot", F.col("account")))
        .unionByName(check(cards, "card_snapshot", C.strip_spaces("card_num")))
    )


def orphan_references(clients: DataFrame, accounts: DataFrame, cards: DataFrame) -> DataFrame:
    """Per snapshot day, cards whose account and accounts whose client that day's snapshot lacks."""
    day_accounts = accounts.select("snapshot_date", "account").distinct()
    day_clients = clients.select("snapshot_date", F.col("client_id").alias("client")).distinct()
    card_orphans = cards.join(day_accounts, ["snapshot_date", "account"], "left_anti").select(
        F.lit("card_snapshot").alias("source"),
        "snapshot_date",
        C.strip_spaces("card_num").alias("key_value"),
        F.col("account").alias("ref_value"),
    )
    account_orphans = accounts.join(day_clients, ["snapshot_date", "client"], "left_anti").select(
        F.lit("account_snapshot").alias("source"),
        "snapshot_date",
        F.col("account").alias("key_value"),
        F.col("client").alias("ref_value"),
    )
    return card_orphans.unionByName(account_orphans).distinct()


def card_reachability(clients: DataFrame, accounts: DataFrame, cards: DataFrame) -> DataFrame:
    """One row per card number (spaces removed) known on any day, with whether any of its
    accounts is known and whether any client of those accounts is known.
    """
    card_accounts = cards.select(C.strip_spaces("card_num").alias("card_key"), "account").distinct()
    known_accounts = accounts.select("account", "client").distinct()
    known_clients = clients.select(F.col("client_id").alias("client")).distinct()
    account_status = known_accounts.join(
        known_clients.withColumn("_client_known", F.lit(True)), "client", "left"
    ).groupBy("account").agg(F.max(F.coalesce("_client_known", F.lit(False))).alias("_has_client"))
    return (
        card_accounts.join(account_status, "account", "left")
        .groupBy("card_key")
        .agg(
            F.max(F.col("_has_client").isNotNull()).alias("has_account"),
            F.max(F.coalesce("_has_client", F.lit(False))).alias("has_client"),
        )
    )


def unmatched_transactions(
    transactions: DataFrame,
    terminals: DataFrame,
    clients: DataFrame,
    accounts: DataFrame,
    cards: DataFrame,
) -> DataFrame:
    """Feed rows that cannot be enriched, with the first reason among unknown card,
    terminal, account and client.  Any snapshot day counts.
    """
    reach = card_reachability(clients, accounts, cards)
    known_terminals = terminals.select(F.col("terminal_id").alias("terminal")).distinct()
    txn = transactions.select(
        "transaction_id",
        C.strip_spaces("card_num").alias("card_num"),
        "terminal",
        "feed_file",
    )
    joined = txn.join(reach, txn["card_num"] == reach["card_key"], "left").join(
        known_terminals.withColumn("_terminal_known", F.lit(True)), "terminal", "left"
    )
    reason = (
        F.when(F.col("card_key").isNull(), F.lit("unknown_card"))
        .when(F.col("_terminal_known").isNull(), F.lit("unknown_terminal"))
        .when(~F.col("has_account"), F.lit("unknown_account"))
        .when(~F.col("has_client"), F.lit("unknown_client"))
    )
    return joined.select(
        "transaction_id", "card_num", "terminal", "feed_file", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def client_changes(clients: DataFrame) -> DataFrame:
    """New, deleted, changed and ambiguous clients per snapshot day, with changed columns."""
    values = list(config.CLIENTS.strict_values)
    d = snapshot_changes(clients, "snapshot_date", F.col("client_id"), values)
    return d.select(
        F.col("day").alias("snapshot_date"),
        F.col("key").alias("client_id"),
        "change",
        F.when(F.col("change") == "changed", F.col("changed"))
        .otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"),
    )


def account_changes(accounts: DataFrame) -> DataFrame:
    """Opened, closed, extended or re-assigned accounts per snapshot day."""
    d = snapshot_changes(accounts, "snapshot_date", F.col("account"), ["valid_to", "client"])
    return d.select(
        F.col("day").alias("snapshot_date"),
        F.col("key").alias("account"),
        "change",
        F.when(F.col("change") == "changed", F.col("changed"))
        .otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"),
    )


def card_changes(cards: DataFrame) -> DataFrame:
    """Issued, removed and moved cards per snapshot day, keyed without spaces."""
    d = snapshot_changes(cards, "snapshot_date", C.strip_spaces("card_num"), ["account"])
    ambiguous = F.col("change") == "ambiguous"
    return d.select(
        F.col("day").alias("snapshot_date"),
        F.col("key").alias("card_num"),
        "change",
        F.when(~ambiguous, F.col("old.account")).alias("old_account"),
        F.when(~ambiguous, F.col("new.account")).alias("new_account"),
    )


def terminal_changes(terminals: DataFrame) -> DataFrame:
    """Installed, removed and relocated terminals per list day."""
    values = list(config.TERMINALS.strict_values)
    t = terminals.withColumn("feed_date", C.feed_date("feed_file"))
    d = snapshot_changes(t, "feed_date", F.col("terminal_id"), values)
    return d.select(
        F.col("day").alias("feed_date"),
        F.col("key").alias("terminal_id"),
        "change",
        F.when(F.col("change") == "changed", F.col("changed"))
        .otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"),
    )


def blacklist_changes(blacklist: DataFrame) -> DataFrame:
    """Listings, delistings and corrected entry dates per blacklist day."""
    b = blacklist.withColumn("feed_date", C.feed_date("feed_file"))
    d = snapshot_changes(b, "feed_date", F.col("passport_num"), ["entry_dt"])
    label = (
        F.when(F.col("change") == "new", F.lit("listed"))
        .when(F.col("change") == "deleted", F.lit("delisted"))
        .otherwise(F.col("change"))
    )
    entry = (
        F.when(F.col("change") == "ambiguous", F.lit(None).cast("date"))
        .when(F.col("change") == "deleted", F.col("old.entry_dt"))
        .otherwise(F.col("new.entry_dt"))
    )
    return d.select(
        F.col("day").alias("feed_date"),
        F.col("key").alias("passport_num"),
        label.alias("change"),
        entry.alias("entry_dt"),
    )
