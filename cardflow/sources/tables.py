"""The six raw inputs of the daily load, as DataFrames.

Feeds arrive as files (``;``-separated transactions, spreadsheets for
terminals and the blacklist) and snapshots as full daily table copies; once
landed they share the column layout below, with ``feed_file`` naming the file
each row came from and ``snapshot_date`` the day of each snapshot copy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TRANSACTIONS = "card_txn_feed"
TERMINALS = "terminal_feed"
BLACKLIST = "passport_blacklist_feed"
CLIENTS = "client_snapshot"
ACCOUNTS = "account_snapshot"
CARDS = "card_snapshot"

TABLE_NAMES = (TRANSACTIONS, TERMINALS, BLACKLIST, CLIENTS, ACCOUNTS, CARDS)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table, stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class FeedTables:
    """The raw inputs of the warehouse load."""

    transactions: DataFrame
    terminals: DataFrame
    blacklist: DataFrame
    clients: DataFrame
    accounts: DataFrame
    cards: DataFrame


def read_feed_tables(spark: SparkSession, root: str) -> FeedTables:
    """Lazily open all six inputs below ``root``; nothing is read until an action."""
    return FeedTables(
        transactions=read_table(spark, root, TRANSACTIONS),
        terminals=read_table(spark, root, TERMINALS),
        blacklist=read_table(spark, root, BLACKLIST),
        clients=read_table(spark, root, CLIENTS),
        accounts=read_table(spark, root, ACCOUNTS),
        cards=read_table(spark, root, CARDS),
    )
