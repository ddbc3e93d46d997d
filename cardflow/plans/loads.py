"""Loading transaction feed files into the fact table."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow import config
from cardflow.functions import columns as C
from cardflow.sources.state import StateStore

#: So many ids fit in every task.
SENT_IDS = 2_000_000


def files_of_day(feed: DataFrame, day: dt.date) -> DataFrame:
    """All feed rows whose file name carries ``day`` as DDMMYYYY."""
    # The plain text test reaches the Parquet scan, the exact one can't.
    named = F.col("feed_file").contains(day.strftime("%d%m%Y"))
    return feed.where(named & (C.feed_date("feed_file") == F.lit(day)))


def reference_pick(feed: DataFrame, day: dt.date) -> DataFrame:
    """The rows of the one file the reference run reads for ``day``: the last matching
    name in ascending order (on a resend day that is the resend file).
    """
    rows = files_of_day(feed, day)
    last = rows.agg(F.max("feed_file").alias("_last"))
    return rows.join(F.broadcast(last), rows["feed_file"] == last["_last"]).drop("_last")


def reference_fact_rows(file_rows: DataFrame) -> DataFrame:
    """The fact columns the reference keeps: all texts as written, card number without spaces."""
    return file_rows.select(
        "transaction_id",
        "transaction_date",
        "amount",
        C.strip_spaces("card_num").alias("card_num"),
        "oper_type",
        "oper_result",
        "terminal",
        "feed_file",
    )


def reference_rejected_ids(file_rows: DataFrame) -> DataFrame:
    """Ids that reject the whole file: NULL or on two or more lines."""
    return (
        file_rows.groupBy("transaction_id")
        .count()
        .where(F.col("transaction_id").isNull() | (F.col("count") >= 2))
        .select("transaction_id", F.col("count").alias("n_rows"))
    )


@dataclass
class FactLoad:
    """Result of a fact load: the rows to write, or the ids that block it."""

    rows: DataFrame
    rejected_ids: DataFrame
    rejected: bool


def reference_fact_load(feed: DataFrame, day: dt.date) -> FactLoad:
    """The reference daily load: one file, replacing the fact; any bad id empties it."""
    rows = reference_pick(feed, day)
    bad = reference_rejected_ids(rows)
    rejected = bad.limit(1).count() > 0
    fact = reference_fact_rows(rows)
    return FactLoad(fact.limit(0) if rejected else fact, bad, rejected)


# ---------------------------------------------------------------------------
# Strict loads
# ---------------------------------------------------------------------------


# What tells fact rows apart: an amount written differently is still the same amount.
FACT_VALUES = ("transaction_id", "transaction_ts", "amount", "card_num", "oper_type", "oper_result", "terminal")


def typed_fact_rows(lines: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Typed fact rows from feed lines, one each."""
    text = C.amount_text("amount")
    batch = F.lit(day).cast("date") if day is not None else F.col("batch_date")
    return lines.select(
        "transaction_id",
        C.parse_event_ts("transaction_date").alias("transaction_ts"),
        C.parse_amount(text).alias("amount"),
        text.alias("amount_text"),
        C.strip_spaces("card_num").alias("card_num"),
        "oper_type",
        "oper_result",
        "terminal",
        batch.alias("batch_date"),
    )


def distinct_fact_rows(rows: DataFrame) -> DataFrame:
    """Rows of equal values once, in their first batch and with the least amount text there (null last)."""
    first = F.min(F.struct("batch_date", F.col("amount_text").isNull().alias("_none"), "amount_text"))
    kept = rows.groupBy(*FACT_VALUES).agg(first.alias("_first"))
    return kept.select(*FACT_VALUES, "_first.amount_text", "_first.batch_date").select(*STRICT_FACT_COLUMNS)


def sent_if_few(ids: DataFrame) -> DataFrame:
    """Stored ``ids``, to be sent to all tasks by joins if they are few, so that the other side stays where it is."""
    return F.broadcast(ids) if ids.count() <= SENT_IDS else ids


def repeated_ids(rows: DataFrame, store: StateStore) -> DataFrame:
    """Column ``_id``: ids on two or more of ``rows``, stored, and sent to all tasks if they are few.

    Only such ids can conflict or repeat a row, so all other rows need not be grouped.
    """
    ids = rows.groupBy(F.col("transaction_id").alias("_id")).count().where("count >= 2").select("_id")
    return sent_if_few(store.write("facts", "repeated", ids))


def distinct_rows_of(rows: DataFrame, repeated: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """:func:`distinct_fact_rows` that are not in ``loaded``, given the :func:`repeated_ids` among both (or more of them)."""
    same = F.col("transaction_id").eqNullSafe(F.col("_id"))
    once = rows.join(repeated, same, "left_anti").select(*STRICT_FACT_COLUMNS)
    again = distinct_fact_rows(rows.join(repeated, same, "left_semi"))
    if loaded is not None:
        again = without_loaded(again, loaded.join(repeated, same, "left_semi"))
    return once.unionByName(again)


def strict_conflicting_ids(batch: DataFrame, loaded: DataFrame | None) -> DataFrame:
    """Ids with two different rows within the batch or against a loaded fact row."""
    rows = batch.select(*FACT_VALUES)
    if loaded is not None:
        ids = rows.select(F.col("transaction_id").alias("_id")).distinct()
        same = F.col("transaction_id").eqNullSafe(F.col("_id"))
        rows = rows.unionByName(loaded.select(*FACT_VALUES).join(ids, same, "left_semi"))
    versions = F.struct(*[F.col(c) for c in FACT_VALUES if c != "transaction_id"])
    return (
        rows.groupBy("transaction_id")
        .agg(F.count_distinct(versions).alias("n_versions"))
        .where(F.col("n_versions") >= 2)
    )


def without_loaded(rows: DataFrame, loaded: DataFrame) -> DataFrame:
    """Rows that are not in the fact yet.  Without conflicts, a row whose id is loaded equals the loaded row."""
    ids = loaded.select(F.col("transaction_id").alias("_id"))
    return rows.join(ids, F.col("transaction_id").eqNullSafe(F.col("_id")), "left_anti")


def strict_fact_batch(feed: DataFrame, day: dt.date, loaded: DataFrame | None) -> FactLoad:
    """Batch ``day`` of the strict fact: all of the day's files, lines of equal values once,
    those already loaded dropped; a conflicting id fails the batch.
    """
    rows = distinct_fact_rows(typed_fact_rows(files_of_day(feed, day), day))
    bad = strict_conflicting_ids(rows, loaded)
    rejected = bad.limit(1).count() > 0
    if loaded is not None:
        rows = without_loaded(rows, loaded)
    return FactLoad(rows.limit(0) if rejected else rows, bad, rejected)


STRICT_FACT_COLUMNS = (
    "transaction_id",
    "transaction_ts",
    "amount",
    "amount_text",
    "card_num",
    "oper_type",
    "oper_result",
    "terminal",
    "batch_date",
)


def unparsed_rows(batch: DataFrame) -> DataFrame:
    """Rows of a strict batch whose time or amount did not parse (kept, but reported)."""
    return batch.where(
        F.col("transaction_ts").isNull() | (F.col("amount_text").isNotNull() & F.col("amount").isNull())
    ).select(*STRICT_FACT_COLUMNS)
