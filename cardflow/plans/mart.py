"""The enriched transaction table the fraud rules read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.history import FLAG, FROM, TO

MART_DIMENSION_COLUMNS = (
    "terminal_city",
    "account",
    "valid_to",
    "client",
    "client_id",
    "last_name",
    "first_name",
    "patronymic",
    "passport_num",
    "phone",
)

REFERENCE_FACT_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "amount",
    "card_num",
    "oper_type",
    "oper_result",
    "terminal",
)


def _card_holders(cards: DataFrame, accounts: DataFrame, clients: DataFrame, versions: bool) -> DataFrame:
    """Card → account → client, joined on the dimension side before meeting the fact.

    The fact then shuffles once, on the card number, instead of once per
    dimension.  With ``versions`` only versions that were valid together are joined, and
    ``_from`` and ``_to`` bound the time they share.
    """

    def part(df: DataFrame, *columns, prefix: str) -> DataFrame:
        span = [F.col(FROM).alias(f"{prefix}_from"), F.col(TO).alias(f"{prefix}_to")] if versions else []
        return df.select(*columns, *span)

    c = part(cards, F.col("card_num").alias("_card"), "account", prefix="_c")
    a = part(accounts, F.col("account").alias("_a_account"), "valid_to", "client", prefix="_a")
    names = ("last_name", "first_name", "patronymic", "passport_num", "phone")
    k = part(clients, "client_id", *names, prefix="_k")
    with_account, with_client = F.col("account") == F.col("_a_account"), F.col("client") == F.col("client_id")
    if not versions:
        return c.join(a, with_account).join(k, with_client)
    ca = c.join(a, with_account & (F.col("_c_from") < F.col("_a_to")) & (F.col("_a_from") < F.col("_c_to")))
    ca = ca.withColumns({"_ca_from": F.greatest("_c_from", "_a_from"), "_ca_to": F.least("_c_to", "_a_to")})
    cak = ca.join(k, with_client & (F.col("_ca_from") < F.col("_k_to")) & (F.col("_k_from") < F.col("_ca_to")))
    return cak.withColumns({"_from": F.greatest("_ca_from", "_k_from"), "_to": F.least("_ca_to", "_k_to")})


def reference_mart(
    fact: DataFrame,
    terminals: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
) -> DataFrame:
    """Every fact row joined, inner, to every version of its terminal, card, account and
    client (closed versions and tombstones included); unmatched rows drop out.
    """
    holders = _card_holders(cards, accounts, clients, versions=False)
    t = terminals.select(F.col("terminal_id").alias("_terminal"), "terminal_city")
    joined = fact.select(*REFERENCE_FACT_COLUMNS).join(t, F.col("terminal") == F.col("_terminal"))
    joined = joined.join(holders, F.col("card_num") == F.col("_card"))
    return joined.select(*REFERENCE_FACT_COLUMNS, *MART_DIMENSION_COLUMNS)


def live(df: DataFrame) -> DataFrame:
    """Versions that are not tombstones."""
    return df.where(F.col(FLAG) == 0)


def live_holders(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Each card with the account and client versions live together, and the time they share."""
    return _card_holders(live(cards), live(accounts), live(clients), versions=True)


def strict_mart(
    batch: DataFrame,
    terminals: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    as_of_batch_day: bool = False,
) -> DataFrame:
    """Each batch row with the one terminal, card, account and client version live at its
    time (flag 0, ``from <= ts < to``); rows without all four, or without a time, drop out.

    With ``as_of_batch_day`` the histories may be later than the batch: only
    what was known on the batch day counts, as if the run had happened then.
    """
    return enriched(batch, terminals, live_holders(cards, accounts, clients), as_of_batch_day)


def enriched(batch: DataFrame, terminals: DataFrame, holders: DataFrame, as_of_batch_day: bool = False) -> DataFrame:
    """:func:`strict_mart`, given the :func:`live_holders`, which several batches can share."""
    ts = F.col("transaction_ts")
    # A version known on the batch day ended before the event only if it had ended by that day.
    moment = F.least(ts, F.col("batch_date").cast("timestamp_ntz")) if as_of_batch_day else ts
    t = live(terminals).select(
        F.col("terminal_id").alias("_terminal"),
        "terminal_city",
        F.col(FROM).alias("_t_from"),
        F.col(TO).alias("_t_to"),
    )
    rows = batch.where(ts.isNotNull()).withColumn("_at", moment)
    at = F.col("_at")
    joined = rows.join(
        t, (F.col("terminal") == F.col("_terminal")) & (F.col("_t_from") <= at) & (at < F.col("_t_to"))
    )
    joined = joined.join(holders, (F.col("card_num") == F.col("_card")) & (F.col("_from") <= at) & (at < F.col("_to")))
    return joined.select(*batch.columns, *MART_DIMENSION_COLUMNS)
