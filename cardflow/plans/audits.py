"""Audits of the reference-preset histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.operators.history import FROM, TO, open_ts

DAY = "_day"

HISTORY_KEYS = {
    "clients": "client_id",
    "cards": "card_num",
    "accounts": "client",
    "terminals": "terminal_id",
    "blacklist": "passport_num",
}


def history_intervals(histories: dict[str, DataFrame]) -> DataFrame:
    """Gaps, overlaps and several open versions per key in the reference histories.

    Rows are compared with the previous row of their key ordered by
    ``(effective_from, effective_to)``.  Rows of one key and equal times are counted first: each
    but the first follows its like.  So even a key with countless rows, such as the accounts without
    a client, is ordered by its distinct times only.
    """
    out = None
    for table, key in HISTORY_KEYS.items():
        h = histories[table].select(F.col(key).cast("string").alias("key_value"), FROM, TO)
        w = Window.partitionBy("key_value").orderBy(FROM, TO)
        spans = h.groupBy("key_value", FROM, TO).count().withColumn("_before", F.lag(TO).over(w))
        numbered = spans.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("count"))))
        prev_to = F.when(F.col("_i") == 1, F.col("_before")).otherwise(F.col(TO))
        seq = numbered.select("key_value", FROM, TO, prev_to.alias("_prev_to"))
        gap_s = (F.unix_micros(F.col(FROM).cast("timestamp")) - F.unix_micros(F.col("_prev_to").cast("timestamp"))) / 1_000_000
        steps = seq.where(F.col("_prev_to").isNotNull() & (F.col(FROM) != F.col("_prev_to"))).select(
            F.lit(table).alias("table_name"),
            "key_value",
            F.when(F.col(FROM) > F.col("_prev_to"), F.lit("gap")).otherwise(F.lit("overlap")).alias("problem"),
            F.col(FROM).alias("effective_from"),
            gap_s.cast("long").alias("gap_seconds"),
        )
        several = (
            h.where(F.col(TO) == open_ts())
            .groupBy("key_value")
            .count()
            .where(F.col("count") >= 2)
            .select(
                F.lit(table).alias("table_name"),
                "key_value",
                F.lit("several_open").alias("problem"),
                F.lit(None).cast("timestamp_ntz").alias("effective_from"),
                F.lit(None).cast("long").alias("gap_seconds"),
            )
        )
        part = steps.unionByName(several)
        out = part if out is None else out.unionByName(part)
    return out
