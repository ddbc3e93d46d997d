"""Profiles of what was delivered, to spot a broken or incomplete delivery before it is loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions import columns as C
from cardflow.sources import tables as T

# Sketches of 2^14 registers: about 0.8 % off for many values, exact for few.
_SKETCH_SIZE = 14


def column_profile(df: DataFrame, day: str) -> DataFrame:
    """One row per day and column of ``df``: rows, nulls, blank texts, longest text and distinct values.

    All columns are summed up in one pass, so only one row per task and day is shuffled.
    """
    names = [c for c in df.columns if c != day]
    texts = {c for c, kind in df.dtypes if kind == "string"}

    def figures(name: str):
        c, is_text = F.col(name), name in texts
        # The sketch skips empty texts, hence the letter before each value.
        sketch = F.hll_sketch_agg(F.concat(F.lit("v"), c.cast("string")), F.lit(_SKETCH_SIZE))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(c.isNull()).alias("n_null"),
            (F.count_if(F.trim(c) == "") if is_text else F.lit(0).cast("long")).alias("n_blank"),
            (F.max(F.char_length(c)) if is_text else F.lit(None)).cast("long").alias("max_length"),
            F.hll_sketch_estimate(sketch).alias("n_distinct"),
        )

    return df.groupBy(day).agg(F.array(*map(figures, names)).alias("_columns")).select(day, F.inline("_columns"))


def delivery_profile(tables: T.FeedTables) -> DataFrame:
    """:func:`column_profile` of all six inputs, by the day in the file name or of the snapshot."""
    files = {T.TRANSACTIONS: tables.transactions, T.TERMINALS: tables.terminals, T.BLACKLIST: tables.blacklist}
    snapshots = {T.CLIENTS: tables.clients, T.ACCOUNTS: tables.accounts, T.CARDS: tables.cards}
    daily = {name: df.withColumn("delivery_date", C.feed_date("feed_file")).drop("feed_file") for name, df in files.items()}
    daily |= {name: df.withColumnRenamed("snapshot_date", "delivery_date") for name, df in snapshots.items()}
    parts = [column_profile(df, "delivery_date").select(F.lit(name).alias("table_name"), "*") for name, df in daily.items()]
    return reduce(DataFrame.unionByName, parts)
