"""Keys that make strict loads fail: one row per day, load and key, none left out.

A load fails when a key has two or more different rows within the day, or,
for transactions, a row that differs from the one loaded on an earlier day.
Every load of a day is checked, also when another one fails already, so that
a delivery can be corrected in one go.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow import config
from cardflow.operators import history as H
from cardflow.plans import loads
from cardflow.plans.histories import DAY
from cardflow.sources.state import StateStore

BATCH = "batch_date"
TRANSACTIONS = "transactions"
# Keys named in a message; the table holds every key.
_KEYS_SHOWN = 5


def snapshot_failures(dailies: dict[str, DataFrame]) -> DataFrame:
    """Failing keys of the five snapshot loads, for all days in ``dailies``."""
    parts = []
    for name, daily in dailies.items():
        spec = config.ENTITIES[name]
        bad = H.strict_conflicts(daily, DAY, spec.strict_key, spec.strict_values)
        parts.append(_keys(bad, F.col(DAY), name, spec.strict_key))
    return reduce(DataFrame.unionByName, parts)


def batch_failures(rejected_ids: DataFrame, day: dt.date) -> DataFrame:
    """Failing ids of one day's transaction load."""
    return _keys(rejected_ids, F.lit(day).cast("date"), TRANSACTIONS, "transaction_id")


def _keys(bad: DataFrame, day, load: str, key: str) -> DataFrame:
    return bad.select(
        day.alias(BATCH), F.lit(load).alias("load_name"), F.col(key).alias("key_value"), F.col("n_versions").cast("long")
    )


def transaction_failures(rows: DataFrame, repeated: DataFrame, store: StateStore, failed: list[dt.date]) -> DataFrame:
    """Failing ids of the transaction loads of all days, given days that other loads fail.

    ``rows`` are typed fact rows with their feed day as batch, and ``repeated`` the ids on two or more
    of them.  Only ids with two or more versions can conflict, so the rounds run over those alone.  A day
    with two versions of an id always fails; a version differing from one loaded on an earlier
    applied day fails the later day, and a failed day loads nothing.
    """
    version = F.struct(*[c for c in loads.FACT_VALUES if c != "transaction_id"])
    again = store.write(
        "facts",
        "again",
        rows.join(repeated, F.col("transaction_id").eqNullSafe(F.col("_id")), "left_semi")
        .select(BATCH, "transaction_id", version.alias("_v"))
        .distinct(),
    )
    several = (
        again.groupBy(F.col("transaction_id").alias("_several"))
        .agg(F.count_distinct("_v").alias("_n"))
        .where(F.col("_n") >= 2)
    )
    contested = store.write(
        "facts", "contested", again.join(several, F.col("transaction_id").eqNullSafe(F.col("_several")), "left_semi")
    )
    inside = contested.groupBy(BATCH, "transaction_id").count().where(F.col("count") >= 2)
    blocked = {*failed, *(d for (d,) in inside.select(BATCH).distinct().collect())}
    by_day = Window.partitionBy("transaction_id").orderBy(BATCH)
    while True:
        applied = contested.where(~F.col(BATCH).isin(list(blocked))) if blocked else contested
        changed = applied.withColumn("_before", F.lag("_v").over(by_day)).where(F.col("_before") != F.col("_v"))
        first = changed.agg(F.min(BATCH)).collect()[0][0]
        if first is None:
            break
        blocked.add(first)

    # The applied days agree on each id, so one loaded version stands for all of them.
    loaded = applied.groupBy(F.col("transaction_id").alias("_id")).agg(
        F.min(BATCH).alias("_since"), F.min("_v").alias("_loaded")
    )
    earlier = F.coalesce(F.col("_since") < F.col(BATCH), F.lit(False))
    bad = (
        contested.join(loaded, F.col("transaction_id").eqNullSafe(F.col("_id")), "left")
        .groupBy(BATCH, "transaction_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.max(earlier).alias("_earlier"),
            F.max(earlier & F.col("_v").eqNullSafe(F.col("_loaded"))).alias("_again"),
        )
        .withColumn("n_versions", F.col("_n") + (F.col("_earlier") & ~F.col("_again")).cast("long"))
        .where(F.col("n_versions") >= 2)
    )
    return _keys(bad, F.col(BATCH), TRANSACTIONS, "transaction_id")


def failed_loads(failures: DataFrame) -> dict[dt.date, str]:
    """For each failed day a message naming its failing loads, with a few keys of each."""
    w = Window.partitionBy(BATCH, "load_name").orderBy("key_value")
    shown = failures.withColumn("_i", F.row_number().over(w)).where(F.col("_i") <= _KEYS_SHOWN)
    keys: dict[dt.date, dict[str, list]] = {}
    for day, load, key in shown.select(BATCH, "load_name", "key_value").collect():
        keys.setdefault(day, {}).setdefault(load, []).append(key)
    order = [*config.ENTITIES, TRANSACTIONS]
    return {
        day: "; ".join(f"{load}: keys with different rows, such as {found[load]}" for load in order if load in found)
        for day, found in sorted(keys.items())
    }
