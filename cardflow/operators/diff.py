"""Day-over-day comparison of full daily snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEW = "new"
DELETED = "deleted"
CHANGED = "changed"
AMBIGUOUS = "ambiguous"


def day_steps(df: DataFrame, day: str) -> DataFrame:
    """``(day, next_day)`` over the distinct days of ``df``; ``next_day`` is NULL for the last.

    One row per calendar day present, so the table is tiny and safe to broadcast.
    """
    days = df.select(F.col(day).alias("day")).where(F.col("day").isNotNull()).distinct()
    return days.select("day", F.lead("day").over(Window.orderBy("day")).alias("next_day"))


def snapshot_changes(
    df: DataFrame,
    day: str,
    key: Column,
    values: Sequence[str],
) -> DataFrame:
    """Compare each day's rows with those of the latest earlier day, per key.

    Returns ``day, key, change, old (struct), new (struct), changed (array<string>)``
    for keys that are new, deleted, changed or ambiguous (two different rows on
    either day); unchanged keys are absent.  Equal rows count once and NULLs
    compare as values.  Every day's rows are aggregated once, shifted to the
    following day through the tiny day table, and matched with one full outer
    join on (day, key).
    """
    vals = F.struct(*[F.col(v) for v in values])
    per_day = (
        df.select(F.col(day).alias("_day"), key.alias("_key"), vals.alias("_vals"))
        .groupBy("_day", "_key")
        .agg(F.count_distinct(F.col("_vals")).alias("_n"), F.first("_vals").alias("_v"))
    )
    steps = F.broadcast(day_steps(df, day))
    shifted = (
        per_day.join(steps, per_day["_day"] == steps["day"])
        .where(F.col("next_day").isNotNull())
        .select(
            F.col("next_day").alias("_day"),
            "_key",
            F.col("_n").alias("_n_old"),
            F.col("_v").alias("_v_old"),
        )
    )
    cur = per_day.select("_day", "_key", F.col("_n").alias("_n_new"), F.col("_v").alias("_v_new"))
    both = cur.join(shifted, ["_day", "_key"], "full_outer")

    diffs = [
        F.when(~F.col(f"_v_old.{v}").eqNullSafe(F.col(f"_v_new.{v}")), F.lit(v)) for v in values
    ]
    change = (
        F.when((F.col("_n_new") > 1) | (F.col("_n_old") > 1), F.lit(AMBIGUOUS))
        .when(F.col("_n_old").isNull(), F.lit(NEW))
        .when(F.col("_n_new").isNull(), F.lit(DELETED))
        .when(~F.col("_v_old").eqNullSafe(F.col("_v_new")), F.lit(CHANGED))
    )
    out = both.select(
        F.col("_day").alias("day"),
        F.col("_key").alias("key"),
        change.alias("change"),
        F.col("_v_old").alias("old"),
        F.col("_v_new").alias("new"),
        F.array_compact(F.array(*diffs)).alias("changed"),
    )
    return out.where(F.col("change").isNotNull())
