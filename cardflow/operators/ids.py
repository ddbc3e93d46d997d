"""Gap-free integer ids for a DataFrame without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_block_ids(
    df: DataFrame,
    block: str,
    order: Sequence[str],
    start: Column,
    n_buckets: int = 64,
    id_col: str = "id",
    times: str | None = None,
) -> DataFrame:
    """Number rows ``start + 1 ..`` without gaps, one contiguous block per value of
    ``block`` (blocks in ascending order), free order inside a block.

    Rows are spread over ``n_buckets`` hash buckets per block; each bucket
    numbers its rows with a windowed ``row_number`` and gets an offset from a
    table of bucket sizes (at most blocks × buckets rows, broadcast).  The
    ids depend only on the rows, not on how they are partitioned.

    With ``times``, a column of counts, each row stands for so many equal rows.  They get ids in a
    row and are made last, so that only one of them is shuffled and sorted.
    """
    order_cols = [F.col(c) for c in order]
    bucket = F.pmod(F.xxhash64(*order_cols), F.lit(n_buckets))
    keyed = df.withColumn("_bucket", bucket)
    sizes = keyed.groupBy(block, "_bucket").agg((F.sum(times) if times else F.count(F.lit(1))).alias("_n"))
    offsets = sizes.select(
        block,
        "_bucket",
        (
            F.sum("_n").over(
                Window.orderBy(block, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("_before"),
    ).fillna(0, subset=["_before"])
    w = Window.partitionBy(block, "_bucket").orderBy(*[c.asc_nulls_first() for c in order_cols])
    place = F.sum(times).over(w.rowsBetween(Window.unboundedPreceding, 0)) if times else F.row_number().over(w)
    numbered = keyed.withColumn("_rn", place)
    out = numbered.join(F.broadcast(offsets), [block, "_bucket"])
    last = (start + F.col("_before") + F.col("_rn")).cast("long")
    ids = F.explode(F.sequence(last - F.col(times) + 1, last)) if times else last
    return out.withColumn(id_col, ids).drop("_bucket", "_rn", "_before")
