"""Key checks run before a load writes anything."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repeated_keys(
    df: DataFrame,
    keys: Sequence[str | Column],
    versions: Sequence[str],
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Keys found on two or more rows, with ``n_rows`` and ``n_versions``.

    ``n_versions`` counts distinct combinations of ``versions`` with NULLs as
    values, so a pure repeat has one version and a conflict two or more.  The
    count is a two-phase aggregate: a hot key is pre-aggregated on every
    executor before its partial counts meet.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*[F.col(v) for v in versions])).alias("n_versions"),
    ]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    return df.groupBy(*key_cols).agg(*aggs).where(F.col("n_rows") >= 2)

