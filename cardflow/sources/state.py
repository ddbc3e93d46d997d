"""Durable state of multi-day runs: versioned table folders under one run root.

Parquet cannot be updated in place, and a table cannot be overwritten while a
plan still reads it, so every state change writes a new folder (one per
table and business day) and later steps read it back.  Reading the written
copy also cuts the lineage, which would otherwise grow with every day.  The
run root lives under the session's shared checkpoint folder, so the state
survives lost executors and is visible to every node.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def day_tag(day: dt.date) -> str:
    return day.strftime("%Y%m%d")


class StateStore:
    """Folders ``<root>/<table>/<tag>`` written once per step and read back."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str, tag: str) -> str:
        return f"{self.root}/{table}/{tag}"

    def write(self, table: str, tag: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Store ``df`` as version ``tag`` of ``table`` and return the stored copy.

        The copy is read with ``df``'s schema and column order, so an empty
        table (no files to infer a schema from) reads back as well, and a
        partition column keeps its place.
        """
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        path = self.path(table, tag)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def read(self, table: str, tag: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table, tag))
