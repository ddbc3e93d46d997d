"""Tables that change together: readers see all of a change or nothing of it.

A version is a list of folders and says which of their rows belong to each table.  Writers put new
rows in new folders and then publish a version with a single small file, so whatever happens
before leaves readers with the version they had.  Folders of earlier versions stay as they are, and a
new version can go on using them.  One job at a time may publish.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_RECORD = "version long, table string, path string, schema string, kept string"


@dataclass(frozen=True)
class Part:
    """Rows of a table: those in the Parquet folder ``path`` that meet the SQL condition ``kept``."""

    table: str
    path: str
    schema: str
    kept: str = "true"

    def only(self, condition: str) -> Part:
        return replace(self, kept=condition if self.kept == "true" else f"({self.kept}) AND {condition}")


class VersionedTables:
    """The tables below ``root``, a folder that all executors reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest(self) -> tuple[int, list[Part]]:
        """The latest version's number and parts (0 and none before the first)."""
        try:
            records = self.spark.read.schema(_RECORD).parquet(f"{self.root}/versions/*").collect()
        except AnalysisException:  # nothing published yet
            return 0, []
        number = max((r.version for r in records), default=0)
        return number, [Part(*r[1:]) for r in records if r.version == number]

    def write(self, table: str, rows: DataFrame, partition_by: str | None = None) -> Part:
        """Write ``rows`` to a new folder, which readers see once it is published."""
        path = f"{self.root}/{table}/{uuid.uuid4().hex[:12]}"
        (rows.write.partitionBy(partition_by) if partition_by else rows.write).parquet(path)
        return Part(table, path, rows.schema.json())

    def publish(self, parts: list[Part]) -> int:
        """Make ``parts`` the latest version; returns its number."""
        number = self.latest()[0] + 1
        record = self.spark.createDataFrame([(number, *asdict(p).values()) for p in parts], _RECORD)
        record.coalesce(1).write.parquet(f"{self.root}/versions/{number:08d}-{uuid.uuid4().hex[:8]}")
        return number

    def read(self) -> dict[str, DataFrame]:
        """All tables of the latest version."""
        tables: dict[str, list[DataFrame]] = {}
        for part in self.latest()[1]:
            tables.setdefault(part.table, []).append(self.rows(part))
        return {name: reduce(DataFrame.unionByName, rows) for name, rows in tables.items()}

    def rows(self, part: Part) -> DataFrame:
        schema = StructType.fromJson(json.loads(part.schema))
        return self.spark.read.schema(schema).parquet(part.path).select(*schema.names).where(part.kept)
