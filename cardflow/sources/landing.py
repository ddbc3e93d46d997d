"""Land a folder of delivered files: each file once and as a whole.

Transaction files are ``;``-separated text, terminal lists and passport blacklists are
workbooks.  A run takes the files that haven't landed yet, writes their rows to new folders, and
publishes these together with the list of files (``cardflow.sources.versions``).  A run that
stops before has landed nothing; one that stops after only leaves files to archive, which the
next run does.

A file is known by its name.  It has to be complete when it appears in the folder, for example by
being moved there.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow import config
from cardflow.functions import columns as C
from cardflow.sources import xlsx
from cardflow.sources.tables import (
    ACCOUNTS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    TERMINALS,
    TRANSACTIONS,
    FeedTables,
    read_table,
)
from cardflow.sources.versions import VersionedTables

FILES = "landed_files"
FEEDS = {config.KIND_TRANSACTIONS: TRANSACTIONS, config.KIND_TERMINALS: TERMINALS, config.KIND_BLACKLIST: BLACKLIST}
#: The columns of each kind of file, in the file's order.
FILE_COLUMNS = {
    config.KIND_TRANSACTIONS: config.FEED_COLUMNS,
    config.KIND_TERMINALS: config.TERMINALS.columns,
    config.KIND_BLACKLIST: ("entry_dt", "passport_num"),
}


def read_transaction_files(spark: SparkSession, paths: list[str], line_breaks_in_fields: bool = True) -> DataFrame:
    """The rows of transaction files as text, just as written, with ``feed_file``.

    Columns bind by position.  Quoted fields may hold ``;``, quotes and, unless told otherwise, line
    breaks; without these, several tasks share a large file.
    """
    rows = spark.read.csv(
        paths,
        schema=", ".join(f"{c} string" for c in config.FEED_COLUMNS),
        sep=";",
        header=True,
        quote='"',
        escape='"',
        multiLine=line_breaks_in_fields,
        maxCharsPerColumn=-1,
        enforceSchema=True,
    )
    return rows.select("*", F.col("_metadata.file_name").alias("feed_file"))


def _rows_of(spark: SparkSession, kind: str, paths: list[str]) -> DataFrame:
    """All data rows of files of one kind; empty text is null."""
    if kind == config.KIND_TRANSACTIONS:
        rows = read_transaction_files(spark, paths)
    else:
        files = spark.read.format("binaryFile").load(paths)
        rows = (xlsx.decode_terminal_workbooks if kind == config.KIND_TERMINALS else xlsx.decode_blacklist_workbooks)(files)
    cells = [c if c == "entry_dt" else F.nullif(F.col(c), F.lit("")).alias(c) for c in FILE_COLUMNS[kind]]
    return rows.select(*cells, "feed_file", C.feed_date("feed_file").alias("feed_date"))


def delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """The feed files in ``folder``: ``path``, ``feed_file``, ``kind`` and ``feed_date``."""
    try:
        files = spark.read.format("binaryFile").load(folder).select("path")
    except AnalysisException:  # nothing was ever delivered
        files = spark.createDataFrame([], "path string")
    named = files.withColumn("feed_file", F.element_at(F.split("path", "/"), -1))
    named = named.select("path", "feed_file", C.feed_kind("feed_file").alias("kind"), C.feed_date("feed_file").alias("feed_date"))
    return named.where(F.col("kind").isin(*FEEDS) & F.col("feed_date").isNotNull())


def land_files(spark: SparkSession, folder: str, versions: VersionedTables, archive: str | None = None) -> int:
    """Land what is new in ``folder`` as part of the tables of ``versions``; returns the number of files.

    With ``archive``, files that have landed are moved into that folder.
    """
    parts = versions.latest()[1]
    found = delivered_files(spark, folder)
    if parts:
        found = found.join(versions.read()[FILES].select("feed_file"), "feed_file", "left_anti")
    new = found.select("path", "feed_file", "kind", "feed_date").collect()
    if new:
        tables = {
            FEEDS[kind]: _rows_of(spark, kind, [f.path for f in new if f.kind == kind])
            for kind in FEEDS
            if any(f.kind == kind for f in new)
        }
        tables[FILES] = spark.createDataFrame(new, found.select("path", "feed_file", "kind", "feed_date").schema).drop("path")
        versions.publish(parts + [versions.write(name, rows, "feed_date") for name, rows in tables.items()])
    if archive and versions.latest()[1]:
        _archive(spark, delivered_files(spark, folder).join(versions.read()[FILES], "feed_file", "left_semi"), archive)
    return len(new)


def _archive(spark: SparkSession, files: DataFrame, archive: str) -> None:
    """Move landed files out of the way, on whatever file system they are."""
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    target = path_of(archive)
    system = target.getFileSystem(spark._jsc.hadoopConfiguration())
    system.mkdirs(target)
    for path, name in files.select("path", "feed_file").collect():
        if not system.rename(path_of(path), path_of(target, name)):
            raise OSError(f"{path} can't be moved to {archive}")


def landed_feed_tables(versions: VersionedTables, snapshots: str) -> FeedTables:
    """The landed feeds as inputs of the daily runs, with the snapshot tables in folder ``snapshots``."""
    feeds = versions.read()
    clients, accounts, cards = (read_table(versions.spark, snapshots, name) for name in (CLIENTS, ACCOUNTS, CARDS))
    return FeedTables(feeds[TRANSACTIONS], feeds[TERMINALS], feeds[BLACKLIST], clients, accounts, cards)


def landed_rows(versions: VersionedTables) -> DataFrame:
    """Every landed row as a list of its cells, in the order of its file's columns."""
    tables, parts = versions.read(), []
    for kind, name in FEEDS.items():
        if name in tables:
            cells = F.array(*[F.col(c).cast("string") for c in FILE_COLUMNS[kind]])
            parts.append(tables[name].select("feed_file", F.lit(kind).alias("kind"), "feed_date", cells.alias("cells")))
    rows = versions.spark.createDataFrame([], "feed_file string, kind string, feed_date date, cells array<string>")
    for part in parts:
        rows = rows.unionByName(part)
    return rows
