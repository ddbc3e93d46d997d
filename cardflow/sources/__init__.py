"""Readers and writers: Parquet tables, delimited feed files, spreadsheets, state folders."""

from cardflow.sources.tables import FeedTables, read_feed_tables

__all__ = ["FeedTables", "read_feed_tables"]
