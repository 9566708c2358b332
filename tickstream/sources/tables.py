"""Readers for the landed tables the jobs consume.

Each table lives at ``<tables_dir>/<name>.parquet`` (a file or a folder of
Parquet files). Readers only name the table; the projections and filters of
the job that uses them are pushed into the Parquet scan by Catalyst, so a job
that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRADE_RECORDS = "trade_records"
FEED_FRAMES = "feed_frames"
ARCHIVE_LINES = "archive_lines"
SUMMARY_DOCS = "summary_docs"
WATCHLIST = "watchlist"

TRADE_RECORDS_DDL = (
    "topic string, partition int, offset bigint, key string, value string, "
    "timestamp timestamp, timestampType int"
)
FEED_FRAMES_DDL = "frame_seq bigint, received_at timestamp, value string"
ARCHIVE_LINES_DDL = "path string, line_no int, value string"
WATCHLIST_DDL = "symbol string, asset_class string, subscribed_at timestamp"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def trade_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records: ``topic, partition, offset, key, value, timestamp``."""
    return read_table(spark, tables_dir, TRADE_RECORDS)


def feed_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed frames: ``frame_seq, received_at, value``."""
    return read_table(spark, tables_dir, FEED_FRAMES)


def archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV archive as lines: ``path, line_no, value``."""
    return read_table(spark, tables_dir, ARCHIVE_LINES)


def summary_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary documents found in the legacy document store."""
    return read_table(spark, tables_dir, SUMMARY_DOCS)


def watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribed symbols with their asset class."""
    return read_table(spark, tables_dir, WATCHLIST)
