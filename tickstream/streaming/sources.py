"""Streaming sources: topic records and feed frames.

The file form of a topic is a folder of Parquet files with the record
columns; a broker topic is read with Spark's Kafka source when its package
is on the classpath (not available in every environment). Both give the same
columns, so the jobs are written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.sources.tables import FEED_FRAMES_DDL, TRADE_RECORDS_DDL


def _stream_path(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """A file stream needs a folder: a single landed file is read as a
    glob in its parent folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        parent = hpath.getParent().toString()
        name = hpath.getName()
        # A one-file glob: the source lists the folder and keeps that file.
        return f"{parent}/{name[:-1]}[{name[-1]}]", {"basePath": parent}
    return path, {}


def topic_file_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Topic records landed as Parquet files under ``path``, as a stream."""
    reader = spark.readStream.schema(TRADE_RECORDS_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path, options = _stream_path(spark, path)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.parquet(path)


def kafka_topic_stream(spark: SparkSession, bootstrap: str, topics: list[str], **options: str) -> DataFrame:
    """Topic records from a broker (needs the Spark Kafka package)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", ",".join(topics))
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
        "timestampType",
    )


def frame_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed frames under ``path``, as a stream."""
    reader = spark.readStream.schema(FEED_FRAMES_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path, options = _stream_path(spark, path)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.parquet(path)
