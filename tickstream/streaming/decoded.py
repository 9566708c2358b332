"""Decoded topic records as a stage of their own.

Several jobs can follow one topic. Instead of each reading and decoding every
record, one query decodes them, drops those landed twice, and adds the rest to a
table. The jobs follow that table, each at its own pace and from its own position,
and can go back to it.

The table itself tells which records were seen: copies of a record have its
timestamp, so they can only lie in the same hour's folder. No identities are kept
in memory, however long the history, and a micro-batch that is tried again adds
just what its first attempt did not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.decode import with_trade_decoded
from tickstream.functions.timecols import MS_PER_HOUR, epoch_ms, unit_index
from tickstream.sinks import tables as W

IDENTITY = ["topic", "partition", "offset"]
DECODED_DDL = (
    "topic string, partition int, offset bigint, raw string, price double, symbol string, ts_ms bigint, "
    "volume double, reason string, arrival_ms bigint, hour bigint"
)


def decode_records(records: DataFrame) -> DataFrame:
    """Each record once: identity, trade values, ``arrival_ms``, and for bad ones
    the ``reason`` and ``raw`` text. On a stream, Spark keeps the identities seen
    in its state store. Copies go first, as that also spreads the records of a
    large file over all tasks before they are decoded."""
    return _decoded(records.dropDuplicates(IDENTITY))


def _decoded(records: DataFrame, *more: str) -> DataFrame:
    return with_trade_decoded(records).select(
        *IDENTITY, F.when(F.col("reason").isNotNull(), F.col("value")).alias("raw"),
        "price", "symbol", "ts_ms", "volume", "reason", epoch_ms("timestamp").alias("arrival_ms"), *more,
    )


def add_decoded(records: DataFrame, path: str) -> None:
    """Decodes those of ``records`` that the table at ``path`` lacks and adds them."""
    spark = records.sparkSession
    hour = unit_index(epoch_ms("timestamp"), MS_PER_HOUR).alias("hour")
    # Copies meet in the task that writes their hour, so one shuffle does for both.
    new = records.select(*IDENTITY, "value", "timestamp", hour).repartition("hour").distinct()
    if W.has_partitions(spark, path):
        hours = [row[0] for row in records.select(hour).distinct().toLocalIterator()]
        known = W.read_partitions(spark, path, "hour", hours, DECODED_DDL)
        if known is not None:
            new = new.join(known.select("hour", *IDENTITY), ["hour", *IDENTITY], "left_anti").repartition("hour")
    _decoded(new, "hour").write.mode("append").partitionBy("hour").parquet(path)


def start_decoding(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Starts adding a stream of records to the table of decoded ones at
    ``path``, in a folder per hour of arrival. Returns the streaming query."""
    return (
        records.writeStream.foreachBatch(lambda landed, epoch: add_decoded(landed, path))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 second"})).start()
    )


def decoded_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 10_000) -> DataFrame:
    """The decoded records at ``path`` as a stream. The decoding query may start
    later than its followers."""
    W.make_folder(spark, path)
    reader = spark.readStream.schema(DECODED_DDL).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def set_aside_bad(bad: DataFrame, quarantine_path: str, epoch: int) -> None:
    """Writes the bad records of micro-batch ``epoch``, in place of what an
    earlier attempt at it set aside."""
    columns = [*IDENTITY, "raw", "reason", "arrival_ms"]
    tagged = bad.select(*columns, F.lit(epoch).cast("bigint").alias("epoch"), F.col("offset").alias("_slot"))
    W.replace_partitions(tagged, quarantine_path, ["epoch"], spread_by=["_slot"])
