"""Archive stream: valid trades appended to the headerless CSV archive.

A folder of the archive covers an interval of arrival time: ten seconds in a
running job, an hour when a long history is replayed, so that it doesn't leave a
tiny file for every ten seconds. All trades of an interval lie in one file (or as
many as asked for), and an interval without trades has no folder. Whenever
records of an interval arrive, its folder is written anew from the table of
decoded records, so a late record, a restart or a replay leaves every trade in
the archive exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.timecols import MS_PER_HOUR, unit_index
from tickstream.sinks import tables as W
from tickstream.streaming.decoded import DECODED_DDL, decoded_stream, set_aside_bad

BACKLOG_FOLDER_MS = MS_PER_HOUR
ARCHIVE_CSV_OPTIONS = {"header": "false", "quote": '"', "escape": '"', "nullValue": ""} | {
    f"ignore{side}WhiteSpace": "false" for side in ("Leading", "Trailing")
}
ARCHIVE_DDL = "price double, symbol string, ts_ms bigint, volume double"


class ArchiveWriter:
    """Writes the archive folders that a micro-batch of decoded records touches."""

    def __init__(self, decoded_path: str, archive_path: str, folder_ms: int, files_per_folder: int = 1) -> None:
        self.decoded_path = decoded_path
        self.archive_path = archive_path
        self.folder_ms = folder_ms
        self.files_per_folder = files_per_folder

    def __call__(self, arrived: DataFrame, epoch: int) -> None:
        folder = unit_index("arrival_ms", self.folder_ms)
        arrived = arrived.withColumn("batch_id", folder)
        valid = arrived.where("reason IS NULL")
        if not valid.isEmpty():
            if epoch > 0:
                hours = [row[0] for row in valid.select("hour").distinct().toLocalIterator()]
                decoded = W.read_partitions(arrived.sparkSession, self.decoded_path, "hour", hours, DECODED_DDL)
                decoded = decoded.where("reason IS NULL").withColumn("batch_id", folder)
                valid = decoded.join(valid.select("batch_id").distinct(), "batch_id", "left_semi")
            slot = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(self.files_per_folder))
            rows = valid.select("batch_id", "price", "symbol", "ts_ms", "volume", slot.alias("_slot"))
            W.replace_partitions(rows, self.archive_path, ["batch_id"], "csv", ARCHIVE_CSV_OPTIONS, spread_by=["_slot"])
        bad = arrived.where("reason IS NOT NULL")
        if not bad.isEmpty():
            set_aside_bad(bad, f"{self.archive_path}_quarantine", epoch)


def start_archive(
    spark: SparkSession,
    decoded_path: str,
    archive_path: str,
    checkpoint: str,
    folder_ms: int = 10_000,
    files_per_folder: int = 1,
    trigger: dict | None = None,
):
    """Starts archiving the valid trades of the decoded records at
    ``decoded_path`` (see :mod:`tickstream.streaming.decoded`). An archive keeps the
    ``folder_ms`` it was begun with. Returns the streaming query."""
    return (
        decoded_stream(spark, decoded_path)
        .writeStream.foreachBatch(ArchiveWriter(decoded_path, archive_path, folder_ms, files_per_folder))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archive read back as typed trades."""
    reader = spark.read.schema(ARCHIVE_DDL)
    for k, v in ARCHIVE_CSV_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.csv(archive_path).select("price", "symbol", "ts_ms", "volume")
