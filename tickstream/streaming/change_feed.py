"""Change feed over the live view: every summary document as it now stands.

The follower reads the live view's files as a file stream. When a second is
completed or corrected, its document is written again; the follower hands on the
newer one, which replaces the one sent before. So what was sent always ends up
equal to the view, with one document per second and symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.sinks.changes import latest_rows, write_changes
from tickstream.streaming.live import DOC_COLUMNS, KEYS, LIVE_DOC_DDL


def follow_live_view(spark: SparkSession, view_path: str, after_batch_id: int | None = None) -> DataFrame:
    """Stream of all documents written to the live view with ``batch_id`` above
    ``after_batch_id`` (all when it is ``None``), corrections included. ``epoch``
    tells which of two is the newer one."""
    # A replay replaces files, and what they held comes again in the new ones.
    reader = spark.readStream.schema(LIVE_DOC_DDL).option("basePath", view_path).option("ignoreMissingFiles", "true")
    docs = reader.parquet(view_path)
    return docs if after_batch_id is None else docs.where(F.col("batch_id") > after_batch_id)


def run_change_feed(
    spark: SparkSession,
    view_path: str,
    sink_path: str,
    checkpoint: str,
    after_batch_id: int | None = None,
    trigger: dict | None = None,
):
    """Sends the change feed to a Parquet sink. With the default trigger the
    follower drains what is there and stops; rerun to resume."""

    def emit(docs: DataFrame, epoch: int) -> None:
        # Files of several micro-batches can come together, and one of them twice after a replay.
        newest = latest_rows(docs, KEYS).groupBy(*KEYS).agg(
            F.max_by(F.struct(*DOC_COLUMNS[2:]), "created_at").alias("doc")
        )
        write_changes(newest.select(*KEYS, "doc.*"), sink_path, epoch, "batch_id")

    return (
        follow_live_view(spark, view_path, after_batch_id)
        .writeStream.foreachBatch(emit)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_change_feed(spark: SparkSession, sink_path: str) -> DataFrame:
    """The last document sent for each second and symbol."""
    return latest_rows(spark.read.schema(LIVE_DOC_DDL).parquet(sink_path), KEYS).select(*DOC_COLUMNS)
