"""Feed frames to topic records as a stream.

Each micro-batch of landed frames is decoded and exploded (no shuffle: a
frame's trades stay in the task that read it), valid watchlist trades are
published as numbered records, bad frames and bad trades are set aside, and the
per-frame counts are reported. All outputs are partitioned by the micro-batch id
and replaced on replay, so a restart never duplicates them. Each micro-batch's
totals are among the query's progress figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.operators import frames as FR
from tickstream.sinks import tables as W
from tickstream.sinks.topic import number_more_records

#: Name of the observed figures in a query's progress.
INGEST_METRICS = "ingest"
#: Frames, or offsets of each partition, whose rows share an output file.
FILE_SPAN = 100_000


class FeedToTopicWriter:
    def __init__(self, watchlist: DataFrame, out_dir: str, topic: str = "stock-trades") -> None:
        self.watchlist = watchlist
        self.out_dir = out_dir.rstrip("/")
        self.topic = topic

    def __call__(self, units: DataFrame, epoch: int) -> None:
        units = units.persist()
        try:
            records = FR.topic_records(units, self.watchlist, ("received_at",))
            records = records.withColumn("topic", F.lit(self.topic)).withColumnRenamed("received_at", "timestamp")
            numbered = number_more_records(records, ["timestamp", "frame_seq", "pos"], self._sent_before(epoch))
            outputs = {
                "topic": numbered.withColumn("timestampType", F.lit(0)),
                "sent": numbered.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n")),
                "quarantine": FR.bad_units(units),
                "ingest_counts": FR.unit_counts(units, self.watchlist),
            }
            counters = {"topic": "offset", "sent": "partition", "quarantine": "frame_seq", "ingest_counts": "frame_seq"}
            for name, df in outputs.items():
                tag = F.lit(epoch).cast("bigint").alias("epoch")
                slot = F.floor(F.col(counters[name]) / FILE_SPAN).alias("_slot")
                W.replace_partitions(df.select("*", tag, slot), f"{self.out_dir}/{name}", ["epoch"], spread_by=["_slot"])
        finally:
            units.unpersist()

    def _sent_before(self, epoch: int) -> DataFrame | None:
        """How many records earlier micro-batches sent."""
        spark = self.watchlist.sparkSession
        if not epoch or not W.path_exists(spark, f"{self.out_dir}/sent"):
            return None
        sent = spark.read.schema("topic string, partition int, n bigint, epoch bigint").parquet(f"{self.out_dir}/sent")
        return sent.where(F.col("epoch") < epoch)


def observed_units(frames: DataFrame, watchlist: DataFrame) -> DataFrame:
    """What ``frames`` hold (see :func:`tickstream.operators.frames.frame_units`),
    counted on the way: ``frames``, valid ``trades``, and those ``forwarded``."""
    subscribed = watchlist.select(F.col("symbol").alias("w_symbol")).distinct()
    units = FR.frame_units(frames).join(subscribed, F.col("symbol") == F.col("w_symbol"), "left")
    counts = {
        "frames": F.coalesce(F.col("pos"), F.lit(0)) == 0,
        "trades": F.col("pos").isNotNull() & F.col("reason").isNull(),
        "forwarded": F.col("w_symbol").isNotNull(),
    }
    return units.observe(INGEST_METRICS, *[F.count_if(c).alias(name) for name, c in counts.items()]).drop("w_symbol")


def start_feed_to_topic(
    frames: DataFrame,
    watchlist: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    topic: str = "stock-trades",
):
    """Start publishing a stream of landed frames as topic records under
    ``out_dir/topic`` (with ``out_dir/quarantine`` and ``out_dir/ingest_counts``).
    Records arrive when their frame did."""
    return (
        observed_units(frames, watchlist).writeStream.foreachBatch(FeedToTopicWriter(watchlist, out_dir, topic))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )
