"""Live summary: the twelve measures per arrival interval (one second by
default) and symbol, written as nested documents to the live view.

The live view itself is the state. A micro-batch adds its trades to what earlier
ones wrote for the same intervals and symbols and writes the documents that
changed, so a trade that comes late corrects its own second, and a restart or a
replay adds nothing. No measures are kept in memory, however long the history. Bad
records are grouped apart and set aside.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions import measures as M
from tickstream.functions.timecols import unit_index
from tickstream.sinks import tables as W
from tickstream.sinks.changes import latest_rows, write_changes
from tickstream.streaming.decoded import IDENTITY, set_aside_bad

KEYS = ["batch_id", "symbol"]
DOC_COLUMNS = [*KEYS, "volume", "price", "timestamp", "numberOfTrades", "created_at"]
LIVE_DOC_DDL = (
    "symbol string, volume struct<total:double,min:double,max:double,avg:double>, "
    "price struct<total:double,min:double,max:double,avg:double>, "
    "timestamp struct<last:bigint,first:bigint,avg:bigint>, numberOfTrades bigint, "
    "created_at bigint, batch_id bigint, epoch bigint"
)
#: With each document: what its mean trade time, rounded down, leaves of the exact sum.
REST = "ts_rest"


class LiveSummaryWriter:
    """Adds the partial summaries of a micro-batch to the live view's documents,
    writes those that changed with one ``created_at``, and sets bad records aside.

    ``layout="batch_id"`` gives one folder per arrival interval, for a running job.
    ``layout="epoch"`` gives one per micro-batch, so that replaying a long history
    writes a few files instead of one folder for every second.
    """

    def __init__(self, view_path: str, quarantine_path: str, layout: str = "batch_id") -> None:
        self.view_path = view_path
        self.quarantine_path = quarantine_path
        self.partition_by = [] if layout == "epoch" else [layout]

    def __call__(self, arrived: DataFrame, epoch: int) -> None:
        # The first micro-batch may bring a long history. Its documents are written as
        # they are worked out; only later ones are looked at more than once.
        valid, bad = arrived.where("bad IS NULL").drop("bad"), arrived.where("bad IS NOT NULL").select("bad.*").persist()
        if epoch > 0:
            valid = valid.persist()
        try:
            if epoch == 0 or not valid.isEmpty():
                rest = F.when(F.col("n") > 1, F.expr("cast(pmod(ts_sum, n) as bigint)")).otherwise(0)
                changed, keys = self._with_earlier(valid, epoch).withColumn(REST, rest), [*KEYS, REST]
                docs = M.nest_document(M.finish_summary(changed, keys), keys, F.lit(int(time.time() * 1000)))
                spread_by = "batch_id" if self.partition_by else None
                write_changes(docs.select(*DOC_COLUMNS, REST), self.view_path, epoch, spread_by, self.partition_by)
            if not bad.isEmpty():
                set_aside_bad(bad, self.quarantine_path, epoch)
        finally:
            bad.unpersist()
            valid.unpersist()

    def _with_earlier(self, arrived: DataFrame, epoch: int) -> DataFrame:
        """``arrived`` merged with what micro-batches before ``epoch`` wrote for its keys."""
        spark = arrived.sparkSession
        if epoch == 0 or not W.has_partitions(spark, self.view_path):
            return arrived
        schema = f"{LIVE_DOC_DDL}, {REST} bigint"
        if self.partition_by:
            intervals = [row[0] for row in arrived.select("batch_id").distinct().toLocalIterator()]
            written = W.read_partitions(spark, self.view_path, "batch_id", intervals, schema)
            if written is None:
                return arrived
        else:
            written = spark.read.schema(schema).parquet(self.view_path)
        earlier = latest_rows(written.where(F.col("epoch") < epoch), KEYS).join(arrived.select(*KEYS), KEYS, "left_semi")
        exact = (F.col("ts_sum") + F.col(REST)).cast(M.EXACT_SUM_TYPE)
        earlier = M.document_partials(earlier, [*KEYS, REST]).withColumn("ts_sum", exact).drop(REST)
        return M.merge_summaries(arrived.unionByName(earlier), KEYS)


def start_live_summary(
    decoded: DataFrame,
    view_path: str,
    checkpoint: str,
    interval_ms: int = 1_000,
    trigger: dict | None = None,
    layout: str = "batch_id",
):
    """Starts the live summary over a stream of decoded records (see
    :mod:`tickstream.streaming.decoded`) that holds each record once.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: a
    processing-time trigger of the interval). Returns the streaming query.
    """
    writer = LiveSummaryWriter(view_path, f"{view_path}_quarantine", layout)
    bad = F.when(F.col("reason").isNotNull(), F.struct(*IDENTITY, "raw", "reason", "arrival_ms"))
    keys = [unit_index("arrival_ms", interval_ms).alias("batch_id"), "symbol", bad.alias("bad")]
    return (
        decoded.writeStream.outputMode("update")
        .foreachBatch(lambda arrived, epoch: writer(arrived.groupBy(*keys).agg(*M.partial_aggs()), epoch))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": f"{interval_ms} milliseconds"}))
        .start()
    )


def read_live_view(spark: SparkSession, view_path: str) -> DataFrame:
    """The live view's current documents, whichever layout wrote it."""
    return latest_rows(spark.read.schema(LIVE_DOC_DDL).parquet(view_path), KEYS).select(*DOC_COLUMNS)


def next_epoch(spark: SparkSession, view_path: str) -> int:
    """The number above those of all micro-batches that wrote to the live view."""
    W.make_folder(spark, view_path)
    last = spark.read.schema(LIVE_DOC_DDL).parquet(view_path).agg(F.max("epoch")).first()[0]
    return 0 if last is None else last + 1


def corrected_documents(spark: SparkSession, view_path: str, since_epoch: int) -> DataFrame:
    """The documents that micro-batches from ``since_epoch`` on wrote, as they now
    stand. ``n_before`` is the number of trades each had before, 0 when it is new."""
    changes = spark.read.schema(LIVE_DOC_DDL).parquet(view_path)
    before = latest_rows(changes.where(F.col("epoch") < since_epoch), KEYS)
    before = before.select(*KEYS, F.col("numberOfTrades").alias("n_before"))
    now = latest_rows(changes.where(F.col("epoch") >= since_epoch), KEYS).join(before, KEYS, "left")
    n_before = F.coalesce("n_before", F.lit(0)).cast("bigint").alias("n_before")
    return now.select(*DOC_COLUMNS[:-1], n_before, DOC_COLUMNS[-1])
