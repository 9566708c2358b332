"""Event-time interval summaries with a watermark, as a stream and as an
exact batch replay of that stream.

Streaming form: ``withWatermark`` on the trade time plus a windowed
aggregation; Spark drops a trade whose window ended at or before the
watermark in force when its micro-batch started, where the watermark is
the greatest trade time seen so far minus the delay. Open windows are written
as they grow, so the last ones are there when the stream ends.

Replay form: the same rule evaluated over landed records, with one
micro-batch per arrival interval. The watermark before each arrival
interval is a running maximum over a per-interval table (one row per
interval of the data period, independent of volume), joined back to the
trades; then kept trades are aggregated per window and symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstream.functions.timecols import MS_PER_HOUR, floor_ms, ms_timestamp, unit_index
from tickstream.operators.parallel import materialize
from tickstream.sinks.changes import latest_rows, write_changes

WINDOW_KEYS = ["window_start", "symbol"]


def window_aggs() -> list:
    """Measures of an event-time window summary."""
    return [
        F.count(F.lit(1)).alias("n_trades"),
        F.sum("volume").alias("volume_total"),
        F.sum(F.col("price") * F.col("volume")).alias("price_total"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
    ]


def start_event_time_summary(
    decoded: DataFrame,
    path: str,
    checkpoint: str,
    width_ms: int = 60_000,
    delay_ms: int = 10_000,
    trigger: dict | None = None,
):
    """Starts event-time summaries over a stream of decoded records that holds each
    once (see :mod:`tickstream.streaming.decoded`). Spark forgets a window once the
    watermark passes its end. Returns the streaming query."""

    def write(changed: DataFrame, epoch: int) -> None:
        write_changes(changed, path, epoch, "symbol")

    trades = decoded.where("reason IS NULL").withColumn("event_ts", F.timestamp_millis("ts_ms"))
    trades = trades.withWatermark("event_ts", f"{delay_ms} milliseconds")
    windows = trades.groupBy(F.window("event_ts", f"{width_ms} milliseconds"), "symbol").agg(*window_aggs())
    windows = windows.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *windows.columns[1:])
    return (
        windows.writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 second"})).start()
    )


def read_event_time_summary(spark: SparkSession, path: str) -> DataFrame:
    """All windows as they now stand, the open ones included."""
    return latest_rows(spark.read.parquet(path), WINDOW_KEYS)


def with_watermark_replay(
    trades: DataFrame, width_ms: int = 60_000, delay_ms: int = 10_000, batch_ms: int = 1_000
) -> DataFrame:
    """Trades with ``window_ms``, the watermark before their arrival batch
    (``watermark_ms``, null before any data) and ``dropped``."""
    t = trades.select("symbol", "price", "volume", "ts_ms", "arrival_ms").withColumn(
        "arrival_batch", unit_index("arrival_ms", batch_ms)
    )
    return _with_watermark(materialize(t.withColumn("window_ms", floor_ms("ts_ms", width_ms))), width_ms, delay_ms, batch_ms)


def _with_watermark(t: DataFrame, width_ms: int, delay_ms: int, batch_ms: int) -> DataFrame:
    """Adds ``watermark_ms`` and ``dropped`` to rows that have an ``arrival_batch``, a
    ``window_ms`` and their greatest trade time ``ts_ms``. Reads ``t`` several times."""
    hour = unit_index(F.col("arrival_batch") * batch_ms, MS_PER_HOUR)
    per_batch = t.groupBy("arrival_batch").agg(F.max("ts_ms").alias("greatest")).withColumn("hour", hour)
    # The maximum of all hours before, over one row per hour, and of the same hour's batches before.
    hours = per_batch.groupBy("hour").agg(F.max("greatest").alias("greatest"))
    hours_before = Window.partitionBy(F.lit(0)).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("hour", F.max("greatest").over(hours_before).alias("before"))
    batches_before = Window.partitionBy("hour").orderBy("arrival_batch").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.withColumn("greatest", F.max("greatest").over(batches_before)).join(hours, "hour").select(
        "arrival_batch", (F.greatest("greatest", "before") - F.lit(delay_ms)).alias("watermark_ms")
    )
    dropped = F.coalesce(F.col("window_ms") + F.lit(width_ms) <= F.col("watermark_ms"), F.lit(False))
    return t.join(marks, "arrival_batch").withColumn("dropped", dropped)


def interval_summary_event(
    trades: DataFrame, width_ms: int = 60_000, delay_ms: int = 10_000, batch_ms: int = 1_000
) -> DataFrame:
    """Event-time window summaries of the trades the watermark keeps."""
    marked = with_watermark_replay(trades, width_ms, delay_ms, batch_ms)
    agg = marked.where(~F.col("dropped")).groupBy("window_ms", "symbol").agg(*window_aggs())
    return agg.select(
        ms_timestamp("window_ms").alias("window_start"),
        ms_timestamp(F.col("window_ms") + F.lit(width_ms)).alias("window_end"),
        "symbol", "n_trades", "volume_total", "price_total", "price_min", "price_max",
    )


def late_drop_report(
    trades: DataFrame, width_ms: int = 60_000, delay_ms: int = 10_000, batch_ms: int = 1_000
) -> DataFrame:
    """Per symbol: trades, trades dropped as late and the worst lateness.

    A symbol's trades of one window that arrive in one batch are dropped or kept
    together, so they are counted first and go on as one row."""
    keys = [unit_index("arrival_ms", batch_ms).alias("arrival_batch"), floor_ms("ts_ms", width_ms).alias("window_ms")]
    counts = trades.groupBy(*keys, "symbol").agg(F.count(F.lit(1)).alias("n"), F.max("ts_ms").alias("ts_ms"))
    marked = _with_watermark(materialize(counts), width_ms, delay_ms, batch_ms)
    late_by = F.col("watermark_ms") - (F.col("window_ms") + F.lit(width_ms))
    return marked.groupBy("symbol").agg(
        F.sum("n").alias("n_trades"),
        F.coalesce(F.sum(F.when(F.col("dropped"), F.col("n"))), F.lit(0)).alias("n_dropped"),
        F.max(F.when(F.col("dropped"), late_by)).alias("max_late_ms"),
    )
