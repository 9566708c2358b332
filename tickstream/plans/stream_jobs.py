"""Streaming jobs: live summary, archive, change feed, fan-out, running
totals, and event-time replays.

The registered jobs replay the landed topic records through the real
streaming queries (file source, checkpoints, ``availableNow`` trigger) into
a fresh folder under the session's checkpoint root, then read the written
result back.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstream.functions import measures as M
from tickstream.functions.timecols import unit_index
from tickstream.operators import records as R
from tickstream.operators import summary as S
from tickstream.plans.archive_jobs import run_batch_summary
from tickstream.session import new_work_dir
from tickstream.sinks import tables as W
from tickstream.sources import tables as T
from tickstream.streaming import archive as AS
from tickstream.streaming import change_feed as CF
from tickstream.streaming import decoded as DC
from tickstream.streaming import event_time as ET
from tickstream.streaming import live as LV
from tickstream.streaming import running as RT
from tickstream.streaming.feed import start_feed_to_topic
from tickstream.streaming.sources import frame_file_stream, topic_file_stream


#: Landed files that one micro-batch takes in at most.
FILES_PER_TRIGGER = 256


def _records_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_file_stream(spark, T.table_path(tables_dir, T.TRADE_RECORDS), FILES_PER_TRIGGER)


DRAIN = {"availableNow": True}


def live_summary(spark: SparkSession, tables_dir: str, interval_ms: int = 1_000) -> DataFrame:
    """Per-second arrival-batch summaries written to the live view."""
    return LV.read_live_view(spark, _write_live_view(spark, tables_dir, interval_ms))


def _write_live_view(spark: SparkSession, tables_dir: str, interval_ms: int = 1_000) -> str:
    out = new_work_dir(spark, "live_summary")
    _run_live_summary(spark, _records_stream(spark, tables_dir), out, interval_ms)
    return f"{out}/view"


def _run_live_summary(spark: SparkSession, records: DataFrame, root: str, interval_ms: int) -> None:
    """Takes what is new in a stream of records into the live view under ``root``."""
    decoded = f"{root}/decoded"
    DC.start_decoding(records, decoded, f"{root}/decoding_checkpoint", DRAIN).awaitTermination()
    LV.start_live_summary(
        DC.decoded_stream(spark, decoded), f"{root}/view", f"{root}/checkpoint", interval_ms, DRAIN, "epoch"
    ).awaitTermination()


def topic_to_archive(spark: SparkSession, tables_dir: str, folder_ms: int = AS.BACKLOG_FOLDER_MS) -> DataFrame:
    """Valid trades appended to the CSV archive, read back."""
    out = new_work_dir(spark, "topic_to_archive")
    DC.start_decoding(_records_stream(spark, tables_dir), f"{out}/decoded", f"{out}/decoding", DRAIN).awaitTermination()
    AS.start_archive(
        spark, f"{out}/decoded", f"{out}/archive", f"{out}/checkpoint", folder_ms, trigger=DRAIN
    ).awaitTermination()
    return AS.read_archive(spark, f"{out}/archive")


def summary_change_feed(spark: SparkSession, tables_dir: str, after_batch_id: int | None = None) -> DataFrame:
    """Every live-view document as the change-feed follower sent it."""
    view = _write_live_view(spark, tables_dir)
    CF.run_change_feed(spark, view, f"{view}_feed", f"{view}_feed_checkpoint", after_batch_id).awaitTermination()
    return CF.read_change_feed(spark, f"{view}_feed")


def correct_live_view(spark: SparkSession, records: DataFrame, root: str, interval_ms: int = 1_000) -> DataFrame:
    """Takes what is new in a stream of records into the live view under ``root``
    and sends the documents that this changed to the view's followers. Returns these
    documents (see :func:`tickstream.streaming.live.corrected_documents`).

    The stream goes on where the last call stopped, so a topic added to it corrects
    the seconds in which its trades arrived, and records taken in before change and
    send nothing. Bad records are set aside."""
    view = f"{root}/view"
    since = LV.next_epoch(spark, view)
    _run_live_summary(spark, records, root, interval_ms)
    CF.run_change_feed(spark, view, f"{root}/feed", f"{root}/feed_checkpoint").awaitTermination()
    return LV.corrected_documents(spark, view, since)


def run_stream_fanout(
    spark: SparkSession,
    records: DataFrame,
    out_dir: str,
    live_interval_ms: int = 1_000,
    archive_folder_ms: int | None = None,
    bounded: bool = True,
):
    """Drives the live summary and the archive from one record stream under
    ``out_dir``. Records are read and decoded once, by the first of three queries;
    the live summary and the archive follow it, each with its own trigger interval
    and checkpoint, so that either can stop and go on alone. With ``bounded`` all
    drain the input and finish. Returns the three queries."""
    decoded = f"{out_dir}/decoded"
    once = DRAIN if bounded else None
    folder_ms = archive_folder_ms or (AS.BACKLOG_FOLDER_MS if bounded else 10_000)
    decoding = DC.start_decoding(records, decoded, f"{out_dir}/decoding_checkpoint", once)
    if bounded:
        decoding.awaitTermination()
    live = LV.start_live_summary(
        DC.decoded_stream(spark, decoded), f"{out_dir}/view", f"{out_dir}/live_checkpoint", live_interval_ms, once,
        "epoch" if bounded else "batch_id",
    )
    archive = AS.start_archive(
        spark, decoded, f"{out_dir}/archive", f"{out_dir}/archive_checkpoint", folder_ms, trigger=once
    )
    if bounded:
        live.awaitTermination()
        archive.awaitTermination()
    return decoding, live, archive


def stream_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, trades seen by the live view and by the archive."""
    out = new_work_dir(spark, "fanout")
    run_stream_fanout(spark, _records_stream(spark, tables_dir), out)
    live = LV.read_live_view(spark, f"{out}/view").groupBy("symbol").agg(
        F.sum("numberOfTrades").cast("bigint").alias("live_trades")
    )
    archived = AS.read_archive(spark, f"{out}/archive").groupBy("symbol").agg(
        F.count(F.lit(1)).alias("archived_trades")
    )
    return live.join(archived, "symbol", "full").select(
        "symbol",
        F.coalesce("live_trades", F.lit(0)).cast("bigint").alias("live_trades"),
        F.coalesce("archived_trades", F.lit(0)).cast("bigint").alias("archived_trades"),
    )


def reconcile(live_docs: DataFrame, batch_docs: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Merge live documents per symbol and compare with batch documents."""
    live = live_docs.groupBy("symbol").agg(
        F.sum("numberOfTrades").cast("bigint").alias("live_n"),
        F.sum("volume.total").alias("live_volume_total"),
        F.sum("price.total").alias("live_price_total"),
        F.min("volume.min").alias("l_vmin"),
        F.max("volume.max").alias("l_vmax"),
        F.min("price.min").alias("l_pmin"),
        F.max("price.max").alias("l_pmax"),
        F.min("timestamp.first").alias("l_first"),
        F.max("timestamp.last").alias("l_last"),
    )
    batch = batch_docs.select(
        "symbol",
        F.col("numberOfTrades").cast("bigint").alias("batch_n"),
        F.col("volume.total").alias("batch_volume_total"),
        F.col("price.total").alias("batch_price_total"),
        F.col("volume.min").alias("b_vmin"),
        F.col("volume.max").alias("b_vmax"),
        F.col("price.min").alias("b_pmin"),
        F.col("price.max").alias("b_pmax"),
        F.col("timestamp.first").alias("b_first"),
        F.col("timestamp.last").alias("b_last"),
    )
    j = live.join(batch, "symbol", "full")

    def close(a: str, b: str):
        return F.abs(F.col(a) - F.col(b)) <= F.lit(rel_tol) * F.greatest(
            F.abs(F.col(a)), F.abs(F.col(b)), F.lit(1e-300)
        )

    same = (
        (F.col("live_n") == F.col("batch_n"))
        & close("live_volume_total", "batch_volume_total")
        & close("live_price_total", "batch_price_total")
        & (F.col("l_vmin") == F.col("b_vmin"))
        & (F.col("l_vmax") == F.col("b_vmax"))
        & (F.col("l_pmin") == F.col("b_pmin"))
        & (F.col("l_pmax") == F.col("b_pmax"))
        & (F.col("l_first") == F.col("b_first"))
        & (F.col("l_last") == F.col("b_last"))
    )
    return j.select(
        "symbol",
        "live_n",
        "batch_n",
        "live_volume_total",
        "batch_volume_total",
        "live_price_total",
        "batch_price_total",
        F.coalesce(same, F.lit(False)).alias("matches"),
    )


def live_batch_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live view merged per symbol against the batch summary of the archive
    written from the same records."""
    out = new_work_dir(spark, "reconcile")
    run_stream_fanout(spark, _records_stream(spark, tables_dir), out)
    run_batch_summary(spark, f"{out}/archive", f"{out}/batch_view", "reconcile")
    batch_docs = spark.read.parquet(f"{out}/batch_view").where(F.col("run_id") == "reconcile")
    return reconcile(LV.read_live_view(spark, f"{out}/view"), batch_docs)


def running_symbol_totals(spark: SparkSession, tables_dir: str, interval_ms: int = 1_000) -> DataFrame:
    """Running per-symbol totals after every arrival second."""
    return RT.running_totals(live_summary(spark, tables_dir, interval_ms))


def run_feed_to_views(spark: SparkSession, frames: DataFrame, watchlist: DataFrame, out_dir: str) -> None:
    """Drain a stream of landed feed frames through the whole chain under
    ``out_dir``: topic records, then the live view and the archive, then run
    ``chain`` of the batch view. Every stage has its own checkpoint, so running
    this again after a fault or with more frames goes on where each stopped."""
    start_feed_to_topic(
        frames, watchlist, f"{out_dir}/feed", f"{out_dir}/feed_checkpoint", {"availableNow": True}
    ).awaitTermination()
    run_stream_fanout(spark, topic_file_stream(spark, f"{out_dir}/feed/topic", FILES_PER_TRIGGER), out_dir)
    run_batch_summary(spark, f"{out_dir}/archive", f"{out_dir}/batch_view", "chain")


def stage_totals(live_docs: DataFrame, batch_docs: DataFrame) -> DataFrame:
    """Per symbol the measures of the batch view, with the number of its live
    documents and of the trades in these."""
    live = live_docs.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("live_docs"), F.sum("numberOfTrades").cast("bigint").alias("live_trades")
    )
    return M.flatten_document(batch_docs).join(live, "symbol", "full").select(
        "symbol", *M.SUMMARY_COLUMNS, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in live.columns[1:]]
    )


def feed_to_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole chain on landed frames: per symbol, what its views hold."""
    out = new_work_dir(spark, "feed_to_views")
    frames = frame_file_stream(spark, T.table_path(tables_dir, T.FEED_FRAMES), FILES_PER_TRIGGER)
    run_feed_to_views(spark, frames, T.watchlist(spark, tables_dir), out)
    return stage_totals(LV.read_live_view(spark, f"{out}/view"), spark.read.parquet(f"{out}/batch_view"))


def interval_summary_event(
    spark: SparkSession, tables_dir: str, width_ms: int = 60_000, delay_ms: int = 10_000
) -> DataFrame:
    """Event-time window summaries keeping only trades the watermark allows."""
    trades = R.valid_trades(T.trade_records(spark, tables_dir))
    return ET.interval_summary_event(trades, width_ms, delay_ms)


def late_drop_report(spark: SparkSession, tables_dir: str, width_ms: int = 60_000, delay_ms: int = 10_000) -> DataFrame:
    """Per symbol, trades an event-time summary drops as too late."""
    trades = R.valid_trades(T.trade_records(spark, tables_dir))
    return ET.late_drop_report(trades, width_ms, delay_ms)


def stream_preview(spark: SparkSession, tables_dir: str, batch_ms: int = 10_000, rows: int = 10) -> DataFrame:
    """Up to ten trades of each ten-second arrival batch.

    The rank filter lets Spark insert a per-task group limit before the
    shuffle, so each task sends at most ``rows`` rows per batch.
    """
    trades = R.valid_trades(T.trade_records(spark, tables_dir)).withColumn(
        "batch_id", unit_index("arrival_ms", batch_ms)
    )
    w = Window.partitionBy("batch_id").orderBy("arrival_ms", "topic", "partition", "offset")
    return (
        trades.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= rows)
        .select("batch_id", "price", "symbol", "ts_ms", "volume")
    )


def apply_daily_increment(partials_root: str, ledger_root: str, new_trades: DataFrame, input_tag: str) -> bool:
    """Upsert the daily partials of ``new_trades`` into the partials table
    unless the input ``input_tag`` is already in it. Returns whether it was
    applied.

    The ledger first notes which version of the table the input goes into. It
    counts as applied if that version was committed and no later note claims
    the same one. So a job killed anywhere between the two writes can be rerun.
    """
    spark = new_trades.sparkSession
    committed = W.committed_versions(spark, partials_root)
    ledger = W.read_current(spark, ledger_root)
    if ledger is not None:
        owners = ledger.groupBy("version").agg(F.max_by("input_tag", "noted_at").alias("input_tag"))
        if not owners.where((F.col("input_tag") == input_tag) & F.col("version").isin(committed)).isEmpty():
            return False
    target = (committed[-1] if committed else 0) + 1
    note = spark.createDataFrame([(input_tag, target, time.time_ns())], "input_tag string, version long, noted_at long")
    W.write_version(note if ledger is None else ledger.unionByName(note), ledger_root)

    def merge(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return M.merge_summaries(existing.unionByName(incoming), ["symbol", "trade_date"])

    W.upsert(S.daily_partials(new_trades), partials_root, ["symbol", "trade_date"], merge=merge)
    return True


def finished_daily(partials: DataFrame) -> DataFrame:
    finished = M.finish_summary(partials, ["symbol", "trade_date"])
    return finished.select(
        "symbol", "trade_date", "n_trades", "volume_total", "price_total", "price_min", "price_max",
        "ts_first", "ts_last", "ts_avg",
    )


def incremental_daily_summary(spark: SparkSession, tables_dir: str, cutoff: str = "2025-11-10") -> DataFrame:
    """A daily partials table built from records that arrived before the
    cutoff, with the later records merged in incrementally (applied twice
    to show the rerun changes nothing), finished into daily summaries."""
    out = new_work_dir(spark, "incremental_daily")
    trades = R.valid_trades(T.trade_records(spark, tables_dir))
    cutoff_ms = F.unix_millis(F.to_timestamp(F.lit(cutoff)))
    before = trades.where(F.col("arrival_ms") < cutoff_ms)
    after = trades.where(F.col("arrival_ms") >= cutoff_ms)
    W.write_version(S.daily_partials(before), f"{out}/partials")
    tag = f"arrival>={cutoff}"
    apply_daily_increment(f"{out}/partials", f"{out}/ledger", after, tag)
    apply_daily_increment(f"{out}/partials", f"{out}/ledger", after, tag)
    return finished_daily(W.read_current(spark, f"{out}/partials"))

