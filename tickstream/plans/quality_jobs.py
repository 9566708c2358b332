"""Cross-source data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators import archive as AR
from tickstream.operators import frames as FR
from tickstream.operators import quality as Q
from tickstream.operators import records as R
from tickstream.operators.analytics import flat_snapshot, latest_trade_snapshot, merge_snapshots
from tickstream.session import new_work_dir
from tickstream.sinks import tables as W
from tickstream.sources import tables as T


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad-input counts by source and reason, with the good units."""
    return Q.quality_report({
        "frame": FR.unit_reasons(FR.frame_units(T.feed_frames(spark, tables_dir))),
        "record": Q.reason_counts(R.record_reasons(T.trade_records(spark, tables_dir))),
        "archive": Q.reason_counts(AR.archive_decode(T.archive_lines(spark, tables_dir))),
    })


def symbol_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols differing only in case, outer white space or Unicode form."""
    topic = R.valid_trades(T.trade_records(spark, tables_dir)).select("symbol")
    archive = AR.archive_trades(T.archive_lines(spark, tables_dir)).select("symbol")
    counts = topic.unionByName(archive).groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    return Q.symbol_variants(counts)


def run_last_price_snapshot(trades: DataFrame, table_root: str) -> str:
    """Upsert the latest trade per symbol from ``trades`` into the snapshot
    table at ``table_root``; a row is replaced only by a later trade."""
    return W.upsert(latest_trade_snapshot(trades), table_root, ["symbol"], merge=merge_snapshots)


def last_price_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current price board: latest trade per symbol, kept as an
    upserted snapshot table."""
    root = f"{new_work_dir(spark, 'price_board')}/snapshot"
    trades = R.valid_trades(T.trade_records(spark, tables_dir))
    return flat_snapshot(spark.read.parquet(run_last_price_snapshot(trades, root)))
