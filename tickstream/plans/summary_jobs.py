"""Summary jobs over topic records and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream.functions import measures as M
from tickstream.operators import records as R
from tickstream.operators import summary as S
from tickstream.session import new_work_dir
from tickstream.sinks import tables as W
from tickstream.sources import tables as T


def symbol_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve summary measures per symbol over all topic records."""
    trades = R.valid_trades(T.trade_records(spark, tables_dir))
    return S.symbol_summary(trades).select("symbol", *M.SUMMARY_COLUMNS)


def symbol_summary_by_key(spark: SparkSession, tables_dir: str, on_error: str = "quarantine") -> DataFrame:
    """The twelve measures per record key as stored, whatever the payload
    symbol. Bad records are set aside in a work folder; with
    ``on_error="fail"`` one of them fails the job instead."""
    records = T.trade_records(spark, tables_dir)
    bad = R.record_quarantine(records)
    if on_error != "fail":
        W.write_quarantine(bad, f"{new_work_dir(spark, 'summary_by_key')}/quarantine")
    elif not bad.isEmpty():
        raise ValueError("bad records in the topic")
    return S.symbol_summary(R.valid_trades(records, ("key",)), ["key"]).select("key", *M.SUMMARY_COLUMNS)


def daily_symbol_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve measures per symbol and UTC trade date."""
    trades = R.valid_trades(T.trade_records(spark, tables_dir))
    return S.daily_symbol_summary(trades).select("symbol", "trade_date", *M.SUMMARY_COLUMNS)


def partial_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mergeable per-symbol, per-hour partial summaries of topic trades."""
    trades = R.valid_trades(T.trade_records(spark, tables_dir))
    return S.hourly_partials(trades).select("symbol", "hour_start", *M.PARTIAL_COLUMNS)


def merge_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly partials merged into finished per-symbol daily summaries."""
    partials = partial_summary(spark, tables_dir)
    return S.merge_hourly_to_daily(partials).select("symbol", "trade_date", *M.SUMMARY_COLUMNS)


def arrival_order_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last-arrived trade time and first volume over count per symbol."""
    trades = R.valid_trades(T.trade_records(spark, tables_dir))
    return S.arrival_order_stats(trades)


def interval_summary_arrival(spark: SparkSession, tables_dir: str, width_ms: int = 60_000) -> DataFrame:
    """The twelve measures per symbol and arrival-time window."""
    trades = R.valid_trades(T.trade_records(spark, tables_dir))
    return S.interval_summary_by_arrival(trades, width_ms)
