"""Jobs over topic records: decoding, quarantine and record audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.encode import encode_trade
from tickstream.operators import records as R
from tickstream.session import new_work_dir
from tickstream.sinks import tables as W
from tickstream.sources import tables as T


def trade_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct topic record decoded leniently, bad ones flagged."""
    return R.decoded_records(T.trade_records(spark, tables_dir))


def trade_decode_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records whose trade has every number present."""
    return R.strict_trades(T.trade_records(spark, tables_dir))


def record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad topic records with raw text and reason."""
    return R.record_quarantine(T.trade_records(spark, tables_dir))


def watchlist_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trades whose symbol is on the watchlist exactly."""
    trades = R.valid_trades(T.trade_records(spark, tables_dir))
    kept = R.watchlist_trades(trades, T.watchlist(spark, tables_dir))
    return kept.select(*R.IDENTITY, *R.TRADE_COLUMNS)


def key_symbol_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records whose key is missing or differs from the payload."""
    return R.key_symbol_mismatch(T.trade_records(spark, tables_dir))


def trade_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trades re-encoded as keyed records ``(out_key, out_value)``."""
    trades = R.valid_trades(T.trade_records(spark, tables_dir))
    return trades.select(
        *R.IDENTITY,
        F.col("symbol").alias("out_key"),
        encode_trade("price", "symbol", "ts_ms", "volume").alias("out_value"),
    )


def landed_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record set with landed copies removed, with copy counts."""
    return R.landed_duplicate_records(T.trade_records(spark, tables_dir))


def producer_retry_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical (key, value) pairs sent under several record identities."""
    return R.producer_retry_trades(T.trade_records(spark, tables_dir))


def offset_gap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset range landed and offsets missing."""
    return R.offset_gap_audit(T.trade_records(spark, tables_dir))


def partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, keys and the hottest key per topic partition."""
    return R.partition_skew(T.trade_records(spark, tables_dir))


def topic_repartition(spark: SparkSession, tables_dir: str, partitions: int = 8) -> DataFrame:
    """All topic records moved to another number of partitions: written to the
    file form that the live jobs read, then read back."""
    path = f"{new_work_dir(spark, 'topic_repartition')}/topic"
    W.write_version(R.repartitioned_records(T.trade_records(spark, tables_dir), partitions), path)
    return W.read_current(spark, path).select(
        "topic", "old_partition", "old_offset", "partition", "offset", "key", "value", "timestamp", "timestampType"
    )
