"""Jobs over summary documents found in the legacy document store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream.operators import legacy as L
from tickstream.operators import records as R
from tickstream.session import new_work_dir
from tickstream.sinks import tables as W
from tickstream.sources import tables as T


def run_doc_flatten(docs: DataFrame, table_root: str) -> str:
    """Upsert flattened documents into the flat table at ``table_root`` by
    ``_id``; running again updates rows and adds no duplicates."""
    return W.upsert(L.flatten_docs(docs), table_root, keys=["_id"])


def legacy_doc_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy documents migrated into a flat typed table keyed by _id."""
    root = f"{new_work_dir(spark, 'legacy_flat')}/flat"
    return spark.read.parquet(run_doc_flatten(T.summary_docs(spark, tables_dir), root))


def legacy_doc_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy documents that break a summary invariant."""
    return L.audit_docs(T.summary_docs(spark, tables_dir))


def legacy_doc_rerun_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First written copy of each group of rerun documents; the full
    deduplicated documents are written as a new table."""
    docs = T.summary_docs(spark, tables_dir)
    W.write_version(L.deduplicated_docs(docs), f"{new_work_dir(spark, 'legacy_dedup')}/docs")
    return L.rerun_dedup(docs)


def latest_doc_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recently written document per collection and symbol."""
    return L.latest_doc_per_symbol(T.summary_docs(spark, tables_dir))


def doc_write_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write lag after the last trade time, per collection."""
    return L.doc_write_lag(T.summary_docs(spark, tables_dir))


def legacy_docs_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly roll-up of live documents per symbol, reruns removed."""
    return L.legacy_docs_hourly(T.summary_docs(spark, tables_dir))


def run_batch_doc_repair(docs: DataFrame, trades: DataFrame, table_root: str) -> str:
    """Upsert the corrected whole-history documents into the table at
    ``table_root`` by ``_id``; repairing again changes nothing."""
    return W.upsert(L.repaired_batch_docs(docs, trades), table_root, keys=["_id"])


def legacy_batch_doc_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-history documents recomputed from the trades that had arrived when
    each was written."""
    root = f"{new_work_dir(spark, 'batch_doc_repair')}/docs"
    trades = R.valid_trades(T.trade_records(spark, tables_dir))
    return spark.read.parquet(run_batch_doc_repair(T.summary_docs(spark, tables_dir), trades, root))
