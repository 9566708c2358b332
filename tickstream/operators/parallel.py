"""Spreading narrow inputs before expensive row-wise work.

A landed table can arrive as one large file with a single row group, which
Spark scans with one task. Decoding JSON or CSV in that one task would leave
the other cores idle. When a scan yields fewer partitions than the session's
parallelism, :func:`spread` hash-partitions the raw rows (by the given keys,
so a later deduplication or grouping on those keys reuses the partitioning
instead of shuffling again). Inputs that already arrive as many splits are
left untouched, so on a cluster reading many files this adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``df`` with at least the session's default parallelism (a stream as it is)."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in
    the session's checkpoint folder (a shared file system on a cluster).

    Multi-pass operators (two-level histograms, block scans, joins of an
    aggregate back to its rows) read their input more than once; without
    this, each pass would re-read and re-decode the raw records. Callers
    pass a compact projection, so what is written is a few typed columns.
    Lost executors are recovered from the checkpoint, not by recomputing
    the decode.
    """
    from tickstream.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
