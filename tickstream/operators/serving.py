"""One up-to-date summary per symbol from the batch view and the live view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions import measures as M


def serving_summary(batch_docs: DataFrame, live_docs: DataFrame, first_batch_id: int) -> DataFrame:
    """The twelve measures per symbol and ``n_live``, the trades among them
    that come from live documents.

    ``batch_docs`` is the batch view, of which only the latest run counts: a
    snapshot of all records that arrived before interval ``first_batch_id`` of
    the live view. Live documents of that interval and later ones are added.
    """
    runs = batch_docs.groupBy("run_id").agg(F.max("created_at").alias("written_at"))
    latest = runs.agg(F.max_by("run_id", F.struct("written_at", "run_id")).alias("run_id"))
    snapshot = M.document_partials(batch_docs.join(latest, "run_id", "left_semi"), ["symbol"])
    live = M.document_partials(live_docs.where(F.col("batch_id") >= first_batch_id), ["symbol"])
    both = snapshot.withColumn("n_live", F.lit(0).cast("bigint")).unionByName(live.withColumn("n_live", F.col("n")))
    merged = both.groupBy("symbol").agg(*M.merge_aggs(), F.sum("n_live").alias("n_live"))
    return merged.select("symbol", *M.finish_columns(), "n_live")
