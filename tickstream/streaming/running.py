"""Running per-symbol totals after every arrival interval.

The state carried from batch to batch is the live view: one document per
interval and symbol, rebuilt whenever records of that interval arrive (see
:mod:`tickstream.streaming.live`). It survives restarts with the stream's
checkpoint, and a record that comes late also corrects all later totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions import measures as M


def running_totals(live_docs: DataFrame) -> DataFrame:
    """Per ``batch_id`` and symbol with trades in it, totals over that interval
    and all earlier ones. A symbol has one row per interval, however many
    trades it has, so no task sees more of it than the period has intervals."""
    so_far = Window.partitionBy("symbol").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    totals = M.document_partials(live_docs, ["batch_id", "symbol"]).select("batch_id", "symbol", *M.merge_aggs(so_far))
    return totals.select(
        "batch_id",
        "symbol",
        F.col("n").alias("n_trades"),
        F.col("volume_sum").alias("volume_total"),
        F.col("notional_sum").alias("value_total"),
        "price_min",
        "price_max",
        F.col("ts_max").alias("ts_last"),
    )
