"""The twelve per-symbol summary measures, as mergeable partials.

A summary is computed in two steps so that any split of the trades can be
summarized separately and merged exactly:

1. :func:`partial_aggs` builds counts, sums and extremes (``n``,
   ``volume_sum``, ``price_sum``, ``notional_sum``, the exact ``ts_sum`` as a
   38-digit decimal, and minima / maxima).
2. :func:`merge_aggs` combines partials (sums add, minima take the least,
   maxima the greatest) and :func:`finish_columns` turns sums into means.

Spark runs every aggregation here as ``HashAggregate(partial) -> Exchange ->
HashAggregate(final)``: each task pre-aggregates its rows before the
shuffle, so a hot symbol costs one row per task in the exchange, not one row
per trade.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

EXACT_SUM_TYPE = "decimal(38,0)"

PARTIAL_COLUMNS = (
    "n",
    "volume_sum",
    "volume_min",
    "volume_max",
    "price_sum",
    "notional_sum",
    "price_min",
    "price_max",
    "ts_min",
    "ts_max",
    "ts_sum",
)

SUMMARY_COLUMNS = (
    "n_trades",
    "volume_total",
    "volume_min",
    "volume_max",
    "volume_avg",
    "price_total",
    "price_min",
    "price_max",
    "price_avg",
    "ts_first",
    "ts_last",
    "ts_avg",
)


def partial_aggs(price: str = "price", volume: str = "volume", ts: str = "ts_ms") -> list[Column]:
    """Aggregate expressions of a mergeable partial summary."""
    p, v, t = F.col(price), F.col(volume), F.col(ts)
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(v).alias("volume_sum"),
        F.min(v).alias("volume_min"),
        F.max(v).alias("volume_max"),
        F.sum(p).alias("price_sum"),
        F.sum(p * v).alias("notional_sum"),
        F.min(p).alias("price_min"),
        F.max(p).alias("price_max"),
        F.min(t).alias("ts_min"),
        F.max(t).alias("ts_max"),
        F.sum(t.cast(EXACT_SUM_TYPE)).cast(EXACT_SUM_TYPE).alias("ts_sum"),
    ]


def merge_aggs(window: WindowSpec | None = None) -> list[Column]:
    """Aggregate expressions that merge partial summaries exactly, per group or,
    for running values, over a ``window``."""
    merged = {
        "n": F.sum("n"),
        "volume_sum": F.sum("volume_sum"),
        "volume_min": F.min("volume_min"),
        "volume_max": F.max("volume_max"),
        "price_sum": F.sum("price_sum"),
        "notional_sum": F.sum("notional_sum"),
        "price_min": F.min("price_min"),
        "price_max": F.max("price_max"),
        "ts_min": F.min("ts_min"),
        "ts_max": F.max("ts_max"),
        "ts_sum": F.sum("ts_sum"),
    }
    if window is not None:
        merged = {name: value.over(window) for name, value in merged.items()}
    return [*[v.alias(k) for k, v in merged.items() if k != "ts_sum"], merged["ts_sum"].cast(EXACT_SUM_TYPE).alias("ts_sum")]


def finish_columns() -> list[Column]:
    """Finished measures from merged partial columns (n > 0 per group)."""
    n = F.col("n")
    return [
        n.cast("bigint").alias("n_trades"),
        F.col("volume_sum").alias("volume_total"),
        F.col("volume_min"),
        F.col("volume_max"),
        (F.col("volume_sum") / n).alias("volume_avg"),
        F.col("notional_sum").alias("price_total"),
        F.col("price_min"),
        F.col("price_max"),
        (F.col("price_sum") / n).alias("price_avg"),
        F.col("ts_min").alias("ts_first"),
        F.col("ts_max").alias("ts_last"),
        # Long decimals are slow to divide, and a single trade has nothing to average.
        F.expr("if(n = 1, ts_min, cast((ts_sum - pmod(ts_sum, n)) div n as bigint))").alias("ts_avg"),
    ]


def partial_summary(trades: DataFrame, keys: list[str]) -> DataFrame:
    """Mergeable partial summary of ``trades`` per ``keys``."""
    return trades.groupBy(*keys).agg(*partial_aggs())


def merge_summaries(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Merge partial summaries per ``keys`` (a coarser grouping)."""
    return partials.groupBy(*keys).agg(*merge_aggs())


def finish_summary(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Turn merged partials into the twelve finished measures."""
    return partials.select(*[F.col(k) for k in keys], *finish_columns())


def summarize(trades: DataFrame, keys: list[str]) -> DataFrame:
    """All twelve measures per ``keys`` in one hash aggregation."""
    return finish_summary(partial_summary(trades, keys), keys)


def nest_document(summary: DataFrame, keys: list[str], created_at: Column) -> DataFrame:
    """Nest flat measures into the summary document shape.

    ``volume{total,min,max,avg}``, ``price{total,min,max,avg}`` (``total`` is
    traded value), ``timestamp{last,first,avg}``, ``numberOfTrades`` and
    ``created_at`` (write time in epoch ms).
    """
    return summary.select(
        *[F.col(k) for k in keys],
        F.struct(
            F.col("volume_total").alias("total"),
            F.col("volume_min").alias("min"),
            F.col("volume_max").alias("max"),
            F.col("volume_avg").alias("avg"),
        ).alias("volume"),
        F.struct(
            F.col("price_total").alias("total"),
            F.col("price_min").alias("min"),
            F.col("price_max").alias("max"),
            F.col("price_avg").alias("avg"),
        ).alias("price"),
        F.struct(
            F.col("ts_last").alias("last"),
            F.col("ts_first").alias("first"),
            F.col("ts_avg").alias("avg"),
        ).alias("timestamp"),
        F.col("n_trades").alias("numberOfTrades"),
        created_at.cast("bigint").alias("created_at"),
    )


def document_partials(docs: DataFrame, keys: list[str]) -> DataFrame:
    """Summary documents as partial summaries that can be merged. A document
    holds its mean trade time rounded down, so a merged one can be 1 ms lower."""
    n = F.col("numberOfTrades").cast("bigint")
    return docs.select(
        *keys,
        n.alias("n"),
        F.col("volume.total").alias("volume_sum"),
        F.col("volume.min").alias("volume_min"),
        F.col("volume.max").alias("volume_max"),
        (F.col("price.avg") * n).alias("price_sum"),
        F.col("price.total").alias("notional_sum"),
        F.col("price.min").alias("price_min"),
        F.col("price.max").alias("price_max"),
        F.col("timestamp.first").alias("ts_min"),
        F.col("timestamp.last").alias("ts_max"),
        (F.col("timestamp.avg").cast("decimal(19,0)") * n.cast("decimal(18,0)")).cast(EXACT_SUM_TYPE).alias("ts_sum"),
    )


def flatten_document(docs: DataFrame) -> DataFrame:
    """Inverse of :func:`nest_document`: nested fields as flat columns."""
    keep = [c for c in docs.columns if c not in ("volume", "price", "timestamp", "numberOfTrades")]
    return docs.select(
        *keep,
        F.col("numberOfTrades").cast("bigint").alias("n_trades"),
        F.col("volume.total").alias("volume_total"),
        F.col("volume.min").alias("volume_min"),
        F.col("volume.max").alias("volume_max"),
        F.col("volume.avg").alias("volume_avg"),
        F.col("price.total").alias("price_total"),
        F.col("price.min").alias("price_min"),
        F.col("price.max").alias("price_max"),
        F.col("price.avg").alias("price_avg"),
        F.col("timestamp.first").alias("ts_first"),
        F.col("timestamp.last").alias("ts_last"),
        F.col("timestamp.avg").alias("ts_avg"),
    )
