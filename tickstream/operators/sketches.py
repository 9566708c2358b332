"""Approximate and sampled views of the trade stream.

Sketch aggregates (HyperLogLog, quantile summaries) are mergeable, so Spark
builds one small sketch per task and merges sketches after the shuffle; the
memory per group is fixed by the sketch's accuracy, not by the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.timecols import MS_PER_HOUR, floor_ms, ms_timestamp


def approx_distinct_symbols_hourly(trades: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Exact trade count and an HLL estimate of distinct symbols per arrival
    hour. The DataSketches HLL sketch keeps exact coupon lists while the
    cardinality is small, so small counts come out exact."""
    hourly = trades.withColumn("hour_ms", floor_ms("arrival_ms", MS_PER_HOUR))
    agg = hourly.groupBy("hour_ms").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.hll_sketch_estimate(F.hll_sketch_agg("symbol", lg_config_k)).alias("approx_symbols"),
    )
    return agg.select(
        ms_timestamp("hour_ms").alias("hour_start"),
        "n_trades",
        F.col("approx_symbols").cast("bigint").alias("approx_symbols"),
    )


def approx_price_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile price per symbol with Spark's
    mergeable quantile summary; rank error is at most ``n / accuracy``."""
    agg = trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.percentile_approx("price", [0.5, 0.95], accuracy).alias("q"),
    )
    return agg.select("symbol", "n_trades", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def heavy_hitter_symbols(trades: DataFrame, share: float = 0.01) -> DataFrame:
    """Symbols carrying at least ``share`` of all trades, with their counts.

    Counting per symbol is a hash aggregation that Spark pre-aggregates in
    every task, so the exchange holds one row per symbol per task; the
    counts are exact, which satisfies any approximate-count error bound, and
    the total comes from the same small aggregate.
    """
    counts = trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("approx_trades"))
    total = F.sum("approx_trades").over(Window.partitionBy(F.lit(1)))
    return (
        counts.withColumn("total", total)
        .where(F.col("approx_trades") >= F.lit(share) * F.col("total"))
        .select("symbol", F.col("approx_trades").cast("bigint").alias("approx_trades"))
    )


def sampled_trades(trades: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each trade independently with probability ``fraction``.

    The keep decision is a hash of the record identity and the seed, so it
    is the same on every retry of a task: a recomputed partition keeps
    exactly the rows it kept before.
    """
    buckets = 1 << 30
    h = F.pmod(F.xxhash64("topic", "partition", "offset", F.lit(seed)), F.lit(buckets))
    return trades.where(h < F.lit(int(fraction * buckets))).select(
        "topic", "partition", "offset", "symbol", "price", "ts_ms", "volume"
    )
