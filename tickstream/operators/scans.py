"""Order-dependent scans over one key's history, split into bounded blocks.

A plain ``Window.partitionBy(symbol).orderBy(time)`` sends a symbol's whole
history to one task; with one symbol holding a third of all trades that task
becomes the job. The scans here cut each key's sequence into blocks (of
offsets or of time), do the in-order work per block -- a bounded group --
and carry state across blocks through a small per-block table whose size is
set by the key's range, not by the number of rows:

* :func:`out_of_order_report` -- running maximum of earlier trade times per
  topic partition, blocked by offset.
* :func:`activity_sessions` -- gap-based sessions per symbol, over sums per
  gap-wide slot of time.
* :func:`ewma_by_symbol` -- exponentially weighted moving average, an
  affine recurrence composed across ranges of sorted trades.
* :func:`exact_rank_quantiles` -- nearest-rank quantiles of integers via a
  coarse and then a fine histogram (a two-pass radix select).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.timecols import floor_ms
from tickstream.operators.parallel import materialize


def out_of_order_report(trades: DataFrame, block_offsets: int = 1 << 16) -> DataFrame:
    """Per topic partition, records whose trade time is below the greatest
    trade time of any earlier offset, and the largest such shortfall."""
    keys = ["topic", "partition"]
    t = materialize(
        trades.select(*keys, "offset", "ts_ms").withColumn(
            "block", F.floor(F.col("offset") / F.lit(block_offsets)).cast("bigint")
        )
    )
    blocks = t.groupBy(*keys, "block").agg(F.max("ts_ms").alias("block_max"))
    before = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(*keys, "block", F.max("block_max").over(before).alias("carry_max"))
    in_block = Window.partitionBy(*keys, "block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    scanned = t.withColumn("local_max", F.max("ts_ms").over(in_block)).join(
        carried, on=[*keys, "block"], how="left"
    )
    prior = F.greatest(F.col("local_max"), F.col("carry_max"))
    flagged = scanned.withColumn("prior", prior).withColumn(
        "late", F.coalesce(F.col("ts_ms") < F.col("prior"), F.lit(False))
    )
    return flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("late"), 1)).alias("n_out_of_order"),
        F.max(F.when(F.col("late"), F.col("prior") - F.col("ts_ms"))).alias("max_regress_ms"),
    )


def activity_sessions(trades: DataFrame, gap_ms: int = 60_000) -> DataFrame:
    """Split each symbol's trades into sessions separated by trade-time gaps
    of at least ``gap_ms``.

    Trades in the same gap-wide slot of time always share a session, so they
    are summed up first. Sessions are then found over the slots, whose number
    depends on the period and not on how often a symbol trades.
    """
    slots = trades.groupBy("symbol", floor_ms("ts_ms", gap_ms).alias("slot")).agg(
        F.min("ts_ms").alias("first"),
        F.max("ts_ms").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.sum("volume").alias("volume"),
    )
    in_order = Window.partitionBy("symbol").orderBy("slot")
    apart = F.try_subtract(F.col("first"), F.lag("last").over(in_order)) >= gap_ms
    slots = slots.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int"))
    slots = slots.withColumn("session", F.sum("starts").over(in_order))
    return slots.groupBy("symbol", "session").agg(
        F.min("first").alias("session_start"),
        (F.max("last") + F.lit(gap_ms)).alias("session_end"),
        F.sum("n").alias("n_trades"),
        F.sum("volume").alias("volume_total"),
    ).drop("session")


EWMA_ORDER = ["symbol", "ts_ms", "arrival_ms", "topic", "partition", "offset"]


def ewma_by_symbol(trades: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Exponentially weighted moving average price per symbol in trade order
    (trade time, then arrival, then identity): the first trade's value is its
    price, each later one ``alpha * price + (1 - alpha) * previous``.

    All trades are sorted into ranges of about equal size, so a symbol that
    trades often spans several. A run of ``m`` trades maps an incoming value
    ``e`` to ``(1 - alpha)**m * e + b``. The first pass finds ``m`` and ``b`` of
    the last symbol in each range; the driver chains these, one row a range; the
    second pass computes every value from what its range starts with. The
    functions sent to executors need only pandas there, not this package.
    """
    ordered = trades.select("price", *EWMA_ORDER).repartitionByRange(*EWMA_ORDER).sortWithinPartitions(*EWMA_ORDER)
    ranges = materialize(ordered.withColumn("range", F.spark_partition_id()))

    def smoothed(value, prices):
        return pd.concat([pd.Series([value]), prices]).ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]

    def last_runs(batches):
        at, symbol, m, b, first, whole = None, None, 0, 0.0, 0.0, True
        for rows in batches:
            if len(rows):
                at, last = int(rows["range"].iloc[0]), rows["symbol"].iloc[-1]
                prices = rows.loc[rows["symbol"] == last, "price"]
                if last != symbol:
                    whole = symbol is None and len(prices) == len(rows)
                    symbol, m, b, first = last, 0, 0.0, prices.iloc[0]
                m, b = m + len(prices), smoothed(b, prices)[-1]
        columns = ["range", "symbol", "m", "b", "first", "whole"]
        yield pd.DataFrame([(at, symbol, m, b, first, whole)] if m else [], columns=columns)

    runs = ranges.select("range", "symbol", "price").mapInPandas(
        last_runs, "range int, symbol string, m long, b double, first double, whole boolean"
    )
    before, state = {}, (None, 0.0, 0)
    for run in sorted(runs.collect(), key=lambda r: r["range"]):
        before[run["range"]] = state
        goes_on = run.whole and run.symbol == state[0]
        value, seen = state[1:] if goes_on else (run.first, 0)
        state = (run.symbol, (1.0 - alpha) ** run.m * value + run.b, seen + run.m)
    shared = trades.sparkSession.sparkContext.broadcast(before)

    def averages(batches):
        state = None
        for rows in batches:
            parts = []
            for symbol, run in rows.groupby("symbol", sort=False):
                state = state or shared.value[int(run["range"].iloc[0])]
                value, seen = state[1:] if state[0] == symbol else (run["price"].iloc[0], 0)
                ewma = smoothed(value, run["price"])
                parts.append(run.assign(seq=range(seen + 1, seen + len(run) + 1), ewma=ewma))
                state = (symbol, ewma[-1], seen + len(run))
            if parts:
                yield pd.concat(parts)[["topic", "partition", "offset", "symbol", "seq", "price", "ewma"]]

    return ranges.mapInPandas(
        averages, "topic string, partition int, offset long, symbol string, seq long, price double, ewma double"
    )


def exact_rank_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    quantiles: dict[str, float],
    coarse_bits: int = 16,
) -> DataFrame:
    """Nearest-rank quantiles of an integer column per ``keys``: for each q,
    the smallest value L with at least ``ceil(q * n)`` values at or below L.

    Rows are counted per value once. Pass 1 sums these counts per coarse bucket
    (``value >> coarse_bits``) and locates the bucket holding each target rank
    with a running sum over the occupied buckets. Pass 2 looks at exact values
    only inside those target buckets. No group ever holds raw rows, so a key
    with a third of the data costs the same as any other. Returns ``keys``, ``n``, the exact ``max``
    (taken from the coarse pass) and one column per quantile name.
    """
    v = F.col(value).cast("bigint")
    counts = df.groupBy(*keys, v.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    base = materialize(counts.withColumn("coarse", F.shiftright(F.col("v"), coarse_bits)))
    coarse = base.groupBy(*keys, "coarse").agg(F.sum("c").alias("c"), F.max("v").alias("top"))
    w = Window.partitionBy(*keys).orderBy("coarse")
    coarse = coarse.withColumn("cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    coarse = coarse.withColumn("n", F.sum("c").over(Window.partitionBy(*keys))).withColumn(
        "max", F.max("top").over(Window.partitionBy(*keys))
    )

    targets = None
    for name, q in quantiles.items():
        rank = F.greatest(F.expr(f"ceil(CAST({q!r} AS DECIMAL(20,10)) * n)"), F.lit(1)).cast("bigint")
        hit = coarse.withColumn("rank", rank).where(
            (F.col("cum") - F.col("c") < F.col("rank")) & (F.col("rank") <= F.col("cum"))
        )
        hit = hit.select(
            *keys,
            "coarse",
            "n",
            "max",
            F.lit(name).alias("q"),
            (F.col("rank") - (F.col("cum") - F.col("c"))).alias("local_rank"),
        )
        targets = hit if targets is None else targets.unionByName(hit)

    target_buckets = targets.select(*keys, "coarse").distinct()
    fine = base.join(target_buckets, on=[*keys, "coarse"], how="left_semi")
    wf = Window.partitionBy(*keys, "coarse").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    fine = fine.withColumn("cum", F.sum("c").over(wf))
    picked = fine.join(targets, on=[*keys, "coarse"]).where(
        (F.col("cum") - F.col("c") < F.col("local_rank")) & (F.col("local_rank") <= F.col("cum"))
    )
    wide = picked.groupBy(*keys, "n", "max").pivot("q", list(quantiles)).agg(F.first("v"))
    return wide.select(*keys, F.col("n").cast("bigint").alias("n"), "max", *[F.col(k) for k in quantiles])
