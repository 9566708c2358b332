"""Order-dependent and block-wise operators against direct pandas versions
computed over the whole sf0.01 tables."""

import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tickstream.operators import analytics as A
from tickstream.operators import records as R
from tickstream.operators import scans, sketches
from tickstream.sources import tables as T
from tickstream.streaming import event_time as ET


def _trades(spark, folder):
    return R.valid_trades(T.trade_records(spark, folder))


def _pd(spark, folder):
    cols = ["topic", "partition", "offset", "symbol", "price", "volume", "ts_ms", "arrival_ms"]
    return _trades(spark, folder).select(*cols).toPandas()


def test_activity_sessions_brute_force(spark, sf001):
    gap = 60_000
    got = scans.activity_sessions(_trades(spark, sf001), gap_ms=gap).toPandas()
    pdf = _pd(spark, sf001).sort_values(["symbol", "ts_ms"])
    rows = []
    for sym, g in pdf.groupby("symbol"):
        ts, vol = g["ts_ms"].tolist(), g["volume"].tolist()
        start, n, v, last = ts[0], 0, 0.0, ts[0]
        for t, x in zip(ts, vol):
            if n and t - last >= gap:
                rows.append((sym, start, last + gap, n, v))
                start, n, v = t, 0, 0.0
            n, v, last = n + 1, v + x, t
        rows.append((sym, start, last + gap, n, v))
    want = sorted((r[0], r[1], r[2], r[3]) for r in rows)
    have = sorted((r.symbol, r.session_start, r.session_end, r.n_trades) for r in got.itertuples())
    assert have == want


def test_out_of_order_brute_force(spark, sf001):
    got = {(r.topic, r.partition): r for r in scans.out_of_order_report(_trades(spark, sf001), block_offsets=512).collect()}
    pdf = _pd(spark, sf001).sort_values(["topic", "partition", "offset"])
    for (topic, part), g in pdf.groupby(["topic", "partition"]):
        best, late, worst = None, 0, None
        for t in g["ts_ms"].tolist():
            if best is not None and t < best:
                late += 1
                worst = best - t if worst is None else max(worst, best - t)
            best = t if best is None else max(best, t)
        r = got[(topic, part)]
        assert (r.n_records, r.n_out_of_order, r.max_regress_ms) == (len(g), late, worst)


def test_ewma_brute_force(spark, sf001):
    alpha = 0.1
    got = scans.ewma_by_symbol(_trades(spark, sf001), alpha=alpha).toPandas()
    pdf = _pd(spark, sf001).sort_values(["symbol", "ts_ms", "arrival_ms", "topic", "partition", "offset"])
    expect = {}
    for sym, g in pdf.groupby("symbol"):
        e = None
        for i, (key, p) in enumerate(zip(zip(g["topic"], g["partition"], g["offset"]), g["price"]), 1):
            e = p if e is None else alpha * p + (1 - alpha) * e
            expect[key] = (i, e)
    assert len(got) == len(expect)
    for r in got.itertuples():
        seq, e = expect[(r.topic, r.partition, r.offset)]
        assert r.seq == seq
        assert math.isclose(r.ewma, e, rel_tol=1e-9, abs_tol=1e-9)


def test_ewma_goes_on_across_ranges(spark):
    prices = np.random.default_rng(1).uniform(1, 9, 3000).round(2).tolist()
    rows = [("t", 0, i, "HOT" if i % 10 else f"S{i % 7}", i // 3, i, p) for i, p in enumerate(prices)]
    trades = spark.createDataFrame(
        rows, "topic string, partition int, offset long, symbol string, ts_ms long, arrival_ms long, price double"
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        averages = scans.ewma_by_symbol(trades, alpha=0.1)
        assert averages.where("symbol = 'HOT'").select(F.spark_partition_id()).distinct().count() > 2
        got = {r.offset: (r.seq, r.ewma) for r in averages.collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    last = {}
    for _, _, offset, symbol, _, _, price in rows:
        seq, value = last.get(symbol, (0, price))
        last[symbol] = seq + 1, 0.1 * price + 0.9 * value
        assert got[offset][0] == seq + 1
        assert math.isclose(got[offset][1], last[symbol][1], rel_tol=1e-9)
    assert len(got) == len(rows)


def test_exact_rank_quantiles_brute_force(spark, sf001):
    trades = _trades(spark, sf001).withColumn("lag", F.col("arrival_ms") - F.col("ts_ms"))
    got = {r.symbol: r for r in scans.exact_rank_quantiles(trades, ["symbol"], "lag", {"p50": 0.5, "p99": 0.99}, coarse_bits=10).collect()}
    pdf = _pd(spark, sf001)
    pdf["lag"] = pdf["arrival_ms"] - pdf["ts_ms"]
    for sym, g in pdf.groupby("symbol"):
        lags = sorted(g["lag"].tolist())
        n = len(lags)
        for name, q in (("p50", 0.5), ("p99", 0.99)):
            rank = max(1, math.ceil(round(q * n, 9)))
            assert got[sym][name] == lags[rank - 1], (sym, name)


def test_event_time_replay_drops_by_watermark(spark, sf001):
    width, delay = 60_000, 10_000
    marked = ET.with_watermark_replay(_trades(spark, sf001), width, delay).toPandas()
    pdf = _pd(spark, sf001)
    pdf["second"] = pdf["arrival_ms"] // 1000
    seen, watermark = None, {}
    for sec, g in pdf.groupby("second", sort=True):
        watermark[sec] = None if seen is None else seen - delay
        m = g["ts_ms"].max()
        seen = m if seen is None else max(seen, m)
    pdf["wm"] = pdf["second"].map(watermark)
    pdf["end"] = (pdf["ts_ms"] // width) * width + width
    want = int(((pdf["wm"].notna()) & (pdf["end"] <= pdf["wm"])).sum())
    assert int(marked["dropped"].sum()) == want


def test_sample_and_heavy_hitters(spark, sf001):
    trades = _trades(spark, sf001)
    sample = sketches.sampled_trades(trades, fraction=0.5)
    assert sample.count() == sample.select("topic", "partition", "offset").distinct().count()
    assert sorted(sample.collect()) == sorted(sketches.sampled_trades(trades, fraction=0.5).collect())
    hh = {r.symbol: r.approx_trades for r in sketches.heavy_hitter_symbols(trades).collect()}
    counts = trades.groupBy("symbol").count().toPandas()
    total = counts["count"].sum()
    want = {r.symbol: r.count for r in counts.itertuples() if r.count >= 0.01 * total}
    assert hh == want


def test_price_outliers_median(spark, sf001):
    got = A.price_outliers(_trades(spark, sf001)).toPandas()
    pdf = _pd(spark, sf001)
    pdf["minute"] = pdf["ts_ms"] // 60_000
    med = pdf.groupby(["symbol", "minute"])["price"].median().rename("median")
    pdf = pdf.join(med, on=["symbol", "minute"])
    dev = (pdf["price"] - pdf["median"]) / pdf["median"]
    want = pdf[(pdf["median"] > 0) & (dev.abs() > 0.05)]
    assert sorted(zip(got["topic"], got["partition"], got["offset"])) == sorted(
        zip(want["topic"], want["partition"], want["offset"])
    )


def test_odd_tables_run(spark, odd_dir):
    assert os.path.isdir(odd_dir)
    assert scans.activity_sessions(_trades(spark, odd_dir)).count() > 0


def test_approx_distinct_symbols_hourly_bounds(spark, sf001):
    from tickstream.functions.timecols import MS_PER_HOUR, floor_ms, ms_timestamp

    got = sketches.approx_distinct_symbols_hourly(_trades(spark, sf001))
    exact = _trades(spark, sf001).groupBy(ms_timestamp(floor_ms("arrival_ms", MS_PER_HOUR)).alias("hour_start")).agg(
        F.countDistinct("symbol").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    j = got.join(exact, "hour_start").toPandas()
    assert len(j) == got.count() == exact.count()
    assert (j["n"] == j["n_trades"]).all()
    small = j[j["exact"] < 20]
    assert (small["approx_symbols"] == small["exact"]).all()
    rel = (j["approx_symbols"] - j["exact"]).abs() / j["exact"]
    assert (rel <= 0.05).mean() >= 0.95


def test_approx_price_quantiles_rank_bound(spark, sf001):
    got = {r.symbol: r for r in sketches.approx_price_quantiles(_trades(spark, sf001)).collect()}
    pdf = _pd(spark, sf001)
    for sym, g in pdf.groupby("symbol"):
        prices = np.sort(g["price"].to_numpy())
        n = len(prices)
        for q, value in ((0.5, got[sym].p50), (0.95, got[sym].p95)):
            target = math.ceil(q * n)
            lo = np.searchsorted(prices, value, side="left") + 1
            hi = np.searchsorted(prices, value, side="right")
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (sym, q)


def test_late_drops_are_counted_on_one_row_per_arrival_and_window(spark, monkeypatch):
    # Made-up trades (symbol, ts_ms, arrival_ms): 50 on time, 50 as late as each other, one later still.
    rows = [("A", 200_000 + i, 200_100 + i) for i in range(50)] + [("A", 1_000 + i, 300_000) for i in range(50)] + [("B", 60_000, 300_000)]
    trades = spark.createDataFrame(rows, "symbol string, ts_ms bigint, arrival_ms bigint")
    trades = trades.withColumn("price", F.lit(1.0)).withColumn("volume", F.lit(1.0))
    kept = []
    monkeypatch.setattr(ET, "materialize", lambda df: kept.append(df.count()) or df)
    got = {tuple(r) for r in ET.late_drop_report(trades).collect()}
    late = 200_049 - 10_000
    assert got == {("A", 100, 50, late - 60_000), ("B", 1, 1, late - 120_000)}
    assert kept == [3]
