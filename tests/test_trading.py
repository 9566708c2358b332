"""Order flow, indices and the trading rule on small hand-worked rows."""

import pytest
from pyspark.sql import functions as F

from tickstream.operators import trading

MINUTE = 60_000


def _trades(spark, rows):
    """Made-up trades ``(symbol, ts_ms, price, volume)``, arriving in the order given."""
    full = [("t", 0, i, symbol, float(price), float(volume), ts, ts) for i, (symbol, ts, price, volume) in enumerate(rows)]
    return spark.createDataFrame(
        full,
        "topic string, partition int, offset bigint, symbol string, price double, volume double, ts_ms bigint, arrival_ms bigint",
    )


def test_sides_carry_over_minutes(spark):
    rows = [
        ("A", 0, 5, 1), ("A", 1, 5, 2), ("A", 2, -1, 4),  # open: no change yet, and a price that doesn't count
        ("A", MINUTE, 5, 8), ("A", MINUTE + 1, 6, 16),  # still open, then a buy
        ("A", 3 * MINUTE, 6, 32), ("A", 3 * MINUTE + 1, 6, 64),  # goes with the buy two minutes before
        ("A", 4 * MINUTE, 0, 128),
        ("A", 5 * MINUTE, 4, 256), ("A", 5 * MINUTE + 1, 4, -512),  # a sell against the last price that counts
        ("a", 0, 7, 0),
    ]
    found = trading.order_flow(_trades(spark, rows)).orderBy("symbol", "minute_start").collect()
    assert [tuple(r) for r in found] == [
        ("A", 0, 0, 0, 3, 0.0, 0.0, 7.0),
        ("A", MINUTE, 1, 0, 1, 16.0, 0.0, 8.0),
        ("A", 3 * MINUTE, 2, 0, 0, 96.0, 0.0, 0.0),
        ("A", 4 * MINUTE, 0, 0, 1, 0.0, 0.0, 128.0),
        ("A", 5 * MINUTE, 0, 2, 0, 0.0, -256.0, 0.0),
        ("a", 0, 0, 0, 1, 0.0, 0.0, 0.0),
    ]


def test_scaled_prices_change_neither_flow_nor_index(spark):
    rows = [("A", i * 20_000, 10 + (i * 7) % 5, i) for i in range(30)] + [("B", i * 45_000 + 90_000, 3 + i % 4, 1) for i in range(9)]
    trades = _trades(spark, rows)
    doubled = trades.withColumn("price", F.when(F.col("symbol") == "A", F.col("price") * 2).otherwise(F.col("price")))
    listed = spark.createDataFrame([("A", "fx"), ("B", "fx"), ("C", "fx"), ("D", None)], "symbol string, asset_class string")
    assert sorted(trading.order_flow(trades).collect()) == sorted(trading.order_flow(doubled).collect())
    index = sorted(trading.market_index(trades, listed).collect())
    assert index == sorted(trading.market_index(doubled, listed).collect())
    assert (index[0].minute_start, index[0].index_value) == (MINUTE, 100.0)


def test_the_rule_buys_after_a_rise(spark):
    """The mean of the last two closes passes that of the last three after the third close."""
    prices = [4, 4, 8, 16, 8, 2, 2]
    trades = _trades(spark, [("A", i * MINUTE, p, 1) for i, p in enumerate(prices)] + [("X", 0, 1, 1)])
    listed = spark.createDataFrame([("A", "fx")], "symbol string, asset_class string")
    (row,) = trading.strategy_backtest(trades, listed, fast=2, slow=3).collect()
    # Held from 8 to 16, to 8 and to 2: after 16 and 8 the means are 12 to 9.33 and 12 to 10.67.
    assert (row.symbol, row.n_closes, row.n_entries) == ("A", 7, 1)
    assert (row.growth, row.hold_growth, row.max_drawdown) == pytest.approx((0.25, 0.5, 0.875))


def test_a_symbol_of_two_classes_is_sorted_once(spark, monkeypatch):
    trades = _trades(spark, [("A", 0, 2, 1), ("A", 1, 4, 1), ("B", MINUTE, 3, 1), ("A", MINUTE, 8, 1)])
    listed = spark.createDataFrame([("A", "fx"), ("A", "crypto"), ("B", "fx")], "symbol string, asset_class string")
    plans = []
    monkeypatch.setattr(trading, "materialize", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or df)
    index = {tuple(r) for r in trading.market_index(trades, listed).collect()}
    assert index == {("crypto", 0, 100.0, 1), ("crypto", MINUTE, 200.0, 1), ("fx", MINUTE, 100.0, 2)}
    grouped = next(line for line in plans[0].splitlines() if "max_by" in line)
    assert "asset_class" not in grouped
