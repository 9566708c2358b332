"""Analytics jobs over valid topic trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators import analytics as A
from tickstream.operators import records as R
from tickstream.operators import scans, series, sketches, trading
from tickstream.sources import tables as T

# The UTC dates [start, end) of the landed data period, used by the reports
# that list every day, including days without trades.
PERIOD_START = "2025-11-03"
PERIOD_END = "2025-11-17"


def _trades(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return R.valid_trades(T.trade_records(spark, tables_dir), extra=extra)


def _classed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.with_asset_class(_trades(spark, tables_dir), T.watchlist(spark, tables_dir))


def zero_negative_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols with zero or negative trade volumes, which summaries keep."""
    return A.zero_negative_volume(_trades(spark, tables_dir))


def unsubscribed_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traded symbols that are not on the watchlist, with their activity."""
    return A.unsubscribed_symbols(_trades(spark, tables_dir), T.watchlist(spark, tables_dir))


def watchlist_coverage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades per watchlist symbol and day of the period, zeros included."""
    return A.watchlist_coverage_daily(
        _trades(spark, tables_dir), T.watchlist(spark, tables_dir), PERIOD_START, PERIOD_END
    )


def feed_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, valid trades, symbols and worst lag per arrival second."""
    return A.feed_throughput(R.decoded_records(T.trade_records(spark, tables_dir)))


def late_trade_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late and early (future-stamped) trades per symbol and trade date."""
    return A.late_trade_report(_trades(spark, tables_dir))


def out_of_order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose trade time goes back within their topic partition."""
    return scans.out_of_order_report(_trades(spark, tables_dir))


def vwap_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted average price per symbol and trade date."""
    return A.vwap_daily(_trades(spark, tables_dir))


def ohlcv_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute OHLCV bars per symbol by trade time."""
    return A.ohlcv_1m(_trades(spark, tables_dir))


def top_symbols_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten symbols with the highest traded value per trade date."""
    return A.top_symbols_daily(_trades(spark, tables_dir))


def asset_class_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, volume and value by asset class and symbol with subtotals."""
    return A.asset_class_rollup(_classed(spark, tables_dir))


def hourly_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and value over asset class x UTC hour of day, all groupings."""
    return A.hourly_cube(_classed(spark, tables_dir))


def trade_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades by order of magnitude of size, per asset class."""
    return A.trade_size_histogram(_classed(spark, tables_dir))


def sliding_window_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, value and VWAP over 5-minute windows sliding every minute."""
    return A.sliding_window_summary(_trades(spark, tables_dir))


def activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol trading sessions split by gaps of at least a minute."""
    return scans.activity_sessions(_trades(spark, tables_dir))


def top_trades_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred largest trades by traded value."""
    return A.top_trades_by_value(_trades(spark, tables_dir))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades priced over 5% away from their symbol-minute median."""
    return A.price_outliers(_trades(spark, tables_dir))


def lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank arrival-lag quantiles per symbol."""
    trades = _trades(spark, tables_dir).withColumn("lag", F.col("arrival_ms") - F.col("ts_ms"))
    q = scans.exact_rank_quantiles(trades, ["symbol"], "lag", {"p50": 0.5, "p95": 0.95, "p99": 0.99})
    return q.select("symbol", F.col("n").alias("n_trades"), "p50", "p95", "p99", F.col("max").alias("max_lag"))


def ewma_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade-by-trade exponentially weighted moving average price."""
    return scans.ewma_by_symbol(_trades(spark, tables_dir))


def returns_volatility_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily realized volatility from one-minute closes."""
    return series.returns_volatility_daily(_trades(spark, tables_dir))


def symbol_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise correlation of minute log returns of watchlist symbols."""
    symbols = series.watchlist_symbols(T.watchlist(spark, tables_dir))
    return series.symbol_correlation(_trades(spark, tables_dir), symbols)


def correlated_symbol_groups(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Watchlist symbols grouped by strong return correlation."""
    corr = symbol_correlation(spark, tables_dir)
    edges = corr.where(F.col("corr") >= threshold).select("symbol_a", "symbol_b")
    nodes = T.watchlist(spark, tables_dir).select("symbol").distinct()
    return series.connected_groups(nodes, edges)


def co_trading_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 watchlist pairs most often traded in the same arrival second."""
    return series.co_trading_pairs(_trades(spark, tables_dir), T.watchlist(spark, tables_dir))


def gap_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty minutes and longest gap per day for round-the-clock symbols."""
    always_open = T.watchlist(spark, tables_dir).where(F.col("asset_class").isin("crypto", "fx"))
    return series.gap_minutes(_trades(spark, tables_dir), always_open, PERIOD_START, PERIOD_END)


def approx_distinct_symbols_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct symbols traded per arrival hour."""
    return sketches.approx_distinct_symbols_hourly(_trades(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile price per symbol."""
    return sketches.approx_price_quantiles(_trades(spark, tables_dir))


def heavy_hitter_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols with at least 1% of all trades, with their counts."""
    return sketches.heavy_hitter_symbols(_trades(spark, tables_dir))


def sampled_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About 1% of valid trades, each kept independently."""
    return sketches.sampled_trades(_trades(spark, tables_dir))


def order_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyer- and seller-driven trades and volume per symbol and minute."""
    return trading.order_flow(_trades(spark, tables_dir))


def market_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A price index per asset class, minute by minute."""
    return trading.market_index(_trades(spark, tables_dir), T.watchlist(spark, tables_dir))


def strategy_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a moving-average rule would have earned per watchlist symbol."""
    return trading.strategy_backtest(_trades(spark, tables_dir), T.watchlist(spark, tables_dir))
