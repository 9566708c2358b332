"""Analytics over valid trades: bars, rollups, histograms, rankings and
per-symbol reports.

Design rules followed throughout:

* Aggregate first. Each report starts with a hash aggregation that Spark
  pre-aggregates in every task, so hot symbols never concentrate raw rows.
* Windows only over aggregated, bounded groups (minutes of one day, symbols
  of one date), never over one symbol's full trade history.
* Order-dependent picks (open/close, latest trade) use ``min_by`` /
  ``max_by`` with a packed ordering struct instead of sorting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.timecols import (
    MS_PER_MINUTE,
    floor_ms,
    ms_timestamp,
    unit_index,
    utc_date,
    utc_hour_of_day,
)
from tickstream.operators.parallel import materialize

UNLISTED = "unlisted"


def _safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 (ANSI mode would raise)."""
    return F.when(den != F.lit(0.0), num / den)


def with_asset_class(trades: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Attach the watchlist asset class by exact symbol; others are
    ``unlisted``."""
    classes = watchlist.select("symbol", "asset_class").dropDuplicates(["symbol"])
    return trades.join(classes, on="symbol", how="left").withColumn(
        "asset_class", F.coalesce(F.col("asset_class"), F.lit(UNLISTED))
    )


def zero_negative_volume(trades: DataFrame) -> DataFrame:
    """Per symbol with any zero or negative volume: counts and least volume."""
    agg = trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.count(F.when(F.col("volume") == 0.0, 1)).alias("n_zero"),
        F.count(F.when(F.col("volume") < 0.0, 1)).alias("n_negative"),
        F.min("volume").alias("min_volume"),
    )
    return agg.where((F.col("n_zero") > 0) | (F.col("n_negative") > 0))


def unsubscribed_symbols(trades: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Activity of symbols that are not on the watchlist exactly."""
    subscribed = watchlist.select("symbol").distinct()
    others = trades.join(subscribed, on="symbol", how="left_anti")
    return others.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.sum(F.col("price") * F.col("volume")).alias("value_total"),
        F.min("ts_ms").alias("ts_first"),
        F.max("ts_ms").alias("ts_last"),
    )


def date_grid(symbols: DataFrame, start: str, end_exclusive: str) -> DataFrame:
    """Every symbol with every date in ``[start, end_exclusive)``; built by
    exploding a date sequence on the small symbol table (no join)."""
    dates = F.sequence(F.to_date(F.lit(start)), F.date_sub(F.to_date(F.lit(end_exclusive)), 1))
    return symbols.withColumn("trade_date", F.explode(dates))


def watchlist_coverage_daily(
    trades: DataFrame, watchlist: DataFrame, start: str, end_exclusive: str
) -> DataFrame:
    """Valid trades per watchlist symbol and date, zeros included."""
    subscribed = watchlist.select("symbol").distinct()
    per_day = (
        trades.join(subscribed, on="symbol", how="left_semi")
        .withColumn("trade_date", utc_date("ts_ms"))
        .groupBy("symbol", "trade_date")
        .agg(F.count(F.lit(1)).alias("n"), F.max("ts_ms").alias("last_ts_ms"))
    )
    grid = date_grid(subscribed, start, end_exclusive)
    return grid.join(per_day, on=["symbol", "trade_date"], how="left").select(
        "symbol",
        "trade_date",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_trades"),
        "last_ts_ms",
    )


def feed_throughput(decoded: DataFrame) -> DataFrame:
    """Per arrival second: records, valid trades, distinct symbols, worst lag.

    ``decoded`` holds every distinct record with ``bad`` and decoded values.
    """
    per_second = decoded.withColumn("arrival_second", unit_index("arrival_ms", 1000))
    return per_second.groupBy("arrival_second").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(~F.col("bad"), 1)).alias("n_valid"),
        F.countDistinct(F.when(~F.col("bad"), F.col("symbol"))).alias("n_symbols"),
        F.max(F.when(~F.col("bad"), F.col("arrival_ms") - F.col("ts_ms"))).alias("max_lag_ms"),
    )


def late_trade_report(trades: DataFrame, threshold_ms: int = 5_000) -> DataFrame:
    """Per symbol and trade date: late, early (clock skew) and worst lag."""
    lag = F.col("arrival_ms") - F.col("ts_ms")
    return (
        trades.withColumn("trade_date", utc_date("ts_ms"))
        .withColumn("lag", lag)
        .groupBy("symbol", "trade_date")
        .agg(
            F.count(F.lit(1)).alias("n_trades"),
            F.count(F.when(F.col("lag") > threshold_ms, 1)).alias("n_late"),
            F.count(F.when(F.col("lag") < 0, 1)).alias("n_early"),
            F.max("lag").alias("max_lag_ms"),
        )
    )


def vwap_daily(trades: DataFrame) -> DataFrame:
    """Volume-weighted average price per symbol and trade date."""
    agg = (
        trades.withColumn("trade_date", utc_date("ts_ms"))
        .groupBy("symbol", "trade_date")
        .agg(
            F.sum("volume").alias("volume_total"),
            F.sum(F.col("price") * F.col("volume")).alias("value_total"),
        )
    )
    return agg.withColumn("vwap", _safe_ratio(F.col("value_total"), F.col("volume_total")))


def trade_order() -> Column:
    """Order of trades in time: trade time, then arrival, then identity."""
    return F.struct("ts_ms", "arrival_ms", "topic", "partition", "offset")


def ohlcv_1m(trades: DataFrame) -> DataFrame:
    """One-minute OHLCV bars per symbol by trade time.

    Open and close are ``min_by`` / ``max_by`` over the packed trade order,
    so the bar is one hash aggregation with map-side combine.
    """
    bars = (
        trades.withColumn("minute_start", floor_ms("ts_ms", MS_PER_MINUTE))
        .groupBy("symbol", "minute_start")
        .agg(
            F.min_by("price", trade_order()).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", trade_order()).alias("close"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("n_trades"),
            F.sum(F.col("price") * F.col("volume")).alias("value"),
        )
    )
    return bars.select(
        "symbol",
        "minute_start",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "n_trades",
        _safe_ratio(F.col("value"), F.col("volume")).alias("vwap"),
    )


def top_symbols_daily(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` symbols by traded value per trade date.

    The ranking window runs over the per-(symbol, date) aggregate, whose
    size is bounded by the number of symbols per date.
    """
    per_day = (
        trades.withColumn("trade_date", utc_date("ts_ms"))
        .groupBy("trade_date", "symbol")
        .agg(F.sum(F.col("price") * F.col("volume")).alias("value_total"))
    )
    w = Window.partitionBy("trade_date").orderBy(F.col("value_total").desc(), F.col("symbol"))
    return (
        per_day.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_n)
        .select("trade_date", F.col("rank").cast("int").alias("rank"), "symbol", "value_total")
    )


def asset_class_rollup(classed: DataFrame) -> DataFrame:
    """Counts, volume and value by (asset_class, symbol), by class, and in
    total, via ``rollup``; ``level`` is 2, 1 or 0."""
    rolled = classed.rollup("asset_class", "symbol").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.sum("volume").alias("volume_total"),
        F.sum(F.col("price") * F.col("volume")).alias("value_total"),
        F.grouping("asset_class").alias("g_class"),
        F.grouping("symbol").alias("g_symbol"),
    )
    level = (F.lit(2) - F.col("g_class") - F.col("g_symbol")).cast("int")
    return rolled.select(
        level.alias("level"), "asset_class", "symbol", "n_trades", "volume_total", "value_total"
    )


def hourly_cube(classed: DataFrame) -> DataFrame:
    """Counts and value over every combination of asset class and UTC hour
    of day, via ``cube``; ``grouping`` has bit 1 for a rolled-up class and
    bit 2 for a rolled-up hour."""
    cubed = (
        classed.withColumn("hour_of_day", utc_hour_of_day("ts_ms"))
        .cube("asset_class", "hour_of_day")
        .agg(
            F.count(F.lit(1)).alias("n_trades"),
            F.sum(F.col("price") * F.col("volume")).alias("value_total"),
            F.grouping("asset_class").alias("g_class"),
            F.grouping("hour_of_day").alias("g_hour"),
        )
    )
    grouping = (F.col("g_class") + F.lit(2) * F.col("g_hour")).cast("int")
    return cubed.select(grouping.alias("grouping"), "asset_class", "hour_of_day", "n_trades", "value_total")


def trade_size_histogram(classed: DataFrame) -> DataFrame:
    """Trades by order of magnitude of volume per asset class; the bucket
    is ``floor(log10(volume))``, null for volume 0 or below."""
    bucket = F.when(F.col("volume") > 0.0, F.floor(F.log10("volume"))).cast("int")
    return (
        classed.withColumn("bucket", bucket)
        .groupBy("asset_class", "bucket")
        .agg(
            F.count(F.lit(1)).alias("n_trades"),
            F.sum(F.col("price") * F.col("volume")).alias("value_total"),
        )
    )


def sliding_window_summary(trades: DataFrame, length_min: int = 5, slide_min: int = 1) -> DataFrame:
    """Volume, value and VWAP per symbol over sliding event-time windows.

    Trades are first aggregated per (symbol, slide step); only those small
    step aggregates are fanned out to the ``length / slide`` windows that
    contain them, instead of copying every trade into each window.
    """
    step_ms = slide_min * MS_PER_MINUTE
    n_steps = length_min // slide_min
    steps = (
        trades.withColumn("step_start", floor_ms("ts_ms", step_ms))
        .groupBy("symbol", "step_start")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("volume").alias("vol"),
            F.sum(F.col("price") * F.col("volume")).alias("val"),
        )
    )
    offsets = F.sequence(F.lit(0), F.lit(n_steps - 1))
    fanned = steps.withColumn("k", F.explode(offsets)).withColumn(
        "window_ms", F.col("step_start") - F.col("k") * F.lit(step_ms)
    )
    agg = fanned.groupBy("window_ms", "symbol").agg(
        F.sum("n").alias("n_trades"),
        F.sum("vol").alias("volume_total"),
        F.sum("val").alias("value_total"),
    )
    return agg.select(
        ms_timestamp("window_ms").alias("window_start"),
        "symbol",
        "n_trades",
        "volume_total",
        "value_total",
        _safe_ratio(F.col("value_total"), F.col("volume_total")).alias("vwap"),
    )


def latest_trade_snapshot(trades: DataFrame) -> DataFrame:
    """Latest trade per symbol by trade time (ties: latest arrival, then
    identity) and the symbol's trade count, in one aggregation."""
    latest = F.max_by(
        F.struct(
            F.col("price").alias("last_price"),
            F.col("volume").alias("last_volume"),
            F.col("ts_ms").alias("last_ts_ms"),
            F.col("arrival_ms").alias("last_arrival_ms"),
            F.col("topic").alias("last_topic"),
            F.col("partition").alias("last_partition"),
            F.col("offset").alias("last_offset"),
        ),
        trade_order(),
    )
    return trades.groupBy("symbol").agg(latest.alias("last"), F.count(F.lit(1)).alias("n_trades"))


def merge_snapshots(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` snapshot rows into ``existing``: a symbol's row is
    replaced only by a trade that ranks later; trade counts add up."""
    both = existing.unionByName(incoming)
    order = F.struct(
        F.col("last.last_ts_ms"),
        F.col("last.last_arrival_ms"),
        F.col("last.last_topic"),
        F.col("last.last_partition"),
        F.col("last.last_offset"),
    )
    return both.groupBy("symbol").agg(
        F.max_by("last", order).alias("last"), F.sum("n_trades").cast("bigint").alias("n_trades")
    )


def flat_snapshot(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        "symbol",
        "last.last_price",
        "last.last_volume",
        "last.last_ts_ms",
        "last.last_arrival_ms",
        F.col("n_trades").cast("bigint").alias("n_trades"),
    )


def top_trades_by_value(trades: DataFrame, top_n: int = 100) -> DataFrame:
    """The ``top_n`` trades by value (ties: earlier arrival first).

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every task keeps
    its own top rows and only those are merged, so no full sort happens.
    """
    valued = trades.withColumn("value", F.col("price") * F.col("volume"))
    top = valued.orderBy(
        F.col("value").desc(), "arrival_ms", "topic", "partition", "offset"
    ).limit(top_n)
    w = Window.orderBy(F.col("value").desc(), "arrival_ms", "topic", "partition", "offset")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "topic",
        "partition",
        "offset",
        "symbol",
        "price",
        "volume",
        "value",
    )


def price_outliers(trades: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Trades more than ``threshold`` away from their symbol-minute median.

    Trades are counted per price first; the middle prices of each symbol's
    minute are then found from running counts over its different prices and
    joined back.
    """
    minute = materialize(
        trades.select("topic", "partition", "offset", "symbol", "ts_ms", "price").withColumn(
            "minute", floor_ms("ts_ms", MS_PER_MINUTE)
        )
    )
    prices = minute.groupBy("symbol", "minute", "price").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("symbol", "minute")
    upto = F.sum("n").over(group.orderBy("price").rowsBetween(Window.unboundedPreceding, 0))
    prices = prices.select("symbol", "minute", "price", (2 * upto - F.sum("n").over(group)).alias("past_middle"))
    lower = F.min(F.when(F.col("past_middle") >= 0, F.col("price")))
    upper = F.min(F.when(F.col("past_middle") > 0, F.col("price")))
    medians = prices.groupBy("symbol", "minute").agg((lower * 0.5 + upper * 0.5).alias("median"))
    joined = minute.join(medians, on=["symbol", "minute"])
    deviation = (F.col("price") - F.col("median")) / F.col("median")
    return (
        joined.where(F.col("median") > 0.0)
        .withColumn("deviation", deviation)
        .where(F.abs(F.col("deviation")) > threshold)
        .select("topic", "partition", "offset", "symbol", "ts_ms", "price", "median", "deviation")
    )



def _records_sql(body: str) -> str:
    from tickstream.operators.records import DECODED_RECORDS_SQL

    return "WITH " + DECODED_RECORDS_SQL + body


# DuckDB reference SQL for the reports above, over the ``trade_records`` and
# ``watchlist`` views (valid trades as decoded by DECODED_RECORDS_SQL).
_DATE = "DATE '1970-01-01' + CAST(ts_ms // 86400000 AS INTEGER)"
_CLASSED = """, classed AS (
  SELECT t.*, coalesce(w.asset_class, 'unlisted') AS asset_class
  FROM valid_trades t LEFT JOIN (SELECT DISTINCT symbol, asset_class FROM watchlist) w USING (symbol)
)
"""

ZERO_NEGATIVE_VOLUME_SQL = _records_sql(
    """
SELECT symbol, count(*) AS n_trades, count(*) FILTER (WHERE volume = 0) AS n_zero,
       count(*) FILTER (WHERE volume < 0) AS n_negative, min(volume) AS min_volume
FROM valid_trades GROUP BY symbol HAVING count(*) FILTER (WHERE volume <= 0) > 0
"""
)

UNSUBSCRIBED_SYMBOLS_SQL = _records_sql(
    """
SELECT symbol, count(*) AS n_trades, sum(price * volume) AS value_total,
       min(ts_ms) AS ts_first, max(ts_ms) AS ts_last
FROM valid_trades WHERE symbol NOT IN (SELECT symbol FROM watchlist) GROUP BY symbol
"""
)

WATCHLIST_COVERAGE_DAILY_SQL = _records_sql(
    f"""
, per_day AS (
  SELECT symbol, {_DATE} AS trade_date, count(*) AS n, max(ts_ms) AS last_ts_ms
  FROM valid_trades WHERE symbol IN (SELECT symbol FROM watchlist) GROUP BY ALL
),
grid AS (
  SELECT w.symbol, CAST(d AS DATE) AS trade_date
  FROM (SELECT DISTINCT symbol FROM watchlist) w,
       generate_series(DATE '2025-11-03', DATE '2025-11-16', INTERVAL 1 DAY) g(d)
)
SELECT g.symbol, g.trade_date, coalesce(p.n, 0) AS n_trades, p.last_ts_ms
FROM grid g LEFT JOIN per_day p USING (symbol, trade_date)
"""
)

FEED_THROUGHPUT_SQL = _records_sql(
    """
SELECT arrival_ms // 1000 AS arrival_second, count(*) AS n_records,
       count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(DISTINCT symbol) FILTER (WHERE reason IS NULL) AS n_symbols,
       max(arrival_ms - ts_ms) FILTER (WHERE reason IS NULL) AS max_lag_ms
FROM decoded_records GROUP BY ALL
"""
)

LATE_TRADE_REPORT_SQL = _records_sql(
    f"""
SELECT symbol, {_DATE} AS trade_date, count(*) AS n_trades,
       count(*) FILTER (WHERE arrival_ms - ts_ms > 5000) AS n_late,
       count(*) FILTER (WHERE arrival_ms - ts_ms < 0) AS n_early,
       max(arrival_ms - ts_ms) AS max_lag_ms
FROM valid_trades GROUP BY ALL
"""
)

VWAP_DAILY_SQL = _records_sql(
    f"""
SELECT symbol, {_DATE} AS trade_date, sum(volume) AS volume_total, sum(price * volume) AS value_total,
       CASE WHEN sum(volume) <> 0 THEN sum(price * volume) / sum(volume) END AS vwap
FROM valid_trades GROUP BY ALL
"""
)

OHLCV_1M_SQL = _records_sql(
    """
SELECT symbol, (ts_ms // 60000) * 60000 AS minute_start,
       arg_min(price, (ts_ms, arrival_ms, topic, "partition", "offset")) AS open,
       max(price) AS high, min(price) AS low,
       arg_max(price, (ts_ms, arrival_ms, topic, "partition", "offset")) AS close,
       sum(volume) AS volume, count(*) AS n_trades,
       CASE WHEN sum(volume) <> 0 THEN sum(price * volume) / sum(volume) END AS vwap
FROM valid_trades GROUP BY ALL
"""
)

TOP_SYMBOLS_DAILY_SQL = _records_sql(
    f"""
, per_day AS (
  SELECT {_DATE} AS trade_date, symbol, sum(price * volume) AS value_total FROM valid_trades GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY value_total DESC, symbol) AS rank
  FROM per_day
)
SELECT trade_date, CAST(rank AS INTEGER) AS rank, symbol, value_total FROM ranked WHERE rank <= 10
"""
)

ASSET_CLASS_ROLLUP_SQL = _records_sql(
    _CLASSED
    + """
SELECT CAST(2 - grouping(asset_class) - grouping(symbol) AS INTEGER) AS level, asset_class, symbol,
       count(*) AS n_trades, sum(volume) AS volume_total, sum(price * volume) AS value_total
FROM classed GROUP BY ROLLUP (asset_class, symbol)
"""
)

HOURLY_CUBE_SQL = _records_sql(
    _CLASSED
    + """
SELECT CAST(grouping(asset_class) + 2 * grouping(hour_of_day) AS INTEGER) AS "grouping", asset_class,
       hour_of_day, count(*) AS n_trades, sum(price * volume) AS value_total
FROM (SELECT *, CAST((ts_ms // 3600000) % 24 AS INTEGER) AS hour_of_day FROM classed)
GROUP BY CUBE (asset_class, hour_of_day)
"""
)

TRADE_SIZE_HISTOGRAM_SQL = _records_sql(
    _CLASSED
    + """
SELECT asset_class, CASE WHEN volume > 0 THEN CAST(floor(log10(volume)) AS INTEGER) END AS bucket,
       count(*) AS n_trades, sum(price * volume) AS value_total
FROM classed GROUP BY ALL
"""
)

SLIDING_WINDOW_SUMMARY_SQL = _records_sql(
    """
, fanned AS (
  SELECT symbol, price, volume, (ts_ms // 60000) * 60000 - k * 60000 AS window_ms
  FROM valid_trades, range(5) r(k)
)
SELECT make_timestamp(window_ms * 1000) AS window_start, symbol, count(*) AS n_trades,
       sum(volume) AS volume_total, sum(price * volume) AS value_total,
       CASE WHEN sum(volume) <> 0 THEN sum(price * volume) / sum(volume) END AS vwap
FROM fanned GROUP BY window_ms, symbol
"""
)

TOP_TRADES_BY_VALUE_SQL = _records_sql(
    """
, ranked AS (
  SELECT *, price * volume AS trade_value,
         row_number() OVER (ORDER BY price * volume DESC, arrival_ms, topic, "partition", "offset") AS rk
  FROM valid_trades
)
SELECT CAST(rk AS INTEGER) AS rank, topic, "partition", "offset", symbol, price, volume, trade_value AS value
FROM ranked WHERE rk <= 100
"""
)

LAG_QUANTILES_SQL = _records_sql(
    """
, lags AS (
  SELECT symbol, arrival_ms - ts_ms AS lag,
         row_number() OVER (PARTITION BY symbol ORDER BY arrival_ms - ts_ms) AS rn,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM valid_trades
)
SELECT symbol, any_value(n) AS n_trades,
       max(lag) FILTER (WHERE rn = greatest(1, ceil(0.5 * n))) AS p50,
       max(lag) FILTER (WHERE rn = greatest(1, ceil(0.95 * n))) AS p95,
       max(lag) FILTER (WHERE rn = greatest(1, ceil(0.99 * n))) AS p99,
       max(lag) AS max_lag
FROM lags GROUP BY symbol
"""
)
