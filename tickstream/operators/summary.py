"""Per-symbol trade summaries over the full history, per day, per hour and
per arrival interval.

Every summary is one hash aggregation of the twelve measures from
:mod:`tickstream.functions.measures`; Spark pre-aggregates in each task
before the shuffle, so a symbol holding a third of all trades still sends
one partial row per task to the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions import measures as M
from tickstream.functions.timecols import MS_PER_HOUR, floor_ms, ms_timestamp, utc_date

SUMMARY_KEY = ["symbol"]


def symbol_summary(trades: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The twelve summary measures per symbol (or per ``keys``)."""
    keys = keys or SUMMARY_KEY
    return M.summarize(trades, keys)


def daily_symbol_summary(trades: DataFrame) -> DataFrame:
    """The twelve measures per symbol and UTC date of the trade time."""
    dated = trades.withColumn("trade_date", utc_date("ts_ms"))
    return M.summarize(dated, ["symbol", "trade_date"])


def hourly_partials(trades: DataFrame) -> DataFrame:
    """Mergeable partial summaries per symbol and trade hour (``hour_start``
    in epoch ms)."""
    hourly = trades.withColumn("hour_start", floor_ms("ts_ms", MS_PER_HOUR))
    return M.partial_summary(hourly, ["symbol", "hour_start"])


def merge_hourly_to_daily(partials: DataFrame) -> DataFrame:
    """Merge hourly partials per symbol and UTC day, then finish the means."""
    daily = partials.withColumn("trade_date", utc_date("hour_start"))
    merged = M.merge_summaries(daily, ["symbol", "trade_date"])
    return M.finish_summary(merged, ["symbol", "trade_date"])


def daily_partials(trades: DataFrame) -> DataFrame:
    """Mergeable partial summaries per symbol and UTC trade date."""
    dated = trades.withColumn("trade_date", utc_date("ts_ms"))
    return M.partial_summary(dated, ["symbol", "trade_date"])


def arrival_order_stats(trades: DataFrame) -> DataFrame:
    """The two order-dependent values an accumulator that merges trades in
    arrival order reports: the time of the last trade to arrive and the first
    trade's volume divided by the count.

    Arrival order is ``(arrival_ms, topic, partition, offset)``; ``max_by`` /
    ``min_by`` over that packed order keep this a single aggregation.
    """
    order = F.struct("arrival_ms", "topic", "partition", "offset")
    return trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.max_by("ts_ms", order).alias("ts_last_arrived"),
        (F.min_by("volume", order) / F.count(F.lit(1))).alias("first_volume_over_n"),
    )


def interval_summary_by_arrival(trades: DataFrame, width_ms: int = 60_000) -> DataFrame:
    """Fixed-width summaries per symbol, cut by arrival time.

    A trade counts in the window in which it arrived; nothing is dropped as
    late, so this equals what a live job with that batch width produces.
    """
    windowed = trades.withColumn("window_ms", floor_ms("arrival_ms", width_ms))
    summary = M.summarize(windowed, ["window_ms", "symbol"])
    return summary.select(
        ms_timestamp("window_ms").alias("window_start"),
        ms_timestamp(F.col("window_ms") + F.lit(width_ms)).alias("window_end"),
        "symbol",
        *M.SUMMARY_COLUMNS,
    )



# DuckDB reference SQL for the twelve measures over ``valid_trades`` (see
# tickstream.operators.records.DECODED_RECORDS_SQL), grouped by {keys}.
SUMMARY_MEASURES_SQL = """
  count(*) AS n_trades,
  sum(volume) AS volume_total, min(volume) AS volume_min, max(volume) AS volume_max,
  sum(volume) / count(*) AS volume_avg,
  sum(price * volume) AS price_total, min(price) AS price_min, max(price) AS price_max,
  sum(price) / count(*) AS price_avg,
  min(ts_ms) AS ts_first, max(ts_ms) AS ts_last,
  CAST(floor(sum(CAST(ts_ms AS HUGEINT)) / count(*)) AS BIGINT) AS ts_avg
"""


def _records_sql(body: str) -> str:
    from tickstream.operators.records import DECODED_RECORDS_SQL

    return "WITH " + DECODED_RECORDS_SQL + body


SYMBOL_SUMMARY_SQL = _records_sql(
    "SELECT symbol," + SUMMARY_MEASURES_SQL + "FROM valid_trades GROUP BY symbol"
)

DAILY_SYMBOL_SUMMARY_SQL = _records_sql(
    "SELECT symbol, CAST(to_timestamp(ts_ms // 1000) AT TIME ZONE 'UTC' AS DATE) AS trade_date,"
    + SUMMARY_MEASURES_SQL
    + "FROM valid_trades GROUP BY ALL"
)

PARTIAL_SUMMARY_SQL = _records_sql(
    """
SELECT symbol, (ts_ms // 3600000) * 3600000 AS hour_start, count(*) AS n,
       sum(volume) AS volume_sum, min(volume) AS volume_min, max(volume) AS volume_max,
       sum(price) AS price_sum, sum(price * volume) AS notional_sum,
       min(price) AS price_min, max(price) AS price_max, min(ts_ms) AS ts_min, max(ts_ms) AS ts_max,
       CAST(sum(CAST(ts_ms AS HUGEINT)) AS DECIMAL(38,0)) AS ts_sum
FROM valid_trades GROUP BY ALL
"""
)

MERGE_SUMMARIES_SQL = _records_sql(
    "SELECT symbol, DATE '1970-01-01' + CAST(ts_ms // 86400000 AS INTEGER) AS trade_date,"
    + SUMMARY_MEASURES_SQL
    + "FROM valid_trades GROUP BY ALL"
)

ARRIVAL_ORDER_STATS_SQL = _records_sql(
    """
SELECT symbol, count(*) AS n_trades,
       arg_max(ts_ms, (arrival_ms, topic, "partition", "offset")) AS ts_last_arrived,
       arg_min(volume, (arrival_ms, topic, "partition", "offset")) / count(*) AS first_volume_over_n
FROM valid_trades GROUP BY symbol
"""
)

INTERVAL_SUMMARY_ARRIVAL_SQL = _records_sql(
    """
SELECT make_timestamp((arrival_ms // 60000) * 60000 * 1000) AS window_start,
       make_timestamp(((arrival_ms // 60000) * 60000 + 60000) * 1000) AS window_end,
       symbol,"""
    + SUMMARY_MEASURES_SQL
    + "FROM valid_trades GROUP BY ALL"
)
