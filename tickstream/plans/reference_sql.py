"""DuckDB reference SQL stating what the order-dependent, streaming and
model-free analytics jobs return, over the landed tables registered as views
(``trade_records``, ``watchlist``). Each constant builds on the decoded
records of :data:`tickstream.operators.records.DECODED_RECORDS_SQL` and is
compared with its job by the test suite."""

from __future__ import annotations

from tickstream.operators.frames import FRAME_ELEMENTS_SQL
from tickstream.operators.records import DECODED_RECORDS_SQL
from tickstream.operators.summary import SUMMARY_MEASURES_SQL


def _sql(body: str) -> str:
    return "WITH " + DECODED_RECORDS_SQL + body


_ORDER = '(ts_ms, arrival_ms, topic, "partition", "offset")'
_DATE = "DATE '1970-01-01' + CAST(ts_ms // 86400000 AS INTEGER)"

ACTIVITY_SESSIONS_SQL = _sql(
    """
, ordered AS (
  SELECT symbol, ts_ms, volume, lag(ts_ms) OVER (PARTITION BY symbol ORDER BY ts_ms) AS prev FROM valid_trades
),
marked AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev >= 60000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY symbol ORDER BY ts_ms ROWS UNBOUNDED PRECEDING) AS sid
  FROM ordered
)
SELECT symbol, min(ts_ms) AS session_start, max(ts_ms) + 60000 AS session_end, count(*) AS n_trades,
       sum(volume) AS volume_total
FROM marked GROUP BY symbol, sid
"""
)

OUT_OF_ORDER_REPORT_SQL = _sql(
    """
, o AS (
  SELECT topic, "partition", ts_ms,
         max(ts_ms) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM valid_trades
)
SELECT topic, "partition", count(*) AS n_records, count(*) FILTER (WHERE ts_ms < prior) AS n_out_of_order,
       max(prior - ts_ms) FILTER (WHERE ts_ms < prior) AS max_regress_ms
FROM o GROUP BY ALL
"""
)

RETURNS_VOLATILITY_DAILY_SQL = _sql(
    f"""
, bars AS (
  SELECT symbol, (ts_ms // 60000) * 60000 AS minute_start, arg_max(price, {_ORDER}) AS close
  FROM valid_trades GROUP BY ALL
),
r AS (
  SELECT *, DATE '1970-01-01' + CAST(minute_start // 86400000 AS INTEGER) AS trade_date,
         lag(close) OVER (PARTITION BY symbol, DATE '1970-01-01' + CAST(minute_start // 86400000 AS INTEGER)
                          ORDER BY minute_start) AS prev
  FROM bars
),
r2 AS (SELECT *, CASE WHEN prev > 0 AND close > 0 THEN ln(close / prev) END AS ret FROM r)
SELECT symbol, trade_date, count(ret) AS n_returns,
       CASE WHEN count(ret) >= 2 THEN stddev_samp(ret) END AS volatility,
       arg_min(close, minute_start) AS first_close, arg_max(close, minute_start) AS last_close
FROM r2 GROUP BY ALL
"""
)

LAST_PRICE_SNAPSHOT_SQL = _sql(
    f"""
SELECT symbol, arg_max(price, {_ORDER}) AS last_price, arg_max(volume, {_ORDER}) AS last_volume,
       max(ts_ms) AS last_ts_ms, arg_max(arrival_ms, {_ORDER}) AS last_arrival_ms, count(*) AS n_trades
FROM valid_trades GROUP BY symbol
"""
)

INCREMENTAL_DAILY_SUMMARY_SQL = _sql(
    f"""
, s AS (SELECT symbol, {_DATE} AS trade_date,{SUMMARY_MEASURES_SQL}FROM valid_trades GROUP BY ALL)
SELECT symbol, trade_date, n_trades, volume_total, price_total, price_min, price_max, ts_first, ts_last, ts_avg
FROM s
"""
)

TOPIC_TO_ARCHIVE_SQL = _sql("SELECT price, symbol, ts_ms, volume FROM valid_trades")

STREAM_FANOUT_SQL = _sql(
    "SELECT symbol, count(*) AS live_trades, count(*) AS archived_trades FROM valid_trades GROUP BY symbol"
)

LIVE_BATCH_RECONCILE_SQL = _sql(
    """
SELECT symbol, count(*) AS live_n, count(*) AS batch_n, sum(volume) AS live_volume_total,
       sum(volume) AS batch_volume_total, sum(price * volume) AS live_price_total,
       sum(price * volume) AS batch_price_total, true AS matches
FROM valid_trades GROUP BY symbol
"""
)

RUNNING_SYMBOL_TOTALS_SQL = _sql(
    """
, per AS (
  SELECT arrival_ms // 1000 AS batch_id, symbol, count(*) AS n, sum(volume) AS v, sum(price * volume) AS x,
         min(price) AS lo, max(price) AS hi, max(ts_ms) AS t
  FROM valid_trades GROUP BY ALL
)
SELECT batch_id, symbol, sum(n) OVER w AS n_trades, sum(v) OVER w AS volume_total, sum(x) OVER w AS value_total,
       min(lo) OVER w AS price_min, max(hi) OVER w AS price_max, max(t) OVER w AS ts_last
FROM per WINDOW w AS (PARTITION BY symbol ORDER BY batch_id ROWS UNBOUNDED PRECEDING)
"""
)

_WATERMARK = """
, sec AS (SELECT arrival_ms // 1000 AS s, max(ts_ms) AS m FROM valid_trades GROUP BY 1),
wm AS (SELECT s, max(m) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS wm FROM sec),
marked AS (
  SELECT t.*, (ts_ms // 60000) * 60000 AS w, wm.wm,
         coalesce((ts_ms // 60000) * 60000 + 60000 <= wm.wm, false) AS dropped
  FROM valid_trades t JOIN wm ON t.arrival_ms // 1000 = wm.s
)
"""

INTERVAL_SUMMARY_EVENT_SQL = _sql(
    _WATERMARK
    + """
SELECT make_timestamp(w * 1000) AS window_start, make_timestamp((w + 60000) * 1000) AS window_end, symbol,
       count(*) AS n_trades, sum(volume) AS volume_total, sum(price * volume) AS price_total,
       min(price) AS price_min, max(price) AS price_max
FROM marked WHERE NOT dropped GROUP BY w, symbol
"""
)

LATE_DROP_REPORT_SQL = _sql(
    _WATERMARK
    + """
SELECT symbol, count(*) AS n_trades, count(*) FILTER (WHERE dropped) AS n_dropped,
       max(wm - (w + 60000)) FILTER (WHERE dropped) AS max_late_ms
FROM marked GROUP BY symbol
"""
)

PRICE_OUTLIERS_SQL = _sql(
    """
, m AS (SELECT symbol, ts_ms // 60000 AS minute, median(price) AS median FROM valid_trades GROUP BY ALL)
SELECT topic, "partition", "offset", symbol, ts_ms, price, median, (price - median) / median AS deviation
FROM (SELECT *, ts_ms // 60000 AS minute FROM valid_trades) JOIN m USING (symbol, minute)
WHERE median > 0 AND abs((price - median) / median) > 0.05
"""
)

HEAVY_HITTER_SYMBOLS_SQL = _sql(
    """
SELECT symbol, count(*) AS approx_trades FROM valid_trades GROUP BY symbol
HAVING count(*) >= 0.01 * (SELECT count(*) FROM valid_trades)
"""
)

CO_TRADING_PAIRS_SQL = _sql(
    """
, s AS (SELECT DISTINCT arrival_ms // 1000 AS sec, symbol FROM valid_trades
        WHERE symbol IN (SELECT symbol FROM watchlist)),
p AS (SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_seconds
      FROM s a JOIN s b ON a.sec = b.sec AND a.symbol < b.symbol GROUP BY ALL),
r AS (SELECT *, row_number() OVER (ORDER BY n_seconds DESC, symbol_a, symbol_b) AS rk FROM p)
SELECT CAST(rk AS INTEGER) AS rank, symbol_a, symbol_b, n_seconds FROM r WHERE rk <= 20
"""
)


def _quality_sql() -> str:
    from tickstream.operators.archive import DECODED_LINES_SQL
    from tickstream.operators.frames import FRAME_ELEMENTS_SQL

    return (
        "WITH "
        + FRAME_ELEMENTS_SQL
        + ", "
        + DECODED_RECORDS_SQL
        + ", "
        + DECODED_LINES_SQL
        + """
, parts AS (
  SELECT 'frame' AS source, frame_reason AS reason, count(*) AS n FROM frame_env
  WHERE frame_reason IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'frame', reason, count(*) FROM frame_elements WHERE reason IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'frame', 'ok', count(*) FROM frame_env WHERE frame_reason IS NULL
  UNION ALL SELECT 'record', reason, count(*) FROM decoded_records WHERE reason IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'record', 'ok', count(*) FROM decoded_records WHERE reason IS NULL
  UNION ALL SELECT 'archive', reason, count(*) FROM decoded_lines WHERE reason IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'archive', 'ok', count(*) FROM decoded_lines WHERE reason IS NULL
),
totals AS (SELECT source, reason, sum(n) AS n FROM parts GROUP BY ALL HAVING sum(n) > 0)
SELECT source, reason, CAST(n AS BIGINT) AS n, n / sum(n) OVER (PARTITION BY source) AS share FROM totals
"""
    )


DATA_QUALITY_REPORT_SQL = _quality_sql()

SYMBOL_CORRELATION_SQL = _sql(
    f"""
, bars AS (
  SELECT symbol, (ts_ms // 60000) * 60000 AS minute_start, arg_max(price, {_ORDER}) AS close
  FROM valid_trades WHERE symbol IN (SELECT symbol FROM watchlist) GROUP BY ALL
),
r AS (
  SELECT *, lag(close) OVER (PARTITION BY symbol, minute_start // 86400000 ORDER BY minute_start) AS prev
  FROM bars
),
rets AS (SELECT symbol, minute_start, ln(close / prev) AS ret FROM r WHERE prev > 0 AND close > 0),
syms AS (SELECT DISTINCT symbol FROM watchlist),
pairs AS (SELECT a.symbol AS symbol_a, b.symbol AS symbol_b FROM syms a JOIN syms b ON a.symbol < b.symbol),
j AS (
  SELECT x.symbol AS symbol_a, y.symbol AS symbol_b, x.ret AS rx, y.ret AS ry
  FROM rets x JOIN rets y ON x.minute_start = y.minute_start AND x.symbol < y.symbol
)
SELECT p.symbol_a, p.symbol_b, count(j.rx) AS n_common,
       CASE WHEN count(j.rx) >= 30 AND var_samp(j.rx) > 0 AND var_samp(j.ry) > 0 THEN corr(j.rx, j.ry) END AS corr
FROM pairs p LEFT JOIN j ON p.symbol_a = j.symbol_a AND p.symbol_b = j.symbol_b
GROUP BY p.symbol_a, p.symbol_b
"""
)

LEGACY_BATCH_DOC_REPAIR_SQL = _sql(
    f"""
, docs AS (SELECT _id, symbol, created_at FROM summary_docs WHERE collection = 'trades_batch_aggregations'),
covered AS (
  SELECT _id, t.price, t.volume, t.ts_ms
  FROM docs JOIN valid_trades t ON t.symbol = docs.symbol AND t.arrival_ms <= docs.created_at
),
repaired AS (SELECT _id, {SUMMARY_MEASURES_SQL} FROM covered GROUP BY _id)
SELECT _id, symbol, created_at, coalesce(n_trades, 0) AS n_trades, repaired.* EXCLUDE (_id, n_trades)
FROM docs LEFT JOIN repaired USING (_id)
"""
)

FEED_TO_VIEWS_SQL = (
    "WITH "
    + FRAME_ELEMENTS_SQL
    + f"""
, forwarded AS (
  SELECT *, epoch_ms(received_at) // 1000 AS arrival_second FROM frame_elements
  WHERE reason IS NULL AND symbol IN (SELECT symbol FROM watchlist)
)
SELECT symbol, {SUMMARY_MEASURES_SQL}, count(DISTINCT arrival_second) AS live_docs, count(*) AS live_trades
FROM forwarded GROUP BY symbol
"""
)

ORDER_FLOW_SQL = _sql(
    """
, priced AS (
  SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY ts_ms, arrival_ms, topic, "partition", "offset") AS before
  FROM valid_trades WHERE price > 0
),
sided AS (
  SELECT symbol, ts_ms, volume,
         last_value(CASE WHEN price > before THEN 1 WHEN price < before THEN -1 END IGNORE NULLS) OVER (
           PARTITION BY symbol ORDER BY ts_ms, arrival_ms, topic, "partition", "offset" ROWS UNBOUNDED PRECEDING
         ) AS side
  FROM priced
  UNION ALL SELECT symbol, ts_ms, volume, NULL FROM valid_trades WHERE price <= 0
)
SELECT symbol, (ts_ms // 60000) * 60000 AS minute_start,
       count(*) FILTER (WHERE side = 1) AS n_buy, count(*) FILTER (WHERE side = -1) AS n_sell,
       count(*) FILTER (WHERE side IS NULL) AS n_open,
       coalesce(sum(volume) FILTER (WHERE side = 1), 0) AS buy_volume,
       coalesce(sum(volume) FILTER (WHERE side = -1), 0) AS sell_volume,
       coalesce(sum(volume) FILTER (WHERE side IS NULL), 0) AS open_volume
FROM sided GROUP BY ALL
"""
)

MARKET_INDEX_SQL = _sql(
    f"""
, closes AS (
  SELECT asset_class, symbol, (ts_ms // 60000) * 60000 AS minute_start, arg_max(price, {_ORDER}) AS close
  FROM valid_trades JOIN (SELECT DISTINCT symbol, asset_class FROM watchlist WHERE asset_class IS NOT NULL) USING (symbol)
  WHERE price > 0 GROUP BY ALL
),
members AS (SELECT asset_class, symbol, min(minute_start) AS first FROM closes GROUP BY ALL),
starts AS (SELECT asset_class, max(first) AS start FROM members GROUP BY ALL),
asked AS (
  SELECT m.*, s.symbol FROM (SELECT asset_class, minute_start, count(*) AS n_traded FROM closes GROUP BY ALL) m
  JOIN members s USING (asset_class)
),
latest AS (
  SELECT a.*, c.close FROM asked a ASOF JOIN closes c
  ON a.asset_class = c.asset_class AND a.symbol = c.symbol AND a.minute_start >= c.minute_start
),
base AS (
  SELECT l.asset_class, l.symbol, l.close AS base FROM latest l JOIN starts s
  ON l.asset_class = s.asset_class AND l.minute_start = s.start
)
SELECT asset_class, minute_start, 100 * avg(close / base) AS index_value, max(n_traded) AS n_traded
FROM latest JOIN base USING (asset_class, symbol) JOIN starts USING (asset_class)
WHERE minute_start >= start GROUP BY ALL
"""
)

STRATEGY_BACKTEST_SQL = _sql(
    f"""
, bars AS (
  SELECT symbol, (ts_ms // 60000) * 60000 AS minute_start, arg_max(price, {_ORDER}) AS close
  FROM valid_trades WHERE symbol IN (SELECT symbol FROM watchlist) GROUP BY ALL
),
closes AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY minute_start) AS i FROM bars WHERE close > 0),
means AS (
  SELECT a.symbol, a.i, avg(b.close) FILTER (WHERE b.i > a.i - 10) AS fast, avg(b.close) AS slow
  FROM closes a JOIN closes b ON a.symbol = b.symbol AND b.i BETWEEN a.i - 59 AND a.i
  WHERE a.i >= 60 GROUP BY ALL
),
held AS (
  SELECT c.symbol, c.i, c.close, coalesce(m.fast - m.slow > 1e-11 * m.slow, false) AS holds
  FROM closes c LEFT JOIN means m ON c.symbol = m.symbol AND c.i = m.i
),
steps AS (
  SELECT *, lag(holds, 1, false) OVER w AS held, lag(close) OVER w AS before FROM held
  WINDOW w AS (PARTITION BY symbol ORDER BY i)
),
grown AS (
  SELECT *, exp(sum(CASE WHEN held THEN ln(close / before) ELSE 0 END) OVER (
    PARTITION BY symbol ORDER BY i ROWS UNBOUNDED PRECEDING)) AS grown
  FROM steps
),
falls AS (
  SELECT *, 1 - grown / max(grown) OVER (PARTITION BY symbol ORDER BY i ROWS UNBOUNDED PRECEDING) AS fall FROM grown
)
SELECT symbol, count(*) AS n_closes, count(*) FILTER (WHERE holds AND NOT held) AS n_entries,
       arg_max(grown, i) AS growth, arg_max(close, i) / arg_min(close, i) AS hold_growth, max(fall) AS max_drawdown
FROM falls GROUP BY symbol
"""
)
