"""The CSV trade archive: line decoding, summaries, replayed files,
compaction into a typed table and backfill from topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions import measures as M
from tickstream.functions.decode import is_blank_line, with_archive_decoded
from tickstream.functions.encode import encode_trade
from tickstream.functions.timecols import utc_date
from tickstream.operators.parallel import spread

TUPLE = ["symbol", "ts_ms", "price", "volume"]


def archive_decode(lines: DataFrame) -> DataFrame:
    """Every non-blank archive line as a typed trade or a bad-line reason."""
    non_blank = spread(lines).where(~is_blank_line(F.col("value")))
    return with_archive_decoded(non_blank).select(
        "path", "line_no", "price", "symbol", "ts_ms", "volume", "reason"
    )


def archive_trades(lines: DataFrame) -> DataFrame:
    """Valid archive lines as trades; identical lines in different files all
    count."""
    return archive_decode(lines).where(F.col("reason").isNull()).drop("reason")


def archive_topic_records(lines: DataFrame) -> DataFrame:
    """Valid archive lines as keyed records: ``key`` is the symbol, ``value``
    the trade JSON."""
    return archive_trades(lines).select(
        "path",
        "line_no",
        F.col("symbol").alias("key"),
        encode_trade("price", "symbol", "ts_ms", "volume").alias("value"),
        "symbol",
        "price",
        "ts_ms",
        "volume",
    )


def archive_quarantine(lines: DataFrame) -> DataFrame:
    """Bad non-blank lines with raw text and reason."""
    non_blank = lines.where(~is_blank_line(F.col("value")))
    return (
        with_archive_decoded(non_blank)
        .where(F.col("reason").isNotNull())
        .select("path", "line_no", F.col("value").alias("raw"), "reason")
    )


def archive_symbol_summary(lines: DataFrame) -> DataFrame:
    """The twelve summary measures per symbol over every valid line."""
    return M.summarize(archive_trades(lines), ["symbol"]).select("symbol", *M.SUMMARY_COLUMNS)


def archive_replay_files(lines: DataFrame) -> DataFrame:
    """Files whose ordered lines equal another file's.

    Each file gets an order-sensitive fingerprint (line count plus two sums
    of independent 64- and 32-bit hashes of ``(line_no, value)``) from one
    aggregation, so no file is ever collected into one row. Files sharing a
    fingerprint are then verified line by line against the group's original
    (least path); only verified copies stay in the group.
    """
    h64 = F.xxhash64("line_no", "value").cast("decimal(20,0)")
    h32 = F.hash("line_no", "value").cast("decimal(20,0)")
    prints = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(h64).alias("h1"),
        F.sum(h32).alias("h2"),
    )
    fp = ["n_lines", "h1", "h2"]
    grouped = prints.withColumn("original", F.min("path").over(Window.partitionBy(*fp))).withColumn(
        "group_size", F.count(F.lit(1)).over(Window.partitionBy(*fp))
    )
    candidates = grouped.where(F.col("group_size") >= 2)
    copies = candidates.where(F.col("path") != F.col("original"))
    copy_lines = lines.join(copies.select("path", "original"), "path")
    orig_lines = lines.select(
        F.col("path").alias("original"), "line_no", F.col("value").alias("orig_value")
    )
    mismatched = (
        copy_lines.join(orig_lines, ["original", "line_no"], "left")
        .where(F.col("orig_value").isNull() | (F.col("orig_value") != F.col("value")))
        .select("path")
        .distinct()
    )
    verified = candidates.join(mismatched, "path", "left_anti")
    still_grouped = verified.withColumn(
        "members", F.count(F.lit(1)).over(Window.partitionBy("original"))
    ).where(F.col("members") >= 2)
    return still_grouped.select(
        "path",
        "original",
        (F.col("path") != F.col("original")).alias("is_copy"),
        F.col("n_lines").cast("bigint").alias("n_lines"),
    )


def compacted_archive(lines: DataFrame) -> DataFrame:
    """Valid lines as a typed table with the UTC trade date."""
    return archive_trades(lines).withColumn("trade_date", utc_date("ts_ms")).select(
        "path", "line_no", "price", "symbol", "ts_ms", "volume", "trade_date"
    )


def tuple_counts(trades: DataFrame, origin: str = "archive") -> DataFrame:
    """The typed archive as a multiset of trade tuples ``(symbol, ts_ms,
    price, volume)`` with multiplicity ``n``; grouping equates -0.0 and
    0.0."""
    return trades.groupBy(*TUPLE).agg(
        F.count(F.lit(1)).alias("n"), F.lit(origin).alias("origin")
    )


def merge_tuple_counts(current: DataFrame, source: DataFrame) -> DataFrame:
    """Merge ``source`` trades into the tuple multiset ``current``.

    After the merge each tuple occurs ``max(current count, source count)``
    times: archived trades are not added again, missing ones are. A tuple
    keeps its origin unless the source adds copies (then ``topic``), so
    merging the same source twice changes nothing. The source is reduced to
    one row per tuple before the join, so the join is between aggregates.
    """
    s = source.groupBy(*TUPLE).agg(F.count(F.lit(1)).alias("n_source"))
    joined = current.join(s, TUPLE, "full")
    nt = F.coalesce(F.col("n"), F.lit(0))
    ns = F.coalesce(F.col("n_source"), F.lit(0))
    origin = F.when(ns <= nt, F.coalesce(F.col("origin"), F.lit("archive"))).otherwise(F.lit("topic"))
    return joined.select(*TUPLE, F.greatest(nt, ns).cast("bigint").alias("n"), origin.alias("origin"))


def archive_vs_topic_daily(archive: DataFrame, topic: DataFrame) -> DataFrame:
    """Per symbol and trade date: counts and volume in archive vs topic."""
    a = (
        archive.withColumn("trade_date", utc_date("ts_ms"))
        .groupBy("symbol", "trade_date")
        .agg(F.count(F.lit(1)).alias("n_archive"), F.sum("volume").alias("volume_archive"))
    )
    t = (
        topic.withColumn("trade_date", utc_date("ts_ms"))
        .groupBy("symbol", "trade_date")
        .agg(F.count(F.lit(1)).alias("n_topic"), F.sum("volume").alias("volume_topic"))
    )
    j = a.join(t, ["symbol", "trade_date"], "full")
    na = F.coalesce("n_archive", F.lit(0)).cast("bigint")
    nt = F.coalesce("n_topic", F.lit(0)).cast("bigint")
    return j.select(
        "symbol",
        "trade_date",
        na.alias("n_archive"),
        nt.alias("n_topic"),
        F.coalesce("volume_archive", F.lit(0.0)).alias("volume_archive"),
        F.coalesce("volume_topic", F.lit(0.0)).alias("volume_topic"),
        (nt - na).alias("diff_n"),
    )


# DuckDB reference SQL for archive lines over the ``archive_lines`` view:
# fields split by a quote-aware pattern, quotes undone, numbers checked the
# same way as the decoder above. Yields ``decoded_lines``.
DECODED_LINES_SQL = r"""
csv_lines AS (
  SELECT path, line_no, value FROM archive_lines WHERE NOT regexp_full_match(value, '\s*')
),
csv_split AS (
  SELECT *,
    length(regexp_replace(value, '"([^"]|"")*"', '', 'g'))
      - length(replace(regexp_replace(value, '"([^"]|"")*"', '', 'g'), ',', '')) + 1 AS n_fields,
    regexp_extract(value,
      '^("(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*)',
      ['f_price', 'f_symbol', 'f_ts', 'f_volume']) AS m
  FROM csv_lines
),
csv_fields AS (
  SELECT path, line_no, value, n_fields,
    list_transform([m.f_price, m.f_symbol, m.f_ts, m.f_volume],
      lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS f
  FROM csv_split
),
csv_nums AS (
  SELECT *, f[1] AS p_txt, f[2] AS s_txt, f[3] AS t_txt, f[4] AS v_txt,
    TRY_CAST(f[1] AS DOUBLE) AS p_d, TRY_CAST(f[4] AS DOUBLE) AS v_d, TRY_CAST(f[3] AS DOUBLE) AS t_d,
    TRY_CAST(f[3] AS DECIMAL(38,18)) AS t_dec
  FROM csv_fields
),
csv_classified AS (
  SELECT *,
    CASE
      WHEN n_fields < 4 THEN 'short_line'
      WHEN s_txt IS NULL OR s_txt = '' THEN 'empty_symbol'
      WHEN NOT regexp_full_match(coalesce(p_txt, ''), '[0-9.eE+\- \t]+') AND NOT (p_d IS NOT NULL AND NOT isfinite(p_d))
        OR p_d IS NULL THEN 'bad_number'
      WHEN NOT regexp_full_match(coalesce(v_txt, ''), '[0-9.eE+\- \t]+') AND NOT (v_d IS NOT NULL AND NOT isfinite(v_d))
        OR v_d IS NULL THEN 'bad_number'
      WHEN (t_d IS NULL OR isfinite(t_d))
        AND (NOT regexp_full_match(coalesce(t_txt, ''), '[0-9.eE+\- \t]+') OR t_dec IS NULL OR t_dec <> floor(t_dec))
        THEN 'bad_number'
      WHEN NOT isfinite(p_d) OR NOT isfinite(v_d) OR NOT isfinite(t_d) THEN 'non_finite'
    END AS reason
  FROM csv_nums
),
decoded_lines AS (
  SELECT path, line_no,
    CASE WHEN reason IS NULL THEN p_d END AS price,
    CASE WHEN reason IS NULL THEN s_txt END AS symbol,
    CASE WHEN reason IS NULL THEN CAST(t_dec AS BIGINT) END AS ts_ms,
    CASE WHEN reason IS NULL THEN v_d END AS volume,
    reason
  FROM csv_classified
),
valid_lines AS (SELECT * FROM decoded_lines WHERE reason IS NULL)
"""

ARCHIVE_DECODE_SQL = "WITH " + DECODED_LINES_SQL + "SELECT * FROM decoded_lines"


def _lines_sql(body: str) -> str:
    from tickstream.operators.summary import SUMMARY_MEASURES_SQL

    return "WITH " + DECODED_LINES_SQL + body.replace("{measures}", SUMMARY_MEASURES_SQL)


ARCHIVE_SYMBOL_SUMMARY_SQL = _lines_sql("SELECT symbol,{measures}FROM valid_lines GROUP BY symbol")

ARCHIVE_REPLAY_FILES_SQL = """
WITH files AS (
  SELECT path, count(*) AS n_lines, string_agg(value, chr(10) ORDER BY line_no) AS body
  FROM archive_lines GROUP BY path
),
groups AS (
  SELECT *, min(path) OVER (PARTITION BY n_lines, body) AS original,
         count(*) OVER (PARTITION BY n_lines, body) AS members
  FROM files
)
SELECT path, original, path <> original AS is_copy, n_lines FROM groups WHERE members >= 2
"""


def _vs_topic_sql() -> str:
    from tickstream.operators.records import DECODED_RECORDS_SQL

    day = "DATE '1970-01-01' + CAST(ts_ms // 86400000 AS INTEGER)"
    return (
        "WITH "
        + DECODED_LINES_SQL
        + ", "
        + DECODED_RECORDS_SQL
        + f"""
, a AS (SELECT symbol, {day} AS trade_date, count(*) AS n, sum(volume) AS v FROM valid_lines GROUP BY ALL),
t AS (SELECT symbol, {day} AS trade_date, count(*) AS n, sum(volume) AS v FROM valid_trades GROUP BY ALL)
SELECT coalesce(a.symbol, t.symbol) AS symbol, coalesce(a.trade_date, t.trade_date) AS trade_date,
       coalesce(a.n, 0) AS n_archive, coalesce(t.n, 0) AS n_topic,
       coalesce(a.v, 0.0) AS volume_archive, coalesce(t.v, 0.0) AS volume_topic,
       coalesce(t.n, 0) - coalesce(a.n, 0) AS diff_n
FROM a FULL OUTER JOIN t ON a.symbol = t.symbol AND a.trade_date = t.trade_date
"""
    )


ARCHIVE_VS_TOPIC_DAILY_SQL = _vs_topic_sql()

ARCHIVE_COMPACTION_SQL = _lines_sql(
    """SELECT path, line_no, price, symbol, ts_ms, volume,
       DATE '1970-01-01' + CAST(ts_ms // 86400000 AS INTEGER) AS trade_date
FROM valid_lines"""
)
