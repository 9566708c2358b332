"""Topic records: deduplication, decoding, quarantine and record audits.

A record's identity is ``(topic, partition, offset)``; rows repeating an
identity are copies landed twice and count once. Deduplication is a hash
shuffle on the identity, which has no hot keys (an identity has at most a
few copies), so it spreads evenly over any number of tasks. Decoding runs
*before* the shuffle so that only typed, projected columns are exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.decode import is_plain_trade, with_trade_decoded
from tickstream.functions.timecols import epoch_ms
from tickstream.operators.parallel import spread
from tickstream.sinks.topic import number_records

IDENTITY = ["topic", "partition", "offset"]
TRADE_COLUMNS = ["price", "symbol", "ts_ms", "volume"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record identity (copies landed twice removed).

    Rows sharing an identity are whole copies, so removing duplicate rows
    of the projected columns (which include the identity) removes exactly
    the copies. This runs as a hash aggregation keyed on the columns, and
    when the rows are already hash-partitioned by identity (see
    :func:`tickstream.operators.parallel.spread`) it needs no new shuffle.
    """
    return records.distinct()


def decoded_records(records: DataFrame, strict: bool = False) -> DataFrame:
    """Every distinct record with its decoded trade.

    Columns: ``topic, partition, offset, key, price, symbol, ts_ms, volume,
    arrival_ms, bad``. For a bad record the four trade values are null.
    """
    decoded = with_trade_decoded(spread(records, IDENTITY), strict=strict).select(
        *IDENTITY,
        "key",
        *TRADE_COLUMNS,
        epoch_ms("timestamp").alias("arrival_ms"),
        F.col("reason").isNotNull().alias("bad"),
    )
    return distinct_records(decoded)


def valid_trades(records: DataFrame, extra: tuple[str, ...] = (), strict: bool = False) -> DataFrame:
    """Valid trades of distinct records.

    Columns: identity, ``price, symbol, ts_ms, volume, arrival_ms`` and any
    ``extra`` source columns (e.g. ``key``, ``timestamp``). Bad records are
    filtered before the deduplication shuffle.
    """
    decoded = with_trade_decoded(spread(records, IDENTITY), strict=strict)
    good = decoded.where(F.col("reason").isNull()).select(
        *IDENTITY,
        *TRADE_COLUMNS,
        epoch_ms("timestamp").alias("arrival_ms"),
        *extra,
    )
    return distinct_records(good)


def strict_trades(records: DataFrame) -> DataFrame:
    """Distinct records whose trade is fully specified (no missing number)."""
    return valid_trades(records, strict=True).select(*IDENTITY, *TRADE_COLUMNS)


def record_quarantine(records: DataFrame) -> DataFrame:
    """Bad records with their raw text and the first reason that applies.

    Columns: ``topic, partition, offset, raw, reason, arrival_ms``. Plainly
    written trades are good, so they are left out before anything is decoded.
    """
    others = records.where(~is_plain_trade(F.col("value")))
    decoded = with_trade_decoded(spread(others, IDENTITY)).where(F.col("reason").isNotNull())
    return distinct_records(
        decoded.select(
            *IDENTITY,
            F.col("value").alias("raw"),
            "reason",
            epoch_ms("timestamp").alias("arrival_ms"),
        )
    )


def record_reasons(records: DataFrame) -> DataFrame:
    """Every distinct record's identity and ``reason``, null for a good one."""
    return distinct_records(with_trade_decoded(spread(records, IDENTITY)).select(*IDENTITY, "reason"))


def watchlist_trades(trades: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Trades whose symbol equals a watchlist symbol exactly.

    Spark broadcasts the watchlist while it is small, which keeps the trades
    free of any shuffle.
    """
    subscribed = watchlist.select("symbol").distinct()
    return trades.join(subscribed, on="symbol", how="left_semi")


def key_symbol_mismatch(records: DataFrame) -> DataFrame:
    """Valid records whose key is null or differs from the payload symbol."""
    trades = valid_trades(records, extra=("key",))
    return trades.where(F.col("key").isNull() | (F.col("key") != F.col("symbol"))).select(
        *IDENTITY, "key", "symbol"
    )


def landed_duplicate_records(records: DataFrame) -> DataFrame:
    """One row per record identity with the number of landed copies.

    Copies are equal in every column, so grouping by all of them counts the
    copies per identity with a plain hash aggregation.
    """
    return records.groupBy(*IDENTITY, "key", "value", "timestamp").agg(
        F.count(F.lit(1)).alias("n_copies")
    )


def producer_retry_trades(records: DataFrame) -> DataFrame:
    """Trades the producer sent more than once: the same raw ``(key, value)``
    under two or more record identities.

    A null key forms its own group (grouping treats nulls as equal).
    """
    distinct = distinct_records(records.select(*IDENTITY, "key", "value", "timestamp"))
    groups = distinct.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )
    return groups.where(F.col("n_records") >= 2).withColumn(
        "gap_ms", epoch_ms("last_arrival") - epoch_ms("first_arrival")
    )


def offset_gap_audit(records: DataFrame) -> DataFrame:
    """Per topic partition: landed offset range and offsets missing in it."""
    distinct = distinct_records(records.select(*IDENTITY, "timestamp"))
    return (
        distinct.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.count(F.lit(1)).alias("n_records"),
            F.min("timestamp").alias("first_arrival"),
            F.max("timestamp").alias("last_arrival"),
        )
        .withColumn(
            "n_missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records")
        )
        .select(
            "topic",
            "partition",
            "min_offset",
            "max_offset",
            "n_records",
            "n_missing",
            "first_arrival",
            "last_arrival",
        )
    )


def repartitioned_records(records: DataFrame, partitions: int = 8) -> DataFrame:
    """All distinct records, bad ones included, dealt out to another number of
    partitions by their key, with new offsets in order of arrival. The old place
    stays in ``old_partition`` and ``old_offset``."""
    moved = distinct_records(records).withColumnRenamed("partition", "old_partition").withColumnRenamed("offset", "old_offset")
    return number_records(moved, ["timestamp", "old_partition", "old_offset"], partitions)


def partition_skew(records: DataFrame) -> DataFrame:
    """How records and keys spread over topic partitions.

    ``top_key`` is the key with most records in the partition, ties broken
    by the least key; it is picked with ``min_by`` over per-key counts, so no
    sort or window over the records is needed.
    """
    from pyspark.sql import Window

    distinct = distinct_records(records.select(*IDENTITY, "key"))
    per_key = distinct.groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("n"))
    order = F.when(F.col("key").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("key")))
    per_part = per_key.groupBy("topic", "partition").agg(
        F.sum("n").cast("bigint").alias("n_records"),
        F.count("key").cast("bigint").alias("n_keys"),
        F.min_by("key", order).alias("top_key"),
        F.max(F.when(F.col("key").isNotNull(), F.col("n"))).cast("bigint").alias("top_key_records"),
    )
    topic_total = F.sum("n_records").over(Window.partitionBy("topic"))
    return per_part.select(
        "topic",
        "partition",
        "n_records",
        (F.col("n_records") / topic_total).alias("share"),
        "n_keys",
        "top_key",
        "top_key_records",
    )


# DuckDB SQL stating which records are distinct and how each decodes; the
# record queries' reference SQL builds on it. It reads the view
# ``trade_records`` and yields ``decoded_records`` with the identity, key,
# arrival_ms, the four trade values (null when bad) and ``reason``.
DECODED_RECORDS_SQL = r"""
recs AS (
  SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value,
         any_value("timestamp") AS arrival_ts
  FROM trade_records GROUP BY topic, "partition", "offset"
),
js AS (
  SELECT *, CASE WHEN value LIKE '{"%' THEN value
                 ELSE regexp_replace(value, '([{,])\s*([A-Za-z_][A-Za-z0-9_]*)\s*:', '\1"\2":', 'g') END AS doc
  FROM recs
),
parsed AS (
  SELECT *, coalesce(json_valid(doc), false) AS is_json FROM js
),
objs AS (
  SELECT *, CASE WHEN is_json THEN doc END AS json_doc FROM parsed
),
objs2 AS (
  SELECT *, coalesce(json_type(json_doc) = 'OBJECT', false) AS is_obj FROM objs
),
fields AS (
  SELECT *,
    CASE WHEN is_obj THEN json_doc->>'$.p' END AS p_txt,
    CASE WHEN is_obj THEN json_doc->>'$.s' END AS s_txt,
    CASE WHEN is_obj THEN json_doc->>'$.t' END AS t_txt,
    CASE WHEN is_obj THEN json_doc->>'$.v' END AS v_txt
  FROM objs2
),
nums AS (
  SELECT *,
    TRY_CAST(p_txt AS DOUBLE) AS p_d, TRY_CAST(v_txt AS DOUBLE) AS v_d,
    TRY_CAST(t_txt AS DOUBLE) AS t_d, TRY_CAST(t_txt AS DECIMAL(38,18)) AS t_dec
  FROM fields
),
classified AS (
  SELECT *,
    CASE
      WHEN value IS NULL OR NOT is_obj THEN 'unparseable'
      WHEN s_txt IS NULL OR s_txt = '' THEN 'missing_symbol'
      WHEN (p_txt IS NOT NULL AND p_d IS NULL) OR (v_txt IS NOT NULL AND v_d IS NULL)
        OR (t_txt IS NOT NULL AND (t_d IS NULL OR isfinite(t_d))
            AND (t_dec IS NULL OR t_dec <> floor(t_dec))) THEN 'bad_number'
      WHEN NOT isfinite(coalesce(p_d, 0)) OR NOT isfinite(coalesce(v_d, 0))
        OR NOT isfinite(coalesce(t_d, 0)) THEN 'non_finite'
    END AS reason
  FROM nums
),
decoded_records AS (
  SELECT topic, "partition", "offset", key, value, arrival_ts,
         epoch_us(arrival_ts) // 1000 AS arrival_ms,
         CASE WHEN reason IS NULL THEN coalesce(p_d, 0.0) END AS price,
         CASE WHEN reason IS NULL THEN s_txt END AS symbol,
         CASE WHEN reason IS NULL THEN coalesce(CAST(t_dec AS BIGINT), 0) END AS ts_ms,
         CASE WHEN reason IS NULL THEN coalesce(v_d, 0.0) END AS volume,
         reason,
         p_txt IS NULL OR v_txt IS NULL OR t_txt IS NULL AS any_missing
  FROM classified
),
valid_trades AS (SELECT * FROM decoded_records WHERE reason IS NULL)
"""

TRADE_DECODE_SQL = (
    "WITH "
    + DECODED_RECORDS_SQL
    + """
SELECT topic, "partition", "offset", key, price, symbol, ts_ms, volume, arrival_ms,
       reason IS NOT NULL AS bad
FROM decoded_records
"""
)

RECORD_QUARANTINE_SQL = (
    "WITH "
    + DECODED_RECORDS_SQL
    + """
SELECT topic, "partition", "offset", value AS raw, reason, arrival_ms
FROM decoded_records WHERE reason IS NOT NULL
"""
)

KEY_SYMBOL_MISMATCH_SQL = (
    "WITH "
    + DECODED_RECORDS_SQL
    + """
SELECT topic, "partition", "offset", key, symbol
FROM valid_trades WHERE key IS NULL OR key <> symbol
"""
)

LANDED_DUPLICATE_RECORDS_SQL = """
SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value,
       any_value("timestamp") AS "timestamp", count(*) AS n_copies
FROM trade_records GROUP BY topic, "partition", "offset"
"""

PRODUCER_RETRY_TRADES_SQL = """
WITH d AS (
  SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value,
         any_value("timestamp") AS ts
  FROM trade_records GROUP BY topic, "partition", "offset"
)
SELECT key, value, count(*) AS n_records, min(ts) AS first_arrival, max(ts) AS last_arrival,
       epoch_us(max(ts)) // 1000 - epoch_us(min(ts)) // 1000 AS gap_ms
FROM d GROUP BY key, value HAVING count(*) >= 2
"""

OFFSET_GAP_AUDIT_SQL = """
WITH d AS (
  SELECT topic, "partition", "offset", any_value("timestamp") AS ts
  FROM trade_records GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) AS n_records, max("offset") - min("offset") + 1 - count(*) AS n_missing,
       min(ts) AS first_arrival, max(ts) AS last_arrival
FROM d GROUP BY topic, "partition"
"""

PARTITION_SKEW_SQL = """
WITH d AS (
  SELECT topic, "partition", "offset", any_value(key) AS key
  FROM trade_records GROUP BY topic, "partition", "offset"
),
k AS (SELECT topic, "partition", key, count(*) AS n FROM d GROUP BY ALL),
p AS (
  SELECT topic, "partition", sum(n) AS n_records, count(key) AS n_keys,
         arg_min(key, (-n, key)) FILTER (WHERE key IS NOT NULL) AS top_key,
         max(n) FILTER (WHERE key IS NOT NULL) AS top_key_records
  FROM k GROUP BY ALL
)
SELECT topic, "partition", CAST(n_records AS BIGINT) AS n_records,
       n_records / sum(n_records) OVER (PARTITION BY topic) AS share,
       n_keys, top_key, top_key_records
FROM p
"""

TRADE_DECODE_STRICT_SQL = (
    "WITH "
    + DECODED_RECORDS_SQL
    + """
SELECT topic, "partition", "offset", price, symbol, ts_ms, volume
FROM valid_trades WHERE NOT any_missing
"""
)

WATCHLIST_FILTER_SQL = (
    "WITH "
    + DECODED_RECORDS_SQL
    + """
SELECT topic, "partition", "offset", price, symbol, ts_ms, volume
FROM valid_trades WHERE symbol IN (SELECT symbol FROM watchlist)
"""
)
