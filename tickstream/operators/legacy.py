"""Summary documents found in the legacy document store: migration to a
flat table, invariant audits, rerun removal, latest documents, write lag and
hourly roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions import measures as M
from tickstream.functions.timecols import MS_PER_HOUR, MS_PER_MINUTE, floor_ms, unit_index
from tickstream.operators.scans import exact_rank_quantiles
from tickstream.session import written

LIVE_COLLECTION = "trades_aggregations"
BATCH_COLLECTION = "trades_batch_aggregations"
COPY_KEY = ["collection", "symbol", "volume", "price", "timestamp", "numberOfTrades"]
FLAT_COLUMNS = [
    "_id",
    "collection",
    "symbol",
    "n_trades",
    "volume_total",
    "volume_min",
    "volume_max",
    "volume_avg",
    "price_total",
    "price_min",
    "price_max",
    "price_avg",
    "ts_first",
    "ts_last",
    "ts_avg",
    "created_at",
]


def flatten_docs(docs: DataFrame) -> DataFrame:
    """Nested documents as flat typed columns; values are copied as stored
    (a null group gives nulls in all its columns)."""
    return M.flatten_document(docs).select(*FLAT_COLUMNS)


def audit_docs(docs: DataFrame) -> DataFrame:
    """Documents breaking a summary invariant, with one flag per invariant.

    A flag is false when a value it needs is null; comparisons are exact.
    """

    def flag(cond):
        return F.coalesce(cond, F.lit(False))

    v, p, t = F.col("volume"), F.col("price"), F.col("timestamp")
    flags = {
        "volume_avg_out": flag((v["avg"] < v["min"]) | (v["avg"] > v["max"])),
        "price_avg_out": flag((p["avg"] < p["min"]) | (p["avg"] > p["max"])),
        "ts_order": flag((t["first"] > t["avg"]) | (t["avg"] > t["last"])),
        "bad_count": F.col("numberOfTrades").isNull() | flag(F.col("numberOfTrades") < 1),
        "missing": p.isNull()
        | p["total"].isNull()
        | p["min"].isNull()
        | p["max"].isNull()
        | p["avg"].isNull(),
    }
    flagged = docs.select("_id", "collection", "symbol", *[c.alias(n) for n, c in flags.items()])
    any_flag = F.lit(False)
    for name in flags:
        any_flag = any_flag | F.col(name)
    return flagged.where(any_flag)


def repaired_batch_docs(docs: DataFrame, trades: DataFrame) -> DataFrame:
    """Whole-history documents with their measures recomputed from the trades
    of their symbol that had arrived by ``created_at``. A document without such
    a trade, or without a symbol, has ``n_trades`` 0 and no other measures.

    ``trades`` are summed up per arrival millisecond once. What a document
    covers is all whole minutes before its own, from running sums over the
    symbol's minutes, and the part of its own minute up to ``created_at``, from
    running sums over that minute. So no trade is compared with a document, and
    no task sees more rows of a symbol than the period has minutes.
    """
    docs = docs.where(F.col("collection") == BATCH_COLLECTION).select("_id", "symbol", "created_at")
    points = docs.where(F.col("symbol").isNotNull()).select("symbol", F.col("created_at").alias("at")).distinct()
    points = points.withColumn("minute", unit_index("at", MS_PER_MINUTE))
    arrived = written(M.partial_summary(trades.withColumn("at", F.col("arrival_ms")), ["symbol", "at"]), "arrivals")
    arrived = arrived.withColumn("minute", unit_index("at", MS_PER_MINUTE))

    def running(parts: DataFrame, asked: DataFrame, keys: list[str], order: str, last: int) -> DataFrame:
        rows = parts.select(*keys, order, *M.PARTIAL_COLUMNS, F.lit(False).alias("asked")).unionByName(
            asked.select(*keys, order, F.lit(True).alias("asked")), allowMissingColumns=True
        )
        so_far = Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, last)
        return rows.select(*keys, order, "asked", *M.merge_aggs(so_far)).where("asked").drop("asked")

    asked_minutes = points.select("symbol", "minute").distinct()
    by_minute = M.merge_summaries(arrived, ["symbol", "minute"])
    before = running(by_minute, asked_minutes, ["symbol"], "minute", -1).join(points, ["symbol", "minute"])
    own_minute = arrived.join(asked_minutes, ["symbol", "minute"], "left_semi")
    within = running(own_minute, points, ["symbol", "minute"], "at", 0)
    covered = M.merge_summaries(before.unionByName(within).where("n > 0"), ["symbol", "at"])
    measures = M.finish_summary(covered, ["symbol", "at"]).withColumnRenamed("at", "created_at")
    return docs.join(measures, ["symbol", "created_at"], "left").select(
        "_id", "symbol", "created_at", F.coalesce("n_trades", F.lit(0)).cast("bigint").alias("n_trades"),
        *M.SUMMARY_COLUMNS[1:],
    )


def rerun_groups(docs: DataFrame) -> DataFrame:
    """One row per group of rerun copies (equal measures, nulls equal):
    the first written copy (least ``created_at``, then ``_id``), the number
    of copies and the last write time."""
    first = F.min_by(
        F.struct("_id", "created_at"), F.struct("created_at", "_id")
    )
    return docs.groupBy(*COPY_KEY).agg(
        first.alias("first"),
        F.count(F.lit(1)).alias("n_copies"),
        F.max("created_at").alias("last_created_at"),
    )


def rerun_dedup(docs: DataFrame) -> DataFrame:
    """The first written copy of each group of rerun documents."""
    return rerun_groups(docs).select(
        F.col("first._id").alias("_id"),
        "collection",
        "symbol",
        F.col("first.created_at").alias("created_at"),
        F.col("n_copies").cast("bigint").alias("n_copies"),
        "last_created_at",
    )


def deduplicated_docs(docs: DataFrame) -> DataFrame:
    """The full first-copy documents (all fields), reruns removed."""
    firsts = rerun_groups(docs).select(F.col("first._id").alias("_id"))
    return docs.join(firsts, "_id", "left_semi")


def latest_doc_per_symbol(docs: DataFrame) -> DataFrame:
    """Most recently written document per collection and symbol."""
    latest = F.max_by(F.struct("_id", "created_at"), F.struct("created_at", "_id"))
    agg = (
        docs.where(F.col("symbol").isNotNull())
        .groupBy("collection", "symbol")
        .agg(latest.alias("latest"), F.count(F.lit(1)).alias("n_docs"))
    )
    return agg.select(
        "collection",
        "symbol",
        F.col("latest._id").alias("_id"),
        F.col("latest.created_at").alias("created_at"),
        "n_docs",
    )


def doc_write_lag(docs: DataFrame) -> DataFrame:
    """Write lag (``created_at - timestamp.last``) per collection: exact
    nearest-rank p50 / p99, maximum and negative lags."""
    lags = docs.where(F.col("timestamp.last").isNotNull()).select(
        "collection", (F.col("created_at") - F.col("timestamp.last")).alias("lag")
    )
    q = exact_rank_quantiles(lags, ["collection"], "lag", {"p50": 0.5, "p99": 0.99})
    negative = lags.where(F.col("lag") < 0).groupBy("collection").agg(F.count(F.lit(1)).alias("n_negative"))
    return q.join(negative, "collection", "left").select(
        "collection",
        F.col("n").alias("n_docs"),
        "p50",
        "p99",
        F.col("max").alias("max_lag"),
        F.coalesce("n_negative", F.lit(0)).cast("bigint").alias("n_negative"),
    )


def legacy_docs_hourly(docs: DataFrame) -> DataFrame:
    """Hourly roll-up of live documents per symbol, reruns removed."""
    live = deduplicated_docs(docs.where(F.col("collection") == LIVE_COLLECTION))
    return (
        live.withColumn("hour_start", floor_ms("created_at", MS_PER_HOUR))
        .groupBy("symbol", "hour_start")
        .agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.sum("numberOfTrades").cast("bigint").alias("reported_trades"),
            F.sum("volume.total").alias("volume_total"),
            F.min("price.min").alias("price_min"),
            F.max("price.max").alias("price_max"),
        )
    )


# DuckDB reference SQL over the ``summary_docs`` view.
LEGACY_DOC_FLATTEN_SQL = """
SELECT _id, collection, symbol, CAST(numberOfTrades AS BIGINT) AS n_trades,
       volume.total AS volume_total, volume.min AS volume_min, volume.max AS volume_max,
       volume.avg AS volume_avg, price.total AS price_total, price.min AS price_min,
       price.max AS price_max, price.avg AS price_avg, "timestamp".first AS ts_first,
       "timestamp".last AS ts_last, "timestamp".avg AS ts_avg, created_at
FROM summary_docs
"""

LEGACY_DOC_AUDIT_SQL = """
WITH f AS (
  SELECT _id, collection, symbol,
    coalesce(volume.avg < volume.min OR volume.avg > volume.max, false) AS volume_avg_out,
    coalesce(price.avg < price.min OR price.avg > price.max, false) AS price_avg_out,
    coalesce("timestamp".first > "timestamp".avg OR "timestamp".avg > "timestamp".last, false) AS ts_order,
    numberOfTrades IS NULL OR numberOfTrades < 1 AS bad_count,
    price IS NULL OR price.total IS NULL OR price.min IS NULL OR price.max IS NULL OR price.avg IS NULL AS missing
  FROM summary_docs
)
SELECT * FROM f WHERE volume_avg_out OR price_avg_out OR ts_order OR bad_count OR missing
"""

LEGACY_DOC_RERUN_DEDUP_SQL = """
SELECT arg_min(_id, (created_at, _id)) AS _id, collection, symbol, min(created_at) AS created_at,
       count(*) AS n_copies, max(created_at) AS last_created_at
FROM summary_docs GROUP BY collection, symbol, volume, price, "timestamp", numberOfTrades
"""

LATEST_DOC_PER_SYMBOL_SQL = """
SELECT collection, symbol, arg_max(_id, (created_at, _id)) AS _id, max(created_at) AS created_at,
       count(*) AS n_docs
FROM summary_docs WHERE symbol IS NOT NULL GROUP BY collection, symbol
"""

DOC_WRITE_LAG_SQL = """
WITH l AS (
  SELECT collection, created_at - "timestamp".last AS lag FROM summary_docs WHERE "timestamp".last IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY collection ORDER BY lag) AS rn,
         count(*) OVER (PARTITION BY collection) AS n
  FROM l
)
SELECT collection, any_value(n) AS n_docs,
       max(lag) FILTER (WHERE rn = greatest(1, ceil(0.5 * n))) AS p50,
       max(lag) FILTER (WHERE rn = greatest(1, ceil(0.99 * n))) AS p99,
       max(lag) AS max_lag, count(*) FILTER (WHERE lag < 0) AS n_negative
FROM r GROUP BY collection
"""

LEGACY_DOCS_HOURLY_SQL = """
WITH firsts AS (
  SELECT arg_min(_id, (created_at, _id)) AS _id
  FROM summary_docs WHERE collection = 'trades_aggregations'
  GROUP BY collection, symbol, volume, price, "timestamp", numberOfTrades
)
SELECT symbol, (created_at // 3600000) * 3600000 AS hour_start, count(*) AS n_docs,
       CAST(sum(numberOfTrades) AS BIGINT) AS reported_trades, sum(volume.total) AS volume_total,
       min(price.min) AS price_min, max(price.max) AS price_max
FROM summary_docs JOIN firsts USING (_id) GROUP BY ALL
"""
