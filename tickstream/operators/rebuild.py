"""Cleaning a trade archive: times given in seconds, and files written twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.operators.archive import DECODED_LINES_SQL, TUPLE, archive_trades
from tickstream.operators.numbering import number_rows
from tickstream.operators.parallel import materialize

#: Times in this range would lie before May 1970 as milliseconds: they are seconds, of 2001 to 2286.
SECONDS = (1_000_000_000, 9_999_999_999)


def repaired_trades(lines: DataFrame) -> DataFrame:
    """Valid archive lines as trades, with all times in milliseconds."""
    ms = F.when(F.col("ts_ms").between(*SECONDS), F.col("ts_ms") * 1000).otherwise(F.col("ts_ms"))
    return archive_trades(lines).withColumn("ts_ms", ms)


def repeated_files(trades: DataFrame) -> DataFrame:
    """Files that hold the same trades in the same order as another one with a
    lesser path: ``path``, the least such path as ``original``, and ``n_trades``.

    Files are matched by two sums of hashes over their numbered trades, so no file
    is gathered in one row, and then compared trade by trade: a file is never
    called a copy that isn't one. Trades without a path are never copies.
    """
    numbered = number_rows(trades.select("path", "line_no", *TUPLE), ["line_no", *TUPLE], ["path"], "place")

    def total(seed: int):
        return F.sum(F.xxhash64(F.lit(seed), "place", *TUPLE).cast("decimal(20,0)"))

    files = numbered.groupBy("path").agg(F.count(F.lit(1)).alias("n_trades"), total(1).alias("h1"), total(2).alias("h2"))
    files = materialize(files)
    same = ["n_trades", "h1", "h2"]
    originals = files.groupBy(*same).agg(F.min("path").alias("original"))
    copies = files.join(originals, same).where(F.col("path") > F.col("original")).select("path", "original", "n_trades")
    theirs = numbered.select(F.col("path").alias("original"), "place", *[F.col(c).alias(f"original_{c}") for c in TUPLE])
    pairs = numbered.join(copies, "path").join(theirs, ["original", "place"])
    for column in TUPLE:
        pairs = pairs.where(F.col(column) == F.col(f"original_{column}"))
    equal = pairs.groupBy("path").agg(F.count(F.lit(1)).alias("n_equal"))
    return copies.join(equal, "path").where(F.col("n_equal") == F.col("n_trades")).drop("n_equal")


ARCHIVE_REBUILD_SQL = f"""
WITH {DECODED_LINES_SQL}, repaired AS (
  SELECT path, line_no, price, symbol, volume,
         CASE WHEN ts_ms BETWEEN 1000000000 AND 9999999999 THEN ts_ms * 1000 ELSE ts_ms END AS ts_ms
  FROM valid_lines
),
files AS (
  SELECT path, list((symbol, ts_ms, price + 0.0, volume + 0.0) ORDER BY line_no, symbol, ts_ms, price, volume) AS body
  FROM repaired GROUP BY path
),
kept AS (SELECT min(path) AS path FROM files GROUP BY body)
SELECT path, line_no, price, symbol, ts_ms, volume FROM repaired JOIN kept USING (path)
"""
