"""Extendible hashing: buckets addressed by as many hash bits as they need."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.operators.parallel import materialize

#: Address bits looked at in one pass over the rows.
STEP = 8


def place(rows: DataFrame, limit: int) -> DataFrame:
    """``rows`` with ``bucket``, ``bucket_weight`` and ``bucket_rows``.

    ``rows`` needs ``address`` and ``overflow`` (long hashes; their bits, in
    this order, are a row's address) and ``weight`` (long). All rows start in
    one bucket. While a bucket weighs more than ``limit``, one more address
    bit splits it in two; buckets that fit are left alone. ``bucket`` is the
    address prefix as a string of 0 and 1. Only a single row that outweighs
    the limit, or rows equal in all 128 bits, make a heavier bucket.

    A pass counts the weights under the next eight bits, decides all splits
    from these sums, and goes on with the rows whose bucket is still too
    heavy, so that the directory never holds more than a few hundred entries
    for each such bucket. ``rows`` is read once per pass and should be cheap
    to read.
    """
    left = rows.withColumn("bucket", F.lit(""))
    placed = []
    for first_bit in range(0, 128, STEP):
        source, at = ("address", first_bit) if first_bit < 64 else ("overflow", first_bit - 64)
        cell = F.shiftrightunsigned(source, 64 - STEP - at).bitwiseAND(F.lit((1 << STEP) - 1))
        left = left.withColumn("cell", cell.cast("int"))
        directory = materialize(_directory(left, limit, first_bit == 0, first_bit + STEP == 128))
        found = left.join(directory.withColumnRenamed("prefix", "bucket"), ["bucket", "cell"])
        prefix = F.substring(F.lpad(F.bin("cell"), STEP, "0"), F.lit(1), F.coalesce("depth", F.lit(STEP)))
        found = found.withColumn("bucket", F.concat("bucket", prefix)).drop("cell")
        placed.append(found.where(F.col("depth").isNotNull()).drop("depth"))
        if directory.where(F.col("depth").isNull()).isEmpty():
            break
        left = materialize(found.where(F.col("depth").isNull()).select(*rows.columns, "bucket"))
    return reduce(DataFrame.unionByName, placed)


def _directory(rows: DataFrame, limit: int, from_root: bool, last: bool) -> DataFrame:
    """For each cell of each open bucket the number of further bits after
    which its bucket fits (null: more than there are in this pass)."""
    cells = rows.groupBy(F.col("bucket").alias("prefix"), "cell").agg(
        F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("rows")
    )
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(0 if from_root else 1), F.lit(STEP))))
    levels = levels.withColumn("ancestor", F.expr(f"shiftright(cell, {STEP} - depth)"))
    sums = levels.groupBy("prefix", "depth", "ancestor").agg(
        F.sum("weight").alias("bucket_weight"), F.sum("rows").alias("bucket_rows")
    )
    fits = (F.col("bucket_weight") <= limit) | (F.col("bucket_rows") == 1)
    if last:
        fits = fits | (F.col("depth") == STEP)
    shortest = (
        levels.select("prefix", "cell", "depth", "ancestor")
        .join(sums.where(fits), ["prefix", "depth", "ancestor"])
        .groupBy("prefix", "cell")
        .agg(F.min(F.struct("depth", "bucket_weight", "bucket_rows")).alias("fit"))
    )
    return cells.select("prefix", "cell").join(shortest, ["prefix", "cell"], "left").select(
        "prefix", "cell", "fit.depth", "fit.bucket_weight", "fit.bucket_rows"
    )
