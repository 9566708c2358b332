"""Numbering rows without gaps, in parallel.

A window over a whole table, or over one very large group, would sort all of it
in one task. Here the rows are sorted into ranges, one per task, and written;
then the rows of each task are counted, the counts are added up, and every row
gets its place in its task plus the rows of all tasks before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.session import written

#: Spark's running row ids hold the task above these bits and the place in it below.
PLACE_BITS = 33


def number_rows(rows: DataFrame, order: Sequence[str], within: Sequence[str] = (), name: str = "row_number") -> DataFrame:
    """``rows`` with ``name``, counting from 0 in the order of the columns
    ``order`` within each group of equal columns ``within`` (nulls form a group
    and come first). Rows equal in all of these columns keep any order among
    them, but always the same one, since the sorted rows are written. The new
    column replaces one of that name."""
    keys = [F.col(f"`{c}`") for c in [*within, *order]]
    kept = [c for c in rows.columns if c != name]
    packed = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")
    groups = F.struct(F.lit(0), *[F.col(f"`{c}`") for c in within]).alias("of")
    placed = written(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
            packed, groups, F.monotonically_increasing_id().alias("place")
        ),
        "numbered",
    )
    placed = placed.withColumn("task", F.shiftright("place", PLACE_BITS))
    counts = placed.groupBy("of", "task").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("of").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col("of").alias("start_of"),
        F.col("task").alias("start_task"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
    )
    same = (F.col("task") == F.col("start_task")) & F.col("of").eqNullSafe(F.col("start_of"))
    return placed.join(starts, same).select("row.*", (F.col("place") + F.col("shift")).alias(name))
