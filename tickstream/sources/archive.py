"""Reading the CSV archive folder itself (headerless CSV files).

The archive is read as text, and decoding then follows the same rules as landed
archive lines. Lines first bear their place in Spark's order of reading. Only
those that are to be shown get the number they have in their file, from a small
table of where each part of a file begins, so no file is sorted or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def archive_in_reading_order(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archive at ``archive_path`` as ``path, line_no, value`` rows, where
    ``line_no`` is a line's place in the order of reading (see :func:`numbered_lines`)."""
    text = spark.read.option("lineSep", "\n").text(archive_path)
    return text.select(F.input_file_name().alias("path"), F.monotonically_increasing_id().alias("line_no"), "value")


def _part() -> Column:
    """The task that read a line: Spark's increasing ids hold it above 33 bits."""
    return F.shiftright("line_no", 33).alias("_part")


def numbered_lines(some: DataFrame, archive: DataFrame) -> DataFrame:
    """``some`` lines of ``archive``, both from :func:`archive_in_reading_order`,
    with the number that each has in its file. A task reads its part of a file in
    one go, so a line's number follows from where that part begins."""
    parts = archive.groupBy("path", _part()).agg(F.min("line_no").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("path").orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    line_no = (F.col("line_no") - F.col("_first") + F.col("_before") + 1).cast("int")
    return some.withColumn("_part", _part()).join(parts, ["path", "_part"]).select(
        *[line_no.alias(c) if c == "line_no" else c for c in some.columns]
    )


def archive_as_lines(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archive at ``archive_path`` as ``path, line_no, value`` rows."""
    lines = archive_in_reading_order(spark, archive_path)
    return numbered_lines(lines, lines)
