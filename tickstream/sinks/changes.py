"""Tables kept as changes: every write adds rows that replace earlier ones with
the same key.

A streaming job that corrects a few rows per micro-batch would otherwise have to
rewrite all files these rows lie in. Here micro-batch ``epoch`` writes only the
rows it changed, and readers take the row of the latest one for each key. A
replayed micro-batch replaces its own rows, so it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.sinks import tables as W


def write_changes(rows: DataFrame, path: str, epoch: int, spread_by: str | None, partition_by: list[str] | None = None) -> None:
    """Writes the rows that micro-batch ``epoch`` changed, in folders by
    ``partition_by`` and epoch. ``spread_by`` is a column to share them out by; without it, every task writes the
    rows it has to a file of its own."""
    tagged = rows.withColumn("epoch", F.lit(epoch).cast("bigint"))
    folders = [*(partition_by or []), "epoch"]
    if spread_by is None:
        W.overwrite_partitions(tagged, path, folders)
    else:
        W.replace_partitions(tagged.withColumn("_slot", F.col(spread_by)), path, folders, spread_by=["_slot"])


def latest_rows(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The current row of each key, without ``epoch``. A micro-batch writes each key
    once, so the changes of a single one are all current and need no comparing."""
    if len(changes.select("epoch").distinct().limit(2).collect()) < 2:
        return changes.drop("epoch")
    last = changes.groupBy(*keys).agg(F.max("epoch").alias("epoch"))
    return changes.join(last, [*keys, "epoch"], "left_semi").drop("epoch")
