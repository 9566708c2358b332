"""Topic records: numbered for the file form of a topic, or sent to a broker.

A broker tells records apart by partition and offset. The file form needs the
same numbers, so that whoever reads it (:mod:`tickstream.streaming.sources`) can
drop records landed twice and see gaps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.operators.numbering import number_rows

PARTITIONS = 8


def topic_partition(partitions: int = PARTITIONS) -> Column:
    """The partition of a record: equal keys share one, whatever the topic.
    Records without a key are shared out by their value."""
    spread = F.coalesce(F.xxhash64("key", F.when(F.col("key").isNull(), F.col("value"))), F.lit(0))
    return F.pmod(spread, F.lit(partitions)).cast("int")


def number_records(records: DataFrame, order: list[str], partitions: int = PARTITIONS) -> DataFrame:
    """``records`` (``topic, key, value`` and others) with ``partition`` and
    ``offset``. Offsets count from 0 without gaps in each topic and partition, in
    the given order; if that is complete, a repeated run gives the same numbers."""
    placed = records.withColumn("partition", topic_partition(partitions))
    return number_rows(placed, order, ["topic", "partition"], "offset")


def number_more_records(records: DataFrame, order: list[str], sent: DataFrame | None, partitions: int = PARTITIONS) -> DataFrame:
    """As :func:`number_records` for one micro-batch, going on after the ``n``
    records per ``topic`` and ``partition`` that ``sent`` lists. The first column
    of ``order`` is a timestamp.

    Records are numbered within each minute, after those of all minutes before,
    so that no task sorts a whole partition and nothing is written on the way."""
    placed = records.withColumn("partition", topic_partition(partitions)).withColumn(
        "_minute", F.date_trunc("minute", order[0])
    )
    keys = ["topic", "partition", "_minute"]
    counts = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("topic", "partition").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *[F.col(k).alias(f"_of_{k}") for k in keys], F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_start")
    )
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint") - 1
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    numbered = placed.withColumn("offset", place).join(starts, same)
    numbered = numbered.withColumn("offset", F.col("offset") + F.col("_start")).drop("_minute", *starts.columns)
    if sent is None:
        return numbered
    before = sent.groupBy("topic", "partition").agg(F.sum("n").alias("n_sent"))
    numbered = numbered.join(before, ["topic", "partition"], "left")
    return numbered.withColumn("offset", F.col("offset") + F.coalesce("n_sent", F.lit(0))).drop("n_sent")


def send_to_broker(records: DataFrame, topic: str, options: dict[str, str]) -> None:
    """Send ``key`` and ``value`` of ``records`` to ``topic`` with the given
    options of Spark's Kafka writer, such as ``kafka.bootstrap.servers``. Needs
    the Spark Kafka package. A repeated task can send a record twice."""
    writer = records.select("key", "value", F.lit(topic).alias("topic")).write.format("kafka")
    writer.options(**options).save()
