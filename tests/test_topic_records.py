"""Published records are numbered without gaps and can be read by the live jobs."""

import pandas as pd
from pyspark.sql import functions as F

from tickstream.operators import records as R
from tickstream.plans import record_jobs
from tickstream.session import new_work_dir
from tickstream.sources import tables as T
from tickstream.streaming import live as LV
from tickstream.streaming.decoded import decode_records
from tickstream.streaming.feed import start_feed_to_topic
from tickstream.streaming.sources import frame_file_stream, topic_file_stream

PLACE = ["topic", "partition", "offset"]


def _live_trades(spark, path, work):
    decoded = decode_records(topic_file_stream(spark, path))
    LV.start_live_summary(decoded, f"{work}/view", f"{work}/ck", 1000, {"availableNow": True}, "epoch").awaitTermination()
    return LV.read_live_view(spark, f"{work}/view").agg(F.sum("numberOfTrades")).first()[0]


def _complete(records):
    audit = R.offset_gap_audit(records).collect()
    return all(r.min_offset == 0 and r.n_missing == 0 for r in audit) and len(audit) > 1


def test_streamed_records_go_on_numbering(spark):
    """Made-up frames in three micro-batches."""
    work = new_work_dir(spark, "numbering")
    trade = '{"p":2.0,"s":"%s","t":5,"v":3.0}'
    watchlist = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",)], "symbol string")
    for seq in range(3):
        value = '{"data":[%s]}' % ",".join(trade % s for s in ("AAA", "BBB", "AAA", "CCC"))
        row = spark.createDataFrame([(seq, value)], "frame_seq long, value string")
        row.withColumn("received_at", F.timestamp_seconds(F.lit(9 - seq))).write.mode("append").parquet(f"{work}/frames")
    stream = frame_file_stream(spark, f"{work}/frames", 1)
    start_feed_to_topic(stream, watchlist, f"{work}/out", f"{work}/ck", {"availableNow": True}).awaitTermination()
    records = spark.read.parquet(f"{work}/out/topic")
    assert records.count() == 12 and _complete(records)
    assert records.groupBy("key").agg(F.count_distinct("partition").alias("n")).where("n > 1").isEmpty()
    assert _live_trades(spark, f"{work}/out/topic", f"{work}/live") == 12


def test_repartitioned_records_against_pandas(spark, odd_dir):
    found = record_jobs.topic_repartition(spark, odd_dir).toPandas()
    landed = T.trade_records(spark, odd_dir).distinct().toPandas()
    old = ["topic", "old_partition", "old_offset"]
    both = found.merge(landed.rename(columns={"partition": "old_partition", "offset": "old_offset"}), on=old, suffixes=("", "_was"))
    assert len(both) == len(found) == len(landed)
    for column in ("key", "value", "timestamp"):
        assert both[column].fillna("").equals(both[f"{column}_was"].fillna(""))
    assert set(found["partition"]) <= set(range(8))
    assert (found.dropna(subset="key").groupby("key")["partition"].nunique() == 1).all()
    ordered = found.sort_values(["topic", "partition", "timestamp", "old_partition", "old_offset"])
    assert (ordered["offset"] == ordered.groupby(["topic", "partition"]).cumcount()).all()
    assert isinstance(found["timestamp"].iloc[0], pd.Timestamp)
