"""Streaming jobs over small staged record files (invented rows): several
micro-batches, an arrival second split across two files, restarts and
replays."""

import os
import tempfile
import time

import pandas as pd
from pyspark.sql import functions as F

from tickstream.functions import measures as M
from tickstream.operators import records as R
from tickstream.plans import stream_jobs
from tickstream.sources.tables import TRADE_RECORDS_DDL
from tickstream.streaming import archive as AS
from tickstream.streaming import change_feed as CF
from tickstream.streaming import decoded as DC
from tickstream.streaming import event_time as ET
from tickstream.streaming import live as LV
from tickstream.streaming import running as RT
from tickstream.streaming.sources import frame_file_stream, topic_file_stream

BASE = 1_763_000_000_000


def _record(offset, arrival_ms, symbol, price, ts_ms, volume, value=None, partition=0):
    if value is None:
        value = f'{{"p":{price},"s":"{symbol}","t":{ts_ms},"v":{volume}}}'
    return ("stock-trades", partition, offset, symbol, value, pd.Timestamp(arrival_ms, unit="ms", tz="UTC"), 0)


def _files():
    """Three landed files; arrival second BASE+1s straddles files 1 and 2,
    file 2 repeats one landed record, file 3 holds a bad record."""
    f1 = [
        _record(0, BASE + 100, "AAA", 10.0, BASE - 500, 2.0),
        _record(1, BASE + 400, "X:BBB", 0.5, BASE - 300, 100.0),
        _record(2, BASE + 1_200, "AAA", 14.0, BASE + 900, 4.0),
    ]
    f2 = [
        _record(2, BASE + 1_200, "AAA", 14.0, BASE + 900, 4.0),
        _record(3, BASE + 1_700, "AAA", 12.0, BASE + 502, 6.0),
        _record(4, BASE + 12_100, "AAA", 20.0, BASE + 11_100, 8.0),
    ]
    f3 = [
        _record(5, BASE + 12_500, "C D:1", 1.25, BASE + 11_500, 0.0),
        _record(6, BASE + 12_600, "AAA", 0, 0, 0, value='{"p":"n/a","s":"AAA","t":1,"v":1}'),
        _record(7, BASE + 25_000, "X:BBB", 1.5, BASE + 801, 300.0),
    ]
    return [f1, f2, f3]


def _stage(spark, files, folder):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(files):
        pdf = pd.DataFrame(rows, columns=["topic", "partition", "offset", "key", "value", "timestamp", "timestampType"])
        pdf = pdf.astype({"partition": "int32", "timestampType": "int32"})
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pdf.to_parquet(path, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(path, (time.time() + i, time.time() + i))


DRAIN = {"availableNow": True}


def _summarize(stream, work, layout="epoch"):
    """Drains a stream of records into the live view under ``work``."""
    LV.start_live_summary(DC.decode_records(stream), f"{work}/view", f"{work}/ck", 1000, DRAIN, layout).awaitTermination()


def _archive(spark, stream, work):
    DC.start_decoding(stream, f"{work}/decoded", f"{work}/decoding", DRAIN).awaitTermination()
    AS.start_archive(spark, f"{work}/decoded", f"{work}/archive", f"{work}/archive_ck", trigger=DRAIN).awaitTermination()


def _expected_docs(spark, files, interval_ms):
    rows = [r for f in files for r in f]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["topic", "partition", "offset", "key", "value", "timestamp", "timestampType"]), TRADE_RECORDS_DDL)
    trades = R.valid_trades(df).withColumn("batch_id", F.floor(F.col("arrival_ms") / interval_ms).cast("bigint"))
    return {(r.batch_id, r.symbol): r for r in M.summarize(trades, ["batch_id", "symbol"]).collect()}


def test_live_summary_cuts_whole_arrival_seconds(spark):
    work = tempfile.mkdtemp(prefix="live-")
    _stage(spark, _files(), f"{work}/in")
    stream = topic_file_stream(spark, f"{work}/in", max_files_per_trigger=1)
    _summarize(stream, work)
    view = LV.read_live_view(spark, f"{work}/view").collect()
    expected = _expected_docs(spark, _files(), 1000)
    assert len(view) == len(expected)
    for doc in view:
        e = expected[(doc.batch_id, doc.symbol)]
        assert doc.numberOfTrades == e.n_trades
        assert doc.volume.total == e.volume_total and doc.price.total == e.price_total
        assert (doc.timestamp.first, doc.timestamp.last, doc.timestamp.avg) == (e.ts_first, e.ts_last, e.ts_avg)
    # the second that straddles two files is one document with both trades
    split = [d for d in view if d.batch_id == (BASE + 1_000) // 1000 and d.symbol == "AAA"]
    assert len(split) == 1 and split[0].numberOfTrades == 2
    # one created_at per write
    per_epoch = {}
    for d in spark.read.parquet(f"{work}/view").collect():
        per_epoch.setdefault(d.epoch, set()).add(d.created_at)
    assert all(len(v) == 1 for v in per_epoch.values())
    quarantined = spark.read.parquet(f"{work}/view_quarantine").collect()
    assert [(q.offset, q.reason) for q in quarantined] == [(6, "bad_number")]


def test_live_writer_replay_replaces(spark):
    rows = [(1, "AAA", BASE, 2.0), (1, "BBB", BASE, 3.0), (2, "AAA", BASE, 4.0)]
    trades = spark.createDataFrame(rows, "batch_id long, symbol string, ts_ms long, volume double").withColumn("price", F.lit(1.0))
    changed = trades.groupBy("batch_id", "symbol", F.lit(None).cast("struct<offset:long>").alias("bad")).agg(*M.partial_aggs())
    for layout in ("batch_id", "epoch"):
        work = tempfile.mkdtemp(prefix="replay-")
        writer = LV.LiveSummaryWriter(f"{work}/view", f"{work}/q", layout)
        for _ in range(2):
            writer(changed, 3)
            docs = [(r.batch_id, r.symbol, r.volume.total) for r in LV.read_live_view(spark, f"{work}/view").collect()]
            assert sorted(docs) == [(b, s, v) for b, s, _, v in rows]


def test_restart_adds_nothing_and_resumes(spark):
    work = tempfile.mkdtemp(prefix="restart-")
    files = _files()
    _stage(spark, files[:2], f"{work}/in")
    stream = topic_file_stream(spark, f"{work}/in", max_files_per_trigger=1)
    _summarize(stream, work)
    # restart on the same checkpoint with one more landed file
    _stage(spark, files, f"{work}/in")
    stream = topic_file_stream(spark, f"{work}/in", max_files_per_trigger=1)
    _summarize(stream, work)
    view = LV.read_live_view(spark, f"{work}/view")
    assert view.count() == len(_expected_docs(spark, files, 1000))
    assert view.groupBy("batch_id", "symbol").count().where("count > 1").count() == 0


def test_archive_one_file_per_batch_and_exact_multiset(spark):
    work = tempfile.mkdtemp(prefix="archive-")
    _stage(spark, _files(), f"{work}/in")
    stream = topic_file_stream(spark, f"{work}/in", max_files_per_trigger=1)
    _archive(spark, stream, work)
    got = sorted(tuple(r) for r in AS.read_archive(spark, f"{work}/archive").collect())
    staged = spark.read.parquet(f"{work}/in")
    want = sorted(tuple(r) for r in R.valid_trades(staged).select("price", "symbol", "ts_ms", "volume").collect())
    assert got == want
    for batch in os.listdir(f"{work}/archive"):
        if batch.startswith("batch_id="):
            csvs = [f for f in os.listdir(f"{work}/archive/{batch}") if f.endswith(".csv")]
            assert len(csvs) == 1


def test_change_feed_follows_corrections(spark):
    """A second with one trade is sent, then completed; the feed ends up equal to
    the view, created_at included."""
    work = tempfile.mkdtemp(prefix="feed-")
    after = (BASE + 1_000) // 1000
    for landed, n in ((_files()[:1], 1), (_files(), 2), (_files(), 2)):
        _stage(spark, landed, f"{work}/in")
        _summarize(topic_file_stream(spark, f"{work}/in", max_files_per_trigger=1), work)
        for name, start in (("feed", None), ("later", after)):
            CF.run_change_feed(spark, f"{work}/view", f"{work}/{name}", f"{work}/{name}_ck", start).awaitTermination()
        feed = sorted(CF.read_change_feed(spark, f"{work}/feed").collect())
        assert feed == sorted(LV.read_live_view(spark, f"{work}/view").collect())
        assert [d.numberOfTrades for d in feed if (d.batch_id, d.symbol) == (after, "AAA")] == [n]
    later = CF.read_change_feed(spark, f"{work}/later").collect()
    assert sorted(later) == [d for d in feed if d.batch_id > after]


def test_branches_share_decoded_records_and_stop_alone(spark):
    """The live summary misses the second run and catches up in the third."""
    work = tempfile.mkdtemp(prefix="branches-")
    for n in (1, 2, 3):
        _stage(spark, _files()[:n], f"{work}/in")
        stream = topic_file_stream(spark, f"{work}/in", max_files_per_trigger=1)
        _archive(spark, stream, work)
        if n != 2:
            decoded = DC.decoded_stream(spark, f"{work}/decoded", 1)
            LV.start_live_summary(decoded, f"{work}/view", f"{work}/live", 1000, DRAIN).awaitTermination()
    assert spark.read.parquet(f"{work}/decoded").count() == 8
    view = {(d.batch_id, d.symbol): d.numberOfTrades for d in LV.read_live_view(spark, f"{work}/view").collect()}
    assert view == {key: e.n_trades for key, e in _expected_docs(spark, _files(), 1000).items()}
    assert AS.read_archive(spark, f"{work}/archive").count() == 7


def test_running_totals_go_on_after_a_restart(spark):
    """The second run also brings a record of the first second, which raises
    every later total of its symbol."""
    work = tempfile.mkdtemp(prefix="running-")
    files = [*_files(), [_record(9, BASE + 300, "AAA", 1.0, BASE, 5.0, partition=1)]]
    for landed, last_total in ((files[:2], 20.0), (files, 25.0)):
        _stage(spark, landed, f"{work}/in")
        stream = topic_file_stream(spark, f"{work}/in", max_files_per_trigger=1)
        _summarize(stream, work)
        rows = RT.running_totals(LV.read_live_view(spark, f"{work}/view")).collect()
        totals = {(r.batch_id - BASE // 1000, r.symbol): r for r in rows}
        assert totals[12, "AAA"].volume_total == last_total
    assert [totals[s, "AAA"].n_trades for s in (0, 1, 12)] == [2, 4, 5]
    assert totals[0, "AAA"].value_total == 25.0 and totals[12, "AAA"].price_min == 1.0
    assert totals[25, "X:BBB"].n_trades == 2 and totals[25, "X:BBB"].ts_last == BASE + 801


def test_chain_from_frames_goes_on_where_it_stopped(spark):
    """Made-up frames; the second run brings one more, in an arrival second
    that the views hold already."""
    work = tempfile.mkdtemp(prefix="chain-")
    watchlist = spark.createDataFrame([("AAA",), ("BBB",)], "symbol string")
    trade = '{"p":2.0,"s":"%s","t":5,"v":3.0}'
    frames = [
        (0, BASE, [trade % "AAA", trade % "AAA", trade % "other"]),
        (1, BASE + 1_500, [trade % "BBB", '{"p":"n/a","s":"AAA"}']),
        (2, BASE + 300, [trade % "AAA"]),
    ]
    for n in (2, 3):
        for seq, at, trades in frames[n - 2 : n] if n == 2 else frames[2:]:
            value = '{"type":"trade","data":[%s]}' % ",".join(trades)
            row = spark.createDataFrame([(seq, at, value)], "frame_seq long, at long, value string")
            row.selectExpr("frame_seq", "timestamp_millis(at) AS received_at", "value").write.mode("append").parquet(
                f"{work}/frames"
            )
        stream = frame_file_stream(spark, f"{work}/frames", 1)
        stream_jobs.run_feed_to_views(spark, stream, watchlist, f"{work}/out")
        views = LV.read_live_view(spark, f"{work}/out/view"), spark.read.parquet(f"{work}/out/batch_view")
        found = {r.symbol: (r.n_trades, r.live_trades, r.live_docs) for r in stream_jobs.stage_totals(*views).collect()}
        assert found == {"AAA": (n, n, 1), "BBB": (1, 1, 1)}


def test_late_records_restarts_and_outer_spaces(spark):
    """Records of finished intervals, one of them an hour behind, arrive after
    a restart; both sinks then hold every record once, and the follower emits a
    rewritten document once."""
    work = tempfile.mkdtemp(prefix="late-")
    files = _files() + [[
        _record(20, BASE + 450, " AAA ", 3.0, BASE, 1.0, partition=1),
        _record(21, BASE + 1_300, "AAA", 5.0, BASE, 1.0, partition=1),
        _record(22, BASE - 3_600_000, "AAA", 6.0, BASE, 1.0, partition=1),
    ]]
    for landed in (files[:3], files):
        _stage(spark, landed, f"{work}/in")
        stream = topic_file_stream(spark, f"{work}/in", max_files_per_trigger=1)
        _summarize(stream, work, "batch_id")
        _archive(spark, stream, work)
        CF.run_change_feed(spark, f"{work}/view", f"{work}/feed", f"{work}/feed_ck").awaitTermination()
    view = {(d.batch_id, d.symbol): d.numberOfTrades for d in LV.read_live_view(spark, f"{work}/view").collect()}
    assert view == {key: e.n_trades for key, e in _expected_docs(spark, files, 1000).items()}
    archived = sorted(tuple(r) for r in AS.read_archive(spark, f"{work}/archive").collect())
    trades = R.valid_trades(spark.read.parquet(f"{work}/in")).select("price", "symbol", "ts_ms", "volume")
    assert archived == sorted(tuple(r) for r in trades.collect())
    assert sorted((d.batch_id, d.symbol) for d in CF.read_change_feed(spark, f"{work}/feed").collect()) == sorted(view)


def test_event_time_windows_drop_what_comes_too_late(spark):
    """The second file brings one trade for a closed minute and one for a minute
    that the watermark (2:00 less 10 s) leaves open. The replay of the same
    arrivals in batch form agrees."""
    work = tempfile.mkdtemp(prefix="windows-")
    start = BASE // 60_000 * 60_000
    files = [
        [_record(0, start, "AAA", 2.0, start + 30_000, 1.0), _record(1, start + 10, "AAA", 3.0, start + 120_000, 1.0)],
        [_record(2, start + 5_000, "AAA", 9.0, start + 40_000, 1.0), _record(3, start + 5_000, "AAA", 4.0, start + 80_000, 2.0),
         _record(4, start + 5_000, "AAA", 5.0, start + 179_999, 1.0), _record(4, start + 5_000, "AAA", 5.0, start + 179_999, 1.0)],
    ]
    for n in (1, 2):
        _stage(spark, files[:n], f"{work}/in")
        decoded = DC.decode_records(topic_file_stream(spark, f"{work}/in", max_files_per_trigger=1))
        ET.start_event_time_summary(decoded, f"{work}/out", f"{work}/ck", trigger=DRAIN).awaitTermination()
    replayed = ET.interval_summary_event(R.valid_trades(spark.read.parquet(f"{work}/in")))
    for windows in (ET.read_event_time_summary(spark, f"{work}/out"), replayed):
        found = {(r.ms - start) // 60_000: (r.n_trades, r.price_total) for r in windows.withColumn("ms", F.unix_millis("window_start")).collect()}
        assert found == {0: (1, 2.0), 1: (1, 8.0), 2: (2, 8.0)}


def test_added_topic_corrects_its_seconds_and_followers(spark):
    """A second topic brings a trade for a known second, one for a new symbol and a bad record."""
    work = tempfile.mkdtemp(prefix="corrections-")
    first = _files()
    more = [
        ("retry", *_record(0, BASE + 1_900, "AAA", 9.0, BASE + 1_000, 1.0)[1:]),
        ("retry", *_record(1, BASE + 1_900, "NEW", 3.0, BASE + 1_000, 1.0)[1:]),
        ("retry", *_record(2, BASE + 1_900, "AAA", 0, 0, 0, value="{")[1:]),
    ]
    _stage(spark, first, f"{work}/in")
    stream = topic_file_stream(spark, f"{work}/in")
    new = stream_jobs.correct_live_view(spark, stream, work).collect()
    assert len(new) == len(_expected_docs(spark, first, 1000)) and all(r.n_before == 0 for r in new)

    for again in (False, True):  # the second time the same records land once more
        _stage(spark, [*first, more, more][: 5 if again else 4], f"{work}/in")
        corrected = stream_jobs.correct_live_view(spark, topic_file_stream(spark, f"{work}/in"), work)
        second = (BASE + 1_900) // 1000
        found = sorted((r.batch_id, r.symbol, r.n_before, r.numberOfTrades) for r in corrected.collect())
        assert found == ([] if again else [(second, "AAA", 2, 3), (second, "NEW", 0, 1)])
        view = sorted(LV.read_live_view(spark, f"{work}/view").collect())
        assert view == sorted(CF.read_change_feed(spark, f"{work}/feed").collect())
        expected = _expected_docs(spark, [*first, more], 1000)
        assert {(r.batch_id, r.symbol): r.volume.total for r in view} == {k: e.volume_total for k, e in expected.items()}
    bad = spark.read.parquet(f"{work}/view_quarantine").where("topic = 'retry'").collect()
    assert [r.offset for r in bad] == [2]


def test_fanout_keeps_no_state_and_takes_each_record_once(spark):
    """The second run brings a third trade of a known second; then all records land again."""
    work = tempfile.mkdtemp(prefix="stateless-")
    files = [[_record(i, BASE, "AAA", 1.0, BASE + late, 1.0) for i, late in enumerate((0, 1))], [_record(2, BASE, "AAA", 1.0, BASE + 2, 1.0)]]
    for n in (1, 2):
        _stage(spark, files[:n], f"{work}/in")
        queries = stream_jobs.run_stream_fanout(spark, topic_file_stream(spark, f"{work}/in"), work)
        assert not [p for q in queries for p in q.recentProgress if p.stateOperators]
    DC.add_decoded(spark.read.parquet(f"{work}/in"), f"{work}/decoded")
    assert spark.read.parquet(f"{work}/decoded").count() == AS.read_archive(spark, f"{work}/archive").count() == 3
    doc = LV.read_live_view(spark, f"{work}/view").first()
    assert (doc.numberOfTrades, doc.timestamp.avg) == (3, BASE + 1)
