"""Stored tables after interrupted and repeated runs, on a few made-up trades."""

import pytest

from tickstream.operators import archive, records
from tickstream.plans import archive_jobs, stream_jobs
from tickstream.session import new_work_dir
from tickstream.sinks import tables as W


def test_an_interrupted_increment_is_applied_once(spark, monkeypatch):
    root = new_work_dir(spark, "increment-test")
    trades = spark.createDataFrame(
        [(1.0, "A", 1000, 2.0)] * 3, "price double, symbol string, ts_ms long, volume double"
    )

    def killed(*args, **kwargs):
        raise KeyboardInterrupt

    def apply(tag):
        return stream_jobs.apply_daily_increment(f"{root}/partials", f"{root}/ledger", trades, tag)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(W, "upsert", killed)
        apply("first")
    assert [apply("second"), apply("first"), apply("first"), apply("second")] == [True, True, False, False]
    assert W.read_current(spark, f"{root}/partials").first().n == 6


def test_archive_lines_come_back_from_the_topic(spark):
    lines = spark.createDataFrame(
        [("a", 1, "1.5,AAA,1000,2"), ("a", 2, '0.1," B""B ",-5,1e-7'), ("a", 3, ""), ("b", 1, "1.5,AAA,1000,2")],
        "path string, line_no int, value string",
    )
    root = new_work_dir(spark, "replay-test")
    replayed = spark.read.parquet(archive_jobs.run_archive_to_topic(lines, root, on_error="fail"))
    landed = replayed.selectExpr(
        "'t' AS topic", "0 AS partition", "CAST(xxhash64(path, line_no) AS BIGINT) AS offset", "key", "value",
        "current_timestamp() AS timestamp",
    )
    columns = ["symbol", "price", "ts_ms", "volume"]
    decoded = sorted(map(tuple, records.valid_trades(landed).select(*columns).collect()))
    assert decoded == sorted(map(tuple, archive.archive_trades(lines).select(*columns).collect()))
    assert len(decoded) == 3

    bad = lines.union(spark.createDataFrame([("c", 1, "x,AAA,1,1")], lines.schema))
    with pytest.raises(ValueError, match="c:1"):
        archive_jobs.run_archive_to_topic(bad, f"{root}/strict", on_error="fail")
    archive_jobs.run_archive_to_topic(bad, f"{root}/lenient")
    assert W.read_current(spark, f"{root}/lenient/quarantine").first().raw == "x,AAA,1,1"


def test_compacted_archive_has_a_file_per_date(spark):
    lines = spark.range(4000).repartition(16).selectExpr(
        "'f' AS path", "CAST(id AS INT) AS line_no", "concat('1,A,', id % 2 * 86400000, ',1') AS value"
    )
    paths = archive_jobs.run_archive_compaction(lines, new_work_dir(spark, "compaction-test"))
    assert len(spark.read.parquet(paths["table"]).inputFiles()) == 2
