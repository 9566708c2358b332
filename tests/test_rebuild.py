"""Rebuilding an archive, and what may count as a file written twice."""

from tickstream.operators import rebuild as RB
from tickstream.plans.archive_jobs import run_archive_rebuild, run_batch_summary
from tickstream.session import new_work_dir

# Made-up files. "b" repeats "a" but for a bad line, a blank one, a time in seconds and the sign of a zero.
FILES = {
    "a": ["1.5,X,1762300000000,0.0", '2,"Y,Z",1762300001000,3'],
    "b": ["price,symbol,ts,volume", "1.5,X,1762300000,-0.0", "", '2,"Y,Z",1762300001000,3,more'],
    "c": ['2,"Y,Z",1762300001000,3', "1.5,X,1762300000000,0.0"],  # the other order
    "d": ["1.5,x,1762300000000,0.0", '2,"Y,Z",1762300001000,3'],  # another symbol
    "e": ["7,W,5,1", "7,W,5,1"],  # equal trades in one file
    "f": ["7,W,5,1"],
    "g": ["--,W,5,1"],
}


def _lines(spark, files):
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no int, value string")


def test_rebuilt_archive_counts_no_file_twice(spark):
    out = new_work_dir(spark, "rebuild")
    parts = run_archive_rebuild(_lines(spark, FILES), out)
    trades = spark.read.parquet(parts["trades"])
    assert sorted((r.path, r.line_no) for r in trades.collect()) == [(p, i) for p in "acde" for i in (1, 2)] + [("f", 1)]
    assert [tuple(r) for r in spark.read.parquet(parts["dropped"]).collect()] == [("b", "a", 2)]
    bad = spark.read.parquet(parts["quarantine"])
    assert sorted((r.path, r.line_no, r.raw) for r in bad.collect()) == [("b", 1, "price,symbol,ts,volume"), ("g", 1, "--,W,5,1")]
    run_batch_summary(spark, parts["archive"], f"{out}/view", "clean", on_error="fail")
    counts = {r.symbol: r.numberOfTrades for r in spark.read.parquet(f"{out}/view").collect()}
    assert counts == {"X": 2, "x": 1, "Y,Z": 3, "W": 3}


def test_a_further_copy_changes_nothing(spark):
    more = FILES | {"z": FILES["e"], "y": FILES["b"]}
    before, after = (
        spark.read.parquet(run_archive_rebuild(_lines(spark, files), new_work_dir(spark, "rebuild"))["trades"]).collect()
        for files in (FILES, more)
    )
    assert sorted(before) == sorted(after)


def test_an_empty_archive_gives_an_empty_one(spark):
    assert RB.repeated_files(RB.repaired_trades(_lines(spark, FILES).limit(0))).count() == 0
    parts = run_archive_rebuild(_lines(spark, {"a": ["x"]}), new_work_dir(spark, "rebuild"))
    assert spark.read.parquet(parts["trades"]).count() == 0
