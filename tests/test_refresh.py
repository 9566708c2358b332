"""The refreshed batch view equals a summary of the whole archive."""

from pyspark.sql import functions as F

from tickstream.operators import archive as AR
from tickstream.plans.refresh_jobs import NOTHING, refresh_batch_view
from tickstream.session import new_work_dir
from tickstream.sinks import tables as W


def _lines(spark, files):
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no int, value string")


def test_only_changed_files_are_decoded(spark):
    """Made-up files; the last state takes back the greatest price and a symbol."""
    root = new_work_dir(spark, "refresh")
    states = [
        ({"a": ["1.5,X,10,2", "9,Y,11,1"], "b": ["3,X,12,1", "bad"], "c": ["7,Z,5,1"]}, {"added": 3}, 1),
        ({"a": ["1.5,X,10,2", "9,Y,11,1"], "b": ["3,X,12,1", "bad"], "c": ["7,Z,5,1"]}, {}, 1),
        ({"a": ["1.5,X,10,2", "4,Y,11,1"], "b": ["3,X,12,1", "bad"], "d": ["5,X,3,4", "", "x"]}, {"added": 1, "changed": 1, "removed": 1}, 2),
        ({"a": ["1.5,X,10,2", "4,Y,11,1"], "b": ["3,X,12,1", "bad"], "c": ["7,Z,5,1"]}, {"added": 1, "removed": 1}, 3),
    ]
    for files, counts, versions in states:
        lines = _lines(spark, files)
        assert refresh_batch_view(lines, root) == NOTHING | counts
        assert len(W.committed_versions(spark, f"{root}/view")) == versions
        view = W.read_current(spark, f"{root}/view")
        assert sorted(view.drop("n_files").collect()) == sorted(AR.archive_symbol_summary(lines).collect())
        n_files = AR.archive_trades(lines).groupBy("symbol").agg(F.count_distinct("path")).collect()
        assert sorted(view.select("symbol", "n_files").collect()) == sorted(n_files)
    bad = spark.read.parquet(f"{root}/quarantine").orderBy("refresh", "raw").collect()
    assert [(r.refresh, r.raw) for r in bad] == [(1, "bad"), (2, "x")]


def test_an_empty_archive_has_an_empty_view(spark):
    root = new_work_dir(spark, "refresh")
    assert refresh_batch_view(_lines(spark, {"a": ["x"]}).limit(0), root) == NOTHING
    assert W.read_current(spark, f"{root}/view").count() == 0
