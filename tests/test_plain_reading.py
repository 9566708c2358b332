"""Archive lines and change tables are read without sorting or joining all rows."""

from pyspark.sql import functions as F

from tickstream.sinks.changes import latest_rows
from tickstream.sources.archive import archive_as_lines, archive_in_reading_order, numbered_lines


def test_lines_of_a_file_read_in_parts_keep_their_numbers(spark, tmp_path):
    for name, n in (("a", 500), ("b", 40)):
        (tmp_path / f"{name}.csv").write_text("".join(f"{name}{i}\n" for i in range(1, n + 1)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        lines = archive_in_reading_order(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 2
        some = numbered_lines(lines.where(F.col("value").endswith("7")), lines).collect()
        every = archive_as_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(some) == 54 and len(every) == 540
    assert all(r.line_no == int(r.value[1:]) for r in some + every)


def test_changes_of_one_micro_batch_are_not_joined(spark):
    once = spark.createDataFrame([("a", 1, 0), ("b", 2, 0)], "k string, v int, epoch bigint")
    more = once.union(spark.createDataFrame([("a", 3, 1)], once.schema))
    assert "Join" not in latest_rows(once, ["k"])._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r) for r in latest_rows(once, ["k"]).collect()} == {("a", 1), ("b", 2)}
    assert {tuple(r) for r in latest_rows(more, ["k"]).collect()} == {("a", 3), ("b", 2)}
