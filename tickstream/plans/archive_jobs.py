"""Jobs over the CSV archive (given as landed lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions import measures as M
from tickstream.functions.timecols import calendar_timestamp, utc_date
from tickstream.operators import archive as AR
from tickstream.operators import rebuild as RB
from tickstream.operators import records as R
from tickstream.operators import summary as S
from tickstream.session import new_work_dir, written
from tickstream.sinks import tables as W
from tickstream.sinks.topic import number_records, send_to_broker
from tickstream.sources import tables as T
from tickstream.sources.archive import archive_as_lines, archive_in_reading_order, numbered_lines
from tickstream.streaming.archive import ARCHIVE_CSV_OPTIONS


def archive_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank archive line, typed or with a bad-line reason."""
    return AR.archive_decode(T.archive_lines(spark, tables_dir))


def archive_symbol_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve measures per symbol over every valid archive line."""
    return AR.archive_symbol_summary(T.archive_lines(spark, tables_dir))


def archive_symbol_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve measures per symbol and UTC trade date over every valid
    archive line; times outside the calendar count under a null date."""
    trades = AR.archive_trades(T.archive_lines(spark, tables_dir))
    return S.daily_symbol_summary(trades).select("symbol", "trade_date", *M.SUMMARY_COLUMNS)


def archive_replay_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive files written twice with identical lines."""
    return AR.archive_replay_files(T.archive_lines(spark, tables_dir))


def run_archive_compaction(lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Rewrite the archive as a typed table partitioned by ``trade_date``
    (a new committed version, so a rerun replaces rather than adds) and set
    bad lines aside. Rows are gathered by date and large dates split, so files
    have a sensible size however many tasks read the lines."""
    table = AR.compacted_archive(lines).hint("rebalance", "trade_date")
    return {
        "table": W.write_version(table, f"{out_dir}/table", ["trade_date"]),
        "quarantine": W.write_quarantine(AR.archive_quarantine(lines), f"{out_dir}/quarantine"),
    }


def archive_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive as a typed table partitioned by trade date."""
    out = new_work_dir(spark, "archive_compaction")
    table = spark.read.parquet(run_archive_compaction(T.archive_lines(spark, tables_dir), out)["table"])
    return table.select("path", "line_no", "price", "symbol", "ts_ms", "volume", "trade_date")


def run_archive_rebuild(lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Writes a clean copy of a faulty archive under ``out_dir`` and returns the
    path of each part: ``archive``, headerless CSV files by trade date that
    :func:`run_batch_summary` reads; ``trades``, the same trades with the path and
    line they came from; ``dropped``, each file left out with the one it repeats;
    and ``quarantine``, bad lines with raw text and reason. Every run writes new
    versions, and the old archive stays as it is."""
    spark = lines.sparkSession
    trades = written(RB.repaired_trades(lines), "archive_rebuild")
    dropped = W.write_version(RB.repeated_files(trades), f"{out_dir}/dropped")
    kept = trades.join(spark.read.parquet(dropped).select("path"), "path", "left_anti")
    table = W.write_version(kept.select("path", "line_no", "price", "symbol", "ts_ms", "volume"), f"{out_dir}/trades")
    csv = spark.read.parquet(table).select("price", "symbol", "ts_ms", "volume", utc_date("ts_ms").alias("trade_date"))
    csv = csv.hint("rebalance", "trade_date")
    return {
        "archive": W.write_version(csv, f"{out_dir}/archive", ["trade_date"], "csv", ARCHIVE_CSV_OPTIONS),
        "trades": table,
        "dropped": dropped,
        "quarantine": W.write_quarantine(AR.archive_quarantine(lines), f"{out_dir}/quarantine"),
    }


def archive_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trades of the archive without replayed files, bad lines or times in seconds."""
    out = new_work_dir(spark, "archive_rebuild")
    return spark.read.parquet(run_archive_rebuild(T.archive_lines(spark, tables_dir), out)["trades"])


def run_backfill_merge(target_root: str, source: DataFrame) -> str:
    """Merge ``source`` trades into the versioned tuple table of the typed
    archive at ``target_root`` (``symbol, ts_ms, price, volume, n,
    origin``) and commit the result as its next version."""
    current = W.read_current(source.sparkSession, target_root)
    return W.write_version(AR.merge_tuple_counts(current, source), target_root)


def archive_backfill_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid topic trades missing from the archive merged into it."""
    root = f"{new_work_dir(spark, 'archive_backfill')}/archive_tuples"
    archived = AR.archive_trades(T.archive_lines(spark, tables_dir))
    W.write_version(AR.tuple_counts(archived), root)
    source = R.valid_trades(T.trade_records(spark, tables_dir)).select(*AR.TUPLE)
    return spark.read.parquet(run_backfill_merge(root, source))


def archive_vs_topic_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and date: archive vs topic trade counts and volume."""
    archive = AR.archive_trades(T.archive_lines(spark, tables_dir))
    topic = R.valid_trades(T.trade_records(spark, tables_dir))
    return AR.archive_vs_topic_daily(archive, topic)


def fail_on_bad_lines(lines: DataFrame) -> None:
    """Raise ``ValueError`` naming a bad line if there is any."""
    bad = AR.archive_quarantine(lines).limit(1).collect()
    if bad:
        raise ValueError(f"bad archive line {bad[0]['path']}:{bad[0]['line_no']} ({bad[0]['reason']})")


def run_archive_to_topic(
    lines: DataFrame,
    out_dir: str,
    topic: str = "stock-trades",
    on_error: str = "quarantine",
    broker: dict[str, str] | None = None,
) -> str:
    """Replay archive lines as keyed records of ``topic``, so that the live jobs
    can be rebuilt from the archive. Returns the path of the topic's file form.
    The archive doesn't say when a trade arrived, so its record bears the trade's
    own time.

    With ``broker``, the options of Spark's Kafka writer, the written records
    are sent there too. Bad lines are set aside under ``out_dir/quarantine``, or
    fail the job before it writes anything with ``on_error="fail"``.
    """
    if on_error == "fail":
        fail_on_bad_lines(lines)
    records = AR.archive_topic_records(lines).withColumn("topic", F.lit(topic)).withColumn("timestampType", F.lit(0))
    records = records.withColumn("timestamp", calendar_timestamp("ts_ms"))
    path = W.write_version(number_records(records, ["ts_ms", "path", "line_no"]), f"{out_dir}/{topic}")
    if broker:
        send_to_broker(lines.sparkSession.read.parquet(path), topic, broker)
    if on_error != "fail":
        W.write_quarantine(AR.archive_quarantine(lines), f"{out_dir}/quarantine")
    return path


def archive_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid archive line as a keyed record (written, then read back)."""
    out = new_work_dir(spark, "archive_to_topic")
    records = spark.read.parquet(run_archive_to_topic(T.archive_lines(spark, tables_dir), out))
    return records.select("path", "line_no", "key", "value", "symbol", "price", "ts_ms", "volume")


def batch_summary_documents(lines: DataFrame, run_id: str, on_error: str = "quarantine") -> DataFrame:
    """Summary documents of every valid archive line for one run.

    With ``on_error="fail"`` a bad line raises instead of being set aside.
    """
    if on_error == "fail":
        fail_on_bad_lines(lines)
    summary = AR.archive_symbol_summary(lines)
    docs = M.nest_document(summary, ["symbol"], W.now_ms())
    return docs.select(F.lit(run_id).alias("run_id"), *docs.columns)


def run_batch_summary(
    spark: SparkSession,
    archive_path: str | None,
    view_path: str,
    run_id: str,
    on_error: str = "quarantine",
) -> str:
    """Summarize the archive at ``archive_path`` (headerless CSV files)
    and write the documents as run ``run_id`` of the batch view.

    Rewriting a run id replaces that run only; an empty archive writes
    nothing. Raises ``ValueError`` when no input path is given.
    """
    if not archive_path:
        raise ValueError("an archive input path is required")
    lines = archive_in_reading_order(spark, archive_path)
    if on_error == "fail":
        fail_on_bad_lines(archive_as_lines(spark, archive_path))
    docs = batch_summary_documents(lines, run_id)
    if docs.isEmpty():
        return view_path
    if on_error != "fail":
        bad = numbered_lines(AR.archive_quarantine(lines), lines)
        W.write_quarantine(bad, f"{view_path}_quarantine/run_id={run_id}")
    W.replace_partitions(docs, view_path, ["run_id"])
    return view_path


def batch_summary(spark: SparkSession, tables_dir: str, run_id: str = "run-1") -> DataFrame:
    """One snapshot run of the batch view over the landed archive lines."""
    out = new_work_dir(spark, "batch_summary")
    lines = T.archive_lines(spark, tables_dir)
    docs = batch_summary_documents(lines, run_id)
    W.replace_partitions(docs, f"{out}/view", ["run_id"])
    W.write_quarantine(AR.archive_quarantine(lines), f"{out}/quarantine")
    view = spark.read.schema(docs.schema).parquet(f"{out}/view")  # an empty archive leaves it without files
    return view.select("run_id", "symbol", "volume", "price", "timestamp", "numberOfTrades", "created_at")
