"""Keeping the batch view current while the archive changes.

Summarizing the whole archive again for one more file would decode everything
again. Instead the partial summaries of every archive file are kept; a refresh
decodes only files that are new or hold other lines than before, and merges the
partials of all files that are there today.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions import measures as M
from tickstream.operators import archive as AR
from tickstream.session import written
from tickstream.sinks import tables as W
from tickstream.sinks.changes import latest_rows, write_changes

NOTHING = {"added": 0, "changed": 0, "removed": 0}


def archive_files(lines: DataFrame) -> DataFrame:
    """``path`` and ``print`` of every archive file. The print changes with any line."""
    line = F.xxhash64("line_no", "value")
    half = F.lit(1 << 32)
    parts = [F.count(F.lit(1)), F.sum(F.pmod(line, half)), F.sum(F.pmod(F.shiftright(line, 32), half))]
    return lines.groupBy("path").agg(F.concat_ws("-", *[p.cast("string") for p in parts]).alias("print"))


def refresh_batch_view(lines: DataFrame, root: str) -> dict[str, int]:
    """Brings the batch view under ``root`` up to the archive ``lines`` (``path,
    line_no, value``) and returns how many files were ``added``, ``changed`` and
    ``removed``. Without any it writes nothing, but for the first view.

    ``root/files`` keeps the partials per file and symbol, as changes by refresh,
    ``root/view`` the versions of the view, ``root/quarantine`` the bad lines of the
    files decoded. A refresh counts once its view is committed; one that was killed
    is overwritten by the next.
    """
    spark = lines.sparkSession
    refresh = len(W.committed_versions(spark, f"{root}/view")) + 1
    today = archive_files(lines)
    if refresh > 1:
        kept = latest_rows(spark.read.parquet(f"{root}/files").where(F.col("epoch") < refresh), ["path"])
        known = kept.where("NOT gone").select("path", F.col("print").alias("old_print")).distinct()
    else:
        known = today.limit(0).withColumnRenamed("print", "old_print")
    kinds = F.when(F.col("old_print").isNull(), "added").when(F.col("print").isNull(), "removed").otherwise("changed")
    differ = today.join(known, "path", "full").where(~F.col("print").eqNullSafe(F.col("old_print")))
    differ = written(differ.select("path", "print", kinds.alias("kind")), "archive-differences")
    counts = NOTHING | {row["kind"]: row["count"] for row in differ.groupBy("kind").count().collect()}
    if counts == NOTHING and refresh > 1:
        return counts

    touched = written(lines.join(differ.where("kind != 'removed'").select("path"), "path", "left_semi"), "archive-differences")
    partials = M.partial_summary(AR.archive_trades(touched), ["path", "symbol"])
    # A file without a valid line, or gone, has one row without a symbol.
    rows = differ.select("path", "print", (F.col("kind") == "removed").alias("gone")).join(partials, "path", "left")
    write_changes(rows, f"{root}/files", refresh, "path")
    bad = AR.archive_quarantine(touched).withColumn("refresh", F.lit(refresh))
    W.replace_partitions(bad, f"{root}/quarantine", ["refresh"])

    W.make_folder(spark, f"{root}/files")
    schema = rows.withColumn("epoch", F.lit(refresh).cast("bigint")).schema
    current = latest_rows(spark.read.schema(schema).parquet(f"{root}/files").where(F.col("epoch") <= refresh), ["path"])
    merged = current.where("symbol IS NOT NULL").groupBy("symbol").agg(*M.merge_aggs(), F.count(F.lit(1)).alias("n_files"))
    W.write_version(merged.select("symbol", *M.finish_columns(), "n_files"), f"{root}/view")
    return counts
