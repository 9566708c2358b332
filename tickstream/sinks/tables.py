"""Written tables: versioned snapshots, keyed upserts and partition replace.

Parquet has no transactions, so a table that is rewritten (an upserted
snapshot, a merged archive) is kept as numbered versions under its root:
``root/v000001``, ``root/v000002`` … A version counts once Spark's
``_SUCCESS`` marker is in it, so a job killed halfway leaves an uncommitted
folder that readers skip, and a rerun writes the next version. Upserts read
the current version, merge, and write the next one; nothing is overwritten
while it is being read.

Tables partitioned by a batch or run id use dynamic partition overwrite:
rewriting a batch replaces only that batch's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def has_partitions(spark: SparkSession, path: str) -> bool:
    """Whether any partition of the table at ``path`` was written."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and any("=" in status.getPath().getName() for status in fs.listStatus(hpath))


def read_partitions(spark: SparkSession, path: str, column: str, values: list, schema: str) -> DataFrame | None:
    """The rows of a Parquet table whose partition ``column`` has one of ``values``,
    or ``None`` without any such partition. Other partitions are not even listed."""
    names = ["__HIVE_DEFAULT_PARTITION__" if v is None else v for v in values]
    folders = [f"{path}/{column}={name}" for name in names]
    folders = [folder for folder in folders if path_exists(spark, folder)]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders) if folders else None


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers under ``root``, ascending."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    versions = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX) and name[1:].isdigit():
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                versions.append(int(name[1:]))
    return sorted(versions)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{version:06d}"


def read_current(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """The latest committed version of a versioned table, or ``None``."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(version_path(root, versions[-1]))


def write_version(
    df: DataFrame,
    root: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> str:
    """Write ``df`` as the next version of the table at ``root``."""
    spark = df.sparkSession
    versions = committed_versions(spark, root)
    target = version_path(root, (versions[-1] if versions else 0) + 1)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.options(**(options or {})).format(fmt).save(target)
    return target


def upsert(
    incoming: DataFrame,
    root: str,
    keys: list[str],
    merge: callable | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Upsert ``incoming`` into the versioned table at ``root`` by ``keys``.

    Without ``merge``, an incoming row replaces the stored row with the same
    key. With ``merge(existing, incoming) -> merged``, the caller decides
    (for example, keep the later trade). Writes and returns the new version.
    """
    spark = incoming.sparkSession
    existing = read_current(spark, root)
    if existing is None:
        merged = incoming
    elif merge is not None:
        merged = merge(existing.select(*incoming.columns), incoming)
    else:
        kept = existing.select(*incoming.columns).join(incoming.select(*keys), keys, "left_anti")
        merged = kept.unionByName(incoming)
    return write_version(merged, root, partition_by)


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    spread_by: list[str] | None = None,
) -> None:
    """Write ``df`` into ``path``, replacing only the partitions it holds.

    Rows are first hash-partitioned by the partition columns (plus
    ``spread_by``, to allow several files per table partition) so each table
    partition is written by as many tasks, and files, as there are distinct
    ``spread_by`` values -- one by default -- instead of one file per task.
    """
    keys = [*partition_by, *(spread_by or [])]
    df = df.repartition(*keys).sortWithinPartitions(*partition_by)
    if spread_by:
        df = df.drop(*spread_by)
    overwrite_partitions(df, path, partition_by, fmt, options)


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet", options: dict[str, str] | None = None
) -> None:
    """As :func:`replace_partitions`, with rows written by the tasks that have them."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.options(**(options or {})).format(fmt).save(path)


def write_quarantine(bad: DataFrame, root: str) -> str:
    """Write set-aside inputs (raw text and reason) as a new version."""
    return write_version(bad, root)


def now_ms() -> F.Column:
    """The write time in epoch milliseconds, fixed once per query."""
    return F.unix_millis(F.current_timestamp())
