"""Session helpers: a local session for tests and tools, and the shared
work folder for checkpoints and written tables.

Jobs that cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a
cluster). Only a local session, whose one process does all the work, may go
without that setting; it gets a private temporary folder. Everything written
there belongs to the run and goes when the Spark application ends.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app_name: str = "tickstream") -> SparkSession:
    """A local session configured like the jobs expect (UTC, AQE on)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, a local session gets a private temporary folder, and any
    other session an error: its executors could not see each other's files.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not configured:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="tickstream-ckpt-")
        _delete_at_end(spark, configured)
    if not context.getCheckpointDir():
        context.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run
    of a job (its written tables, streaming checkpoints and quarantine). It is
    deleted when the application ends."""
    path = f"{checkpoint_root(spark)}/tickstream/{purpose}-{uuid.uuid4().hex[:12]}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(hadoop_path)
    _delete_at_end(spark, path)
    return path


def written(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """``df`` computed once into a Parquet table in a fresh work folder and
    read back: cuts the lineage, survives lost executors, and later passes
    read only the columns they need. ``options`` are those of the writer."""
    spark = df.sparkSession
    path = f"{new_work_dir(spark, purpose)}/table"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _delete_at_end(spark: SparkSession, path: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
