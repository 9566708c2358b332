"""Data-quality views across sources: bad-input counts and symbol spelling
variants."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def reason_counts(decoded: DataFrame) -> DataFrame:
    """Rows of ``decoded`` per ``reason``, good ones (without a reason) as ``ok``."""
    reason = F.coalesce("reason", F.lit("ok")).alias("reason")
    return decoded.groupBy(reason).agg(F.count(F.lit(1)).alias("n"))


def quality_report(sources: dict[str, DataFrame]) -> DataFrame:
    """Reason counts of several sources with each row's share of its source's
    total."""
    parts = [counts.select(F.lit(name).alias("source"), "reason", "n") for name, counts in sources.items()]
    total = F.sum("n").over(Window.partitionBy("source"))
    return reduce(DataFrame.unionByName, parts).select("source", "reason", "n", (F.col("n") / total).alias("share"))


@F.pandas_udf(StringType())
def unicode_norm(symbols: pd.Series) -> pd.Series:
    """NFKC form, trimmed of white space, in Unicode upper case."""
    return symbols.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s).strip().upper())


def symbol_variants(symbol_counts: DataFrame) -> DataFrame:
    """Normalized symbols shared by two or more raw spellings.

    ``symbol_counts`` holds one row per raw symbol with its trade count, so
    the Python normalizer runs once per distinct symbol, not per trade.
    """
    normed = symbol_counts.withColumn("norm", unicode_norm(F.col("symbol")))
    grouped = normed.groupBy("norm").agg(
        F.array_sort(F.collect_set("symbol")).alias("variants"),
        F.sum("n").cast("bigint").alias("n_trades"),
    )
    return grouped.where(F.size("variants") >= 2)
