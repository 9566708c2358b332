"""Deals documents out to shards that each fit a byte limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.extendible import place
from tickstream.session import written


def assign_shards(
    docs: DataFrame, max_bytes: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``id_col``, ``n_bytes`` (of the text in UTF-8,
    null: 0), ``shard`` (hash prefix), ``shard_bytes``, ``shard_docs``.

    Shards are the buckets of an extendible hash over ids: only those above
    ``max_bytes`` are split, on one more hash bit. Growth of the collection
    therefore splits shards but never moves documents between others. Rows
    that repeat one id stay together while they fit and are then told apart by
    their position. A text longer than the limit has a shard to itself. An
    empty table gives no rows; a null id counts as a value.
    """
    placed = _placed(docs, F.col(id_col), F.col(id_col), F.col(text_col), max_bytes)
    return placed.select(
        F.col("id").alias(id_col),
        F.col("weight").alias("n_bytes"),
        F.col("bucket").alias("shard"),
        F.col("bucket_weight").alias("shard_bytes"),
        F.col("bucket_rows").alias("shard_docs"),
    )


def _placed(docs: DataFrame, row: Column, key: Column, text: Column, max_bytes: int) -> DataFrame:
    """The bucket of every row by its ``key``; ``row`` names it in the result."""
    rows = docs.select(
        row.alias("id"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("weight"),
        F.xxhash64(key).alias("address"),
        F.xxhash64(F.monotonically_increasing_id(), F.lit("position")).alias("overflow"),
    )
    return place(written(rows, "shard-addresses"), max_bytes)


def write_shards(docs: DataFrame, path: str, max_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Writes all rows of ``docs`` as one folder ``shard=p<prefix>`` per shard. As
    every shard fits the limit, one task writes each. Rows may share an id or
    have none; a column ``shard`` of ``docs`` is replaced."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "shard"])
    rows = written(docs.select(whole.alias("row"), F.monotonically_increasing_id().alias("id")), "shard-rows")
    placed = _placed(rows, F.col("id"), F.col("row")[id_col], F.col("row")[text_col], max_bytes)
    shards = placed.select("id", F.concat(F.lit("p"), "bucket").alias("shard"))
    rows.join(shards, "id").select("row.*", "shard").repartition("shard").write.partitionBy("shard").parquet(path)
