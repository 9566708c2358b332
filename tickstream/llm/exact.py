"""Exact deduplication with an extendible-hash index on shared files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.extendible import place
from tickstream.session import written

#: A bucket of the index holds texts of up to this many bytes.
BUCKET_BYTES = 64 << 20
#: Addresses (16 bytes each) sent to every executor at most; more are joined by a shuffle.
MAX_BROADCAST_ROWS = 500_000


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256``.

    Rows whose texts are equal byte for byte form a group; the one with the
    largest id stays. A null text counts as empty. Rows that repeat an id are
    counted each and share its verdict. An empty table gives no rows.

    Every text has a 64-bit address. Texts alone at their address need no more
    work. The rest are indexed: an extendible-hash directory cuts the address
    space into buckets, splitting those that are too full. Copies are merged
    byte for byte where they were read; what is left of each bucket goes to the
    one task that owns it, which chains different texts that collide on an
    address. The index is written to the shared work folder. A row finds its
    bucket through the directory, then its address there, then its text in the
    chain.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    address = F.xxhash64(text)
    keys = written(
        docs.select(F.col(id_col).alias("id"), address.alias("address"), F.sha2(text, 256).alias("digest"),
                    F.octet_length(text).cast("long").alias("weight")),
        "text-addresses",
    )
    repeated = keys.groupBy("address").agg(F.count(F.lit(1)).alias("n"), F.max("weight").alias("weight"))
    repeated = written(repeated.where("n > 1").drop("n").withColumn("overflow", F.lit(0).cast("long")), "repeated")
    directory = written(place(repeated, BUCKET_BYTES).select("address", "bucket"), "text-directory")
    if repeated.count() <= MAX_BROADCAST_ROWS:
        directory = F.broadcast(directory)
    copies = docs.select(F.col(id_col).alias("id"), address.alias("address"), text.alias("text"))
    texts = (
        copies.join(directory, "address")
        .groupBy("bucket", "address", "text")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    entry = F.struct(F.sha2("text", 256).alias("digest"), "keep_id", "group_size")
    index = written(
        texts.select("bucket", "address", entry.alias("entry")).repartition("bucket")
        .groupBy("bucket", "address").agg(F.sort_array(F.collect_list("entry")).alias("chain")),
        "text-index",
    )
    found = keys.join(directory, "address", "left").join(index, ["bucket", "address"], "left")
    found = found.withColumn("entry", F.get(F.filter("chain", lambda e: e["digest"] == F.col("digest")), F.lit(0)))
    kept = F.coalesce("entry.keep_id", "id")
    return found.select(
        F.col("id").alias(id_col),
        kept.alias("keep_id"),
        F.coalesce("entry.group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(kept).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
