"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.operators.parallel import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``node``, ``component`` (the least node
    reachable, itself included).

    ``links`` has two columns of one ordered type, one row per link in either
    direction; repeated links, self-links and nulls are allowed and ignored.
    Nodes without a link to another node are not returned.

    Every node alternately hangs its larger neighbours, then its smaller ones,
    on the least node it knows. That keeps the number of links bounded by the
    input, needs a number of rounds that grows with the logarithm of the
    component size, and ends when every component is a star around its least
    node. Rounds are checkpointed, and nodes with very many links are only
    joined and pre-aggregated, never gathered.
    """
    a, b = links.columns
    links = materialize(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
    )
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        links = materialize(_hang_smaller(_hang_larger(links)))
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
        links.select("low", "high")
    )
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return (
        both.where(F.col("other") > F.col("node"))
        .join(least, "node")
        .select(F.col("other").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _hang_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = (
        links.join(least, "high")
        .where(F.col("low") != F.col("least"))
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
    )
    return moved.unionAll(least.select("high", F.col("least").alias("low"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Count and order-free checksum of the links."""
    mixed = F.xxhash64("high", "low").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(mixed)).first())
