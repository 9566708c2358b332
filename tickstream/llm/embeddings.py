"""Near-duplicate vectors by an exact metric range join."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.operators.graph import connected_components
from tickstream.session import written

#: A cell with more rows is joined in blocks of this many.
BLOCK_ROWS = 4096


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    max_pivots: int = 1024,
    pivots_per_group: int = 32,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str = "label",
) -> DataFrame:
    """One row per input row: ``id_col``, ``n_links``, ``component_id``, ``kept``.

    Two vectors of equal, non-null ``group_col`` link when their cosine, in
    double precision, is at least ``min_cosine``. Vectors that are null, zero,
    or hold a null or non-finite component link with nothing, and so do
    vectors of different length and those without an id. ``component_id`` is the least id reachable
    over links, itself included, and ``kept`` marks the row that has it.
    Repeated rows stay and link with each other.

    On the unit sphere a cosine is a distance. Pivots, a bounded sample of each
    large group, cut the space into cells of what is nearest to them. By the
    triangle inequality a vector can only have partners in another cell if its
    distances to the two pivots differ by at most twice the joined distance;
    only then it also visits that cell. Cells are joined on their own, large
    ones in blocks, and return counts and a spanning set of links rather than
    pairs. Equal vectors are joined once. The pivots only steer the work; the
    links found do not depend on them.
    """
    spark = vectors.sparkSession
    numbers = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(numbers, F.lit(0.0), lambda total, x: total + x * x))
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(group_col).alias("grp"), F.size(vector_col).alias("dim"),
        numbers.alias("v"), norm.alias("norm"),
    )
    usable = F.col("id").isNotNull() & F.col("grp").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < float("inf"))
    rows = written(rows.withColumn("usable", F.coalesce(usable, F.lit(False))), "vectors")
    distinct = written(
        rows.where("usable").groupBy("grp", "dim", "v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")),
        "distinct-vectors",
    )
    sizes = distinct.groupBy("grp", "dim").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("key"))
    large = sizes.where(F.col("n") > BLOCK_ROWS).orderBy(F.desc("n"), "key").limit(max_pivots // pivots_per_group)
    wanted = F.least(F.lit(pivots_per_group), F.ceil(F.col("n") / BLOCK_ROWS))
    picked = distinct.join(F.broadcast(large), ["grp", "dim"]).where(
        F.pmod(F.xxhash64("id"), F.col("n")) < 2 * wanted
    )
    pivots: dict[int, list] = {}
    for row in picked.select("key", "v", wanted.alias("k"), F.xxhash64("id").alias("h")).orderBy("h").limit(4 * max_pivots).collect():
        if len(pivots.setdefault(row["key"], [])) < row["k"]:
            pivots[row["key"]].append(row["v"])
    shared = spark.sparkContext.broadcast({key: _unit(np.array(found)) for key, found in pivots.items()})
    reach = 2 * float(np.sqrt(max(0.0, 2 - 2 * min_cosine))) + 1e-6

    def cells(frames):
        for pdf in frames:
            for key, part in pdf.groupby("key", sort=False):
                found = shared.value.get(key)
                if found is None:
                    yield part[["key", "id", "v", "copies"]].assign(cell=0, home=True)
                    continue
                unit = _unit(np.stack(part["v"].to_numpy()))
                away = np.sqrt(np.maximum(0, 2 - 2 * unit @ found.T))
                home = away.argmin(axis=1)
                row, cell = np.nonzero(away - away.min(axis=1, keepdims=True) <= reach)
                yield part.iloc[row][["key", "id", "v", "copies"]].assign(cell=cell, home=home[row] == cell)

    id_type = vectors.schema[id_col].dataType.simpleString()
    schema = f"key {id_type}, id {id_type}, v array<double>, copies long, cell int, home boolean"
    dealt = distinct.join(sizes.select("grp", "dim", "key"), ["grp", "dim"]).select("key", "id", "v", "copies")
    dealt = written(dealt.mapInPandas(cells, schema), "vector-cells")
    blocks = dealt.groupBy("key", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    dealt = dealt.join(blocks, ["key", "cell"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    partners = dealt.withColumn("a", other).withColumn("b", F.col("block"))
    homes = dealt.where("home AND blocks > 1").withColumn("b", other).withColumn("a", F.col("block")).where("b != block")
    joined = partners.unionByName(homes).groupBy("key", "cell", "a", "b").applyInPandas(
        lambda pdf: _join_block(pdf, min_cosine), f"id {id_type}, partner {id_type}, links long"
    )
    found = written(joined, "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.where(F.col("partner").isNotNull()).select("id", "partner"))
    verdicts = (
        distinct.join(counts, "id", "left")
        .join(parts.withColumnRenamed("node", "id"), "id", "left")
        .select("grp", "dim", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                F.coalesce("component", "id").alias("component"))
    )
    linked = rows.where("usable").join(verdicts, ["grp", "dim", "v"]).select("id", "links", "component")
    alone = rows.where("NOT usable").select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component"))
    return linked.unionAll(alone).select(
        F.col("id").alias(id_col), F.col("links").alias("n_links"), F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _join_block(pdf: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Joins the vectors at home in block ``a`` with all of block ``b``: the
    number of links of each, and links that connect what is connected here."""
    unit = _unit(np.stack(pdf["v"].to_numpy()))
    at_home = np.flatnonzero(pdf["home"] & (pdf["block"] == pdf["a"]))
    there = np.flatnonzero(pdf["block"] == pdf["b"])
    ids, copies = pdf["id"].to_numpy(), pdf["copies"].to_numpy()[there]
    group = np.arange(len(there))
    links, partner = np.zeros(len(at_home), np.int64), np.full(len(at_home), -1)
    for start in range(0, len(at_home), 512):
        rows = at_home[start : start + 512]
        near = unit[rows] @ unit[there].T >= min_cosine
        near &= rows[:, None] != there[None, :]
        links[start : start + 512] = near @ copies
        for i in np.flatnonzero(near.any(axis=1)):
            found = np.flatnonzero(near[i])
            partner[start + i] = found[0]
            met = np.unique(group[found])
            if len(met) > 1:
                group[np.isin(group, met)] = met[0]
    has = partner >= 0
    moved = group != np.arange(len(there))
    return pd.concat([
        pd.DataFrame({"id": ids[at_home[has]], "partner": ids[there[partner[has]]], "links": links[has]}),
        pd.DataFrame({"id": ids[there[moved]], "partner": ids[there[group[moved]]], "links": 0}),
    ])
