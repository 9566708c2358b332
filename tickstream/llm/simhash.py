"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.operators.graph import connected_components
from tickstream.session import written

SEED = 42
BITS = 64


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text: the bits that over half of its shingles' hashes have.

    Words are what white space in ASCII separates, with A-Z in lower case. A
    text of fewer words than a shingle is one shingle; one without words has
    the fingerprint zero. Repeated shingles count each time.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, 100_000):
        block = hashes[start : start + 100_000].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``fingerprint`` (as a signed long) of every whole text."""

    def compute(batches):
        for batch in batches:
            found = [fingerprint(text or "", shingle_words) for text in batch.column(1).to_pylist()]
            values = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["id", "fingerprint"])

    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("fingerprint", T.LongType())
    ])
    return docs.select(id_col, text_col).mapInArrow(compute, schema)


def linked_fingerprints(values: DataFrame, max_bits: int) -> DataFrame:
    """All pairs ``a < b`` of distinct ``fingerprint`` values that differ in at
    most ``max_bits`` bits, each once.

    Fingerprints are cut into so few segments that one of them differs by at
    most one bit. Each segment is indexed once per bit with that bit left out,
    so such a pair meets under the left-out bit. The join verifies the whole
    distance and accepts a pair only at its first matching segment and bit. If
    all other segments would use up the distance, the last one must be equal
    and is indexed once. A fingerprint has a bounded number of neighbours, so
    the result grows with the values, not with their square.
    """
    n = max_bits // 2 + 1
    edges = [BITS * i // n for i in range(n + 1)]
    spans = list(zip(edges, edges[1:]))
    masks = [_signed((1 << stop) - (1 << start)) for start, stop in spans]
    holes = [(i, bit) for i, (start, stop) in enumerate(spans) for bit in range(start, stop)]
    if max_bits % 2 == 0:
        holes = [(i, bit) for i, bit in holes if i < n - 1 or bit == spans[-1][0]]
    variants = [
        F.struct(F.lit(bit).alias("bit"), F.col("fingerprint").bitwiseAND(F.lit(_signed(
            (masks[i] & ~(1 << bit) if i < n - 1 or max_bits % 2 else masks[i]) & (1 << BITS) - 1
        ))).alias("rest"))
        for i, bit in holes
    ]
    index = values.select("fingerprint", F.inline(F.array(*variants)))
    a, b = index.alias("a"), index.alias("b")
    apart = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))

    def first_match(i: int) -> Column:
        start, stop = spans[i]
        here = apart.bitwiseAND(F.lit(masks[i]))
        one_bit = here == F.expr("shiftleft(1L, a.bit)")
        at = F.col("a.bit").between(start, stop - 1) & (one_bit | ((here == 0) & (F.col("a.bit") == start)))
        return reduce(Column.__and__, [F.bit_count(apart.bitwiseAND(F.lit(masks[j]))) > 1 for j in range(i)], at)

    meets = (F.col("a.bit") == F.col("b.bit")) & (F.col("a.rest") == F.col("b.rest"))
    close = (F.col("a.fingerprint") < F.col("b.fingerprint")) & (F.bit_count(apart) <= max_bits)
    accepted = reduce(Column.__or__, map(first_match, range(n)))
    return a.join(b.hint("merge"), meets & close & accepted).select(
        F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``id_col``, ``fingerprint`` (16 hex digits),
    ``component_id`` (the least id reachable over links, itself included).

    Documents link when their fingerprints differ in at most ``max_bits``
    bits; equal fingerprints link without being paired. Null texts count as
    empty, and texts without words link with each other. Repeated rows stay;
    an empty table gives no rows.
    """
    found = written(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    values = written(found.groupBy("fingerprint").agg(F.min("id").alias("least")), "fingerprint-values")
    parts = connected_components(linked_fingerprints(values.select("fingerprint"), max_bits))
    groups = values.join(parts, values["fingerprint"] == parts["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    roots = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    verdicts = groups.join(roots, "component").select("fingerprint", "component_id")
    return found.join(verdicts.hint("merge"), "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def _signed(bits: int) -> int:
    bits &= (1 << BITS) - 1
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits
