"""Packs documents into training sequences, each filled with related texts."""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.llm.bpe import Tokenizer
from tickstream.session import written

#: Usual BM25 constants: saturation of repeated terms, weight of the length.
K1, B = 1.2, 0.75


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    window: int = 2048,
    end_id: int = 1,
    index_tokens: int = 1 << 20,
    query_terms: int = 48,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document: ``id_col``, ``start``, ``length``,
    ``ids`` (binary, little-endian 32-bit), ``doc_tokens``, ``sequence_id``,
    ``offset``.

    Every document is tokenized whole and closed with ``end_id``. Documents
    with similar vocabulary are brought together by a min-hash order, which is
    cut into shards of about ``index_tokens`` tokens. Each shard has a BM25
    index over its documents' tokens, with document frequencies of the whole
    collection. A seed document opens a window, and its best unused neighbours
    (searched by its ``query_terms`` weightiest terms, then any others) fill
    it. What the window cuts off opens the next one as its seed. The last
    tokens of a shard form sequences whose lengths are powers of two, so no
    sequence needs padding.

    Tasks sort their documents, so that one repeated after a lost executor
    makes the same sequences again. A null text counts as empty and is one
    ``end_id``. Repeated rows are
    packed each. An empty table gives no rows.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(Tokenizer.from_file(tokenizer))
    kind = docs.schema[id_col].dataType

    def tokenize(batches):
        encoder = shared.value
        narrow = "H" if len(encoder.labels) <= 1 << 16 and end_id < 1 << 16 else "I"
        mixed = (np.arange(max(len(encoder.labels), end_id + 1), dtype=np.uint64) + 1) * 0x9E3779B97F4A7C15
        first, second = (mixed >> 33).astype(np.int64), (mixed * 0xBF58476D1CE4E5B9 >> 33).astype(np.int64)
        for batch in batches:
            raw = [array(narrow, [*encoder.library_ids(t or ""), end_id]).tobytes() for t in batch.column(1).to_pylist()]
            ids = [np.frombuffer(x, narrow) for x in raw]
            route = [int(first[x].min()) << 31 | int(second[x].min()) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(raw, pa.binary()),
                 pa.array([len(x) for x in ids], pa.int64()), pa.array(route, pa.int64())],
                ["id", "tokens", "n_tokens", "route"],
            )

    fields = [("id", kind), ("tokens", T.BinaryType()), ("n_tokens", T.LongType()), ("route", T.LongType())]
    schema = T.StructType([T.StructField(*f) for f in fields])
    tokens = written(docs.select(id_col, text_col).mapInArrow(tokenize, schema), "tokens", compression="zstd")
    rows, total = tokens.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
    weights = spark.sparkContext.broadcast(_term_weights(tokens, rows))
    mean_length = total / max(rows, 1)

    def pack(batches):
        task, sequence = TaskContext.get().partitionId(), 0
        held, size = [], 0
        for batch in batches:
            for key, raw, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
                held.append((key, np.frombuffer(raw, "<u2" if len(raw) == 2 * length else "<u4")))
                size += length
                if size >= index_tokens:
                    yield _pieces(held, task << 32 | sequence)
                    sequence, held, size = sequence + size // window + 32, [], 0
        if held:
            yield _pieces(held, task << 32 | sequence)

    def _pieces(held, first_sequence):
        ids = [x for _, x in held]
        found = _cut(ids, _related_order(ids, weights.value, mean_length, window, query_terms), window)
        doc, start, length, sequence, offset = found
        cut = [ids[d][s : s + n].astype("<u4").tobytes() for d, s, n in zip(doc, start, length)]
        return pa.RecordBatch.from_arrays(
            [pa.array([held[d][0] for d in doc], out_kind), pa.array(start), pa.array(length), pa.array(cut, pa.binary()),
             pa.array([len(ids[d]) for d in doc], pa.int64()), pa.array(sequence + first_sequence), pa.array(offset)],
            ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )

    from pyspark.sql.pandas.types import to_arrow_type

    out_kind = to_arrow_type(kind)
    long = T.LongType()
    out = [("id", kind), ("start", long), ("length", long), ("ids", T.BinaryType()), ("doc_tokens", long),
           ("sequence_id", long), ("offset", long)]
    shards = max(1, round(total / index_tokens))
    packed = (
        tokens.repartitionByRange(shards, "route", "id")
        .sortWithinPartitions("route", "id", "n_tokens")
        .select("id", "tokens", "n_tokens")
        .mapInArrow(pack, T.StructType([T.StructField(*f) for f in out]))
    )
    return packed.withColumnRenamed("id", id_col)


def _term_weights(tokens: DataFrame, rows: int) -> np.ndarray:
    """Inverse document frequency of each token id over all documents. The
    vocabulary bounds its size."""

    def count(batches):
        found, seen = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, bool)
        for batch in batches:
            for raw, length in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.frombuffer(raw, "<u2" if len(raw) == 2 * length else "<u4")
                if length * 2 != len(raw) and (more := int(ids.max()) + 1 - len(found)) > 0:
                    found, seen = np.pad(found, (0, more)), np.pad(seen, (0, more))
                seen[ids] = True
                terms = np.flatnonzero(seen)
                found[terms] += 1
                seen[terms] = False
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["term", "docs"])

    counts = tokens.select("tokens", "n_tokens").mapInArrow(count, "term long, docs long")
    table = counts.groupBy("term").agg(F.sum("docs").alias("docs")).toPandas()
    docs = np.zeros(int(table["term"].max()) + 1 if len(table) else 1)
    docs[table["term"]] = table["docs"]
    return np.log1p((rows - docs + 0.5) / (docs + 0.5)).astype(np.float32)


def _related_order(ids, weights, mean_length, window: int, query_terms: int) -> list[int]:
    """The order in which one shard's documents follow each other."""
    n, lengths = len(ids), np.array([len(x) for x in ids])
    width = len(weights)
    terms, counts = zip(*(np.unique(x, return_counts=True) for x in ids))
    doc, term, counts = np.repeat(np.arange(n), list(map(len, terms))), np.concatenate(terms), np.concatenate(counts)
    norm = K1 * (1 - B + B * lengths[doc] / mean_length)
    impact = (weights[term] * counts * (K1 + 1) / (counts + norm)).astype(np.float32)
    by_term = np.argsort(term, kind="stable")
    posted_doc, posted_impact = doc[by_term], impact[by_term]
    starts = np.searchsorted(term[by_term], np.arange(width + 1))
    of_doc = np.searchsorted(doc, np.arange(n + 1))

    def neighbours(seed: int):
        span = slice(of_doc[seed], of_doc[seed + 1])
        terms = term[span].astype(np.int64)
        if len(terms) > query_terms:
            terms = terms[np.argpartition(-impact[span], query_terms)[:query_terms]]
        hits = [slice(a, b) for a, b in zip(starts[terms].tolist(), starts[terms + 1].tolist())]
        scores = np.bincount(
            np.concatenate([posted_doc[h] for h in hits]),
            np.concatenate([posted_impact[h] for h in hits]),
            minlength=n,
        )
        return iter(np.argsort(-scores, kind="stable").tolist())

    order: list[int] = []
    used = bytearray(n)
    unseeded, filled, ranked = 0, 0, None
    while len(order) < n:
        if ranked is None:
            while used[unseeded]:
                unseeded += 1
            doc_now = unseeded
        else:
            doc_now = next(d for d in ranked if not used[d])
        used[doc_now] = 1
        order.append(doc_now)
        before, filled = filled, filled + int(lengths[doc_now])
        if filled % window == 0:
            ranked = None  # the window is full and nothing was cut off
        elif ranked is None or filled // window > before // window:
            ranked = neighbours(doc_now) if len(order) < n else None
    return order


def _cut(ids, order: list[int], window: int):
    """Pieces of the documents laid end to end, cut at every window and, after
    the last full one, at powers of two."""
    lengths = np.array([len(ids[d]) for d in order], np.int64)
    ends = np.cumsum(lengths)
    total = int(ends[-1])
    bounds = list(range(0, total + 1, window))
    for power in reversed(range(window.bit_length())):
        if (total % window) >> power & 1:
            bounds.append(bounds[-1] + (1 << power))
    bounds = np.array(bounds, np.int64)
    cuts = np.union1d(bounds, ends - lengths)[:-1]
    stops = np.append(cuts[1:], total)
    place = np.searchsorted(ends, cuts, side="right")
    sequence = np.searchsorted(bounds, cuts, side="right") - 1
    start = cuts - (ends - lengths)[place]
    return np.array(order, np.int64)[place], start, stops - cuts, sequence, cuts - bounds[sequence]
