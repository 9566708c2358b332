"""Scores documents by how well a language model predicts each word from the
words on both sides."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.llm.bpe import Remembered
from tickstream.session import written

#: Words that the network tells apart, and classes for the endings of all others.
FREQUENT, ENDINGS = 127, 128
EDGE = FREQUENT + ENDINGS  # stands before the first word and after the last
CLASSES = EDGE + 1
SIDES = (-2, -1, 1, 2)
WIDTH = 16
BLOCK = 1024
ONES = np.ones(CLASSES, np.float32)
ONE_HOT = np.eye(CLASSES, dtype=np.float32)


@dataclass
class WindowModel:
    """``context[i]`` embeds the word at SIDES[i]; the sum predicts the class
    of the word in the middle through ``output`` and ``bias``."""

    frequent: dict[str, int]
    context: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def __post_init__(self):
        self._class_of = Remembered(
            lambda word: self.frequent.get(word, FREQUENT + zlib.crc32(word[-3:].encode()) % ENDINGS), 200_000
        )
        # Two more columns add the bias and lower all scores of a word alike, so
        # that none is above zero and exp stays finite.
        highest = (self.context @ self.output).max(axis=2, keepdims=True)
        always = np.zeros_like(highest)
        always[0] = 1
        self._inputs = np.concatenate([self.context, -highest, always], axis=2)
        self._outputs = np.stack([*self.output, ONES, self.bias - self.bias.max()])

    def __reduce__(self):
        return WindowModel, (self.frequent, self.context, self.output, self.bias)

    def classes(self, text: str) -> np.ndarray:
        words = text.split()
        return np.fromiter(map(self._class_of.__getitem__, words), np.int32, len(words))

    def _hidden(self, padded: np.ndarray, at: np.ndarray) -> np.ndarray:
        return sum(table[padded[at + 2 + side]] for side, table in zip(SIDES, self.context))

    def log_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """For the classes of each text the sum over all words of the
        log-probability given both sides."""
        edge = np.full(2, EDGE, np.int32)
        padded = np.concatenate([edge, *(part for classes in texts for part in (classes, edge))])
        places, found = np.flatnonzero(padded[2:-2] != EDGE), []
        for start in range(0, len(places), BLOCK):
            at = places[start : start + BLOCK]
            scores = sum(table[padded[at + 2 + side]] for side, table in zip(SIDES, self._inputs)) @ self._outputs
            target = scores[np.arange(len(at)), padded[at + 2]]
            np.exp(scores, out=scores)
            found.append(target - np.log(scores @ ONES))
        of = np.repeat(np.arange(len(texts)), [len(classes) for classes in texts])
        return np.bincount(of, np.concatenate([np.zeros(0), *found]), len(texts)).astype(np.float64)

    def learn(self, padded: np.ndarray, at: np.ndarray, rate: float) -> None:
        """One gradient step on the masked words at ``at``."""
        hidden = self._hidden(padded, at)
        error = hidden @ self.output + self.bias
        error -= error.max(axis=1, keepdims=True)
        np.exp(error, out=error)
        error /= -error.sum(axis=1, keepdims=True)
        error[np.arange(len(at)), padded[at + 2]] += 1
        back = error @ self.output.T
        self.output += rate / len(at) * (hidden.T @ error)
        self.bias += rate / len(at) * error.sum(axis=0)
        for side, table in zip(SIDES, self.context):
            seen = ONE_HOT[padded[at + 2 + side]]
            table += rate / len(at) * (seen.T @ back)


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, how often it stands in the whole collection. The
    table grows with the vocabulary and stays in Spark."""

    def count(batches):
        counts = Counter()
        for batch in batches:
            for one in batch.column(0).to_pylist():
                counts.update(one.split())
                if len(counts) > 500_000:
                    yield _counted(counts)
                    counts = Counter()
        yield _counted(counts)

    text = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = text.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return written(words, "words")


def fit_window_model(
    docs: DataFrame, masked_share: float = 0.15, rounds: int = 2, rate: float = 4.0, text_col: str = "text",
    words: DataFrame | None = None,
) -> WindowModel:
    """Trains the network on every document.

    The most frequent of ``words`` (by default counted here) get classes of
    their own. In each round every task starts from the same weights and learns
    to predict the words it masks, ``masked_share`` of each text; Spark then
    averages the tasks' weights by the words they learned from. The weights
    have a fixed size, so neither the driver nor a task holds more for a larger
    collection.
    """
    text = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = count_words(docs, text_col) if words is None else words
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    frequent = {row["word"]: i for i, row in enumerate(top)}
    start = np.random.default_rng(0)
    model = WindowModel(
        frequent,
        start.normal(0, 0.1, (len(SIDES), CLASSES, WIDTH)).astype(np.float32),
        start.normal(0, 0.1, (WIDTH, CLASSES)).astype(np.float32),
        np.zeros(CLASSES, np.float32),
    )
    for turn in range(rounds):
        model = _averaged_round(text, model, masked_share / rounds, rate / (1 + turn), turn)
    return model


def _counted(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
    )


def _averaged_round(text: DataFrame, model: WindowModel, share: float, rate: float, turn: int) -> WindowModel:
    shared = text.sparkSession.sparkContext.broadcast(model)

    def train(batches):
        start = shared.value
        own = WindowModel(start.frequent, start.context.copy(), start.output.copy(), start.bias.copy())
        learned, held, size = 0, [], 0
        for batch in batches:
            for one in batch.column(0).to_pylist():
                held.append(np.pad(start.classes(one), 2, constant_values=EDGE))
                size += len(held[-1])
                if size * share >= 512:
                    learned += _learn(own, held, share, rate, turn)
                    held, size = [], 0
        if held:
            learned += _learn(own, held, share, rate, turn)
        flat = np.concatenate([own.context.ravel(), own.output.ravel(), own.bias]).astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(flat))), pa.array(flat * learned), pa.array(np.full(len(flat), float(learned)))],
            ["at", "total", "words"],
        )

    parts = text.mapInArrow(train, "at long, total double, words double").groupBy("at")
    mean = parts.agg((F.sum("total") / F.greatest(F.sum("words"), F.lit(1.0))).alias("mean")).orderBy("at").toPandas()
    flat = mean["mean"].to_numpy(np.float32)
    if not flat.any():
        return model
    a, b = model.context.size, model.context.size + model.output.size
    return WindowModel(
        model.frequent, flat[:a].reshape(model.context.shape), flat[a:b].reshape(model.output.shape), flat[b:]
    )


def _learn(model: WindowModel, held: list[np.ndarray], share: float, rate: float, turn: int) -> int:
    padded = np.concatenate(held)
    at = np.flatnonzero(padded[2:-2] != EDGE)
    picked = np.random.default_rng([turn, len(padded)]).random(len(at)) < share
    at = at[picked]
    for start in range(0, len(at), 512):
        model.learn(padded, at[start : start + 512], rate)
    return len(at)


def score_documents(
    docs: DataFrame, model: WindowModel, id_col: str = "doc_id", text_col: str = "text", words: DataFrame | None = None
) -> DataFrame:
    """One row per input row: ``id_col``, ``n_words``, ``log_likelihood`` (sum
    over all words of a whole text), ``mean_log_likelihood`` (null without
    words). A null text counts as empty. Repeated rows stay.

    A word's probability is that of its class, which the network predicts from
    both sides, times the word's share of its class in ``words`` (by default
    counted in ``docs``). A word that is not in ``words`` counts as half a one.
    """
    spark = docs.sparkSession
    words = count_words(docs, text_col) if words is None else words
    shared = spark.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType

    def score(batches):
        for number, batch in enumerate(batches):
            yield from _scored_block(shared.value, TaskContext.get().partitionId() << 32 | number, batch)

    schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("place", T.LongType()), T.StructField("id", kind),
        T.StructField("n_words", T.LongType()), T.StructField("by_class", T.DoubleType()),
        T.StructField("word", T.StringType()), T.StructField("places", T.BinaryType()),
    ])
    scored = written(docs.select(id_col, text_col).mapInArrow(score, schema), "scored-classes", compression="zstd")

    ending = F.pmod(F.crc32(F.right("word", F.lit(3))), F.lit(ENDINGS)).cast("int")
    rare = words.where(~F.col("word").isin(list(model.frequent)))
    sizes = {row["ending"]: row["n"] for row in rare.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n")).collect()}
    size = F.get(F.array(*(F.lit(sizes.get(i, 0) + 0.5) for i in range(ENDINGS))), ending)
    shares = (
        scored.where("word IS NOT NULL").select("block", "word", "places").join(rare, "word", "left")
        .select("block", "places", F.log(F.coalesce(F.col("n").cast("double"), F.lit(0.5)) / size).alias("share"))
    )
    # Blocks are dealt in turn, so that each task sums up about as many.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    turn = F.pmod(F.shiftright("block", 32) + F.col("block").bitwiseAND((1 << 32) - 1), F.lit(tasks)).cast("int")
    sums = shares.repartitionById(tasks, turn).mapInArrow(_summed_shares, "block long, place long, in_class double")
    total = F.col("by_class") + F.coalesce("in_class", F.lit(0.0))
    return (
        scored.where("place IS NOT NULL").join(sums, ["block", "place"], "left")
        .select(F.col("id").alias(id_col), "n_words", total.alias("log_likelihood"))
        .withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words"))
    )


def _scored_block(model: WindowModel, block: int, batch: pa.RecordBatch):
    """A row for each text with the log-probability of its words' classes, and
    one for each word that shares its class, with the places in the block of
    the texts that hold it, as often as they do."""
    numbers: defaultdict[str, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    found = []
    for text in batch.column(1).to_pylist():
        words = (text or "").split()
        found.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
    names, lengths = list(numbers), np.array([len(x) for x in found], np.int64)
    classes = np.fromiter(map(model._class_of.__getitem__, names), np.int32, len(names))
    sums = model.log_likelihoods([classes[x] for x in found])
    columns = ["block", "place", "id", "n_words", "by_class", "word", "places"]
    n = len(found)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(n, block)), pa.array(np.arange(n)), batch.column(0), pa.array(lengths),
         pa.array(sums, pa.float64()), pa.nulls(n, pa.string()), pa.nulls(n, pa.binary())], columns,
    )
    number = np.concatenate([np.zeros(0, np.int32), *found])
    shares_class = classes[number] >= FREQUENT
    held = number[shares_class].astype(np.int64) << 32 | np.repeat(np.arange(n), lengths)[shares_class]
    held.sort()
    counts = np.bincount(held >> 32, minlength=len(names))
    used = np.flatnonzero(counts)
    ends = np.concatenate([[0], np.cumsum(counts[used]) * 4]).astype(np.int32)
    places = [None, pa.py_buffer(ends), pa.py_buffer(held.astype("<u4"))]
    n = len(used)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(n, block)), pa.nulls(n, pa.int64()), pa.nulls(n, batch.column(0).type), pa.nulls(n, pa.int64()),
         pa.nulls(n, pa.float64()), pa.array(names, pa.string()).take(pa.array(used)),
         pa.Array.from_buffers(pa.binary(), n, places)], columns,
    )


def _summed_shares(batches):
    """The sum of the words' shares for each text, by block and place."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        held = batch.column(1).to_pylist()
        times = np.array([len(x) // 4 for x in held], np.int64)
        places = np.frombuffer(b"".join(held), "<u4").astype(np.int64)
        blocks, shares = np.repeat(batch.column(0).to_numpy(), times), np.repeat(batch.column(2).to_numpy(), times)
        for block in np.unique(blocks).tolist():
            here = blocks == block
            new, old = np.bincount(places[here], shares[here]), sums.get(block, np.zeros(0))
            short, long = sorted((new, old), key=len)
            long[: len(short)] += short
            sums[block] = long
    for block, total in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(total), block)), pa.array(np.arange(len(total))), pa.array(total)],
            ["block", "place", "in_class"],
        )
