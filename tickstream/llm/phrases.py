"""Mines phrases: word sequences that stand together more often than their
parts suggest.

A phrase's frequency must be exact, but most of a collection's word sequences
are rare, and all of them together are many times its size. So texts are read
twice. The first pass deals hashes of all sequences out to partitions, each of
which keeps a Misra-Gries summary: with more counters than its occurrences
divided by the threshold, every frequent sequence keeps one. The second pass
counts the survivors exactly, by their words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.session import written

#: Phrases have up to so many words.
MAX_WORDS = 5
UNKNOWN = "und"
#: Texts of a language are read in blocks of about so many bytes.
BLOCK_BYTES = 4 << 20
#: Bytes of text for each partition of summaries: some 40 million sequences.
PARTITION_BYTES = 48 << 20
#: A summary has so many times the counters that it needs, to let through fewer rare sequences.
ROOM = 8
#: Marks that end a piece of text; no phrase goes beyond one.
PIECE_MARKS = b".,;:!?\n\x0b\x0c\r"
SPACES = b" \t"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KIND = np.zeros(256, np.uint8)
_KIND[list(SPACES)] = 1
_KIND[list(PIECE_MARKS)] = 2


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def mine_phrases(
    docs: DataFrame, least: int = 100, per_lang: int = 2000, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The strongest phrases of each language: ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are cut into pieces at punctuation and line ends, and these at blanks
    into words; A-Z count as lower case. A null text is empty, a null language is
    ``und``. Candidates are phrases of 2 to 5 words that occur ``a >= least`` times.
    A candidate is as strong as its weakest cut into two parts, which occur ``l``
    and ``r`` times among the language's ``n`` words: ``score`` is
    ``1000 * a * n / (l * r)``, rounded down. A candidate inside a longer one that
    is as frequent says nothing new and is left out. Of equal scores the more
    frequent phrase comes first, then the smaller one. An empty table, or one
    without frequent phrases, gives no rows.
    """
    counts = written(count_phrases(docs, least, text_col, lang_col), "phrase-counts")
    words = written(counts.where("words = 0").select("lang", F.col("n").alias("all_words")), "word-totals")
    counts = counts.where("words > 0")
    return _strongest(_without_parts(_scored(counts, words), counts), per_lang)


def _scored(counts: DataFrame, words: DataFrame) -> DataFrame:
    """Candidates with the figures of their weakest cut."""
    cuts = counts.where("words > 1").select(
        "lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    )
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn(
        "right", F.expr("substring_index(phrase, ' ', k - words)")
    )
    for side, short in (("left", "l"), ("right", "r")):
        part = counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(short))
        cuts = cuts.join(part, ["lang", side])
    # Products pass 64 bits, so they are made of decimals.
    wide = {c: f"CAST({c} AS DECIMAL(18,0))" for c in ("a * 1000", "all_words", "l", "r")}
    score = F.expr(f"({wide['a * 1000']} * {wide['all_words']}) div ({wide['l']} * {wide['r']})")
    cuts = cuts.join(words, "lang").withColumn("score", score)
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "words", "a", F.col("all_words").alias("n")).agg(weakest).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def _without_parts(scored: DataFrame, counts: DataFrame) -> DataFrame:
    """Leaves out phrases inside a longer one that is as frequent. Whenever there
    is such a longer one, one with a single word more is as frequent, too."""
    longer = counts.where("words > 2")
    ends = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))
    within = longer.select("lang", F.explode(ends).alias("phrase"), F.col("n").alias("around"))
    within = within.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    return scored.join(within, ["lang", "phrase"], "left").where("around IS NULL OR around < a").drop("around")


def _strongest(scored: DataFrame, per_lang: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_lang)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def count_phrases(docs: DataFrame, least: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang``, ``words``, ``phrase``, ``n`` of every sequence of up to 5 words that
    occurs ``n >= least`` times, and one row per language with ``words`` 0, an empty
    phrase and the number of all its words."""
    texts = docs.select(
        F.coalesce(F.col(f"`{lang_col}`"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")
    )
    blocks = written(
        texts.mapInArrow(_text_blocks, "block long, lang string, text binary"),
        "text-blocks", compression="zstd", **{"parquet.block.size": str(8 * BLOCK_BYTES)},
    )
    size = blocks.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = size // PARTITION_BYTES + 1

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, lang, text in _rows(batches):
            yield _hash_block(block, lang, text, partitions)

    def survivors(hashes: pa.Table) -> pa.Table:
        return _survivors(hashes, least)

    hashes = blocks.mapInArrow(hashed, "part int, block long, hashes binary, counts binary")
    frequent = hashes.groupBy("part").applyInArrow(survivors, "block long, part int, hashes binary")
    frequent = frequent.groupBy("block").agg(F.collect_list(F.struct("part", "hashes")).alias("frequent"))

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text, found in _rows(batches):
            yield _count_block(lang, text, found or [], partitions)

    def added(counts: pa.Table) -> pa.Table:
        return _added_counts(counts, least)

    found = blocks.join(frequent, "block", "left").select("lang", "text", "frequent")
    found = found.mapInArrow(counted, "part int, lang string, phrases binary, counts binary")
    found = found.groupBy("part").applyInArrow(added, "lang string, phrase string, n long")
    words = F.expr("IF(phrase = '', 0, length(phrase) - length(replace(phrase, ' ', '')) + 1)")
    return found.select("lang", words.alias("words"), "phrase", "n")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    """Row by row, as a row here is a large block."""
    for batch in batches:
        for i in range(len(batch)):
            yield [column[i].as_py() for column in batch.columns]


def _text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the texts of each language, which a line end keeps apart."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    first = TaskContext.get().partitionId() << 32
    made = 0

    def flush(lang: str) -> pa.RecordBatch:
        nonlocal made
        made += 1
        del sizes[lang]
        return pa.RecordBatch.from_arrays(
            [pa.array([first + made]), pa.array([lang]), pa.array([b"\n".join(held.pop(lang))], pa.binary())],
            ["block", "lang", "text"],
        )

    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            lang = lang.as_py()
            for part in _cut(text.as_buffer().to_pybytes()):
                held.setdefault(lang, []).append(part)
                sizes[lang] = sizes.get(lang, 0) + len(part) + 1
                if sizes[lang] >= BLOCK_BYTES:
                    yield flush(lang)
        # Many rare languages together must not fill the memory either.
        while sum(sizes.values()) > 8 * BLOCK_BYTES:
            yield flush(max(sizes, key=sizes.get))
    for lang in list(held):
        yield flush(lang)


def _cut(text: bytes) -> Iterator[bytes]:
    """A text in parts of about a block, cut only where a piece ends."""
    start = 0
    while len(text) - start > BLOCK_BYTES:
        end = start + BLOCK_BYTES
        at = max(text.rfind(mark, start, end) for mark in (PIECE_MARKS[i : i + 1] for i in range(len(PIECE_MARKS))))
        if at < 0:
            after = [text.find(PIECE_MARKS[i : i + 1], end) for i in range(len(PIECE_MARKS))]
            at = min((a for a in after if a >= 0), default=len(text) - 1)
        yield text[start : at + 1]
        start = at + 1
    yield text[start:]


class _Words:
    """The words of a block: each one's number in the vocabulary, how many words
    of its piece are left from it on, and the vocabulary's hashes."""

    def __init__(self, lang: str, text: bytes) -> None:
        raw = np.frombuffer(text, np.uint8)
        kind = _KIND[raw]
        inside = np.zeros(len(raw) + 2, np.bool_)
        inside[1:-1] = kind == 0
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        offsets = np.zeros(len(starts) + 1, np.int32)
        np.cumsum(ends - starts, out=offsets[1:])
        letters = pa.py_buffer(_LOWER[raw[inside[1:-1]]])
        words = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), letters]).dictionary_encode()
        self.ids = words.indices.to_numpy().astype(np.int64)
        self.vocabulary = words.dictionary.to_pylist()
        seed = xxhash.xxh64_intdigest(lang)
        self.hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in self.vocabulary], np.uint64)
        piece = np.searchsorted(np.flatnonzero(kind == 2), starts)
        last = np.flatnonzero(np.append(piece[1:] != piece[:-1], True)) if len(piece) else piece
        self.left = last[np.searchsorted(last, np.arange(len(starts)))] - np.arange(len(starts)) + 1

    def sequences(self, partitions: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 1 to 5 words, where such sequences start and the hash of each: its
        partition in the upper half, its name there in the lower."""
        at, rolled = np.arange(len(self.ids)), np.zeros(len(self.ids), np.uint64)
        for more in range(MAX_WORDS):
            whole = self.left[at] > more
            at, rolled = at[whole], rolled[whole]
            rolled = (rolled ^ (rolled >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + self.hashes[self.ids[at + more]]
            mixed = (rolled ^ (rolled >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            part = ((mixed >> np.uint64(32)) * np.uint64(partitions)) & np.uint64(0xFFFFFFFF00000000)
            name = (mixed ^ (mixed >> np.uint64(29))) & np.uint64(0xFFFFFFFF)
            yield at, part | name


def _hash_block(block: int, lang: str, text: bytes, partitions: int) -> pa.RecordBatch:
    """The hashes of all sequences of a block with their counts, by partition."""
    hashes = np.sort(np.concatenate([h for _, h in _Words(lang, text).sequences(partitions)]))
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(hashes)))
    hashes = hashes[first]
    bounds = np.searchsorted(hashes, np.arange(partitions + 1, dtype=np.uint64) << np.uint64(32))
    held = [p for p in range(partitions) if bounds[p] < bounds[p + 1]]
    names = (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    cuts = [slice(bounds[p], bounds[p + 1]) for p in held]
    return pa.RecordBatch.from_arrays(
        [pa.array(held, pa.int32()), pa.array(np.full(len(held), block)),
         pa.array([_pack(np.diff(names[c], prepend=np.uint32(0))) for c in cuts], pa.binary()),
         pa.array([_pack(counts[c].astype(np.uint32)) for c in cuts], pa.binary())],
        ["part", "block", "hashes", "counts"],
    )


def _pack(numbers: np.ndarray) -> bytes:
    """Small numbers take little room once bytes of equal weight lie together."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 4).T).tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.uint32).reshape(-1)


def _unpack_hashes(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed), dtype=np.uint32)


def _survivors(hashes: pa.Table, least: int) -> pa.Table:
    """The hashes of one partition that may be those of frequent sequences, by
    the blocks that hold them."""
    rows = range(len(hashes))
    column = {name: hashes.column(name) for name in hashes.schema.names}
    summary = MisraGries(sum(int(_unpack(column["counts"][i].as_py()).sum(dtype=np.int64)) for i in rows), least)
    for i in rows:
        summary.add(_unpack_hashes(column["hashes"][i].as_py()), _unpack(column["counts"][i].as_py()))
    frequent = summary.frequent()
    found = []
    for i in rows:
        own = _unpack_hashes(column["hashes"][i].as_py())
        at = np.minimum(np.searchsorted(own, frequent), len(own) - 1)
        found.append(frequent[own[at] == frequent].tobytes())
    return pa.table({"block": column["block"], "part": column["part"], "hashes": pa.array(found, pa.binary())})


class MisraGries:
    """Counters of the most frequent keys among ``mass`` occurrences. Whatever
    occurs ``least`` times or more keeps a counter: when there are too many, the
    largest count without room is taken from all, each time from more counters
    than ``mass / least``, so that no key loses ``least`` in all."""

    def __init__(self, mass: int, least: int) -> None:
        self.least = least
        self.capacity = ROOM * (mass // least) + 1
        self.lost = 0
        self.entries = np.zeros(0, np.uint64)  # key in the upper half, count in the lower
        self.waiting: list[np.ndarray] = []
        self.held = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append(keys.astype(np.uint64) << np.uint64(32) | counts.astype(np.uint64))
        self.held += len(keys)
        if self.held > max(self.capacity, 1 << 20):
            self._merge()

    def _merge(self) -> None:
        entries = np.sort(np.concatenate([self.entries, *self.waiting]))
        self.waiting, self.held = [], 0
        keys, counts = entries >> np.uint64(32), entries & np.uint64(0xFFFFFFFF)
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(keys) > self.capacity:
            over = np.partition(counts, -self.capacity - 1)[-self.capacity - 1]
            kept = counts > over
            keys, counts = keys[kept], counts[kept] - over
            self.lost += int(over)
        self.entries = keys << np.uint64(32) | np.minimum(counts, np.uint64(0xFFFFFFFF))

    def frequent(self) -> np.ndarray:
        """The keys that may have occurred ``least`` times, sorted."""
        self._merge()
        counts = self.entries & np.uint64(0xFFFFFFFF)
        return (self.entries[counts + np.uint64(self.lost) >= self.least] >> np.uint64(32)).astype(np.uint32)


def _count_block(lang: str, text: bytes, frequent: list[dict], partitions: int) -> pa.RecordBatch:
    """Exact counts of a block's surviving sequences, and of all its words."""
    words = _Words(lang, text)
    keys = [np.frombuffer(f["hashes"], np.uint32) | np.uint64(f["part"]) << np.uint64(32) for f in frequent]
    keys = np.sort(np.concatenate([np.zeros(0, np.uint64), *keys]))
    likely = np.zeros(1 << 20, np.bool_)
    likely[(keys & np.uint64(0xFFFFF)).astype(np.int64)] = True
    parts, phrases, counts = [np.zeros(1, np.int64)], [b""], [np.array([len(words.ids)])]
    # Every part of a frequent sequence survives with it, so one is named by the number of the words before its last.
    number = np.zeros(len(words.ids), np.int64)
    for more, (at, hashes) in enumerate(words.sequences(partitions)):
        known = likely[(hashes & np.uint64(0xFFFFF)).astype(np.int64)] & (number[at] >= 0)
        at, hashes = at[known], hashes[known]
        place = np.searchsorted(keys, hashes)
        known = place < len(keys)
        known[known] = keys[place[known]] == hashes[known]
        at, hashes = at[known], hashes[known]
        names = number[at] * len(words.vocabulary) + words.ids[at + more]
        _, first, numbers, n = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
        number[:] = -1
        number[at] = numbers
        parts.append((hashes[first] >> np.uint64(32)).astype(np.int64))
        phrases += [b" ".join([words.vocabulary[w] for w in own]) for own in words.ids[at[first, None] + np.arange(more + 1)].tolist()]
        counts.append(n)
    parts, counts = np.concatenate(parts), np.concatenate(counts)
    order = np.argsort(parts, kind="stable")
    held, starts = np.unique(parts[order], return_index=True)
    groups = np.split(order, starts[1:])
    texts = [b"\n".join([phrases[i] for i in group.tolist()]) for group in groups]
    return pa.RecordBatch.from_arrays(
        [pa.array(held, pa.int32()), pa.array([lang] * len(held)),
         pa.array([zstandard.ZstdCompressor(level=1).compress(t) for t in texts], pa.binary()),
         pa.array([_pack(counts[group].astype(np.uint32)) for group in groups], pa.binary())],
        ["part", "lang", "phrases", "counts"],
    )


def _added_counts(counts: pa.Table, least: int) -> pa.Table:
    """The counts of one partition's phrases over all blocks, and of all words."""
    totals: dict[str, Counter] = {}
    for lang, phrases, n in zip(*(counts.column(c).to_pylist() for c in ("lang", "phrases", "counts"))):
        total = totals.setdefault(lang, Counter())
        for phrase, more in zip(zstandard.ZstdDecompressor().decompress(phrases).split(b"\n"), _unpack(n).tolist()):
            total[phrase] += more
    found = [(lang, p.decode(), n) for lang, total in totals.items() for p, n in total.items() if n >= least or not p]
    langs, phrases, numbers = zip(*found) if found else ((), (), ())
    return pa.table({"lang": pa.array(langs, pa.string()), "phrase": pa.array(phrases, pa.string()), "n": pa.array(numbers, pa.int64())})
