"""Byte-pair encoding and decoding with a deterministic token automaton.

The merge list is compiled once into an automaton whose arcs carry tokens and
whose paths are exactly the token sequences that applying the merges gives.
It starts with one state that allows every byte after every byte. Each merge
``(u, v) -> w``, in order, changes it by a small gadget: wherever ``u`` could
be followed by ``v``, an arc ``w`` now leads where ``v`` led, and ``v`` may no
longer follow ``u``. States are shared until a gadget has to tell two apart.

A piece of text between two split points is encoded by walking the automaton
from token to token, so the time is linear even for a word of a million
letters. Frequent words are remembered per process, in bounded memory.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How byte-level vocabularies cut a text into pieces that no token crosses.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TOKENIZER_FILE = "byte_bpe_50k.json"
NEVER = 1 << 60


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class TokenAutomaton:
    """Deterministic automaton over tokens, compiled from ordered merges."""

    def __init__(self, tokens: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        size = max(tokens.values()) + 1
        self.size = size
        self.first = [-1] * size  # left part of a merged token
        self.made_by = [-1] * size  # number of the merge that makes a token, -1 for a byte
        self.enters = [0] * size  # state after a token
        self.copied_from, self.copied_at = [-1], [0]
        self.closed: list[dict[int, int]] = [{}]  # per state: token -> merge that closed its arc
        self._shared_by = [NEVER]  # state 0 is also the start and never changes
        self.ids = {label: i for label, i in tokens.items() if len(label) == 1}
        for number, (u, v) in enumerate(merges):
            if u + v in self.ids:
                raise ValueError(f"two merges make the token {u + v!r}")
            if u in self.ids and v in self.ids:
                self._apply(number, self.ids[u], self.ids[v], u + v, tokens[u + v])
        self.reach = [0] * 256  # longest token by its first byte
        for label in self.ids:
            self.reach[label[0]] = max(self.reach[label[0]], len(label))
        self._arcs: dict[int, bool] = {}

    def _apply(self, number: int, u: int, v: int, label: bytes, w: int) -> None:
        if not self._open(self.enters[u], v, number):
            return  # earlier merges always part this pair, so the token never occurs
        self.ids[label] = w
        self.first[w], self.made_by[w], self.enters[w] = u, number, self.enters[v]
        self._shared_by[self.enters[v]] += 1
        state = self.enters[u]
        if self._shared_by[state] > 1:
            self._shared_by[state] -= 1
            self._shared_by.append(1)
            self.copied_from.append(state)
            self.copied_at.append(number)
            self.closed.append({})
            state = self.enters[u] = len(self.closed) - 1
        self.closed[state][v] = number
        if u == v:  # of three in a row the first two merge
            self.closed[state][w] = number

    def _open(self, state: int, token: int, until: int = NEVER) -> bool:
        """Whether the arc exists before merge ``until``. An arc made by a merge
        exists where its left part did when it was made."""
        while True:
            at, before = state, until
            while at >= 0:
                if self.closed[at].get(token, NEVER) < before:
                    return False
                before = min(before, self.copied_at[at])
                at = self.copied_from[at]
            if self.made_by[token] < 0:
                return True
            until, token = self.made_by[token], self.first[token]

    def encode(self, piece: bytes) -> list[int]:
        """The tokens of one piece: the one path that spells it."""
        ids, enters, reach, arcs, size = self.ids, self.enters, self.reach, self._arcs, self.size
        if len(arcs) > 500_000:
            arcs.clear()
        end, at, state = len(piece), 0, 0
        path: list[int] = []
        visited: list[tuple[int, int]] = []
        failed: set[int] = set()
        stop = min(end, reach[piece[0]]) if piece else 0
        while at < end:
            while stop > at:
                token = ids.get(piece[at:stop])
                if token is not None and stop not in failed:
                    arc = state * size + token
                    allowed = arcs.get(arc)
                    if allowed is None:
                        allowed = arcs[arc] = self._open(state, token)
                    if allowed:
                        break
                stop -= 1
            else:  # no token goes on from here, and this holds however one got here
                failed.add(at)
                path.pop()
                stop = at - 1
                at, state = visited.pop()
                continue
            path.append(token)
            visited.append((at, state))
            at, state = stop, enters[token]
            if at < end:
                stop = min(end, at + reach[piece[at]])
        return path


class Remembered(dict):
    """A map that computes missing entries and forgets the older half of them
    when it is full."""

    def __init__(self, compute, room: int):
        super().__init__()
        self.compute, self.room, self.older = compute, room, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.room:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class _EndsInSpace(Exception):
    pass


class Tokenizer:
    """Encodes whole texts to ids and back, as the vocabulary file defines.
    Marker strings of the file, such as an end-of-text mark, become their id."""

    def __init__(self, spec: dict):
        self.spec = spec

    @classmethod
    def from_file(cls, path: str) -> Tokenizer:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError("only byte-level BPE files without a normalizer are supported")
        model = {"vocab": spec["model"]["vocab"], "merges": spec["model"]["merges"]}
        return cls({"model": model, "added": {t["content"]: t["id"] for t in spec["added_tokens"]}})

    def __reduce__(self):
        return Tokenizer, (self.spec,)

    @cached_property
    def _labels(self) -> dict[str, bytes]:
        spelled = _printable_bytes()
        added = self.spec["added"]
        return {
            t: t.encode() if t in added else bytes(spelled[c] for c in t) for t in self.spec["model"]["vocab"]
        }

    @cached_property
    def automaton(self) -> TokenAutomaton:
        labels, added = self._labels, self.spec["added"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in self.spec["model"]["merges"]]
        tokens = {labels[t]: i for t, i in self.spec["model"]["vocab"].items() if t not in added}
        return TokenAutomaton(tokens, [(labels[u], labels[v]) for u, v in merges])

    @cached_property
    def labels(self) -> list[bytes]:
        """The bytes each id stands for."""
        table = {i: self._labels[t] for t, i in self.spec["model"]["vocab"].items()}
        table |= {i: t.encode() for t, i in self.spec["added"].items()}
        return [table.get(i, b"") for i in range(max(table) + 1)]

    @cached_property
    def _marker(self):
        added = sorted(self.spec["added"], key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None

    @cached_property
    def _split(self):
        return regex.compile(SPLIT).findall

    @cached_property
    def _pieces(self) -> Remembered:
        encode = self.automaton.encode
        return Remembered(lambda piece: array("I", encode(piece.encode())).tobytes(), 100_000)

    @cached_property
    def _words(self) -> Remembered:
        def spaced(word: str) -> bytes:
            if not word or word[-1].isspace():
                raise _EndsInSpace
            return self._chunk(" " + word)

        return Remembered(spaced, 200_000)

    def _chunk(self, chunk: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, self._split(chunk)))

    def _plain(self, text: str) -> bytes:
        """A space after a visible character always starts a new piece, so the
        words between such spaces are encoded, and remembered, on their own."""
        head, *words = text.split(" ")
        try:
            if words and head and head[-1].isspace():
                raise _EndsInSpace
            return self._chunk(head) + b"".join(map(self._words.__getitem__, words))
        except _EndsInSpace:
            chunks, open_chunk = [], [head]
            for word in words:
                last = open_chunk[-1]
                if last and not last[-1].isspace():
                    chunks.append(" ".join(open_chunk))
                    open_chunk = ["", word]
                else:
                    open_chunk.append(word)
            return b"".join(map(self._chunk, [*chunks, " ".join(open_chunk)]))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text as unsigned 32-bit integers."""
        if self._marker is None or not any(mark in text for mark in self.spec["added"]):
            return np.frombuffer(self._plain(text), "<u4")
        added = self.spec["added"]
        parts = [
            np.array([added[part]], "<u4").tobytes() if part in added else self._plain(part)
            for part in self._marker.split(text)
        ]
        return np.frombuffer(b"".join(parts), "<u4")

    @cached_property
    def _library(self) -> tiktoken.Encoding:
        added = self.spec["added"]
        ranks = {label: i for i, label in enumerate(self.labels) if label and i not in added.values()}
        return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

    def library_ids(self, text: str) -> list[int]:
        """The same ids from a compiled library, for jobs that only need these.
        It takes the merges in the order of the ids they make."""
        if any(mark in text for mark in self.spec["added"]):
            return self._library.encode(text, allowed_special="all")
        return self._library.encode_ordinary(text)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _printable_bytes() -> dict[str, int]:
    """Vocabulary files write each byte as one visible character: itself where
    it is visible in Latin-1, else the next free one from U+0100 on."""
    visible = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(rest)}


def encode_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of every whole text: ``id_col``, ``ids`` (array of int).

    A null text counts as empty and gives an empty array; repeated rows stay
    repeated; other columns are ignored. The vocabulary file is read on the
    driver, and its merges (fixed by the file, not by the data) go to the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Tokenizer.from_file(tokenizer))

    def encode(batches):
        encoder = shared.value
        for batch in _in_parts(batches):
            found = [encoder.encode(text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(found)], ["id", "ids"])

    kind = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("id", kind), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    encoded = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(encode, schema)
    return encoded.withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with ``decoded``: the text that its column ``ids`` stands
    for. A null array gives an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(Tokenizer.from_file(tokenizer))
    schema = T.StructType([*encoded.drop("decoded").schema, T.StructField("decoded", T.StringType())])
    at = schema.names.index("ids")

    def decode(batches):
        decoder = shared.value
        for batch in _in_parts(batches):
            column = batch.column(at)
            starts, ids = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
            texts = [decoder.decode(ids[a:b]) for a, b in zip(starts, starts[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema.names)

    return encoded.drop("decoded").mapInArrow(decode, schema)


def _in_parts(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cuts batches, so that only a few texts and their ids are held at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def _lists(found: list[np.ndarray]) -> pa.ListArray:
    offsets = np.zeros(len(found) + 1, np.int32)
    np.cumsum([len(x) for x in found], out=offsets[1:])
    values = np.concatenate([*found, np.empty(0, "<u4")]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
