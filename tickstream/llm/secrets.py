"""Finds secrets by patterns and by a conditional random field over words."""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.llm.bpe import Remembered

#: A value of six or more characters assigned to a name that tells a secret.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
#: Access key ids: 20 or more characters.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
#: Runs of 24 or more lower-case hexadecimal digits.
HEX = re.compile(r"[0-9a-f]{24,}")
#: Shorter values are too common to be secrets.
LEAST_VALUE = 6
KINDS = ("assign", "access", "hex", "tagged")

OUTSIDE, BEGIN, INSIDE = range(3)
NAMES = re.compile(r"pass(word|wd|phrase|code)?|pwd|secret|token|api_?key|key|auth|credentials?|bearer|login", re.A)
#: Word features that the tagger sees for a word and its neighbours.
FEATURES = (
    "any", "letters", "number", "short", "long", "very long", "hex", "letters and digits", "both cases and digits",
    "assigns", "name of a secret", "quoted", "symbols", "dotted or at sign", "mixes often", "address or path",
)
NEIGHBOURS = (-4, -3, -2, -1, 0, 1, 2)
#: Of the whole text: always on, share of words with digits above 5 %, above 20 %.
FILE_FEATURES = 3
#: Places where letters meet digits or a capital follows a small letter.
_MIXES = re.compile(r"[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]")


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the pattern matches, in code points."""
    found = []
    if "=" in text or ":" in text:
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return found


def word_features(word: str) -> int:
    """The features of a word as bits in the order of FEATURES."""
    core = word.strip("\"'`,;.!?()[]{}<>*#$%&|")
    sizes = [len(core) < 6, 16 <= len(core) < 24, len(core) >= 24]
    mixed = len(_MIXES.findall(core)) >= 3
    if core.isalpha():
        on = [True, True, False, *sizes, False, False, False, False, NAMES.fullmatch(core.lower()) is not None]
    else:
        digits = any(map(str.isdigit, core))
        letters = any(map(str.isalpha, core))
        on = [True, False, digits and not letters, *sizes,
              digits and letters and all(c in "0123456789abcdefABCDEF" for c in core), digits and letters,
              digits and core.lower() != core and core.upper() != core,
              word[-1] in "=:" or word[0] in "=:", NAMES.match(core.lower().lstrip("-")) is not None]
    on += [word[0] in "\"'" or word[-1] in "\"'", not core, "@" in core or "." in core, mixed,
           "://" in core or core.startswith(("www.", "/"))]
    return sum(1 << i for i, bit in enumerate(on) if bit)


_seen = Remembered(word_features, 200_000)


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.fromiter(map(_seen.__getitem__, words), np.int32, len(words))
    digits = float((codes & (1 << 2 | 1 << 7) > 0).mean()) if len(codes) else 0.0
    return codes, np.array([1.0, digits > 0.05, digits > 0.2], np.float32)


@dataclass
class SecretTagger:
    """A linear-chain conditional random field with the tags outside, begin
    and inside. ``near[i]`` scores the features of the neighbour NEIGHBOURS[i],
    ``file`` those of the text, ``step`` one tag after another."""

    near: np.ndarray
    file: np.ndarray
    step: np.ndarray

    def __post_init__(self):
        bits = (np.arange(1 << len(FEATURES))[:, None] >> np.arange(len(FEATURES)) & 1).astype(np.float32)
        self._by_code = [(bits @ weights).astype(np.float32) for weights in self.near]

    def __reduce__(self):
        return SecretTagger, (self.near, self.file, self.step)

    def scores(self, codes: np.ndarray, file: np.ndarray) -> np.ndarray:
        total = np.tile(file @ self.file, (len(codes), 1)).astype(np.float32)
        for offset, table in zip(NEIGHBOURS, self._by_code):
            a, b = max(0, -offset), len(codes) - max(0, offset)
            if b > a:
                total[a:b] += table[codes[a + offset : b + offset]]
        return total

    def tags(self, words: list[str]) -> list[int]:
        """The best tag sequence (Viterbi). Only stretches that may hold a
        secret are searched; the others are outside in every best sequence."""
        tags = [OUTSIDE] * len(words)
        if words:
            scores = self.scores(*_features(words)).astype(np.float64)
            for start, end in self._stretches(scores):
                tags[start:end] = self._search(scores[start:end].tolist(), start > 0, end < len(words))
        return tags

    def _stretches(self, scores: np.ndarray) -> list[tuple[int, int]]:
        """Ranges of words that a run of tagged words could cover and still score
        more than the same words outside: where the greatest sum of gains up to
        the end of such a run exceeds the least one before its start. Steps from
        word to word count at the best they can be, and no step leads into the
        first word or out of the last one."""
        plain = self.step[OUTSIDE, OUTSIDE]
        enter, leave = self.step[OUTSIDE, BEGIN] - plain, self.step[1:, OUTSIDE].max() - plain
        gains = scores[:, 1:].max(axis=1) - scores[:, OUTSIDE] + max(enter + leave, self.step[1:, 1:].max() - plain)
        gains[0] += max(0.0, -enter)
        gains[-1] += max(0.0, -leave)
        sums = np.concatenate([[0.0], np.cumsum(gains)])
        best_end = np.maximum.accumulate(sums[:0:-1])[::-1]
        inside = best_end - np.minimum.accumulate(sums[:-1]) > -1e-6
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
        return list(zip(edges[::2].tolist(), edges[1::2].tolist()))

    def _search(self, scores: list[list[float]], follows: bool, goes_on: bool) -> list[int]:
        """Viterbi over some words, with a word outside before and after them if
        the text has more."""
        step = self.step.T.tolist()
        best = [score + step[tag][OUTSIDE] * follows for tag, score in enumerate(scores[0])]
        best[INSIDE], back = -np.inf, []
        for here in scores[1:]:
            came, now = [], []
            for tag in range(3):
                options = [best[i] + step[tag][i] for i in range(3)]
                top = max(options)
                came.append(options.index(top))
                now.append(top + here[tag])
            back.append(came)
            best = now
        if goes_on:
            best = [score + step[OUTSIDE][tag] for tag, score in enumerate(best)]
        tags = [best.index(max(best))]
        for came in reversed(back):
            tags.append(came[tags[-1]])
        return tags[::-1]


#: The name in words like KEY="value"; what follows it is the secret.
_NAMED = re.compile(r"""["'-]*[A-Za-z_][\w.-]*["']?[=:]+(?=[^\s=:])""")


def tagged_spans(text: str, tagger: SecretTagger) -> list[tuple[int, int, str]]:
    """Spans of the words tagged as secret, from the first to the last word of
    each secret, without names and quotes around them."""
    words = text.split()
    tags = tagger.tags(words)
    if not any(tags):
        return []
    found, at = [], 0
    for word, tag in zip(words, tags):
        at = text.index(word, at)
        if tag == BEGIN:
            name = _NAMED.match(word)
            value = word[name.end() if name else 0 :]
            start = at + len(word) - len(value.lstrip("\"'`=:([{<"))
        at += len(word)
        if tag != OUTSIDE:
            end = at - (len(word) - len(word.rstrip("\"'`,;.!?)]}>*#$%&|")))
            if tag == INSIDE:
                found.pop()
            found.append((start, end, "tagged"))
    return [span for span in found if span[1] - span[0] >= LEAST_VALUE]


def fit_tagger(
    docs: DataFrame, sample_rows: int = 1_000, id_col: str = "doc_id", text_col: str = "text"
) -> SecretTagger | None:
    """Learns the tagger; None if no text has a word.

    About ``sample_rows`` texts, chosen by a hash, show what the collection's
    words look like: each gives up to three windows of WINDOW words, at a random
    place, around a random word with digits or signs, and around a random
    pattern match, whose value counts as a secret. Into copies of these windows
    go made-up secrets of many forms, after words that announce them or alone,
    and made-up dates, versions, addresses and the like that are none.
    """
    share = min(1 << 20, 1 + (sample_rows << 20) // max(1, docs.count()))
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.xxhash64(F.col(id_col), F.length(text))
    sample = docs.select(key.alias("key"), text.alias("text")).where(F.pmod("key", F.lit(1 << 20)) < share)
    windows = sample.mapInArrow(_training_windows, "key long, codes binary, tags binary, file binary")
    windows = windows.orderBy(*windows.columns).limit(3 * sample_rows).collect()
    if not windows:
        return None
    return _train(*_with_made_up_secrets(
        np.stack([np.frombuffer(w.codes, np.int32) for w in windows]),
        np.stack([np.frombuffer(w.tags, np.int8) for w in windows]),
        np.stack([np.frombuffer(w.file, np.float32) for w in windows]),
    ))


#: Features of words that look least like prose.
ODD = sum(1 << FEATURES.index(f) for f in ("number", "letters and digits", "dotted or at sign"))
#: Words in one training example; shorter texts are filled up with NO_WORD.
WINDOW = 16
NO_WORD = 0


def _training_windows(batches):
    """Some windows of each text: features and tags of its words."""
    for batch in batches:
        out = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = text.split()
            if not words:
                continue
            codes, file = _features(words)
            tags, at, ends = np.zeros(len(words), np.int8), 0, []
            spans = [m.span(2) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= LEAST_VALUE]
            spans += [(a, b) for a, b, kind in pattern_spans(text) if kind != "assign"]
            if spans:
                for word in words:
                    at = text.index(word, at) + len(word)
                    ends.append(at)
            for a, b in spans:
                first, last = np.searchsorted(ends, [a, b - 1], side="right")
                tags[first] = BEGIN
                tags[first + 1 : last + 1] = INSIDE
            draw = random.Random(key)
            for centres in (range(len(words)), np.flatnonzero(codes & ODD), np.flatnonzero(tags == BEGIN)):
                if len(centres):
                    start = max(0, min(draw.choice(centres) - draw.randrange(WINDOW), len(words) - WINDOW))
                    cut = slice(start, start + WINDOW)
                    missing = (0, WINDOW - len(codes[cut]))
                    filled = np.pad(codes[cut], missing, constant_values=NO_WORD)
                    out.append((key, filled.tobytes(), np.pad(tags[cut], missing).tobytes(), file.tobytes()))
        columns = list(zip(*out)) or [(), (), (), ()]
        types = [pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], ["key", "codes", "tags", "file"]
        )


_SMALL, _CAPITAL, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
#: Forms of made-up secrets: letters to draw from, least and greatest length, number of words.
SECRET_FORMS = (
    (_SMALL + _DIGITS, 8, 40, 1), (_CAPITAL + _DIGITS, 10, 32, 1), (_SMALL + _CAPITAL + _DIGITS, 8, 64, 1),
    (_SMALL + _CAPITAL + _DIGITS + "+/", 20, 88, 1), (_SMALL + _CAPITAL + _DIGITS + "-_.", 16, 64, 1),
    (_SMALL + _CAPITAL + _DIGITS + "!@#$%&*", 8, 20, 1), ("abcdef" + _DIGITS + "-", 30, 40, 1),
    (_SMALL + _CAPITAL + _DIGITS + "+/", 60, 64, 4), (_SMALL, 3, 8, 4),
)
#: What may stand before a secret. Short secrets never stand alone.
LEADS = (
    "password is", "my password:", "pwd:", "pass", "login:", "key:", "the key is", "Authorization: Bearer", "secret",
    "token", "use token", "--password", "credentials:", "auth", '"apikey":', "passcode",
)
#: What stands before a secret of several ordinary words.
PHRASE_LEADS = ("passphrase:", "password:", "secret phrase:", "login:")
#: What looks odd and is no secret; # stands for a digit, ? for a letter.
HARMLESS = (
    "####-##-##", "##:##", "#,###.##", "$#.##", "#.##.#", "v#.#.#", "####", "##########", "+## ## #######", "#rd", "##th",
    "##-##", "#?", "??#", "??-###", "???##??", "????-##", "????????.???", "???_####.???", "????##@????.???", "????.????@????.???",
    "https://???????.???/??/####.????", "www.??????.???", "/???/?????/???", "###-#-##-######-#", "????????????????????", "##%", "(####)",
)


def _made_up(draw: random.Random) -> tuple[list[str], list[int]]:
    """Words and tags of a made-up secret or of something harmless."""
    if draw.random() < 0.5:
        letters, least, most, words = draw.choice(SECRET_FORMS)
        lead = draw.choice(PHRASE_LEADS if letters == _SMALL else LEADS).split()
        secret = ["".join(draw.choices(letters, k=draw.randint(least, most))) for _ in range(words)]
        if draw.random() < 0.3:
            secret[0] = draw.choice("\"'") + secret[0]
        lead = lead if most <= 20 or draw.random() < 0.5 else []
        return lead + secret, [OUTSIDE] * len(lead) + [BEGIN] + [INSIDE] * (words - 1)
    pattern = draw.choice(HARMLESS)
    letters = draw.choice([_SMALL, _CAPITAL])
    words = "".join(draw.choice(_DIGITS if c == "#" else letters) if c in "#?" else c for c in pattern).split()
    return words, [OUTSIDE] * len(words)


def _with_made_up_secrets(codes: np.ndarray, tags: np.ndarray, file: np.ndarray, examples: int = 6_000):
    """The windows and ``examples`` copies of them into which something made up
    was put; a third of these also hold a word that announces a secret where
    none follows."""
    draw = random.Random(1)
    rows = np.array([draw.randrange(len(codes)) for _ in range(examples)])
    new_codes, new_tags = codes[rows], tags[rows]
    for code, tag in zip(new_codes, new_tags):
        if draw.random() < 0.33:
            word = draw.choice(LEADS).split()[-1]
            at = draw.randrange(WINDOW)
            if tag[at] == OUTSIDE and (at + 1 == WINDOW or tag[at + 1] == OUTSIDE and code[at + 1] != NO_WORD):
                code[at] = word_features(word)
        words, marks = _made_up(draw)
        room = max(1, np.count_nonzero(code) - len(words) + 1)
        at = draw.randrange(room)
        code[at : at + len(words)] = [word_features(word) for word in words]
        tag[at : at + len(words)] = marks
        after = at + len(words)
        while after < WINDOW and tag[after] == INSIDE:
            tag[after] = OUTSIDE
            after += 1
    return np.concatenate([codes, new_codes]), np.concatenate([tags, new_tags]), np.concatenate([file, file[rows]])


def _train(codes: np.ndarray, tags: np.ndarray, file: np.ndarray, rounds: int = 150) -> SecretTagger:
    """Gradient ascent on the conditional log-likelihood of the windows' tags."""
    n, length = codes.shape
    k, reach = len(FEATURES), max(map(abs, NEIGHBOURS))
    real = codes != NO_WORD
    inputs = np.zeros((length, n, k * len(NEIGHBOURS) + FILE_FEATURES), np.float32)
    bits = np.pad(codes.T[:, :, None] >> np.arange(k) & 1, ((reach, reach), (0, 0), (0, 0)))
    for i, offset in enumerate(NEIGHBOURS):
        inputs[:, :, i * k : (i + 1) * k] = bits[reach + offset : reach + offset + length]
    inputs[:, :, -FILE_FEATURES:] = file
    real = real.T[:, :, None].astype(np.float32)
    inputs = (inputs * real).reshape(length * n, -1)
    truth = np.eye(3, dtype=np.float32)[tags.T] * real
    steps = np.einsum("tni,tnj->ij", truth[:-1], truth[1:])
    weights, step = np.zeros((inputs.shape[1], 3), np.float32), np.zeros((3, 3), np.float32)
    barred = np.zeros((3, 3), np.float32)
    barred[OUTSIDE, INSIDE] = -1e4
    moments = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(step), np.zeros_like(step)]
    for t in range(1, rounds + 1):
        scores, move = (inputs @ weights).reshape(length, n, 3), np.exp(step + barred)
        here = np.exp(scores - scores.max(axis=2, keepdims=True))
        before, after = np.ones((length, n, 3), np.float32), np.ones((length, n, 3), np.float32)
        before[0] = here[0] * (1, 1, 0)
        for i in range(1, length):
            reached = np.where(real[i] > 0, before[i - 1] @ move, 1) * here[i]
            before[i] = reached / reached.sum(axis=1, keepdims=True)
            j = length - 1 - i
            follows = np.where(real[j + 1] > 0, (here[j + 1] * after[j + 1]) @ move.T, 1)
            after[j] = follows / follows.sum(axis=1, keepdims=True)
        share = before * after
        share *= real / share.sum(axis=2, keepdims=True)
        ahead = here[1:] * after[1:]
        total = ((before[:-1] @ move) * ahead).sum(axis=2, keepdims=True)
        pairs = move * np.einsum("tni,tnj->ij", before[:-1] * real[1:] / total, ahead)
        gradients = [
            inputs.T @ (truth - share).reshape(length * n, 3) / n - 1e-5 * weights, (steps - pairs) / n - 1e-5 * step,
        ]
        for value, gradient, m, v in zip((weights, step), gradients, moments[::2], moments[1::2]):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            value += 0.1 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    near = weights[: -FILE_FEATURES].reshape(len(NEIGHBOURS), k, 3)
    return SecretTagger(near, weights[-FILE_FEATURES:], step + barred)


def find_secrets(
    docs: DataFrame, tagger: SecretTagger | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``id_col`` and ``spans``, an array of structs
    ``kind, start, end`` (code points, end exclusive) ordered by start and then
    kind: every pattern match, and what the tagger finds apart from those. A
    null text counts as empty and has no spans. Repeated rows stay."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def find(batches):
        for batch in batches:
            found = [_all_spans(text or "", shared.value) for text in batch.column(1).to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            spans = [[{"kind": k, "start": a, "end": b} for a, b, k in one] for one in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["id", "spans"])

    span = T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())
    ])
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("spans", T.ArrayType(span))])
    return docs.select(id_col, text_col).mapInArrow(find, schema).withColumnRenamed("id", id_col)


def _all_spans(text: str, tagger: SecretTagger | None) -> list[tuple[int, int, str]]:
    found = sorted(pattern_spans(text), key=_position)
    tagged = tagged_spans(text, tagger) if tagger is not None else []
    if tagged:
        starts = [start for start, _, _ in found]
        reached = [0, *accumulate((end for _, end, _ in found), max)]
        found += [span for span in tagged if reached[bisect_left(starts, span[1])] <= span[0]]
    return sorted(found, key=_position)


def _position(span: tuple[int, int, str]) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


def redact(text: str, spans: list, mark: str = "[secret]") -> str:
    """``text`` with every span, overlapping ones as one, replaced by ``mark``."""
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at : span["start"]], mark]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, tagger: SecretTagger | None, text_col: str = "text") -> DataFrame:
    """``docs`` with all secrets in ``text_col`` replaced by a mark; null texts
    stay null and every other column stays as it is."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    at = docs.columns.index(text_col)

    def clean(batches):
        for batch in batches:
            texts = []
            for text in batch.column(at).to_pylist():
                spans = _all_spans(text, shared.value) if text else []
                texts.append(redact(text, [{"start": a, "end": b} for a, b, _ in spans]) if spans else text)
            yield batch.set_column(at, text_col, pa.array(texts, pa.string()))

    return docs.mapInArrow(clean, docs.schema)
