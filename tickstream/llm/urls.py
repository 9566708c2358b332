"""Filters web addresses by rules and by the words in them.

Names of hosts are written together (``bestcasinobonus``). The most probable way
to cut them into known words is found by dynamic programming over word
frequencies; a naive Bayes classifier then weighs the words of host and path.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.llm.phrases import ascii_lower

#: Words of addresses to keep out: gambling, adult content, drugs, spam and trackers.
UNWANTED_WORDS = (
    "ads", "adserver", "adult", "baccarat", "bet", "bets", "betting", "bitcoin", "bonus", "casino", "cialis", "clickbait", "doubleclick",
    "erotic", "escort", "gambling", "jackpot", "lottery", "malware", "nude", "payday", "pharmacy", "phishing", "pills", "poker", "porn",
    "roulette", "sex", "slots", "spam", "tracker", "tracking", "viagra", "warez", "xxx",
)
#: Common words next to which the unwanted ones are written together in names.
COMMON_WORDS = (
    "and", "best", "big", "blog", "buy", "cheap", "club", "farm", "for", "free", "game", "games", "get", "go", "home", "hot", "in", "live",
    "my", "net", "new", "news", "now", "of", "on", "online", "play", "shop", "site", "store", "super", "the", "to", "top", "track", "web", "win",
    "world", "your",
)
#: A word is known if it makes up at least this share of all words, so that there are never more than 200,000.
LEAST_SHARE = 5e-6
LONGEST_WORD = 24
#: Words that each verdict is taken to have seen beside its own, spread as in all addresses.
SMOOTHING = 20
_WORDS = re.compile(r"[^\W\d_]+")


@dataclass
class UrlModel:
    """Log probabilities: of words in running text, and of words given a verdict."""

    words: dict[str, float]
    unknown: float  # of any unknown word, before its length counts
    weights: dict[str, float]  # how far a word speaks for blocking
    bias: float

    def __post_init__(self) -> None:
        self.split = lru_cache(maxsize=1 << 16)(self.split)

    def __reduce__(self):
        return UrlModel, (self.words, self.unknown, self.weights, self.bias)

    def split(self, name: str) -> list[str]:
        """The most probable words that ``name`` is made of. Any letters can be an
        unknown word, but each makes it ten times less probable."""
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            options = []
            for start in range(max(0, end - LONGEST_WORD), end):
                unknown = self.unknown - (end - start) * math.log(10)
                options.append((best[start][0] + self.words.get(name[start:end], unknown), start))
            best.append(max(options))
        found, end = [], len(name)
        while end:
            found.append(name[best[end][1] : end])
            end = best[end][1]
        return found[::-1]

    def tokens(self, host: str, path: str) -> list[str]:
        return [word for name in _WORDS.findall(f"{host} {path.lower()}") for word in self.split(name)]

    def score(self, host: str, path: str) -> float:
        """Log odds of block against allow."""
        return self.bias + sum(self.weights.get(t, 0.0) for t in self.tokens(host, path))


def host_of(url: Column) -> Column:
    """The host of an address in lower case (A-Z), empty if there is none."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fit_url_model(
    pages: DataFrame,
    unwanted: Sequence[str] = UNWANTED_WORDS,
    sample_rows: int = 20_000,
    url_col: str = "url",
    text_col: str = "html",
) -> UrlModel:
    """Learns how frequent words are, and which of them speak for blocking.

    Words are counted in the texts of all pages, where they stand apart, and join
    ``unwanted`` and the most common words of names. The classifier learns from up
    to about ``sample_rows`` hosts with an unwanted word and as many
    without, with the words of one of their paths, so that it also knows words
    that go along with unwanted ones. Without any such host it knows these words
    alone.
    """
    hosts = pages.select(host_of(F.col(f"`{url_col}`")).alias("host"), path_of(F.col(f"`{url_col}`")).alias("path"))
    hosts = hosts.where("host != ''").groupBy("host").agg(F.min("path").alias("path"))
    visible = F.regexp_replace(F.lower(F.col(f"`{text_col}`")), r"(?s)<(script|style).*?</\1>|<[^>]*>", " ")
    names = pages.select(visible.alias("text")).select(F.explode(F.expr(r"regexp_extract_all(text, '\\p{L}+', 0)")).alias("word"))
    counts = names.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    known = counts.where((F.col("n") >= LEAST_SHARE * total) & (F.length("word") <= LONGEST_WORD))
    words = Counter({row["word"]: row["n"] for row in known.toLocalIterator()})
    given = max(1, total // 10_000)
    words.update({word: given for word in (*unwanted, *COMMON_WORDS)})
    mass = math.log(sum(words.values()))
    model = UrlModel({w: math.log(n) - mass for w, n in words.items()}, math.log(10) - mass, {}, 0.0)

    bad = frozenset(unwanted)
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def cut(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            found = [shared.value.tokens(h, p) for h, p in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            marked = [not bad.isdisjoint(tokens) for tokens in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.string())), pa.array(marked, pa.bool_())], ["host", "tokens", "bad"]
            )

    examples = hosts.mapInArrow(cut, "host string, tokens array<string>, bad boolean")
    sizes = {row["bad"]: row["n"] for row in examples.groupBy("bad").agg(F.count(F.lit(1)).alias("n")).collect()}
    limit = F.when(F.col("bad"), sample_rows / max(1, sizes.get(True, 0))).otherwise(sample_rows / max(1, sizes.get(False, 0)))
    sample = examples.where(F.pmod(F.xxhash64("host"), F.lit(1 << 20)) < limit * (1 << 20))
    tokens = sample.select("bad", F.explode("tokens").alias("token")).groupBy("bad", "token").agg(F.count(F.lit(1)).alias("n"))
    seen = {True: Counter({word: 1 for word in unwanted}), False: Counter()}
    for row in tokens.toLocalIterator():
        seen[row["bad"]][row["token"]] += row["n"]
    return UrlModel(model.words, model.unknown, *_weights(seen[True], seen[False], sizes))


def _weights(bad: Counter, good: Counter, sizes: dict[bool, int]) -> tuple[dict[str, float], float]:
    """How far each word speaks for the bad side, and the odds before any word.
    A side that hasn't seen a word takes it for as frequent as both sides together
    do, so that rare words of the larger side don't speak for the smaller one."""
    both = bad + good

    def share(side: Counter, word: str) -> float:
        return (side[word] + SMOOTHING * both[word] / both.total()) / (side.total() + SMOOTHING)

    weights = {word: math.log(share(bad, word) / share(good, word)) for word in both}
    return weights, math.log((sizes.get(True, 0) + 1) / (sizes.get(False, 0) + 2))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` (host, start of path, verdict) that fits, as a
    struct of ``rule`` and ``verdict``; null if none does. A rule also fits all
    subdomains of its host. Of equally long rules the one with the longer host
    wins. Meant for short lists, since every address is held against each rule."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0]), r)):
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(start))
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]], model: UrlModel, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """One row per input row: ``id_col``, ``host``, ``path``, ``rule``, ``verdict``,
    ``score``.

    The longest rule that fits decides; else the words do: a positive ``score``
    (log odds) blocks. A null address, or one without ``://``, has an empty host and
    path, no words, and is allowed. Repeated rows stay; an empty table gives no rows.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            hosts, paths = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            scores = [shared.value.score(h, p) if h else None for h, p in zip(hosts, paths)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], ["id", "host", "path", "score"])

    url = F.col(f"`{url_col}`")
    parts = pages.select(F.col(f"`{id_col}`").alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    schema = T.StructType([*parts.schema.fields, T.StructField("score", T.DoubleType())])
    ruled = parts.mapInArrow(weigh, schema).withColumn("by_rule", matching_rule(F.col("host"), F.col("path"), rules))
    learned = F.when(F.col("score") > 0, "block").otherwise("allow")
    return ruled.select(
        F.col("id").alias(id_col), "host", "path", F.col("by_rule.rule").alias("rule"),
        F.coalesce("by_rule.verdict", learned).alias("verdict"), "score",
    )
