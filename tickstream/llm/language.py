"""Language identification by nearest centroids of character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Trigrams are counted in this many hashed slots.
SLOTS = 4096
UNKNOWN = "und"
#: Lengths for which thresholds are learned. Shorter texts share too few trigrams
#: even with their own language to be rejected.
LENGTHS = tuple(64 << i for i in range(9))
#: Thresholds leave room below the similarity that so many held-out texts miss,
#: and are not above what all but as many texts of other languages reach.
MISSED, ROOM = 0.01, 0.75
#: Lower-case bytes as they are, everything else in ASCII as a space.
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


@dataclass
class LanguageModel:
    """Unit centroids, several per language, and the weight of each n-gram."""

    languages: list[str]  # of each centroid
    centroids: np.ndarray
    weights: np.ndarray
    least: np.ndarray  # by centroid and length: below it a text is in none of the languages

    def rejects(self, centroid: int, similarity: float, trigrams: int) -> bool:
        return trigrams >= LENGTHS[0] and similarity < np.interp(np.log(trigrams), np.log(LENGTHS), self.least[centroid])


def trigram_counts(text: str) -> np.ndarray:
    """Counts of the trigrams of bytes of a whole text, by hashed slot."""
    letters = _LETTERS[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    code = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    slots = code[code != 0x202020] * np.uint32(0x9E3779B1) >> np.uint32(20)
    return np.bincount(slots, minlength=SLOTS)


def fit_languages(
    labelled: DataFrame,
    rows_per_language: int = 300,
    centroids_per_language: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel | None:
    """Learns centroids from about ``rows_per_language`` labelled texts of each
    language, chosen by a hash of their id. Rows without a label or text are
    left out; None if there are no others. Each language's vectors are
    clustered into ``centroids_per_language`` groups, since a language holds
    several kinds of text. How similar a text must be to belong to a language
    is set for each language and length, by what texts of that length reach
    when they were not learned from, and by what those of other languages do."""
    rows = labelled.select(
        F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    share = (F.pmod(F.xxhash64("id"), F.lit(1 << 20)) * F.col("n")) < (rows_per_language << 20)
    chosen = rows.join(F.broadcast(sizes), "lang").where(share)

    def count(batches):
        for batch in batches:
            counts = [np.minimum(trigram_counts(t), 65535).astype("<u2").tobytes() for t in batch.column(1).to_pylist()]
            starts = [t[: LENGTHS[-1]] for t in batch.column(1).to_pylist()]
            columns = [batch.column(0), pa.array(counts, pa.binary()), pa.array(starts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "counts", "start"])

    found = chosen.select("lang", "text").mapInArrow(count, "lang string, counts binary, start string").toPandas()
    found = found.sort_values(["lang", "counts", "start"], ignore_index=True)
    counts = np.stack([np.frombuffer(c, "<u2") for c in found["counts"]]) if len(found) else np.zeros((0, SLOTS))
    texts = counts.any(axis=1)
    if not texts.any():
        return None
    counts, langs, starts = counts[texts], found["lang"].to_numpy()[texts], found["start"].to_numpy()[texts]
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    vectors = _unit(_vector(counts, weights))
    pieces = [[_unit(_vector(trigram_counts(t[:n]), weights)[None])[0] if len(t) >= n else None for n in LENGTHS] for t in starts]
    languages, centroids, least = [], [], []
    for lang in sorted(set(langs)):
        own = np.flatnonzero(langs == lang)
        centres = _cluster(vectors[own], min(centroids_per_language, len(own)))
        half, tried = len(own) // 2, []
        for known, others in ((own[:half], own[half:]), (own[half:], own[:half])):
            if len(known):
                tried.append((_cluster(vectors[known], min(centroids_per_language, len(known))), others))
        least += [_least_similar(pieces, tried, centres, np.flatnonzero(langs != lang))] * len(centres)
        languages += [str(lang)] * len(centres)
        centroids.append(centres)
    return LanguageModel(languages, np.concatenate(centroids), weights, np.stack(least))


def _least_similar(pieces: list, tried: list, centres: np.ndarray, foreign: np.ndarray) -> np.ndarray:
    """The threshold of one language for each of LENGTHS. ``tried`` has centroids
    of half its texts with the other half, ``foreign`` are the texts of other
    languages. A length that no text has takes the threshold of the one before."""
    least = [0.0]
    for i in range(len(LENGTHS)):
        near = [(known @ pieces[t][i]).max() for known, others in tried for t in others if pieces[t][i] is not None]
        far = [(centres @ pieces[t][i]).max() for t in foreign if pieces[t][i] is not None]
        if near:
            own = ROOM * np.quantile(near, MISSED)
            least.append(float(min(own, np.quantile(far, 1 - MISSED)) if far else own))
        else:
            least.append(least[-1])
    return np.array(least[1:])


def _vector(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.log1p(counts).astype(np.float32) * weights


def _cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means from evenly spread start vectors."""
    centres = vectors[np.linspace(0, len(vectors) - 1, k).astype(int)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([
            vectors[nearest == i].sum(axis=0) if (nearest == i).any() else centres[i] for i in range(k)
        ]))
    return centres


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``id_col``, ``lang_pred``, ``score``, ``rejected``.

    The prediction is the language of the nearest centroid, the score its
    cosine. ``rejected`` marks texts less similar to it than texts of that
    language and length are, and those
    without any letter or null, whose language is ``und`` with score 0. Without
    a model every text is rejected. Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(text: str | None) -> tuple[str, float, bool]:
        known = shared.value
        if known is None or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        counts = trigram_counts(text)
        vector = _vector(counts, known.weights)
        similar = known.centroids @ vector / max(float(np.linalg.norm(vector)), 1e-12)
        best = int(similar.argmax())
        score = min(1.0, max(0.0, float(similar[best])))
        return known.languages[best], score, known.rejects(best, score, int(counts.sum()))

    def identify(batches):
        for batch in batches:
            lang, score, rejected = zip(*map(predict, batch.column(1).to_pylist())) if len(batch) else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())],
                ["id", "lang_pred", "score", "rejected"],
            )

    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType()),
    ])
    return docs.select(id_col, text_col).mapInArrow(identify, schema).withColumnRenamed("id", id_col)
