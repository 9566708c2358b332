"""Runnable jobs: each applies one operator to a landed table and returns its
whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm import (
    bpe,
    embeddings,
    exact,
    language,
    merkle,
    packing,
    phrases,
    scoring,
    secrets,
    sharding,
    simhash,
    urls,
)

SHARD_BYTES = 64 << 20
WINDOW = 2048
#: Host, path and verdict of each address rule.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, none above 64 MB of text."""
    return sharding.assign_shards(_documents(spark, tables_dir), SHARD_BYTES)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of up to 2048 tokens, with the
    checksum of each piece's token ids."""
    packed = packing.pack_documents(_documents(spark, tables_dir), bpe.default_tokenizer(), WINDOW)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def tokenize_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = bpe.encode_documents(_documents(spark, tables_dir), bpe.default_tokenizer())
    decoded = bpe.decode_documents(encoded, bpe.default_tokenizer())
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.98 within a label."""
    return embeddings.near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), 0.98)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each document's words are predicted from both sides."""
    docs = _documents(spark, tables_dir)
    words = scoring.count_words(docs)
    return scoring.score_documents(docs, scoring.fit_window_model(docs, words=words), words=words)


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of the pattern matches,
    and all spans as ``kind:start:end``."""
    docs = _documents(spark, tables_dir)
    found = secrets.find_secrets(docs, secrets.fit_tagger(docs))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"] != "tagged")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups: fingerprints of 3-word shingles within 2 bits."""
    return simhash.near_duplicates(_documents(spark, tables_dir), shingle_words=3, max_bits=2)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts; the largest id of each stays."""
    return exact.exact_duplicates(_documents(spark, tables_dir))


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents
    outside the held-out fifth."""
    docs = _documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language.identify_languages(docs, language.fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2000 strongest phrases of two to five words."""
    return phrases.mine_phrases(_documents(spark, tables_dir), least=100, per_lang=2000)


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest and proof of every document under one root, and whether the root
    still follows once the text of a third of the documents was put in lower
    case."""
    lowered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, phrases.ascii_lower(F.col("text"))).otherwise(F.col("text"))
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaves = _documents(spark, tables_dir).select(
        "doc_id", "lang", merkle.leaf_digest([*fields, "text"]).alias("leaf"),
        merkle.leaf_digest([*fields, lowered]).alias("found_leaf"),
    )
    proofs = merkle.merkle_proofs(leaves, "lang", "doc_id")
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    folded = merkle.fold(F.col("found_leaf"), F.col("proof"))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep by their addresses: by rule, else by what their words
    resemble."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return urls.judge_urls(pages, URL_RULES, urls.fit_url_model(pages))
