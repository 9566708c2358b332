"""Prepares a document collection for training a language model.

Stages run in order, each on what the one before it kept: documents in no known
language go, of equal and of nearly equal texts one stays, secrets are blacked
out, and the rest is packed into training sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm import bpe, exact, language, packing, secrets, simhash
from tickstream.session import written


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def _keep(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps. It gets ``row`` and ``text`` of
    all rows and returns the ``row`` of those that stay. No two rows share a
    ``row``, and every pass sees it alike: the id, and the row's file and place
    in it. A table that is not just read from Parquet files is written first."""
    name = _free_name(docs, "row_key")
    key = F.struct("doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    keyed = None
    if docs._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation":
        try:
            keyed = docs.withColumn(name, key)
        except AnalysisException:
            pass
    if keyed is None:
        keyed = written(docs, "corpus-rows").withColumn(name, key)
    file, place = _free_name(docs, "kept_file"), _free_name(docs, "kept_place")
    kept = judge(keyed.select(F.col(name).alias("row"), "text"))
    kept = kept.select(F.col("row.file").alias(file), F.col("row.place").alias(place))
    same = (F.col(name)["file"] == F.col(file)) & (F.col(name)["place"] == F.col(place))
    return keyed.join(kept, same, "left_semi").drop(name)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are too far from every language, have no letter, or
    no text. Languages are learned from the labelled documents; if there are
    none, only documents without a letter go."""
    model = language.fit_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _keep(docs, lambda rows: language.identify_languages(rows, model, id_col="row").where("NOT rejected"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts the one with the largest id stays, and one
    row of those that share it."""
    return _keep(docs, lambda rows: exact.exact_duplicates(rows, id_col="row").where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by near-equal fingerprints the one with the least id
    stays, and one row of those that share it. One without an id stays only if
    none has one."""

    def firsts(rows: DataFrame) -> DataFrame:
        ordered = rows.select(F.struct(F.isnull("row.doc_id").alias("no_id"), "row").alias("order"), "text")
        groups = simhash.near_duplicates(ordered, shingle_words=3, max_bits=2, id_col="order")
        return groups.where("order = component_id").select("order.row")

    return _keep(docs, firsts)


def black_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces every secret by a mark and corrects ``n_chars``, if there is one.
    Null texts stay null; rows are neither dropped nor merged."""
    clean = secrets.redact_secrets(docs, secrets.fit_tagger(docs))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of up to 2048 ids, filled with related documents. Null and
    empty texts give an end mark only; repeated rows are packed each."""
    return packing.pack_documents(docs, bpe.default_tokenizer(), window=2048)


STAGES = [
    ("language", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secrets", black_out_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each is written before the
    next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
