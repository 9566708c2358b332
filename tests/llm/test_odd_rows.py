"""Every operator on empty tables and on rows that real tables hold now and then."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickstream.llm import bpe, embeddings, exact, language, packing, quotes, scoring, secrets, sharding, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, weight string, tokens int"
TEXTS = [None, "", " \n\t ", "a", "a", "long " * 30_000, "x" * 50_000, "$$$ 123", "the cat sat on the mat " * 5, None]


def rows(spark, texts):
    data = [(i or None, t, "en" if t else None, None, None, "clash", "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(data + data[:2], SCHEMA) if data else spark.createDataFrame([], SCHEMA)


def tokenize(docs):
    return bpe.decode_documents(bpe.encode_documents(docs, bpe.default_tokenizer()), bpe.default_tokenizer())


OPERATORS = {
    "sharding": lambda d: sharding.assign_shards(d, 1000),
    "tokenize": tokenize,
    "scoring": lambda d: scoring.score_documents(d, scoring.fit_window_model(d)),
    "secrets": lambda d: secrets.find_secrets(d, secrets.fit_tagger(d)),
    "simhash": simhash.near_duplicates,
    "exact": exact.exact_duplicates,
    "language": lambda d: language.identify_languages(d, language.fit_languages(d)),
}


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize("texts", [TEXTS, [], [None]], ids=["odd", "empty", "nothing"])
def test_one_row_for_each_row(spark, name, texts):
    docs = rows(spark, texts)
    found = OPERATORS[name](docs)
    assert Counter(r.doc_id for r in found.collect()) == Counter(r.doc_id for r in docs.collect())


@pytest.mark.parametrize("texts", [TEXTS, []], ids=["odd", "empty"])
def test_packing_keeps_every_token(spark, texts):
    docs = rows(spark, texts)
    packed = packing.pack_documents(docs, bpe.default_tokenizer(), window=64, index_tokens=500)
    sums = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("whole")).collect()
    copies = {r.doc_id: r["count"] for r in docs.groupBy("doc_id").count().collect()}
    assert {r.doc_id: r.n for r in sums} == {r.doc_id: r.whole * copies[r.doc_id] for r in sums}
    assert len(sums) == len(copies)


def test_vectors_without_a_direction_link_with_nothing(spark):
    one = [1.0, 0.0]
    nan, inf = float("nan"), float("inf")
    data = [(0, one, 1), (1, one, 1), (2, one, None), (3, None, 1), (4, [0.0, 0.0], 1), (5, [nan, 1.0], 1),
            (6, [inf, 1.0], 1), (7, [1.0, None], 1), (8, [], 1), (9, [1.0], 1), (10, [3.0, 0.0], 1), (11, one, 2), (None, one, 1)]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicate_vectors(vectors).collect()}
    assert found == {i: (2, 0) if i in (0, 1, 10) else (0, i) for i in [*range(12), None]}
    assert embeddings.near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_messages(spark):
    schema = "message_id long, role string, text string"
    messages = spark.createDataFrame([(1, None, None), (None, "a", "x"), (2, "b", "> "), (3, "b", ">>> x\n> y")], schema)
    found = quotes.link_quotes(messages).collect()
    assert [(r.conversation_id, r.message_id, r.reply_to, r.text) for r in found] == [
        (1, 1, None, ""), (2, 2, None, ""), (3, 3, None, "")
    ]
    assert quotes.link_quotes(messages.limit(0)).count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
@pytest.mark.parametrize("texts", [TEXTS, []], ids=["odd", "empty"])
def test_stages(spark, name, stage, texts):
    docs = rows(spark, texts)
    kept = stage(spark, docs, "")
    if name != corpus_pipeline.STAGES[-1][0]:
        assert kept.columns == docs.columns
    assert kept.count() <= docs.count() or name == "packing"


def test_documents_without_an_id_stay(spark):
    texts = ["the cat sat on the mat", "a dog lay in the sun", "two birds sang all day long"]
    docs = rows(spark, texts).distinct()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert sorted(r.text for r in stage(spark, docs, "").collect()) == sorted(texts), name


@pytest.mark.parametrize("shared_id", [None, 5])
def test_rows_that_share_an_id_are_judged_each(spark, shared_id):
    one, two = "the cat sat on the mat and slept", "two birds sang all day long in the tree"
    data = [(shared_id, t, "en", None, None, None, None, None) for t in (one, one, two, "$$$ 123")]
    docs = spark.createDataFrame(data, SCHEMA)
    stages = dict(corpus_pipeline.STAGES)
    assert sorted(r.text for r in stages["language"](spark, docs, "").collect()) == [one, one, two]
    for name in ("exact_dedup", "near_dedup"):
        assert sorted(r.text for r in stages[name](spark, docs, "").collect()) == ["$$$ 123", one, two], name


def test_tagged_words_give_way_to_pattern_matches(monkeypatch):
    """Made-up spans."""
    matches = [(10, 40, "hex"), (12, 20, "assign"), (50, 60, "assign")]
    monkeypatch.setattr(secrets, "pattern_spans", lambda text: matches)
    tagged = [(0, 10, "tagged"), (5, 11, "tagged"), (25, 30, "tagged"), (40, 50, "tagged"), (59, 70, "tagged")]
    monkeypatch.setattr(secrets, "tagged_spans", lambda text, tagger: tagged)
    assert secrets._all_spans("", object()) == sorted([*matches, tagged[0], tagged[3]])


def test_stages_take_any_column_names(spark):
    one, two = "the cat sat on the mat and slept", "two birds sang all day long in the tree"
    data = [(i, t, "en", 1, 2, 3, 4, 5) for i, t in enumerate((one, one, two))]
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string, kept_file int, kept_place int, row_key int, `row` int, `order` int")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and {tuple(r)[3:] for r in kept.collect()} == {(1, 2, 3, 4, 5)}, name
