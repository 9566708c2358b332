"""The secret tagger against all tag sequences, and on forms it never saw. All
credentials here are made up for the tests."""

import itertools
import random

import numpy as np
import pytest

from tickstream.llm import secrets

LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"


def made_up_tagger(draw) -> secrets.SecretTagger:
    near = draw.normal(0, 0.7, (len(secrets.NEIGHBOURS), len(secrets.FEATURES), 3))
    near[len(near) // 2, 0, 0] += draw.uniform(0, 4)
    step = draw.normal(0, 1.5, (3, 3))
    step[secrets.OUTSIDE, secrets.INSIDE] = -1e4
    return secrets.SecretTagger(near, draw.normal(0, 0.5, (3, 3)), step)


def test_tags_equal_the_best_of_all_sequences():
    draw, words = np.random.default_rng(1), ["the", "a1b2c3", "token:", '"x', "2020", "Zz9Zz9Zz9Zz9Zz9Zz9", "end."]
    tagged = 0
    for _ in range(400):
        tagger = made_up_tagger(draw)
        text = draw.choice(words, draw.integers(1, 7)).tolist()
        scores = tagger.scores(*secrets._features(text))

        def total(tags):
            steps = sum(tagger.step[a, b] for a, b in zip(tags, tags[1:]))
            return sum(scores[i, tag] for i, tag in enumerate(tags)) + steps - 1e4 * (tags[0] == secrets.INSIDE)

        best = max(itertools.product(range(3), repeat=len(text)), key=total)
        assert total(tagger.tags(text)) == pytest.approx(total(best), abs=1e-3)
        tagged += any(best)
    assert 50 < tagged < 350


def test_no_clean_word_is_joined_to_a_secret(monkeypatch):
    """A tagged value too short to count takes its own words along, and no more."""
    tagger = made_up_tagger(np.random.default_rng(2))
    tags = [1, 0, 0, 1, 2, 0, 1]
    monkeypatch.setattr(secrets.SecretTagger, "tags", lambda self, words: tags)
    text = 'KEY="hunter2x99" and then ab c plain a1b2c3d4'
    assert [text[a:b] for a, b, _ in secrets.tagged_spans(text, tagger)] == ["hunter2x99", "a1b2c3d4"]


@pytest.fixture(scope="module")
def tagger(spark, sf001):
    return secrets.fit_tagger(spark.read.parquet(f"{sf001}/documents.parquet"))


#: Forms that the training never makes: what stands before the secret, and the secret.
UNSEEN = {
    "prefixed key": lambda draw: ("", "ghp_" + "".join(draw.choices(LETTERS, k=36))),
    "web token": lambda draw: ("", ".".join("eyJ" + "".join(draw.choices(LETTERS, k=k)) for k in (20, 60, 40))),
    "chat bot key": lambda draw: ("", "xoxb-" + "".join(draw.choices("0123456789", k=12)) + "-" + "".join(draw.choices(LETTERS, k=24))),
    "settings file": lambda draw: ("db_pass:", "".join(draw.choices(LETTERS, k=16))),
    "basic login": lambda draw: ("Authorization: Basic", "".join(draw.choices(LETTERS, k=22)) + "=="),
}


@pytest.mark.parametrize("form", UNSEEN)
def test_unseen_forms_are_found(tagger, form):
    draw, found, too_long = random.Random(3), 0, 0
    prose = lambda: " ".join("".join(draw.choices("aeioulmnrst", k=draw.randint(1, 9))) for _ in range(draw.randint(3, 30)))
    for _ in range(100):
        lead, secret = UNSEEN[form](draw)
        text = f"{prose()} {lead} {secret} {prose()}"
        start = text.index(secret)
        spans = secrets.tagged_spans(text, tagger)
        found += any(a == start and b >= start + len(secret) - 2 for a, b, _ in spans)
        too_long += sum(b - a for a, b, _ in spans) > len(secret)
    assert found >= 90 and too_long <= 5


def test_clean_documents_stay_clean(spark, sf001, tagger):
    texts = [r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    assert sum(bool(secrets.tagged_spans(t, tagger)) for t in texts if not secrets.pattern_spans(t)) <= len(texts) // 500
    odd = "On 2021-05-03 at 10:45 version 3.12.1 of IMG_2031.JPG cost $1,200.50, see https://example.org/a1b2/x9 or bob77@example.org."
    assert secrets.tagged_spans(odd, tagger) == []
