"""Manifests, phrases and address filters against plain Python. All texts and
addresses are made up."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickstream.llm import jobs, merkle, phrases, urls

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = [None if v is None else str(v) for v in row]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def tree_over(nodes):
    """The root over ``nodes`` and, for each, the siblings at every level."""
    proofs = [[] for _ in nodes]
    level, members = list(nodes), [[i] for i in range(len(nodes))]
    while len(level) > 1:
        above, above_members = [], []
        for start in range(0, len(level), 8):
            run = level[start : start + 8]
            for at in range(len(run)):
                for leaf in members[start + at]:
                    proofs[leaf].append(("".join(run[:at]), "".join(run[at + 1 :])))
            above.append(digest(*run))
            above_members.append(sum(members[start : start + 8], []))
        level, members = above, above_members
    return level[0], proofs


def expected_manifest(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for name in names:
        ordered = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of((r[0], r[3], r[2], r[4], r[1]))))
        leaves = [leaf_of((r[0], r[3], r[2], r[4], r[1])) for r in ordered]
        trees.append((ordered, leaves, *tree_over(leaves)))
    root, crowns = tree_over([t[2] for t in trees])
    found = []
    for (ordered, leaves, subroot, proofs), crown in zip(trees, crowns):
        for row, leaf, proof in zip(ordered, leaves, proofs):
            found.append((row[0], leaf, subroot, root, digest(*[a + b for a, b in proof + crown])))
    return sorted(found, key=str)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9}, {None: 1, "en": 1}, {None: 3, "de": 600, "en": 65, "x": 1, "é": 8, "~": 64}])
def test_manifest_equals_a_tree_built_by_hand(spark, tmp_path, sizes):
    rng = random.Random(3)
    rows = [
        (rng.choice([None, rng.randrange(10**6)]), rng.choice([None, "", f"Ähm {i}", "same"]), lang, rng.choice([None, "web"]), i % 3)
        for lang, n in sizes.items() for i in range(n)
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.dataset_manifest(spark, str(tmp_path)).collect()
    assert sorted([tuple(r)[:5] for r in found], key=str) == expected_manifest(rows)
    for row in found:
        assert row.verified == (row.folded_root == row.root)


def test_only_changed_rows_fail(spark, tmp_path):
    rows = [(i, "Big" if i % 2 else "small", "en", None, None) for i in range(200)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.verified for r in jobs.dataset_manifest(spark, str(tmp_path)).collect()}
    third = {r.id for r in spark.range(200).where("crc32(CAST(id AS STRING)) % 3 = 0").collect()}
    assert found == {i: not (i % 2 and i in third) for i in range(200)}


def test_proofs_keep_other_columns_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a", "x", 5), (2, "a", "y", 6)], "id long, kind string, root string, place int")
    rows = rows.withColumn("leaf", merkle.leaf_digest(["id", "kind"]))
    found = merkle.merkle_proofs(rows, "kind", "id")
    assert [r.place for r in found.orderBy("id").collect()] == [5, 6]
    assert found.where(merkle.fold(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 2
    assert merkle.merkle_proofs(rows.limit(0), "kind", "id").count() == 0


def expected_phrases(rows, least, per_lang):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least}
        ranked = []
        for phrase, a in frequent.items():
            if len(phrase) == 1:
                continue
            inside = any(
                len(q) > len(phrase) and b >= a and any(q[i : i + len(phrase)] == phrase for i in range(len(q)))
                for q, b in frequent.items()
            )
            cuts = [(1000 * a * totals[lang] // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            if not inside:
                ranked.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:per_lang], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def test_phrases_equal_brute_force(spark, monkeypatch):
    """With small blocks, several partitions and tight summaries."""
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(phrases, "PARTITION_BYTES", 9000)
    monkeypatch.setattr(phrases, "ROOM", 1)
    rng = random.Random(11)
    vocabulary = ["the", "The", "of", "São", "Paulo", "new", "york", "é", "x\u00a0y", "a\x00b"]
    texts = []
    for i in range(400):
        words = [vocabulary[min(int(rng.expovariate(0.4)), 9)] for _ in range(rng.randrange(60))]
        texts.append(("".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ", "]) for w in words), rng.choice([None, "en", "en", "und"])))
    texts += [(None, "en"), ("", None), ("good night moon " * 900, "fr"), ("one,", "xx")]
    docs = spark.createDataFrame(texts, "text string, lang string").withColumn("phrase", F.lit(1)).repartition(3)
    found = sorted(tuple(r) for r in phrases.mine_phrases(docs, least=20, per_lang=50).collect())
    assert found == expected_phrases(texts, 20, 50)
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(1)
    keys = np.concatenate([rng.integers(0, 1 << 32, 400_000), np.repeat(np.arange(50), 1000)]).astype(np.uint32)
    rng.shuffle(keys)
    summary = phrases.MisraGries(len(keys), 1000)
    summary.capacity = len(keys) // 1000 + 1
    for part in np.array_split(keys, 40):
        summary.add(*np.unique(part, return_counts=True))
        summary._merge()
    assert summary.lost > 0 and set(range(50)) <= set(summary.frequent().tolist())


def test_names_are_cut_into_words():
    model = urls.UrlModel({w: -5.0 for w in ("best", "casino", "bets", "free")} | {"bet": -9.0}, -10.0, {"casino": 3.0}, -1.0)
    assert model.tokens("www.bestcasino9.com", "/Free-bets/") == ["www", "best", "casino", "com", "free", "bets"]
    assert model.split("alphabet") == ["alphabet"] and model.split("") == []
    assert model.score("casino.com", "") == 2.0


def test_rules_come_first_and_unwanted_names_go(spark):
    clean = [f"https://www.{a}{b}.com/en/{i}" for i in range(40) for a in ("river", "stone", "garden") for b in ("house", "path")]
    bad = [f"http://{a}{b}.com/{i}" for i in range(3) for a in ("free", "best") for b in ("casino", "pills", "poker")]
    pages = spark.createDataFrame([(i, u, "<p>Rivers, stones</p>") for i, u in enumerate(clean + bad)], "page_id long, url string, html string")
    model = urls.fit_url_model(pages)
    tests = {
        "https://M.RiverHouse.com/Free": ("m.riverhouse.com", "/Free", None, "allow"),
        "http://onlinecasinobonus.com?x": ("onlinecasinobonus.com", "", None, "block"),
        "http://www.bestpoker.org/fr/1#a": ("www.bestpoker.org", "/fr/1", "org/fr/", "allow"),
        "http://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://anexample.net/en/1": ("anexample.net", "/en/1", "net/", "block"),
        "http://stonepath.net": ("stonepath.net", "", None, "allow"),
        "casino.com/x": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "x://é\nb/c\nd": ("é\nb", "/c\nd", None, "allow"),
    }
    rows = spark.createDataFrame([(url, "clash") for url in tests], "url string, host string")
    found = urls.judge_urls(rows, jobs.URL_RULES, model, id_col="url").collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == tests
    assert urls.judge_urls(pages.limit(0), (), urls.fit_url_model(pages.limit(0))).count() == 0
