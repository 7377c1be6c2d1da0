"""Phrase mining against counting every phrase of every text."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from merchant_analytics.llm import collocations as collocation_module
from merchant_analytics.llm import queries
from merchant_analytics.llm.collocations import collocations, frequent_phrases

SCHEMA = "text string, lang string, score double, w string"


def all_phrases(rows):
    counts = defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            found = counts["und" if lang is None else lang]
            found[""] += len(words)
            for k in range(1, 6):
                found.update(" ".join(words[i : i + k]) for i in range(len(words) - k + 1))
    return counts


def best_phrases(rows, least, top, absorbed=100):
    result = []
    for lang, f in all_phrases(rows).items():
        n, some = f[""], {p: c for p, c in f.items() if " " in p and c >= least}
        scored = []
        for phrase, a in some.items():
            words = phrase.split(" ")
            cuts = []
            for k in range(1, len(words)):
                left, right = f[" ".join(words[:k])], f[" ".join(words[k:])]
                cuts.append((1000 * a * n // (left * right), k, left, right))
            inside = any(f" {phrase} " in f" {q} " and q != phrase and 100 * c >= absorbed * a for q, c in some.items())
            if not inside:
                score, _, left, right = min(cuts)
                scored.append((-score, -a, phrase.encode(), (phrase, a, left, right, n, score)))
        result += [(lang, i + 1, *row[-1]) for i, row in enumerate(sorted(scored)[:top])]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with phrases that repeat, and odd separators, letters and languages."""
    rng = random.Random(11)
    words = [*"abcdefgh", "Été", "STRASSE", "x\x00y", " ", "d'or", "\U0001f600"]
    glue = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\x0b", " ; ", "-"]
    phrases = ["in order to see", "New York City", "a b a b a b"]
    texts = [None, "", " \t", "...", "one"]
    for _ in range(250):
        text = ""
        for _ in range(rng.randrange(60)):
            text += (rng.choice(phrases) if rng.random() < 0.1 else rng.choice(words)) + rng.choice(glue)
        texts.append(text)
    return [(t, rng.choice(["en", "en", "fr", None, ""])) for t in texts * 2] + [("to be or not to be " * 3000, "en")]


def with_extras(spark, rows):
    return spark.createDataFrame([(*r, 1.0, "x") for r in rows], SCHEMA).repartition(4)


@pytest.mark.parametrize("least,share,slack", [(10, 0.3, 0.5), (10, 0.01, 5.0), (40, 1.0, 1.0)])
def test_equals_counting_everything(spark, rows, least, share, slack):
    found = collocations(with_extras(spark, rows), least, 150, sample_share=share, sample_slack=slack)
    assert sorted(map(tuple, found.collect())) == best_phrases(rows, least, 150)


def test_counts_of_several_texts_are_added_up(spark, rows, monkeypatch):
    monkeypatch.setattr(collocation_module, "SLICE_BYTES", 500)
    monkeypatch.setattr(collocation_module, "MOST_WAITING", 60)
    found = collocations(with_extras(spark, rows), 10, 150)
    assert sorted(map(tuple, found.collect())) == best_phrases(rows, 10, 150)


def test_nearly_covered_phrases_can_go_too(spark, rows):
    found = collocations(with_extras(spark, rows), 10, 50, absorbed=60)
    assert sorted(map(tuple, found.collect())) == best_phrases(rows, 10, 50, absorbed=60)


def test_a_full_filter_changes_no_count(spark, rows):
    docs = with_extras(spark, [(t, lang or "und") for t, lang in rows if t]).select("lang", "text")
    expected = {(lang, p): c for lang, f in all_phrases([(t, lang or "und") for t, lang in rows if t]).items() for p, c in f.items() if c >= 5 or not p}
    found = frequent_phrases(docs, 5, most_bits=64)
    assert {(r.lang, r.phrase): r["count"] for r in found.where("count >= 5 or phrase = ''").collect()} == expected


def test_phrases_that_share_a_hash_keep_their_counts(spark, rows, monkeypatch):
    monkeypatch.setattr(collocation_module, "SENT_BITS", 10)
    some = [(t, lang or "und") for t, lang in rows[:200] if t]
    expected = {(lang, p): c for lang, f in all_phrases(some).items() for p, c in f.items() if c >= 5 or not p}
    found = frequent_phrases(with_extras(spark, some).select("lang", "text"), 5, most_bits=1 << 10)
    assert {(r.lang, r.phrase): r["count"] for r in found.collect()} == expected


def test_no_texts(spark):
    assert collocations(with_extras(spark, [("a b", "en")]).limit(0)).collect() == []


def test_query_on_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = queries.document_collocations(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang").collect()
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == best_phrases([tuple(r) for r in docs], 100, 2000)
