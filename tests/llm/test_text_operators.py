"""Text operators against brute force on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from merchant_analytics.llm import backoff_model, language_id, licenses, mixing, packing, page_text, quality, simhash, token_store
from merchant_analytics.llm.components import components
from merchant_analytics.llm.shared import stored
from merchant_analytics.llm.token_ids import TextEncoder, default_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, w string"
WORD = "[^\x20\x09-\x0d]+"

# Made-up texts: regular, empty, null, repeated, near copies and odd characters.
LONG = " ".join(f"word{i % 97} of the tale{i}" for i in range(400))
TEXTS = [
    LONG,
    LONG.replace("tale7 ", "tail7 "),
    None,
    "",
    " \t\n",
    "!!! 123 ???",
    "One",
    "One",
    "a b c d e f g h x a b c d e f g h y a b c d e f g h",
    "Same line here.\nother\nSame line here.\n\n \n",
    "Don't STOP now\u0085 it's ２ 12 été <|endoftext|> fin\x1cal \U0001f600!",
    "Released under the MIT License. mit license, Apache\nLicense",
    "Über die Straße und der Wald " * 30,
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, f"s{i % 2}", None, 1.0, "x") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def real(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def ids_of(text):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids, 2]


def crc(ids):
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def test_stored_tokens_read_back(spark, docs, real, scratch):
    rows = docs.select("doc_id", "text").union(real.select(F.col("doc_id") + 100, "text"))
    path = os.path.join(scratch, "tokens")
    token_store.write_tokens(rows, path, shard_tokens=3000)
    got = sorted(token_store.read_tokens(spark, path).collect())
    start = 0
    for r, (doc_id, text) in zip(got, sorted(rows.collect(), key=lambda r: r[0]), strict=True):
        ids = ids_of(text)
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32, r.ids) == (doc_id, start, len(ids), crc(ids), ids)
        start += len(ids)


def test_wavelet_matrix_lookups():
    ids = np.random.default_rng(1).integers(0, 50, 1500)
    matrix = token_store.WaveletMatrix.from_bytes(token_store.WaveletMatrix.build(ids).to_bytes())
    assert matrix.ids().tolist() == ids.tolist()
    for at in (0, 7, 8, 511, 512, 1499):
        assert matrix.access(at) == ids[at]
        assert matrix.rank(3, at) == (ids[:at] == 3).sum()
    places = np.flatnonzero(ids == 9)
    assert [matrix.select(9, i) for i in range(matrix.rank(9))] == places.tolist()
    assert matrix.rank(1000) == 0 and token_store.WaveletMatrix.from_bytes(token_store.WaveletMatrix.build(ids[:0]).to_bytes()).n == 0


def test_packing_covers_every_token_once(docs):
    pieces = packing.pack(docs, length=256).collect()
    place = 0
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.sequence_id * 256 + p.offset == place
        place += p.length
        ids = ids_of(TEXTS[p.doc_id])
        assert p.doc_tokens == len(ids) and p.ids_crc32 == crc(ids[p.start : p.start + p.length])
    assert place == sum(len(ids_of(t)) for t in TEXTS)


def brute_fingerprint(text):
    words = re.findall(WORD, lower(text))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints):
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and root[a] < root[b]:
                    root[b] = root[a]
                    changed = True
    return root


def test_near_duplicates(docs, real):
    rows = docs.select("doc_id", "text").union(real.select(F.col("doc_id") + 100, "text"))
    prints = {r.doc_id: brute_fingerprint(r.text) for r in rows.collect()}
    expected = brute_components(prints)
    got = simhash.near_duplicates(rows).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == expected
    kept = simhash.keep_one_each(rows)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_chains_of_links_and_crowded_keys(spark):
    """Fingerprints in steps of 3 bits connect over long chains; a crowd under one key stays connected."""
    chain = [0]
    for i in range(20):
        chain.append(chain[-1] ^ (0b111 << 3 * i))
    crowd = [(0xABCD << 48) | (1 << i) | (1 << j) for i in range(12) for j in range(i)]
    signed = [x - 2**64 if x >= 2**63 else x for x in {*chain, *crowd}]
    links = simhash.near_links(spark.createDataFrame([(x,) for x in signed], "fingerprint long"))
    root = {r.node % 2**64: r.root % 2**64 for r in components(links).collect()}
    brute = brute_components({x % 2**64: x % 2**64 for x in signed})
    group = defaultdict(set)
    for x, r in brute.items():
        group[r].add(x)
    for members in group.values():
        assert len({root.get(x, x) for x in members}) == 1


def likelihoods(texts, train, number, strength=(100.0, 10.0)):
    """Scores by the formula, word by word: known words, add-one score and the model's."""
    words = [[*re.findall(WORD, lower(t)), ""] for t in texts]
    learned = [w for w, t in zip(words, train) if t]
    of_word = Counter(w for t in learned for w in t)
    symbols = [[number(w) for w in t] for t in learned]
    grams = Counter(tuple(t[i : i + n]) for t in symbols for n in (1, 2, 3) for i in range(len(t) - n + 1))
    n, once = sum(of_word.values()), sum(c == 1 for c in of_word.values())
    unseen = (once + 1) / (n + 2)

    def probability(gram):
        if len(gram) == 1:
            return (1 - unseen) * grams[gram] / n
        s = strength[len(gram) - 2]
        return (grams[gram] + s * probability(gram[1:])) / (grams[gram[:-1]] + s)

    for text in words:
        score, before = 0.0, ()
        for w in text:
            gram = (*before[-2:], number(w))
            # A pair never seen is no context, as nothing followed it; after an unseen word there is none at all.
            if len(gram) == 3 and not grams[gram[:-1]]:
                gram = gram[1:]
            score += math.log10(probability(gram) * of_word[w] / grams[gram[-1:]]) if of_word[w] else weight(gram[:-1], grams, strength) + math.log10(unseen)
            before = gram if of_word[w] else ()
        yield sum(w in of_word for w in text), sum(math.log10((of_word[w] + 1) / (n + len(of_word) + 1)) for w in text), score


def weight(context, grams, strength):
    """What it costs to leave a context for the empty one."""
    return sum(math.log10(strength[n - 1] / (grams[context[-n:]] + strength[n - 1])) for n in range(1, len(context) + 1))


@pytest.mark.parametrize("own_number", [1e-6, 0.01, 1])
def test_likelihoods(docs, own_number):
    """However few words have a number of their own, even if all share classes."""
    train = [i not in (1, 8) for i in range(len(TEXTS))]
    vocabulary = backoff_model.learn_vocabulary(docs.where("doc_id not in (1, 8)").select("text"), own_number)
    number = lambda w: vocabulary.number(w.encode()) if w else backoff_model.END
    expected = list(likelihoods(TEXTS, train, number))
    got = {r.doc_id: r for r in backoff_model.score(docs, F.expr("doc_id not in (1, 8)"), own_number).collect()}
    for i, (text, (known, base, score)) in enumerate(zip(TEXTS, expected)):
        assert (got[i].n_tokens, got[i].n_known) == (len(re.findall(WORD, lower(text))) + 1, known)
        assert got[i].base_score == pytest.approx(base)
        assert got[i].score == pytest.approx(score)


def test_sequences_count_over_all_blocks_however_small_their_share(spark, monkeypatch):
    """Two rare words, each text in a block of its own: the pair is likelier where another text has it too."""
    monkeypatch.setattr(backoff_model, "BLOCK", 10)
    # Made-up texts: the same words throughout, and a pair of rare words in two of them.
    common = [(i, " ".join(f"w{(i * j) % 50}" for j in range(1, 100))) for i in range(40)]
    rows = [*common, (100, "rare pair"), (101, "rare pair"), (102, "pair rare")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.score for r in backoff_model.score(frame, F.col("doc_id") != 101).collect()}
    vocabulary = backoff_model.learn_vocabulary(frame.where("doc_id <> 101").select("text"))
    number = lambda w: vocabulary.number(w.encode()) if w else backoff_model.END
    expected = likelihoods([t for _, t in rows], [i != 101 for i, _ in rows], number)
    assert got == pytest.approx({i: e[2] for (i, _), e in zip(rows, expected)})
    assert got[101] == pytest.approx(got[100])


def test_probabilities_add_up_after_every_state():
    # Numbers 1 to 4, of which 1 ends a text; one more word, seen once, is in no sequence here.
    vocabulary = backoff_model.Vocabulary({}, np.zeros(0), 100, 5, 1)
    key = lambda *words: sum(w << backoff_model.BITS * i for i, w in enumerate(reversed(words)))
    singles, pairs, triples = np.array([1, 2, 3, 4]), np.array([key(2, 1), key(2, 3), key(3, 2), key(4, 4)]), np.array([key(2, 3, 2), key(3, 2, 1)])
    counts = [np.array([10, 50, 30, 9]), np.array([30, 20, 30, 9]), np.array([20, 30])]
    made = backoff_model.build_automaton(singles, pairs, triples, counts, vocabulary, (3.0, 2.0))
    rest = (1 - vocabulary.unseen) / 100
    for state, whole in ((0, None), (2, 50), (3, 30), (4, 9), (6, 20), (7, 30)):
        to_root, s = 0.0, state
        while s:
            to_root, s = to_root + made.back[s], made.fail[s]
        total = sum(10 ** made.step(state, word)[1] for word in range(5)) + 10**to_root * rest
        assert total == pytest.approx(1)


def test_reading_all_places_at_once_is_reading_word_by_word():
    # Made-up texts of few words, so that many sequences repeat; some were in no training text.  1 ends a text.
    draw = np.random.default_rng(7)
    numbers = draw.integers(1, 9, 3000)
    numbers[-1] = 1
    learned = np.arange(3000) < 600
    pairs, triples = (backoff_model.distinct(keys, learned[at]) for keys, at in backoff_model.sequence_keys(numbers))
    singles = np.arange(1, 9)
    ones = np.bincount(numbers[learned], minlength=9)[1:]
    vocabulary = backoff_model.Vocabulary({}, np.zeros(0), 600, 8, 1)
    made = backoff_model.build_automaton(singles, pairs[0], triples[0], [ones, pairs[1], triples[1]], vocabulary, (3.0, 2.0))
    # Words by their places; the last place is that of words never seen.
    words = np.where(draw.random(3000) < 0.1, 8, numbers - 1)
    state, expected = 0, []
    for word in words:
        (state,), (log,) = made.step(state, word)
        expected.append(log)
    assert made.read(words) == pytest.approx(np.array(expected))


def test_words_are_split_at_ascii_white_space_only():
    # Made-up texts: other white space, bytes that are no UTF-8, and texts without a word.
    texts = [b"", b" \t\n", b"One", b"  two\x0b\x0cWORDS \r\n", "no\u00a0break \u2003 \u00c4\x1c\x00\x85".encode(), b"\xff\xc0 A\xe2\x82 b", b""]
    sizes, words = backoff_model.split_words(pa.array(texts, pa.binary()))
    expected = [[*text.lower().split(), b""] for text in texts]
    assert sizes.tolist() == [len(x) for x in expected]
    assert words.view(pa.binary()).to_pylist() == [w for x in expected for w in x]


def test_language_of_held_out_texts(real, docs):
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    predict = language_id.predictor(language_id.learn(real.where(~held_out)))
    rows = real.where(held_out & (F.length("text") > 100)).select("lang", predict(F.col("text")).alias("p")).collect()
    assert sum(r.lang == r.p.lang for r in rows) >= 0.95 * len(rows)
    odd = {r.doc_id: r.p for r in docs.select("doc_id", predict(F.col("text")).alias("p")).collect()}
    assert [odd[i].lang for i in (2, 3, 4, 5)] == ["und"] * 4
    assert all(0 <= p.score <= 1 for p in odd.values())


def test_texts_of_an_unlearned_language_go(spark, real):
    prototypes = language_id.learn(real)
    words = "мы вчера долго говорили о новой книге которую написал старый учитель из маленького города на берегу реки".split()
    # Made-up texts from Russian words.
    foreign = [(i, " ".join(words[(i * j + j * j) % len(words)] for j in range(1, 10 + i)), None) for i in range(1, 300)]
    assert language_id.keep_identified(spark.createDataFrame(foreign, "doc_id long, text string, lang string"), prototypes).count() == 0
    clean = real.where(F.length("text") > 100)
    assert language_id.keep_identified(clean, prototypes).count() >= 0.97 * clean.count()


def test_licenses(docs):
    got = {r.doc_id: r for r in licenses.scan(docs).collect()}
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    for i, text in enumerate(TEXTS):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text))
        places = [(k, label) for p, label in phrases.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        r = got[i]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_notice_with_changed_words_is_found(spark):
    notice = "x y z Permission is hereby granted, free of charge, to any fine person obtaining a copy of this software and associated documentation files ok"
    row = licenses.scan(spark.createDataFrame([(1, notice)], "doc_id long, text string")).first()
    assert (row.labels, row.n_base) == ("mit", 0) and row.spans[0]["first"] == 3


def test_quality_figures(docs):
    got = {r.doc_id: r for r in quality.assess(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(WORD, text or "")
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)
        )
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.kept and r.base_failed)


@pytest.mark.parametrize("count", [1, 40])
def test_quality_keeps_texts_of_rare_languages(spark, real, count):
    # Made-up Polish sentences in another order for each text.
    words = "wczoraj rano poszedłem do lasu nad rzeką żeby zebrać grzyby ale padał deszcz więc wróciłem domu gdzie czekała na mnie gorąca herbata oraz stary przyjaciel z miasta".split()
    rng = random.Random(1)
    texts = [" ".join(rng.choice(words) for _ in range(120)) + "." for _ in range(count)]
    rows = real.select("doc_id", "text", "lang")
    # So many other documents that a single one is too few for a reference.
    rows = rows.unionByName(rows).unionByName(rows).unionByName(rows).unionByName(rows).unionByName(rows).unionByName(rows).unionByName(rows)
    polish = spark.createDataFrame([(10**9 + i, t, "pl") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = quality.keep_good(rows.unionByName(polish)).where("lang = 'pl'")
    assert kept.count() == count


def test_quality_keeps_good_and_drops_junk(real):
    rows = real.where(F.length("text") > 400)
    shouted = rows.select(F.col("doc_id") + 10**6, F.upper("text").alias("text"), "lang", "source", "n_chars")  # made-up junk
    kept = [r.doc_id for r in quality.keep_good(rows.union(shouted.limit(10))).collect()]
    assert len([i for i in kept if i < 10**6]) > 0.75 * rows.count()
    assert not [i for i in kept if i >= 10**6]


def test_texts_without_common_words_are_rejected(spark):
    rows = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    good = quality.assess(rows).where("kept and n_words >= 150").select("doc_id")
    clean = rows.join(good, "doc_id")
    # Made-up junk: good texts whose common words are swapped for others of the same letters.
    swapped = clean.limit(20).select(F.col("doc_id") + 10**9, F.regexp_replace("text", rf"(?<!\S)({'|'.join(quality.COMMON_WORDS)})(?!\S)", "$1$1"), "lang")
    kept = [r.doc_id for r in quality.keep_good(rows.union(swapped)).collect()]
    assert not [i for i in kept if i >= 10**9]
    assert len(set(kept) & {r.doc_id for r in good.collect()}) >= 0.98 * good.count()


def test_mix_meets_target_weights(spark):
    rows = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    counts = {r["source"]: r["count"] for r in mixing.mix(rows, {"small": 1, "large": 1}).groupBy("source").count().collect()}
    assert counts["small"] == pytest.approx(10000, rel=0.05) and counts["large"] == pytest.approx(10000, rel=0.05)


def test_poisson_counts_have_their_mean_and_variance(spark):
    rows = spark.range(20000)
    for mean in (0.3, 5.0, 100.0):
        r = rows.select(mixing.poisson_count(F.lit(mean), F.col("id")).alias("n")).agg(F.avg("n").alias("m"), F.variance("n").alias("v")).first()
        assert r.m == pytest.approx(mean, rel=0.05) and r.v == pytest.approx(mean, rel=0.08)


def test_no_rows(empty, spark, scratch):
    path = os.path.join(scratch, "no-tokens")
    token_store.write_tokens(empty, path)
    predict = language_id.predictor(language_id.learn(empty))
    results = [token_store.read_tokens(spark, path), packing.pack(empty), simhash.near_duplicates(empty), simhash.keep_one_each(empty), backoff_model.score(empty, F.lit(True)), licenses.scan(empty), quality.assess(empty), quality.keep_good(empty), mixing.mix(empty), empty.select(predict(F.col("text")))]
    assert [r.count() for r in results] == [0] * len(results)


def test_large_ids_stay_exact_beside_null_ids(spark, scratch):
    large = [2**60 + 1, 2**60 + 3]
    rows = spark.createDataFrame([(i, f"text of {i}") for i in (None, *large)], "doc_id long, text string").coalesce(1)
    path = os.path.join(scratch, "large-ids")
    token_store.write_tokens(rows, path)
    pages = page_text.extract(rows.select(F.col("doc_id").alias("page_id"), F.lit("http://h/").alias("url"), F.col("text").alias("html")))
    found = [token_store.read_tokens(spark, path), packing.pack(rows), simhash.near_duplicates(rows), backoff_model.score(rows, F.lit(True)), pages]
    for result in found:
        assert {r[0] for r in result.collect()} == {None, *large}


def test_mixing_draws_anew_for_every_row_without_an_id(spark):
    rows = spark.range(2000).select(F.lit(None).cast("long").alias("doc_id"), F.format_string("text %05d", "id").alias("text"), F.when(F.col("id") % 4 == 0, "a").otherwise("b").alias("source"))
    counts = {r["source"]: r["count"] for r in mixing.mix(rows, {"a": 1, "b": 1}).groupBy("source").count().collect()}
    assert counts["a"] == pytest.approx(1000, rel=0.15) and counts["b"] == pytest.approx(1000, rel=0.15)


def test_texts_are_encoded_as_a_whole_would_be():
    from tokenizers import Tokenizer

    with open(default_tokenizer(), encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    # Made-up texts of letters, marks and odd characters.
    parts = [*"aBs tTé ÉßÿÄ''.,!-_&$<|>\n\t 1２9İΣς\u0301\u200d \u0085’“”…日яЖ\x1c\xadµª😀", "'s", "'LL ", "the ", "<|endoftext|>", "a,b", "x.'s "]
    rng = random.Random(4)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(5000)]
    whole = Tokenizer.from_file(default_tokenizer()).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(x, encoder.dtype).tolist() for x in encoder.encode(texts)] == [e.ids for e in whole]


def test_stages_keep_all_columns(docs):
    for stage in (simhash.keep_one_each, quality.keep_good, mixing.mix, lambda d: language_id.keep_identified(d, language_id.learn(d))):
        assert stage(docs).columns == docs.columns
    assert stored(docs, "copy").count() == len(TEXTS)
