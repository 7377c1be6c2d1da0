"""Score texts with a word n-gram model run as a weighted backoff automaton.

The texts are read in blocks.  A block hands over each of its different
sequences of up to three words once, with how often it stands in the block's
training texts, and gets back how often it stands in all of them.  From these
counts it builds an automaton of all it will read: a state stands for the last
words read, an arc for a next word, and a failure arc leads to the state of one
word less at the price of its backoff weight.  No sequence is too rare to
count, and no task ever holds the model of the whole corpus.

To keep the exchange small, words are numbered.  Every word with a
millionth of all training words has a so there can't be more
than a million of them; the others share classes.  Sequences count by
number, and a word's share of its class counts exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchant_analytics.llm.shared import id_number, id_text, stored

#: Number of the end of a text.
END = 1
#: Bits of a number, so that three fit into one key.
BITS = 21
MASK = (1 << BITS) - 1
#: First number of a class, and how many classes there are.
SHARED = 1 << 20
CLASSES = 1 << 18
#: Tokens of a block; only a longer text makes a longer block.
BLOCK = 700_000
#: Texts split at once.
ROWS = 500
#: Bytes of text whose sequences are added up in one range.
RANGE = 12_000_000
#: Odd multiplier that spreads keys over ranges.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Vocabulary:
    """Training tokens by number, and how many there are: all, distinct and seen once."""

    numbers: dict[bytes, int]
    counts: np.ndarray
    tokens: int
    types: int
    singletons: int

    @property
    def unseen(self) -> float:
        """Probability of a word never seen, from the share of words seen once.  All unseen words are one type."""
        return (self.singletons + 1) / (self.tokens + 2)

    def number(self, word: bytes) -> int:
        return self.numbers.get(word) or SHARED + crc32(word) % CLASSES


def learn_vocabulary(texts: DataFrame, own_number: float = 1e-6) -> Vocabulary:
    """Count the words of all texts; those with at least a share ``own_number`` of all get numbers of their own."""
    if own_number * (SHARED - 2) < 1:
        raise ValueError(f"there are too few numbers for all words with a share of {own_number}")
    words = F.split(F.translate("text", ascii_uppercase, ascii_lowercase), "[\\x20\\x09-\\x0D]+")
    each = texts.select(F.explode(words).alias("word")).where("word <> ''")
    counted = stored(each.groupBy(F.col("word").cast("binary").alias("word")).agg(F.count("*").alias("c")), "word-counts")
    ends = texts.count()
    row = counted.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count("*").alias("v"), F.count_if(F.col("c") == 1).alias("once")).first()
    often = F.col("c") >= own_number * max(1, row["n"])
    own = counted.where(often).toPandas().sort_values(["c", "word"], ascending=[False, True])
    shared = counted.where(~often).groupBy((F.crc32("word") % CLASSES).alias("k")).agg(F.sum("c").alias("c")).toPandas()
    counts = np.zeros(SHARED + CLASSES, np.int64)
    counts[END] = ends
    counts[END + 1 : END + 1 + len(own)] = own["c"]
    counts[SHARED + shared["k"].to_numpy(np.int64)] = shared["c"]
    return Vocabulary({bytes(w): i for i, w in enumerate(own["word"], END + 1)}, counts, row["n"] + ends, row["v"] + (ends > 0), row["once"] + (ends == 1))


def places_of(wanted: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each wanted key stands, or would stand, among sorted keys; asked in order, as near keys are found faster."""
    order = np.argsort(wanted)
    places = np.empty(len(wanted), np.int64)
    places[order] = np.searchsorted(keys, wanted[order])
    return places


@dataclass
class Automaton:
    """States with sorted arcs by word, failure arcs and their log10 weights; state 0 has read nothing."""

    words: int
    arcs: np.ndarray
    target: np.ndarray
    weight: np.ndarray
    fail: np.ndarray
    back: np.ndarray
    unseen: float

    def step(self, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next state and the log10 probability of a word in each state, over failure arcs if need be."""
        states, words = np.array(states, ndmin=1), np.array(words, ndmin=1)
        after, total = np.zeros(len(words), np.int64), np.zeros(len(words))
        left = np.arange(len(words))
        while len(left):
            wanted = states * self.words + words[left]
            arcs = places_of(wanted, self.arcs)
            found = np.append(self.arcs, -1)[arcs] == wanted
            after[left[found]] = self.target[arcs[found]]
            total[left[found]] += self.weight[arcs[found]]
            total[left[~found & (states == 0)]] += self.unseen
            further = ~found & (states > 0)
            left, states = left[further], states[further]
            total[left] += self.back[states]
            states = self.fail[states]
        return after, total

    def read(self, words: np.ndarray) -> np.ndarray:
        """log10 probability of every word of texts that stand one after another.

        All places are read at once.  A state stands for two words at most, so
        the one before a word is reached from state 0 over the two words before.
        """
        states = np.zeros(len(words), np.int64)
        for _ in range(2):
            after, _ = self.step(states, words)
            states = np.concatenate([states[:1], after[:-1]])
        return self.step(states, words)[1]


def build_automaton(singles: np.ndarray, pairs: np.ndarray, triples: np.ndarray, counts: list[np.ndarray], vocabulary: Vocabulary, strength: tuple[float, float]) -> Automaton:
    """singles: sorted numbers of words; pairs, triples: sorted keys of sequences of them; counts: of each of the three.

    A word's probability after a context of count c is (its count there +
    s * its probability after a context of one word less) / (c + s), with a
    strength s for each length.  Without a count there, only the second
    part is left: the failure arc's weight is s / (c + s).  So the
    probabilities after every state add up to one.  A word's place in
    ``singles`` is its number in the automaton; the number after the last
    stands for all words never seen.
    """
    one, two, three = (c.astype(float) for c in counts)
    n = len(singles)
    first, last = np.searchsorted(singles, pairs >> BITS), places_of(pairs & MASK, singles)
    p1 = (1 - vocabulary.unseen) * one / max(1, vocabulary.tokens)
    p2 = (two + strength[0] * p1[last]) / (one[first] + strength[0])
    context, shorter = np.searchsorted(pairs, triples >> BITS), places_of(triples & (1 << 2 * BITS) - 1, pairs)
    p3 = (three + strength[1] * p2[shorter]) / (two[context] + strength[1])

    # States: nothing read, one for each word, one for each pair.  The end of a text leads back to the first.
    after_one = np.where(singles == END, 0, np.arange(1, n + 1))
    after_two = np.where(pairs & MASK == END, 0, np.arange(n + 1, n + 1 + len(pairs)))
    keys = np.concatenate([np.arange(n), (first + 1) * (n + 1) + last, (context + n + 1) * (n + 1) + last[shorter]])
    # A pair never seen in training is no context: its state is that of its last word.
    after_two = np.where(two > 0, after_two, after_one[last])
    seen = np.concatenate([one, two, three]) > 0
    targets = np.concatenate([after_one, after_two, after_two[shorter]])[seen]
    weights = np.log10(np.concatenate([p1, p2, p3])[seen])
    fail = np.concatenate([[0], np.zeros(n, np.int64), last + 1])
    back = np.concatenate([[0.0], np.log10(strength[0] / (one + strength[0])), np.log10(strength[1] / (two + strength[1]))])
    return Automaton(n + 1, keys[seen], targets, weights, fail, back, math.log10(vocabulary.unseen))


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """How many tokens each text has, and all of them: its lower-case words and an empty one, which is its end."""
    # Arrow splits strings only.  It looks for ASCII white space and leaves all other bytes as they are.
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts.view(pa.string())))
    with_end = pc.binary_join_element_wise(texts, "", " ")
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), "", with_end))
    return pc.list_value_length(lists).to_numpy().astype(np.int64), lists.flatten()


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte, as most of their upper bytes are alike."""
    return pa.compress(np.ascontiguousarray(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T).tobytes(), codec="zstd", asbytes=True)


def unpack_numbers(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, decompressed_size=8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.int64).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys: steps between their first parts, then their last words."""
    return pack_numbers(np.concatenate([np.diff(keys >> BITS, prepend=0), keys & MASK]))


def unpack_keys(data: bytes, n: int) -> np.ndarray:
    steps, last = np.split(unpack_numbers(data, 2 * n), 2)
    return np.cumsum(steps) << BITS | last


def sequence_keys(numbers: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The keys of all sequences of two and of three words, and where they start.  None goes on after an end."""
    going_on = numbers != END
    at = np.flatnonzero(going_on[:-1])
    yield numbers[at] << BITS | numbers[at + 1], at
    at = np.flatnonzero(going_on[:-2] & going_on[1:-1])
    yield numbers[at] << 2 * BITS | numbers[at + 1] << BITS | numbers[at + 2], at


def distinct(keys: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and how often each stands in training texts."""
    both = np.sort(keys.view(np.uint64) << np.uint64(1) | learned.astype(np.uint64))
    keys = (both >> np.uint64(1)).view(np.int64)
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat((both & np.uint64(1)).view(np.int64), starts) if len(starts) else starts


def by_range(keys: np.ndarray, ranges: int) -> list[np.ndarray]:
    """Places of the keys dealt to each range, in order."""
    part = ((keys.view(np.uint64) * SPREAD >> np.uint64(32)) % np.uint64(ranges)).astype(np.min_scalar_type(ranges))
    return np.split(np.argsort(part, kind="stable"), np.cumsum(np.bincount(part, minlength=ranges))[:-1])


def score(docs: DataFrame, training: Column, own_number: float = 1e-6, strength: tuple[float, float] = (100.0, 10.0)) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every row.

    The model learns from the rows where ``training`` is true; to score one
    table by another, pass both.  Tokens are the words and one end.
    ``base_score`` adds up the log10 of add-one word probabilities, ``score`` is
    the model's log10 probability.  Null and empty texts consist of their end;
    repeated rows are counted and scored each; other columns are ignored.
    """
    rows = docs.select(id_text("doc_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    vocabulary = learn_vocabulary(docs.where(training).select("text"), own_number)
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    letters = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    ranges = 8 + letters // RANGE

    def hand_over(texts: list[tuple[str | None, int, bool]], found: list[pa.Array]) -> Iterator[pd.DataFrame]:
        """A block's texts, as places in a list of its words, and its sequences with their training counts, by range."""
        # The end of a text comes first in the list.
        coded = pa.concat_arrays([pa.array([""]), *found]).dictionary_encode()
        words, known = coded.indices.to_numpy()[1:], coded.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False)
        numbers = np.array([END, *map(sent.value.number, known[1:])], np.int64)
        # Words in classes come last and in the order in which their own counts will come back.
        shared = np.flatnonzero(numbers >= SHARED)
        hashes = np.array([int.from_bytes(blake2b(known[i], digest_size=7).digest(), "little") for i in shared.tolist()], np.int64)
        by_hash = np.argsort(hashes)
        hashes, shared = hashes[by_hash], shared[by_hash]
        dealt = by_range(hashes, ranges)
        order = np.concatenate([np.flatnonzero(numbers < SHARED), *(shared[x] for x in dealt)])
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        words, numbers = place[words], numbers[order]

        ids, sizes, learned = zip(*texts)
        own = [pack_numbers(x) for x in (words, numbers, np.array(sizes))]
        # Named after its contents: if lost work is done again in another order, parts of different blocks never mix.
        name = blake2b(repr((TaskContext.get().partitionId(), texts)).encode() + b"".join(own), digest_size=8)
        block = int.from_bytes(name.digest(), "little", signed=True)
        yield pd.DataFrame({"n": [0], "part": [block], "block": [block], "sizes": [[len(words), len(known), len(sizes)]], "data": [own], "ids": [list(ids)]})

        learned = np.repeat(np.array(learned), sizes)
        of_shared = np.empty(len(hashes), np.int64)
        if len(hashes):
            of_shared[np.concatenate(dealt)] = np.bincount(words[learned], minlength=len(known))[-len(hashes) :]
        found = [(hashes, of_shared, dealt)]
        for keys, at in sequence_keys(numbers[words]):
            keys, c = distinct(keys, learned[at])
            found.append((keys, c, by_range(keys, ranges)))
        for n, (keys, c, dealt) in enumerate(found, 1):
            yield pd.DataFrame([(n, r, block, [len(x)], [pack_keys(keys[x]), pack_numbers(c[x])], None) for r, x in enumerate(dealt) if len(x)], columns=columns)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, found, size = [], [], 0
        for frame in frames:
            for at in range(0, len(frame), ROWS):
                some = frame.iloc[at : at + ROWS]
                sizes, words = split_words(pa.array(some["text"], pa.binary()))
                begin = end = 0
                for text in zip(some["doc_id"], sizes.tolist(), some["training"].tolist()):
                    texts.append(text)
                    end += text[1]
                    size += text[1]
                    if size >= BLOCK:
                        yield from hand_over(texts, [*found, words[begin:end]])
                        texts, found, size, begin = [], [], 0, end
                found.append(words[begin:])
        if texts:
            yield from hand_over(texts, found)

    def add_up(frame: pd.DataFrame) -> pd.DataFrame:
        """The counts of a range's sequences over all blocks, for each block in its order."""
        if frame["n"].iloc[0] == 0:
            return frame
        sizes = [s[0] for s in frame["sizes"]]
        keys, counts = (np.concatenate([unpack(d[i], size) for d, size in zip(frame["data"], sizes)]) for i, unpack in enumerate((unpack_keys, unpack_numbers)))
        which, _ = pd.factorize(keys)
        whole = np.bincount(which, counts)[which]
        return frame.assign(data=[[pack_numbers(x)] for x in np.split(whole, np.cumsum(sizes)[:-1])])

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        """Build a block's automaton from the counts it got back, and read its texts."""
        known: Vocabulary = sent.value
        own = frame[frame["n"] == 0].iloc[0]
        words, numbers, sizes = map(unpack_numbers, own["data"], own["sizes"])
        answers = {(n, part): unpack_numbers(data[0], size[0]) for n, part, size, data in zip(frame["n"], frame["part"], frame["sizes"], frame["data"]) if n}
        of_word = known.counts[numbers]
        if numbers[-1] >= SHARED:
            of_word[numbers >= SHARED] = np.concatenate([answers[key] for key in sorted(answers) if key[0] == 1])
        keys, counts = [], []
        for n, (found, _) in enumerate(sequence_keys(numbers[words]), 2):
            found = np.sort(found)
            found = found[np.diff(found, prepend=-1) > 0]
            c = np.zeros(len(found), np.int64)
            for r, x in enumerate(by_range(found, ranges)):
                if len(x):
                    c[x] = answers[n, r]
            keys.append(found)
            counts.append(c)
        singles, _ = distinct(numbers, np.zeros(len(numbers), bool))
        automaton = build_automaton(singles, *keys, [known.counts[singles], *counts], known, strength)
        seen = of_word > 0
        text = np.where(seen, np.searchsorted(singles, numbers), len(singles))[words]
        share = np.log10(np.where(seen, of_word / np.maximum(known.counts[numbers], 1), 1))
        each = (automaton.read(text) + share[words], np.log10(of_word + 1)[words], seen[words].astype(np.int64))
        scores, base, n_known = (np.add.reduceat(x, np.cumsum(sizes) - sizes) for x in each)
        whole = math.log10(known.tokens + known.types + 1)
        return pd.DataFrame({"doc_id": own["ids"], "n_tokens": sizes, "n_known": n_known, "train_tokens": known.tokens, "base_score": base - sizes * whole, "score": scores})

    columns = ["n", "part", "block", "sizes", "data", "ids"]
    schema = "n int, part long, block long, sizes array<long>, data array<binary>, ids array<string>"
    counted = rows.mapInPandas(read, schema).groupBy("n", "part").applyInPandas(add_up, schema)
    scored = counted.groupBy("block").applyInPandas(run, "doc_id string, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return id_number(scored)
