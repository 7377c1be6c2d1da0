"""Phrases whose words stand together far more often than chance, mined after Toivonen.

A sample proposes frequent phrases.  One pass over all texts counts the proposed
phrases and their border exactly: the border holds all phrases that weren't
proposed although both parts, without the first and without the last word, were.
A phrase of the border that turns out frequent may have longer frequent phrases
around it, so another pass counts those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchant_analytics.llm.shared import stored

LONGEST = 5
#: Text read at a time; a longer document is read whole.
SLICE_BYTES = 4 << 20
TEXTS_PER_BATCH = 1500
#: Counts of frequent phrases that a task holds back to add up those of later texts.
MOST_WAITING = 1 << 19
#: Bits of a phrase's hash that are sent to be counted: random bits don't compress, and most phrases sent are rare.
#: A filter reads its places from the same bits, so it can't have more than two to this power.
SENT_BITS = 40

_LETTER, _BLANK, _BREAK = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _BLANK
_KIND[[ord(c) for c in ".,;:!?\n\v\f\r"]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


class PhraseFilter:
    """A set of phrases as one bit each; it may hold a few more than were added."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def of(cls, phrases: DataFrame, bits: int) -> PhraseFilter:
        """The bits, a power of two, that the column ``hash`` of ``phrases`` sets; only the lowest bits of a hash count."""
        place, bit = F.expr(f"shiftright(hash & {bits - 1}L, 6)"), F.expr("shiftleft(1L, cast(hash & 63L as int))")
        words = phrases.groupBy(place.alias("place")).agg(F.bit_or(bit).alias("bits")).toArrow()
        found = np.zeros(bits // 64, np.int64)
        found[words["place"].to_numpy()] = words["bits"].to_numpy()
        return cls(found.view(np.uint64))

    def __or__(self, other: PhraseFilter) -> PhraseFilter:
        return PhraseFilter(self.bits | other.bits)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes & np.uint64(64 * len(self.bits) - 1)
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


class Words(NamedTuple):
    """Words of some texts in order: their number among the distinct ones, these with their hashes, and the number of the piece."""

    code: np.ndarray
    distinct: pa.Array
    hashes: np.ndarray
    piece: np.ndarray


def split_words(lang: str, texts: pa.Array) -> Words:
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    kind = _KIND[raw]
    letter = kind == _LETTER
    starts_text = np.zeros(len(raw) + 1, bool)
    starts_text[ends - ends[0]] = True
    # Letters of different texts don't join.
    apart = ~(letter[:-1] & letter[1:]) | starts_text[1:-1]
    first = np.flatnonzero(letter & np.append(True, apart)[: len(letter)])
    end = np.flatnonzero(letter & np.append(apart, True)[: len(letter)])
    # A word's letters follow each other once all others are taken out.
    offsets = np.append(0, np.cumsum(end - first + 1, dtype=np.int64))
    data = _LOWER[raw[letter]]
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    coded = words.dictionary_encode()
    new_piece = np.flatnonzero((kind == _BREAK) | starts_text[:-1])
    seed = xxhash.xxh3_64_intdigest(lang)
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return Words(coded.indices.to_numpy().astype(np.int64), coded.dictionary, hashes, np.searchsorted(new_piece, first, "right"))


def _joined(start: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a phrase from those of its start and of its last word."""
    mixed = (start ^ start >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + word
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def longer_phrases(words: Words, known: PhraseFilter, earlier: PhraseFilter | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct phrases whose parts, without the first and without the last word, are both in ``known``.

    Yields their length, places of one occurrence each, hashes and counts.  With ``earlier``, phrases that it
    already led to are left out, and all others lead to longer ones, so nothing around them is missed.
    """
    code, last = words.code, len(words.code)
    # Of the phrase that starts at each word: its number, its hash, and whether it is in the filters.
    number, mixed = code, words.hashes[code]
    inside = known.has(words.hashes)[code]
    was = earlier.has(words.hashes)[code] if earlier else np.zeros(len(code), bool)
    for length in range(2, LONGEST + 1):
        last -= 1
        at = np.flatnonzero(inside[:-1][:last] & inside[1:][:last] & (words.piece[:last] == words.piece[length - 1 :])) if last > 0 else []
        if not len(at):
            return
        _, one, own, counts = np.unique(number[at] * len(words.distinct) + code[at + length - 1], return_index=True, return_inverse=True, return_counts=True)
        example = at[one]
        hashes = _joined(mixed[example], words.hashes[code[example + length - 1]])
        new = ~(was[example] & was[example + 1])
        yield length, example[new], hashes[new], counts[new]
        leads = known.has(hashes) | new if earlier else known.has(hashes)
        led = earlier.has(hashes) & ~new if earlier else np.zeros(len(new), bool)
        number, mixed = np.zeros(len(code), np.int64), np.zeros(len(code), np.uint64)
        inside, was = np.zeros(len(code), bool), np.zeros(len(code), bool)
        number[at], mixed[at], inside[at], was[at] = own, hashes[own], leads[own], led[own]


def _per_slice(docs: DataFrame, schema: str, read: Callable[[str, Words], Iterator[list[pa.Array]]], most_waiting: int = 0) -> DataFrame:
    """Counts that ``read`` makes of the words of a few texts in one language.

    A task adds up the counts of several texts while these are at most ``most_waiting`` rows.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not most_waiting:
            yield from slices(batches)
            return
        waiting, rows = [], 0
        for found in slices(batches):
            waiting.append(found)
            rows += found.num_rows
            if rows > most_waiting:
                total = pa.Table.from_batches(waiting).group_by(names[:-1]).aggregate([("count", "sum")]).rename_columns(names)
                if total.num_rows > most_waiting // 2:
                    yield from total.to_batches()
                    total = total.slice(0, 0)
                waiting, rows = total.to_batches(), total.num_rows
        yield from waiting

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64) // SLICE_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                some = batch.slice(start, end - start)
                for lang in some["lang"].unique().to_pylist():
                    words = split_words(lang, some.filter(pc.equal(some["lang"], lang))["text"].cast(pa.large_binary()))
                    for columns in read(lang, words) if len(words.code) else ():
                        yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(run, schema)


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand texts to Python in batches of ``TEXTS_PER_BATCH`` while a table is written."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(TEXTS_PER_BATCH))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _frequent_hashes(docs: DataFrame, least: int, known: PhraseFilter | None = None, earlier: PhraseFilter | None = None) -> DataFrame:
    """Length and hash of the words, or with ``known`` of the longer phrases it leads to, that occur ``least`` times."""
    sent = docs.sparkSession.sparkContext.broadcast((known, earlier))

    def read(lang: str, words: Words) -> Iterator[list[pa.Array]]:
        alone = [(1, None, words.hashes, np.bincount(words.code))]
        for length, _, hashes, counts in longer_phrases(words, *sent.value) if sent.value[0] else alone:
            sent_hashes = (hashes & np.uint64((1 << SENT_BITS) - 1)).view(np.int64)
            yield [pa.repeat(pa.scalar(length, pa.int32()), len(counts)), pa.array(sent_hashes), pa.array(counts)]

    counted = _per_slice(docs, "length int, hash long, count long", read).groupBy("length", "hash").agg(F.sum("count").alias("count"))
    with _small_batches(docs.sparkSession):
        return stored(counted.where(F.col("count") >= least).select("length", "hash"), "phrase-hashes")


def _mine(docs: DataFrame, least: int, most_bits: int, proposed: DataFrame | None = None) -> DataFrame:
    """Length and hash of all phrases that occur ``least`` times; phrases whose hashes agree count together."""
    words = _frequent_hashes(docs, least)
    start = words if proposed is None else words.unionByName(proposed.where(F.col("length").between(2, LONGEST - 1)))
    bits = _filter_bits(4 * start.count(), most_bits)
    known = PhraseFilter.of(start, bits)
    found = _frequent_hashes(docs, least, known)
    wider = known | PhraseFilter.of(found.where(F.col("length") < LONGEST), bits)
    if (wider.bits != known.bits).any():
        # The border has frequent phrases: count what they lead to, whatever its length, which closes the set.
        found = found.unionByName(_frequent_hashes(docs, least, wider, known))
    return words.unionByName(found)


def _filter_bits(phrases: int, most: int) -> int:
    return min(most, 1 << max(16, (32 * phrases).bit_length()))


def frequent_phrases(docs: DataFrame, least: int, sample: DataFrame | None = None, sample_least: int = 1, most_bits: int = 1 << 28) -> DataFrame:
    """lang, phrase and exact count of all phrases of up to five words in ``docs`` (lang, text) that occur ``least`` times.

    The empty phrase has each language's number of words.  Phrases that occur ``sample_least``
    times in ``sample`` are proposed first.  While mining, hashes stand for phrases; a last pass counts
    the texts behind the frequent ones.  ``most_bits``, a power of two, bounds the filter that every
    task gets; a full filter only lets more phrases be counted.
    """
    mined = _mine(docs, least, most_bits, None if sample is None else _mine(sample, sample_least, most_bits))
    sent = docs.sparkSession.sparkContext.broadcast(PhraseFilter.of(mined, _filter_bits(mined.count(), most_bits)))
    blank = pa.scalar(b" ", pa.large_binary())

    def read(lang: str, words: Words) -> Iterator[list[pa.Array]]:
        def rows(phrases: pa.Array, counts: np.ndarray) -> list[pa.Array]:
            return [pa.repeat(lang, len(counts)), phrases.cast(pa.large_string()).cast(pa.string()), pa.array(counts)]

        yield rows(pa.array([b""]), np.array([len(words.code)]))
        keep = sent.value.has(words.hashes)
        yield rows(words.distinct.filter(pa.array(keep)), np.bincount(words.code)[keep])
        for length, example, hashes, counts in longer_phrases(words, sent.value):
            keep = sent.value.has(hashes)
            parts = [words.distinct.take(pa.array(words.code[example[keep] + k])) for k in range(length)]
            yield rows(pc.binary_join_element_wise(*parts, blank), counts[keep])

    counted = _per_slice(docs, "lang string, phrase string, count long", read, MOST_WAITING).groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    with _small_batches(docs.sparkSession):
        return stored(counted.where((F.col("count") >= least) | (F.col("phrase") == "")), "phrase-counts")


def collocations(
    docs: DataFrame, least: int = 100, top: int = 2000, absorbed: int = 100, sample_share: float = 0.1, sample_slack: float = 0.3, seed: int = 7
) -> DataFrame:
    """Each language's ``top`` phrases of two to five words, by how much more often they occur than their parts would by chance.

    ``docs`` has lang (null: ``und``) and text (null: empty); other columns are ignored and repeated rows
    count.  A phrase is cut where its two parts predict it best: with counts a of the phrase, l and r of
    its parts and n of all words, the score is the least floor(1000 a n / (l r)).  Phrases inside a longer one
    that has at least ``absorbed`` percent of their count are left out.  The sample of ``sample_share`` of the
    rows proposes phrases with ``sample_slack`` times their expected count; it changes the
    number of passes, never the result.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    found = frequent_phrases(texts, least, stored(texts.sample(sample_share, seed), "phrase-sample"), max(2, int(least * sample_share * sample_slack)))
    exact = found.withColumn("count", F.col("count").cast("decimal(19,0)"))
    totals = exact.where(F.col("phrase") == "").select("lang", F.col("count").alias("n"))
    phrases = exact.where(F.col("phrase") != "").withColumn("words", F.split("phrase", " "))
    longer = phrases.where(F.size("words") > 1)

    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = longer.select("lang", "phrase", F.col("count").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words")).alias("right"))
    count_of = lambda column, name: phrases.select("lang", F.col("phrase").alias(column), F.col("count").alias(name))
    cuts = cuts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"]).join(totals, "lang")
    score = F.expr("(1000 * a * n) div (l * r)")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # What a longer phrase takes in, the phrases between them take in as well: one word more is enough.
    ends = F.explode(F.array(part(F.lit(1), F.size("words") - 1), part(F.lit(2), F.size("words") - 1)))
    around = longer.where(F.size("words") > 2).select("lang", "count", ends.alias("phrase")).groupBy("lang", "phrase").agg(F.max("count").alias("around"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < absorbed * F.col("a"), F.lit(True)))

    whole = ["a", "n", "cut.l", "cut.r", "cut.score"]
    rows = kept.select("lang", "phrase", *[F.col(c).cast("long").alias(c.removeprefix("cut.")) for c in whole])
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = rows.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
