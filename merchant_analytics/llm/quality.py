"""Text quality by distribution divergence, with DataFrame operations only.

Ordinary prose of a language uses kinds of characters and common words in
steady proportions.  Each document's two histograms are compared with the mean
histograms of the languages in the corpus by the Jensen-Shannon distance (0
equal, 1 disjoint).  A document far from every language in either is rejected,
and so are very short and very repetitive ones.  Common words scatter more in
short texts, so their limit is a multiple of the usual distance of documents
of that language and length.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchant_analytics.llm.shared import let, run_hashes, stored

WORD_GAP = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
#: Words of a repeated passage.
PASSAGE = 8

#: Most frequent function words of languages: English, German, French, Spanish.
COMMON_WORDS = (
    "the of and to is that "
    "der die und von zu mit "
    "de la le et les du "
    "que el en y los del"
).split()

#: Kinds of characters counted by leaving out all others; the rest of the words is small letters and other signs.
CHARACTERS = {
    "capitals": r"\P{Lu}+",
    "digits": r"\P{Nd}+",
    "symbols": r"[^#*$%&|<>]+",
    "marks": r"""[^.,;:!?'"()\-]+""",
}


def repeated_words(words: Column) -> Column:
    """Number of words that lie in passages of PASSAGE words found twice or more in the list."""

    def covered(p: Column) -> Column:
        """From (hash, place) in order: equal neighbours are repeats; count the words that each adds to those before."""
        same = lambda x, i: F.coalesce(F.get(p, i)["h"] == x["h"], F.lit(False))
        again = F.filter(p, lambda x, i: same(x, i - 1) | same(x, i + 1))
        places = F.sort_array(F.transform(again, lambda x: x["i"]))
        new = lambda q: F.transform(q, lambda x, i: F.least(F.lit(PASSAGE), F.coalesce(F.get(q, i + 1) - x, F.lit(PASSAGE))))
        return let(places, lambda q: F.aggregate(new(q), F.lit(0), lambda a, b: a + b))

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(placed, covered))

    return let(words, lambda w: F.when(F.size(w) <= PASSAGE, 0).otherwise(let(run_hashes(w, PASSAGE), count)))


def _common_counts(words: Column) -> Column:
    """How often each common word occurs, from how much shorter the text is without it."""
    common = F.filter(words, lambda w: w.isin(COMMON_WORDS))
    line = F.concat(F.lit(" "), F.array_join(common, "  "), F.lit(" "))
    count = lambda s, w: (F.octet_length(s) - F.octet_length(F.replace(s, F.lit(f" {w} "), F.lit("")))) / (len(w) + 2)
    return let(line, lambda s: F.array(*[count(s, w) for w in COMMON_WORDS]))


def measure(docs: DataFrame, *kept: Column) -> DataFrame:
    """The figures of every row beside the columns ``kept``: counts and both histograms as shares."""
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = docs.select(*kept, F.col("lang").alias("_lang"), text.alias("_text"), F.btrim(text, F.lit(SPACES)).alias("_trimmed"))
    nothing = F.array().cast("array<string>")
    split = trimmed.select("*", F.when(F.col("_trimmed") == "", nothing).otherwise(F.split("_trimmed", WORD_GAP)).alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    left = [F.length(F.regexp_replace("_text", others, "")).alias(name) for name, others in CHARACTERS.items()]
    counted = split.select(
        *[c for c in trimmed.columns if c not in ("_text", "_trimmed")],
        F.length("_text").alias("_length"),
        F.size("_words").cast("long").alias("_n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("_word_chars"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("_n_dup_lines"),
        repeated_words(F.col("_words")).cast("long").alias("_n_repeat_words"),
        F.struct(*left).alias("_kinds"),
        _common_counts(F.col("_words")).alias("_common"),
    )
    k = F.col("_kinds")
    named = [k[name] for name in CHARACTERS]
    kinds = F.array(*named, F.col("_word_chars") - sum(named[1:], named[0]))
    share = lambda counts, total: F.transform(counts, lambda x: x / F.greatest(total, F.lit(1)))
    others = F.col("_n_words") - F.aggregate("_common", F.lit(0.0), lambda a, b: a + b)
    return counted.select(
        *[c for c in counted.columns if c not in ("_kinds", "_common", "_length")],
        k["symbols"].cast("long").alias("_n_symbols"),
        share(kinds, F.col("_word_chars")).alias("_characters"),
        share(F.concat("_common", F.array(others)), F.col("_n_words")).alias("_common_words"),
    )


def references(measured: DataFrame, min_words: int = 50, least_share: float = 0.001) -> list[tuple[list[float], list[float], str | None]]:
    """Mean histograms of each language's documents with enough words, and the language.

    Languages with less than ``least_share`` of the documents give no
    reference, so there are at most one over that share.
    """
    long = measured.where(F.col("_n_words") >= min_words)
    mean = lambda column, size: F.array(*[F.avg(F.get(column, i)) for i in range(size)])
    rows = (
        long.groupBy("_lang")
        .agg(F.count("*").alias("n"), mean("_characters", len(CHARACTERS) + 1).alias("c"), mean("_common_words", len(COMMON_WORDS) + 1).alias("w"))
        .where(F.col("n") >= least_share * long.count())
        .orderBy("_lang")
    )
    return [(r["c"], r["w"], r["_lang"]) for r in rows.collect()]


def divergence(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance between two histograms of shares."""
    half = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    term = lambda p, q: half(p, (p + q) / 2) + half(q, (p + q) / 2)
    sides = F.zip_with(shares, F.array(*[F.lit(float(x)) for x in reference]), term)
    return F.sqrt(F.greatest(F.aggregate(sides, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def word_limits(long: DataFrame, languages: list[str | None], spread: float, most: float, least_docs: int = 20) -> list[list[float]]:
    """For each language, the largest word distance by ``_size`` of the text.

    It is ``spread`` times the median of the language's own documents of that
    size, or of all languages' if it has few.  Sizes with few documents in all
    take the limit of the next shorter one.
    """
    medians = long.rollup("_size", "_lang").agg(F.grouping_id().alias("all"), F.count("*").alias("n"), F.percentile_approx("_word_distance", 0.5, 1000).alias("m"))
    found = {(r["_size"], r["all"], r["_lang"]): spread * r["m"] for r in medians.where(F.col("n") >= least_docs).collect()}
    limits = []
    for language in languages:
        line = [most]
        for size in range(1, 64):
            line.append(min(most, found.get((size, 0, language), found.get((size, 1, None), line[-1]))))
        limits.append(line)
    return limits


def judge(measured: DataFrame, most_characters: float = 0.3, most_words: float = 0.4, min_words: int = 50, spread: float = 1.8) -> DataFrame:
    """Add ``_base_failed``, the distances to the nearest reference, and ``_kept``.

    Texts under ``min_words`` words are too short for histograms to mean
    anything and are only held to the base rules.  So are all texts when no
    language has a reference.  Texts in a language too rare for one are held to
    the base rules and to their characters.
    """
    known = references(measured, min_words)
    failed = (F.col("_n_words") < 20) | (100 * F.col("_n_repeat_words") > 30 * F.col("_n_words"))
    characters = F.least(*[divergence(F.col("_characters"), c) for c, _, _ in known], F.lit(1.0)) if known else F.lit(0.0)
    words = [F.struct(divergence(F.col("_common_words"), w).alias("d"), F.lit(i).alias("i")) for i, (_, w, _) in enumerate(known)]
    nearest = F.array_min(F.array(*words)) if known else F.struct(F.lit(0.0).alias("d"), F.lit(0).alias("i"))
    size = F.floor(2 * F.log2(F.greatest(F.col("_n_words"), F.lit(1)))).cast("int")
    judged = measured.select("*", failed.alias("_base_failed"), characters.alias("_character_distance"), nearest.alias("_nearest"), size.alias("_size"))
    judged = judged.withColumns({"_word_distance": F.col("_nearest.d"), "_near": F.col("_nearest.i")})
    long = judged.where(~F.col("_base_failed") & (F.col("_n_words") >= min_words))
    limits = word_limits(long, [lang for _, _, lang in known], spread, most_words) if known else [[most_words] * 64]
    limit = F.from_json(F.lit(json.dumps(limits)), "array<array<double>>")[F.col("_near")][F.col("_size")]
    # The common words of other languages say nothing about a text in a language without a reference.
    foreign = F.coalesce(~F.col("_lang").isin([lang for _, _, lang in known if lang is not None]), F.lit(False))
    near = (F.col("_character_distance") <= most_characters) & (foreign | (F.col("_word_distance") <= limit))
    return judged.withColumn("_kept", ~F.col("_base_failed") & ((F.col("_n_words") < min_words) | near))


def assess(docs: DataFrame, **limits: float) -> DataFrame:
    """Figures and verdict of every row: doc_id, the counts, both distances, base_failed and kept.

    Null and empty texts have no words and fail; repeated rows are judged
    each; other columns are ignored.
    """
    measured = stored(measure(docs, F.col("doc_id").cast("long").alias("doc_id")), "text-measures")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance"]
    return judge(measured, **limits).select("doc_id", *[F.col(f"_{name}").alias(name) for name in names])


def keep_good(docs: DataFrame, **limits: float) -> DataFrame:
    """The documents that pass, with all their columns."""
    measured = stored(measure(docs.select(F.struct("*").alias("_doc"), "text", "lang"), F.col("_doc")), "text-measures")
    return judge(measured, **limits).where("_kept").select("_doc.*")
