"""Different spellings of one business name, brought together."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchant_analytics.operators.common import stored
from merchant_analytics.operators.components import components

#: One typing error is allowed for so many characters of the shorter name.
PER_ERROR = 10


def _without_one(text: str) -> set[str]:
    """The text and all that is left of it without one character; texts one error apart share one of these."""
    return {text, *(text[:i] + text[i + 1 :] for i in range(len(text)))}


def _shorter_keys(name: str) -> set[str]:
    """Keys under which a name waits for equally long or longer ones."""
    n, errors = len(name), len(name) // PER_ERROR
    if errors == 1:
        return {f"all {v}" for v in _without_one(name)}
    if errors <= 3:
        # Of up to three errors, one half has at most one.
        half = n // 2
        return {f"start {half} {v}" for v in _without_one(name[:half])} | {f"end {n - half} {v}" for v in _without_one(name[half:])}
    # With more pieces than errors, one piece is whole.
    width = n // (errors + 1)
    return {f"piece {name[i * width : (i + 1) * width]}" for i in range(errors + 1)}


def _longer_keys(name: str) -> set[str]:
    """Keys under which a name finds all equally long or shorter ones that may be close."""
    n, keys = len(name), set()
    for shorter in range(max(PER_ERROR, n - n // PER_ERROR), n + 1):
        errors, half = shorter // PER_ERROR, shorter // 2
        if n - shorter > errors:
            continue
        if errors == 1:
            keys |= {f"all {v}" for v in _without_one(name)}
        elif errors <= 3:
            for size in (-1, 0, 1):
                keys |= {f"start {half} {v}" for v in _without_one(name[: half + size])}
                keys |= {f"end {shorter - half} {v}" for v in _without_one(name[max(0, n - (shorter - half) - size) :])}
        else:
            width = shorter // (errors + 1)
            keys |= {f"piece {name[i : i + width]}" for i in range(n - width + 1)}
    return keys


def close_names(names: DataFrame) -> DataFrame:
    """Pairs ``a`` and ``b`` of different ``bare`` names with the same digits and few enough typing errors.

    Only names that share a key are compared; the keys miss no pair.  Names
    meet as numbers, and their texts are compared once, however many keys
    they share.
    """

    def keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [
                (number, len(bare), digits, longer, key)
                for number, bare, digits in zip(frame["number"], frame["bare"], frame["digits"])
                for longer, of in ((False, _shorter_keys), (True, _longer_keys))
                for key in of(bare)
            ]
            yield pd.DataFrame(found, columns=["number", "size", "digits", "longer", "key"])

    long_enough = names.select("bare", F.regexp_replace("bare", r"\P{Nd}", "").alias("digits")).where(F.length("bare") >= PER_ERROR)
    numbered = stored(long_enough.withColumn("number", F.monotonically_increasing_id()), "numbered-names")
    keyed = stored(numbered.mapInPandas(keys, "number long, size int, digits string, longer boolean, key string"), "name-keys")
    side = lambda longer, name: keyed.where(F.col("longer") == longer).select("digits", "key", F.col("number").alias(name), F.col("size").alias(f"{name}_size"))
    near = (F.col("first") != F.col("second")) & (F.col("second_size") - F.col("first_size")).between(0, F.floor(F.col("first_size") / PER_ERROR))
    pairs = side(False, "first").join(side(True, "second"), ["digits", "key"]).where(near).select("first", "second").distinct()
    # Comparing texts is the long part, so even few pairs are spread over all cores.
    pairs = pairs.repartition(4 * names.sparkSession.sparkContext.defaultParallelism)
    text = lambda number, name: numbered.select(F.col("number").alias(number), F.col("bare").alias(name))
    compared = pairs.join(text("first", "a"), "first").join(text("second", "b"), "second")
    return compared.where(F.expr(f"levenshtein(a, b, int(length(a) / {PER_ERROR})) >= 0")).select("a", "b")


def trading_name_groups(report: DataFrame) -> DataFrame:
    """Every trading name of the report with the most frequent spelling of its business.

    Case, blanks and punctuation don't matter, and neither does one wrong, missing or extra character in ten, as long
    as the digits agree.  Names that a chain of such likenesses joins are one business.
    """
    spelled = report.where(F.col("trading_name").isNotNull()).groupBy("trading_name").agg(F.count("*").alias("n"))
    bare = F.regexp_replace(F.lower("trading_name"), r"[^\p{L}\p{Nd}]", "")
    spelled = stored(spelled.withColumn("bare", bare), "trading-names")
    joined = components(close_names(spelled.select("bare").distinct()))
    grouped = spelled.join(joined, F.col("bare") == F.col("node"), "left").withColumn("business", F.coalesce("root", "bare"))
    usual = grouped.groupBy("business").agg(F.min(F.struct(-F.col("n"), "trading_name")).alias("first"))
    return grouped.join(usual, "business").select("trading_name", F.col("first.trading_name").alias("business_name"))
