"""Language identification with hyperdimensional letter-trigram profiles.

Every letter owns a random vector of +1 and -1.  A trigram's vector is the
product of its letters' vectors, each rotated by its place, so the order of
letters counts; a text's vector is the sum over its trigrams.  Texts of one
language point in a similar direction.  The prototype of a language is the mean
of its texts' unit vectors, and a text gets the language whose prototype has
the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of the letter table; letters of other code points share rows by remainder.
LETTERS = 4096
UNDETERMINED = "und"


@lru_cache(1)
def _tables(dimensions: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The letter vectors rotated for each place of a trigram, and the letter row of every code point (0: no letter)."""
    letters = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (LETTERS, dimensions))
    row = np.fromiter((1 + i % (LETTERS - 1) if chr(i).isalpha() else 0 for i in range(0x110000)), np.uint16)
    return [np.roll(letters, k, axis=1) for k in (2, 1, 0)], row


def text_vector(text: str, dimensions: int) -> np.ndarray | None:
    """Unit vector of a text, or None without any letter.  Runs of other characters count as one gap."""
    places, rows = _tables(dimensions)
    row = rows[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)].astype(np.int64)
    if not row.any():
        return None
    row = np.concatenate([[0], row, [0]])
    row = row[(row > 0) | np.append(row[1:] > 0, True)]
    trigrams, counts = np.unique((row[:-2] * LETTERS + row[1:-1]) * LETTERS + row[2:], return_counts=True)
    total = np.zeros(dimensions, np.float32)
    for at in range(0, len(trigrams), 4096):
        some = trigrams[at : at + 4096]
        bound = places[0][some // LETTERS**2] * places[1][some // LETTERS % LETTERS] * places[2][some % LETTERS]
        total += counts[at : at + 4096].astype(np.float32) @ bound.astype(np.float32)
    norm = float(np.linalg.norm(total))
    return total / norm if norm else None


def learn(labelled: DataFrame, texts_per_language: int = 3000, dimensions: int = 512) -> dict[str, np.ndarray]:
    """Prototypes of the languages in ``lang`` from the ``text`` beside it.

    At most about ``texts_per_language`` texts of each language are used,
    picked by a hash of the text; rows without text or language are skipped.
    """
    known = labelled.where("lang is not null and text is not null").select("lang", "text")
    share = known.groupBy("lang").agg(F.least(F.lit(1.0), texts_per_language / F.count("*")).alias("share"))
    shares = {r["lang"]: r["share"] for r in share.collect()}
    if not shares:
        return {}
    picked = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < picked * (1 << 20))

    def bundle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                if (vector := text_vector(text, dimensions)) is not None:
                    sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "vector": list(sums.values())})

    total: dict[str, np.ndarray] = {}
    for r in sample.mapInPandas(bundle, "lang string, vector array<double>").toLocalIterator():
        total[r["lang"]] = total.get(r["lang"], 0) + np.array(r["vector"])
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(total.items()) if np.linalg.norm(v) > 0}


def predictor(prototypes: dict[str, np.ndarray]) -> Callable[[Column], Column]:
    """A function from a text column to a struct of ``lang`` and ``score``, the cosine with the prototype (0 at least).

    Null texts, texts without a letter and any text when nothing was learned
    give ``und`` and 0.  Equal cosines go to the language first in the alphabet.
    """
    names = [*prototypes, UNDETERMINED]
    matrix = np.array(list(prototypes.values()), np.float32)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            vector = text_vector(text, matrix.shape[1]) if text and len(matrix) else None
            if vector is None:
                found.append((UNDETERMINED, 0.0))
            else:
                cosines = matrix @ vector
                best = int(cosines.argmax())
                found.append((names[best], min(1.0, max(0.0, float(cosines[best])))))
        return pd.DataFrame(found, columns=["lang", "score"])

    # Else a filter on the result would compute it a second time.
    return predict.asNondeterministic()


def least_score(letters: Column, dimensions: int) -> Column:
    """The lowest score that tells a language.

    Labelled texts of n letters score about 1 / sqrt(1 + 170 / n), and half of
    that is asked for.  Unrelated vectors have a cosine of 0 with a standard
    deviation of 1 / sqrt(dimensions), and no score under 4.5 times that counts.
    """
    return F.greatest(0.5 / F.sqrt(1 + 170 / F.greatest(letters, F.lit(1))), F.lit(4.5 / dimensions**0.5))


def keep_identified(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """Documents whose language can be told, with the prediction in ``lang`` where that was null.

    Texts without letters, and texts that resemble no learned language, go.
    So do some texts of a few words, which resemble one no more than by chance.
    """
    dimensions = len(next(iter(prototypes.values()), [0]))
    whole = docs.select(F.struct("*").alias("doc"), predictor(prototypes)(F.col("text")).alias("found"))
    sure = whole.where((F.col("found.lang") != UNDETERMINED) & (F.col("found.score") >= least_score(F.length("doc.text"), dimensions)))
    lang = F.coalesce("doc.lang", "found.lang").alias("lang")
    return sure.select(*[lang if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])
