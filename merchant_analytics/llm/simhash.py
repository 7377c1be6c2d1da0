"""Near-duplicate documents by SimHash fingerprints, found with the pigeonring principle.

A fingerprint has 64 bits.  Put its 8 bytes on a ring: if two fingerprints
differ in at most t bits, there is a byte from which every chain of l
consecutive bytes holds at most l * t / 8 differing bits, rounded down.  With
t = 3 the first two bytes of that chain must be equal and the next three may
hold one differing bit together, so two of those three are equal as well.
Fingerprints are brought together by such four equal bytes, the chains prune
the candidates, and the full distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchant_analytics.llm.components import components
from merchant_analytics.llm.shared import id_number, id_text, stored

SEGMENTS = 8
#: Up to so many fingerprints with a common key are compared pair by pair at once.
PAIRWISE = 32


def fingerprint(text: bytes, words: int = 3) -> int:
    """SimHash over the XXH64 hashes of all word shingles; A-Z in lower case; 0 without words."""
    found = text.lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) > words else [b" ".join(found)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        some = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id and fingerprint, as a signed long, of every row; null texts count as empty."""

    def compute(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bits = np.array([fingerprint(t, words) for t in frame["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "fingerprint": bits.view(np.int64)})

    # As bytes the text reaches Python as it is, even if it is no valid UTF-8.
    rows = docs.select(id_text("doc_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    return id_number(rows.mapInPandas(compute, "doc_id string, fingerprint long"))


def chain_budgets(distance: int) -> list[int]:
    """Most differing bits in the first 1, 2, ... segments of a chain."""
    return [length * distance // SEGMENTS for length in range(1, SEGMENTS + 1)]


def _keys(distance: int) -> list[tuple[int, int]]:
    """Where chains start on the ring, and masks over the rotated fingerprint of the bytes that must be equal.

    The free prefix of a chain (budget 0) is equal; among the segments while
    the budget is 1, leaving out each in turn leaves an equal rest.
    """
    budgets = chain_budgets(distance)
    if budgets[0]:
        raise ValueError(f"distance must be below {SEGMENTS}")
    free, loose = budgets.count(0), budgets.count(1)
    mask = lambda equal: sum(0xFF << 8 * i for i in equal)
    kinds = [mask(i for i in range(free + loose) if i != out) for out in range(free, free + loose)] or [mask(range(free))]
    return [(start, m) for start in range(SEGMENTS) for m in kinds]


def within(one: np.ndarray, other: np.ndarray, budgets: list[int]) -> np.ndarray:
    """Whether pairs of rotated fingerprints pass every chain and the full distance."""
    differ = np.bitwise_xor(one, other)
    near = np.ones(differ.shape, bool)
    for length, most in enumerate(budgets, 1):
        near[near] = np.bitwise_count(differ[near] & np.uint64((1 << 8 * length) - 1)) <= most
        if not near.any():
            break
    return near


def _spanning(bits: np.ndarray, budgets: list[int]) -> Iterator[tuple[int, int]]:
    """Links that connect whatever is connected within one key: each fingerprint is compared with those not yet reached."""
    waiting = np.arange(len(bits))
    while len(waiting) > 1:
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            at = reached.pop()
            near = within(bits[waiting], bits[at], budgets)
            for other in waiting[near]:
                yield at, other
            reached.extend(waiting[near])
            waiting = waiting[~near]


def near_links(distinct: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints with chains of steps of at most ``distance`` bits.

    ``distinct`` holds every fingerprint once.  Fingerprints are sorted by
    their keys within partitions and read as a stream; of the close pairs of a
    key only as many are returned as connect it.
    """
    budgets, kinds = chain_budgets(distance), _keys(distance)

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bits = frame["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for kind, (start, mask) in enumerate(kinds):
                turned = bits if not start else bits >> np.uint64(8 * start) | bits << np.uint64(64 - 8 * start)
                yield pd.DataFrame({"kind": np.int8(kind), "key": (turned & np.uint64(mask)).view(np.int64), "turned": turned.view(np.int64)})

    def connect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame({"kind": np.array([], np.int8), "key": np.array([], np.int64), "turned": np.array([], np.int64)})
        for frame in frames:
            rows = pd.concat([rest, frame], ignore_index=True)
            last = (rows["kind"] == rows["kind"].iloc[-1]) & (rows["key"] == rows["key"].iloc[-1])
            rest = rows[last]
            yield from compare(rows[~last])
        yield from compare(rest)

    def compare(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if len(rows) < 2:
            return
        kind, key = rows["kind"].to_numpy(), rows["key"].to_numpy()
        bits = rows["turned"].to_numpy(np.int64).view(np.uint64)
        first = np.flatnonzero(np.append(True, (kind[1:] != kind[:-1]) | (key[1:] != key[:-1])))
        sizes = np.diff(np.append(first, len(rows)))
        group, size = np.repeat(np.arange(len(first)), sizes), np.repeat(sizes, sizes)
        one, other = [], []
        for step in range(1, min(PAIRWISE, int(sizes.max()))):
            at = np.flatnonzero((group[:-step] == group[step:]) & (size[:-step] <= PAIRWISE))
            near = at[within(bits[at], bits[at + step], budgets)]
            one.append(near)
            other.append(near + step)
        for k in np.flatnonzero(sizes > PAIRWISE):
            found = np.array([*_spanning(bits[first[k] : first[k] + sizes[k]], budgets)], np.int64).reshape(-1, 2) + first[k]
            one.append(found[:, 0])
            other.append(found[:, 1])
        a, b = (np.concatenate(x).astype(np.int64) if x else np.array([], np.int64) for x in (one, other))
        start = np.array([s for s, _ in kinds], np.uint64)[kind[a]] * np.uint64(8)
        back = lambda x: (x << start | x >> (np.uint64(64) - start) % np.uint64(64)).view(np.int64)
        yield pd.DataFrame({"a": back(bits[a]), "b": back(bits[b])})

    keyed = distinct.select("fingerprint").mapInPandas(spread, "kind byte, key long, turned long")
    return keyed.repartition("kind", "key").sortWithinPartitions("kind", "key").mapInPandas(connect, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint (a long) and component_id: the smallest doc_id reachable over links of at most ``distance`` bits.

    Null and empty texts have fingerprint 0 and are linked like others.  Rows
    with a null doc_id get the component of their text and never name one; it
    is null if the component has no other rows.  Repeated rows stay.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    member = components(near_links(distinct, distance))
    rooted = distinct.join(member.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = rooted.select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = stored(rooted.join(smallest, "root").select("fingerprint", "component_id"), "classes")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id, with all its columns.

    Of rows that repeat a doc_id one stays.  Rows without a doc_id all stay,
    as none can be told from another.
    """
    found = near_duplicates(docs, words, distance)
    kept = found.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    whole = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("key"))
    chosen = whole.where("key is not null").join(kept, "key", "left_semi").dropDuplicates(["key"])
    return chosen.select("doc.*").union(whole.where("key is null").select("doc.*"))
