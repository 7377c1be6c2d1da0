"""Approximate nearest neighbours with an inverted file and an adaptive dimension scan.

Vectors are put into lists by their nearest centre, and a query looks into the
lists of its nearest centres.  There, vectors are turned by a random rotation,
after which the first dimensions of a difference are a fair sample of all.  The
distance is added up in blocks of columns, and a candidate is abandoned as soon
as its partial distance is too large to belong to a neighbour that is near
enough, up to a small chance of error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchant_analytics.llm.shared import stored

#: Columns added to the partial distances at a time.
BLOCK = 16
#: Width of the hypothesis test: larger abandons later.
CAUTION = 2.1
#: Rows of a list that one task scans at a time.
SCANNED = 1 << 14
#: Queries that one task answers at a time.
ASKED = 1 << 16
#: Rows compared before the bound on the distance is tightened.
CHUNK = 1024


def _rotation(dimensions: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(11).standard_normal((dimensions, dimensions)))[0]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pd.Series, dimensions: int) -> np.ndarray:
    return np.array(column.tolist(), np.float64).reshape(-1, dimensions)


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Centres by spherical k-means."""
    centres = sample[np.random.default_rng(5).permutation(len(sample))[:lists]]
    for _ in range(rounds):
        own = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-30), centres)
    return centres


def adaptive_scan(query: np.ndarray, rows: np.ndarray, k: int, skip: np.ndarray) -> np.ndarray:
    """Indexes of the k rotated rows nearest to a rotated query, with all that tie with the last; ``skip`` marks rows left out."""
    size = rows.shape[1]
    best = np.empty(0, np.int64)
    near = np.empty(0)
    for start in range(0, len(rows), CHUNK):
        alive = start + np.flatnonzero(~skip[start : start + CHUNK])
        bound = np.partition(near, k - 1)[k - 1] if len(near) >= k else np.inf
        partial = np.zeros(len(alive))
        for d in range(0, size, BLOCK):
            partial += np.square(rows[alive, d : d + BLOCK] - query[d : d + BLOCK]).sum(axis=1)
            seen = min(size, d + BLOCK)
            slack = (1 + CAUTION / np.sqrt(seen)) ** 2 * seen / size if seen < size else 1.0
            keep = partial <= bound * slack + 1e-9
            alive, partial = alive[keep], partial[keep]
        best, near = np.concatenate([best, alive]), np.concatenate([near, partial])
        if len(near) > k:
            keep = near <= np.partition(near, k - 1)[k - 1] + 1e-9
            best, near = best[keep], near[keep]
    return best


def nearest(vectors: DataFrame, query_every: int = 50, k: int = 5, probed: float = 0.6, sample_rows: int = 20_000) -> DataFrame:
    """The k vectors with the largest cosine for every row whose vec_id is divisible by ``query_every``.

    Returns query_id, rank from 1, vec_id and score, the cosine of the original
    vectors in double precision; ties go to the smaller vec_id.  Every row is in the index; only its
    centres are fitted on a sample of about ``sample_rows``.  A query looks into
    its nearest lists until they hold the share ``probed`` of all rows and at
    least 20 k of them.  The default finds over nine in ten neighbours even
    among vectors without any clusters; clustered ones need far less.

    Rows without vec_id and vectors that are null, zero, of another length than
    most, or hold a null or non-finite number take no part.  Other columns are ignored.
    """
    value = F.col("embedding")
    fine = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    usable = vectors.select(F.col("vec_id").cast("long"), value.cast("array<double>").alias("embedding")).where(F.col("vec_id").isNotNull() & fine)
    sizes = usable.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    result = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], result)
    dimensions, n = sizes["d"], sizes["count"]
    usable = usable.where(F.size("embedding") == dimensions)
    picked = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < F.lit(min(1.0, sample_rows / n) * (1 << 30)))
    sample = _unit(_matrix(picked.select("embedding").toPandas()["embedding"], dimensions))
    centres = fit_centres(sample, max(1, min(len(sample), 1 << 14, round(n**0.5)))) if len(sample) else np.eye(1, dimensions)

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = (_unit(_matrix(frame["embedding"], dimensions)) @ centres.T).argmax(axis=1)
            yield frame.assign(list=own)

    index = stored(usable.mapInPandas(assign, "vec_id long, embedding array<double>, list int"), "vector-index")
    held = np.zeros(len(centres), np.int64)
    for r in index.groupBy("list").count().collect():
        held[r["list"]] = r["count"]
    blocks = np.maximum(1, -(-held // SCANNED))
    wanted = max(20 * k, probed * n)

    def probe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            order = np.argsort(-(_unit(_matrix(frame["embedding"], dimensions)) @ centres.T), axis=1, kind="stable")
            before = np.cumsum(held[order], axis=1) - held[order]
            looked = [o[(b < wanted) & (held[o] > 0)] for o, b in zip(order, before)]
            pairs = [(q, x, b) for q, lists in enumerate(looked) for x in lists for b in range(blocks[x])]
            at, lists, block = np.array(pairs, np.int64).reshape(-1, 3).T
            some = frame.iloc[at]
            yield pd.DataFrame({"query_id": some["vec_id"].to_numpy(), "query": some["embedding"].to_numpy(), "list": lists, "block": block})

    def scan(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            x, q = _matrix(rows["embedding"], dimensions), _matrix(queries["query"], dimensions)
            turn, ids = _rotation(dimensions), rows["vec_id"].to_numpy()
            x_turned, q_turned = _unit(x) @ turn, _unit(q) @ turn
            for query_id, own, turned in zip(queries["query_id"], q, q_turned):
                near = adaptive_scan(turned, x_turned, k, ids == query_id)
                score = (x[near] * own).sum(axis=1) / (np.sqrt(np.square(x[near]).sum(axis=1)) * np.sqrt(np.square(own).sum()))
                first = np.lexsort((ids[near], -score))[:k]
                found += zip([query_id] * len(first), ids[near][first], score[first])
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    block_of = F.array(*[F.lit(int(b)) for b in blocks]) if blocks.max() > 1 else None
    block = F.pmod(F.xxhash64("vec_id"), F.get(block_of, F.col("list"))) if block_of is not None else F.lit(0)
    asked = index.where(F.col("vec_id") % query_every == 0)
    # Many queries may look into one list, so they take turns, and each turn meets the list's rows.
    turns = max(1, -(-asked.count() // ASKED))
    queries = asked.mapInPandas(probe, "query_id long, query array<double>, list int, block long").withColumn("turn", F.pmod(F.xxhash64("query_id"), F.lit(turns)))
    rows = index.withColumn("block", block.cast("long")).withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(turns - 1).cast("long"))))
    group = ["list", "block", "turn"]
    found = rows.groupBy(*group).cogroup(queries.groupBy(*group)).applyInPandas(scan, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
