"""Token ids of a corpus stored as wavelet matrices.

A shard holds the ids of consecutive documents as bit planes.  Plane by plane,
from the highest bit, the ids with a zero are moved before those with a one;
counting ones up to a position then leads to any token, to the number of times
an id occurs before a position, and to its n-th occurrence, without unpacking
the shard.  The store is a Parquet dataset with one compressed record a shard.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchant_analytics.llm.shared import id_number, id_text, with_part_start
from merchant_analytics.llm.token_ids import SharedEncoder, default_tokenizer

MAGIC = b"WMX1"
#: Bytes of a plane between two stored counts of ones.
BLOCK = 64


class WaveletMatrix:
    """Ids of one shard with random access, counting and occurrence lookup."""

    def __init__(self, n: int, zeros: list[int], planes: list[np.ndarray], ranks: list[np.ndarray]) -> None:
        self.n, self.zeros, self.planes, self.ranks = n, zeros, planes, ranks

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        ids = np.asarray(ids)
        zeros, planes, ranks = [], [], []
        for level in reversed(range(int(ids.max(initial=0)).bit_length())):
            ones = (ids >> level & 1).astype(bool)
            plane = np.packbits(ones)
            sums = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), BLOCK), dtype=np.int64)
            zeros.append(int(len(ids) - sums.sum()))
            planes.append(plane)
            ranks.append((np.cumsum(sums) - sums).astype("<u4"))
            # Places are much faster to follow than a mask.
            ids = ids.take(np.concatenate([np.flatnonzero(~ones), np.flatnonzero(ones)]))
        return cls(len(ids), zeros, planes, ranks)

    def to_bytes(self) -> bytes:
        head = struct.pack(f"<4sQB{len(self.zeros)}Q", MAGIC, self.n, len(self.zeros), *self.zeros)
        return head + b"".join(x.tobytes() for x in (*self.ranks, *self.planes))

    @classmethod
    def from_bytes(cls, raw: bytes) -> WaveletMatrix:
        magic, n, levels = struct.unpack_from("<4sQB", raw)
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix")
        zeros = list(struct.unpack_from(f"<{levels}Q", raw, 13))
        at, size = 13 + 8 * levels, (n + 7) // 8
        blocks = -(-size // BLOCK)
        ranks = [np.frombuffer(raw, "<u4", blocks, at + 4 * blocks * i) for i in range(levels)]
        at += 4 * blocks * levels
        return cls(n, zeros, [np.frombuffer(raw, np.uint8, size, at + size * i) for i in range(levels)], ranks)

    def _ones(self, level: int, at: int) -> int:
        """Ones of a plane before a position."""
        if at == 0:
            return 0
        plane, block = self.planes[level], min(at // 8 // BLOCK, len(self.ranks[level]) - 1)
        ones = int(self.ranks[level][block]) + int(np.bitwise_count(plane[block * BLOCK : at // 8]).sum())
        return ones + (int(plane[at // 8]) >> 8 - at % 8).bit_count() if at % 8 else ones

    def access(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.n:
            raise IndexError(at)
        token = 0
        for level, zeros in enumerate(self.zeros):
            bit = int(self.planes[level][at // 8]) >> 7 - at % 8 & 1
            ones = self._ones(level, at)
            at = zeros + ones if bit else at - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` lie after the last plane."""
        if token >> len(self.zeros):
            return 0, 0
        start = 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, start), self._ones(level, end)
            one = token >> len(self.zeros) - 1 - level & 1
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return start, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often the token occurs before ``end``, or at all."""
        start, end = self._range(token, self.n if end is None else end)
        return end - start

    def select(self, token: int, nth: int) -> int:
        """Position of the token's n-th occurrence, from 0."""
        start, end = self._range(token, self.n)
        if not 0 <= nth < end - start:
            raise IndexError(nth)
        at = start + nth
        for level in reversed(range(len(self.zeros))):
            one = at >= self.zeros[level]
            wanted = at - self.zeros[level] if one else at
            low, high = 0, self.n
            while low < high:  # the first position with more than the wanted number of such bits up to it
                mid = (low + high) // 2
                ones = self._ones(level, mid + 1)
                low, high = (low, mid) if (ones if one else mid + 1 - ones) > wanted else (mid + 1, high)
            at = low
        return at

    def ids(self) -> np.ndarray:
        """All ids in order, undoing the planes from the last."""
        ids = np.zeros(self.n, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for level in reversed(range(len(self.zeros))):
            ones = np.unpackbits(self.planes[level], count=self.n).view(bool)
            before = np.empty_like(ids)
            before[np.flatnonzero(~ones)] = ids[: self.zeros[level]]
            before[np.flatnonzero(ones)] = ids[self.zeros[level] :] | 1 << len(self.zeros) - 1 - level
            ids = before
        return ids


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 2, shard_tokens: int = 1 << 21) -> None:
    """Encode every text and write the ids, in ascending doc_id order, as shards of about ``shard_tokens`` ids.

    A document is never split.  Null and empty texts hold the end id alone;
    null ids come first; repeated rows are stored each time; other columns
    are ignored; an empty table gives an empty store.
    """
    encoder = SharedEncoder(docs.sparkSession, tokenizer_file or default_tokenizer())

    def shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        text_ids = encoder.get()
        end = np.array([end_id], text_ids.dtype).tobytes()
        doc_ids: list[str | None] = []
        ids: list[bytes] = []
        size = written = 0

        def shard() -> pd.DataFrame:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), text_ids.dtype))
            row = {"part": TaskContext.get().partitionId(), "before": written, "n": matrix.n, "doc_ids": [doc_ids], "lengths": [[len(x) // len(end) for x in ids]], "matrix": [matrix.to_bytes()]}
            return pd.DataFrame(row)

        for frame in frames:
            keys = frame["doc_id"].tolist()
            for start in range(0, len(frame), 256):
                for key, x in zip(keys[start : start + 256], text_ids.encode(frame["text"][start : start + 256])):
                    doc_ids.append(key)
                    ids.append(x + end)
                    size += len(x) // len(end) + 1
                    if size >= shard_tokens:
                        yield shard()
                        written, size, doc_ids, ids = written + size, 0, [], []
        if ids:
            yield shard()

    (
        docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("doc_id", id_text("doc_id"))
        .mapInPandas(shards, "part int, before long, n long, doc_ids array<string>, lengths array<long>, matrix binary")
        .withColumn("doc_ids", F.col("doc_ids").cast("array<long>"))
        .write.option("compression", "zstd")
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The stored documents: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and, if wanted, ids."""

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                ids = WaveletMatrix.from_bytes(row.matrix).ids().astype("<u4")
                n = np.asarray(row.lengths, np.int64)
                ends = n.cumsum()
                for some in np.array_split(np.arange(len(n)), -(-len(n) // 1000)):
                    own = [ids[ends[i] - n[i] : ends[i]] for i in some]
                    yield pd.DataFrame(
                        {"doc_id": row.doc_ids[some], "start": row.part_start + row.before + ends[some] - n[some], "n_tokens": n[some], "ids_crc32": [zlib.crc32(x) for x in own]} | ({"ids": own} if with_ids else {})
                    )

    shards = with_part_start(spark.read.parquet(path), "part", "n", "part_start").withColumn("doc_ids", F.col("doc_ids").cast("array<string>"))
    return id_number(shards.mapInPandas(documents, "doc_id string, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids))
