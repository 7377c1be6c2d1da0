"""Pack documents into training sequences of fixed length: concatenate and cut.

All token ids form one long stream, and sequences are consecutive windows of
it, so only the very last one needs padding.  A first pass encodes the texts
and notes each document's place within its task; sums over the tasks' totals
turn that into its place in the stream; a second pass cuts every document at
the window borders.  Nothing is sorted or shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchant_analytics.llm.shared import id_number, id_text, stored, with_part_start
from merchant_analytics.llm.token_ids import SharedEncoder, default_tokenizer

PIECES = "doc_id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def encoded(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Ids of every document with the end id, and its place among those of the same task."""
    encoder = SharedEncoder(docs.sparkSession, tokenizer_file)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        text_ids, place = encoder.get(), 0
        end = np.array([end_id], text_ids.dtype).tobytes()
        for frame in frames:
            ids = [x + end for x in text_ids.encode(frame["text"])]
            n = np.array([len(x) // len(end) for x in ids], np.int64)
            yield pd.DataFrame(
                {"part": TaskContext.get().partitionId(), "doc_id": frame["doc_id"], "n": n, "place": place + n.cumsum() - n, "width": len(end), "ids": ids}
            )
            place += int(n.sum())

    rows = docs.select(id_text("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(encode, "part int, doc_id string, n long, place long, width int, ids binary")


def pack(docs: DataFrame, tokenizer_file: str | None = None, length: int = 4096, end_id: int = 2) -> DataFrame:
    """One row per piece of a document and the sequence it lies in.

    ``start`` counts the document's ids before the piece, ``offset`` those of
    its sequence.  Null and empty texts hold the end id alone; a null doc_id
    stays null; repeated rows are packed each time; other columns are ignored;
    no documents give no pieces.
    """
    ids = stored(encoded(docs, tokenizer_file or default_tokenizer(), end_id), "packed-ids")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            begin = (frame["place"] + frame["part_start"]).to_numpy(np.int64)
            n = frame["n"].to_numpy(np.int64)
            first = begin // length
            pieces = (begin + n - 1) // length - first + 1
            doc = np.repeat(np.arange(len(frame)), pieces)
            nth = np.arange(len(doc)) - np.repeat(pieces.cumsum() - pieces, pieces)
            sequence = first[doc] + nth
            start = np.maximum(sequence * length, begin[doc])
            stop = np.minimum((sequence + 1) * length, (begin + n)[doc])
            wide = [np.frombuffer(x, f"<u{w}").astype("<u4") for x, w in zip(frame["ids"], frame["width"])]
            within = start - begin[doc]
            checks = [zlib.crc32(wide[d][a : a + k]) for d, a, k in zip(doc, within, stop - start)]
            yield pd.DataFrame(
                {"doc_id": frame["doc_id"].array[doc], "start": within, "length": stop - start, "ids_crc32": checks, "doc_tokens": n[doc], "sequence_id": sequence, "offset": start - sequence * length}
            )

    return id_number(with_part_start(ids, "part", "n", "part_start").mapInPandas(cut, PIECES))
