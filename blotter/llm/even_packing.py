"""Packs documents into training windows that are filled almost equally.

Documents fill whole windows first. What is left of each is cut into one large
and a few small pieces, which join a pool of some thousand. Karmarkar-Karp differencing divides a pool among
its windows: every piece starts as a partition of its own, and again and again
the two most uneven partitions merge, large windows of one with small windows
of the other. The windows end up nearly equal. While the fullest exceeds the
capacity, the pool gets more windows and is divided anew.

Null and empty texts have the end mark alone. Repeated rows are packed as often
as they occur. Other columns are ignored, and an empty table gives no rows. A
task holds the tokens of one batch of documents, or the sizes of one pool.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.saving import saved
from blotter.llm.tokens import definition, encoder

CAPACITY = 1024
#: Pieces that are divided together.
POOL = 2048
#: What is left of a document gives off three quarters again and again, until
#: so little remains. The small pieces even out what large ones leave uneven.
SMALLEST = 32


def balanced(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each piece, by multiway differencing."""
    member_of = np.arange(len(sizes))
    # Partitions: their filled windows' excess over the emptiest, ascending,
    # and a piece that stands for each window.
    heap = [(-int(s), i, np.array([s], np.int64), np.array([i])) for i, s in enumerate(sizes)]
    heapify(heap)
    while len(heap) > 1:
        _, i, a, a_piece = heappop(heap)
        _, j, b, b_piece = heappop(heap)
        both = max(0, len(a) + len(b) - windows)
        member_of[b_piece[:both][::-1]] = a_piece[:both]
        total = np.concatenate([a[:both] + b[:both][::-1], a[both:], b[both:]])
        piece = np.concatenate([a_piece, b_piece[both:]])
        order = np.argsort(total, kind="stable")
        total, piece = total[order], piece[order]
        if len(total) == windows:
            total = total - total[0]
        heappush(heap, (-int(total[-1]), min(i, j), total, piece))
    while not np.array_equal(above := member_of[member_of], member_of):
        member_of = above
    return np.unique(member_of, return_inverse=True)[1]


def divided(sizes: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """The window of each piece; as few windows as differencing can do with."""
    total = int(sizes.sum())
    windows = -(-total // capacity)
    while True:
        at = balanced(sizes, windows)
        over = int(np.bincount(at, sizes).max()) - capacity
        if over <= 0:
            return at
        windows = max(windows + 1, -int(-total // max(1, total / windows - over)))


def _pieces(n_tokens: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and end of a document's pieces."""
    at = n_tokens - n_tokens % capacity
    yield from ((a, a + capacity) for a in range(0, at, capacity))
    while n_tokens - at > SMALLEST:
        large = n_tokens - at - (n_tokens - at) // 4
        yield at, at + large
        at += large
    if at < n_tokens:
        yield at, n_tokens


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all documents (doc_id, text): doc_id, start, length,
    ids_crc32 (of the ids as 32-bit integers), doc_tokens, and a number for
    each piece."""
    shared = docs.sparkSession.sparkContext.broadcast(definition(tokenizer))
    columns = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "piece")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, piece = encoder(shared.value), TaskContext.get().partitionId() << 36
        for batch in batches:
            rows = []
            texts = encode.ids(t.as_py() for t in batch["text"])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), texts, strict=True):
                ids = np.append(ids, end_id).astype("<u4")
                for a, b in _pieces(len(ids), capacity):
                    rows.append((doc_id, a, b - a, zlib.crc32(ids[a:b]), len(ids), piece))
                    piece += 1
            values = zip(*rows, strict=True) if rows else [[]] * len(columns)
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in values], columns)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, ", ".join(f"{c} long" for c in columns))


def pack_evenly(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Places every token of ``docs`` (doc_id, text) in a window.
    ``tokenizer``: path of a tokenizer's JSON file, read here.

    Returns for each piece of a document doc_id, start (its first token),
    length, ids_crc32, doc_tokens, sequence_id and offset (its place in that
    sequence)."""
    pieces = saved(cut_documents(docs, tokenizer, end_id, capacity))
    placed = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    full = F.col("length") == capacity
    whole = pieces.where(full).withColumns({"sequence_id": F.col("piece") * 2, "offset": F.lit(0).cast("long")})
    pools = max(1, round(pieces.where(~full).count() / POOL))

    def place(pool: pd.DataFrame) -> pd.DataFrame:
        # In the same order if the task is run again.
        pool = pool.sort_values("piece", ignore_index=True)
        at = divided(pool["length"].to_numpy(), capacity)
        pool["sequence_id"] = pool["piece"].groupby(at).transform("min") * 2 + 1
        pool["offset"] = pool["length"].groupby(at).cumsum() - pool["length"]
        return pool[placed]

    dealt = pieces.where(~full).groupBy(F.pmod(F.xxhash64("piece"), F.lit(pools)))
    return whole.select(placed).unionByName(dealt.applyInPandas(place, ", ".join(f"{c} long" for c in placed)))
