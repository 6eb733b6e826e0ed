"""Packs documents into training sequences of several permitted lengths.

Best fit, longest first: a document goes into the open sequence that it fills
best. If none has room, a new one is opened with the length whose cost for
each expected token is least. In the end every sequence shrinks to the
shortest permitted length that holds its contents. Documents longer than the
longest sequence are cut; nothing is dropped.

Tasks pack their own share of the documents, dealt by hash, so a task's memory
depends on its share alone. Null and empty texts count one token (the end
mark). Repeated rows are packed as often as they occur. An empty table gives
no rows.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.tokens import definition, encoder

LENGTHS = (512, 1024, 2048, 4096, 8192)
#: Share of a new sequence's free room that later documents are expected to fill.
EXPECTED_FILL = 0.95


def sequence_cost(length: int) -> float:
    """Relative cost of one sequence: linear layers, attention, and a fixed part."""
    return 64 + length + length**2 / 32768


def best_fit(
    sizes: Sequence[int], lengths: Sequence[int] = LENGTHS, cost: Callable[[int], float] = sequence_cost
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each size (longest first, none above the longest length): its bin,
    its offset there and the bin's final length."""
    lengths = sorted(lengths)
    rooms: list[int] = []  # the different amounts of room, ascending
    bins: dict[int, list[int]] = {}  # room: open bins with it
    used: list[int] = []
    at, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    opened: dict[int, int] = {}
    for i, size in enumerate(sizes):
        k = bisect_left(rooms, size)
        if k < len(rooms):
            room = rooms[k]
            b = bins[room].pop()
            if not bins[room]:
                del bins[room], rooms[k]
        else:
            if size not in opened:
                opened[size] = min(
                    (n for n in lengths if n >= size),
                    key=lambda n: cost(n) / (size + (n - size) * EXPECTED_FILL),
                )
            room, b = opened[size], len(used)
            used.append(0)
        at[i], offset[i] = b, used[b]
        used[b] += size
        if room > size:
            if room - size not in bins:
                bins[room - size] = []
                insort(rooms, room - size)
            bins[room - size].append(b)
    final = np.array(lengths)[np.searchsorted(lengths, used)] if used else np.empty(0, np.int64)
    return at, offset, final[at] if used else final


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and n_tokens, the end mark included."""
    shared = docs.sparkSession.sparkContext.broadcast(definition(tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        for batch in batches:
            sizes = [len(ids) + 1 for ids in encode.ids(t.as_py() for t in batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_tokens long")


def pack(sizes: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Places every piece of every document of ``sizes`` (doc_id, n_tokens).

    Returns doc_id, piece (from 0), n_tokens of the piece, sequence_id,
    position in the sequence, and sequence_length.
    """
    longest = max(lengths)
    rest = F.col("n_tokens") - F.col("piece") * longest
    pieces = sizes.select(
        "doc_id", "n_tokens",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("n_tokens") - 1) / longest).cast("int"))).alias("piece"),
    ).withColumn("n_tokens", F.least(rest, F.lit(longest)))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*frames, pd.DataFrame({"doc_id": [], "n_tokens": [], "piece": []}, dtype="int64")])
        if len(rows):
            at, offset, length = best_fit(rows["n_tokens"].tolist(), lengths)
            first = TaskContext.get().partitionId() << 40
            yield rows.assign(sequence_id=first + at, position=offset, sequence_length=length)

    # Sorted, so that a task that is run again packs alike.
    dealt = pieces.repartition("doc_id", "piece").sortWithinPartitions(F.desc("n_tokens"), "doc_id", "piece")
    return dealt.mapInPandas(
        place, "doc_id long, n_tokens long, piece int, sequence_id long, position long, sequence_length long"
    )
