"""Removes long passages that occur more than once in a corpus.

A byte is removed if it lies in a string of ``length`` bytes that also starts
anywhere else, in the same document or another. Overlaps count, and matches
never cross documents.

The corpus is cut without losing a match. Of all ``ANCHOR``-byte strings in a
window of ``length`` bytes the one with the smallest hash is its anchor; equal
windows have equal anchors. Neighbouring windows with one anchor form a run:

1. Anchors that occur once can't lie in a repeated string; their runs go.
2. Runs with the same contents as another are repeated as a whole.
3. The other runs share an anchor with different contents, as at the ends of a
   repeated passage. Their windows are compared one by one, within the anchor;
   where an anchor has very many such runs, the windows are dealt by their own
   hash instead, so no group has to fit in one task.

Strings are compared by 64-bit hashes. Null texts count as empty. Repeated rows
count as further documents, so their texts are removed if long enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.llm import hashing
from blotter.llm.saving import written

LENGTH, ANCHOR = 200, 100
#: Bytes hashed at once, and runs of an anchor that one task compares.
SLICE, GROUP_RUNS = 1_000_000, 20_000
PLACE = np.uint64(2**24 - 1)


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Texts as bytes in groups of about SLICE bytes, with the first's row."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append((text.as_py() or "").encode())
        size += len(held[-1])
        if size >= SLICE:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    left = np.minimum.accumulate(rows, axis=1).ravel()
    right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[: len(values) - width + 1], left[width - 1 : len(values)])


def _runs(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """row, start, n (windows), anchor and content hash of every run."""
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return {}
    anchor = min(ANCHOR, length)
    sums = hashing.prefix_sums(hashing.BYTE[data])
    every = hashing.spans(sums, slice(0, len(data) - anchor + 1), slice(anchor, len(data) + 1))
    # The low bits tell the place, so equal anchors side by side make two runs.
    place = np.arange(len(every), dtype=np.uint64) & PLACE
    least = _window_minimum((every & ~PLACE) | place, length - anchor + 1)
    row = np.repeat(np.arange(len(texts)), sizes)[: len(least)]
    begins = np.cumsum(sizes) - sizes
    inside = np.arange(len(least)) + length <= (begins + sizes)[row]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
    start = np.flatnonzero(new)
    n = np.diff(np.append(start, len(least)))
    start, n = start[inside[start]], n[inside[start]]
    at = start + ((least[start] - start.astype(np.uint64)) & PLACE).astype(np.int64)
    return {
        "row": row[start], "start": start - begins[row[start]], "n": n,
        "anchor": every[at].view(np.int64),
        "content": hashing.spans(sums, start, start + n - 1 + length).view(np.int64),
    }


def _find_runs(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _slices(batch["text"]):
                if found := _runs(texts, length):
                    rows = pa.array(first + found.pop("row"))
                    keys = {k: batch[k].take(rows) for k in ("doc_id", "version")}
                    yield pa.RecordBatch.from_pydict(keys | {k: pa.array(v) for k, v in found.items()})

    return docs.mapInArrow(
        find, "doc_id long, version long, start long, n long, anchor long, content long"
    )


def _windows(runs: DataFrame, length: int) -> DataFrame:
    """Of the runs with ``alone`` set, the stretches of windows that also occur
    in another run. ``runs`` has text and the runs of each document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (doc_id, version, text, runs) in enumerate(zip(*batch.columns, strict=True)):
                body, out = text.as_py().encode(), []
                for r in runs.as_py():
                    part = body[r["start"] : r["start"] + r["n"] - 1 + length]
                    if r["many"]:
                        sums = hashing.prefix_sums(hashing.BYTE[np.frombuffer(part, np.uint8)])
                        own = hashing.spans(sums, slice(0, r["n"]), slice(length, len(sums))).view(np.int64)
                        out += [(h, r["start"] + i, 1, r["alone"], None) for i, h in enumerate(own.tolist())]
                    else:
                        out.append((r["anchor"], r["start"], r["n"], r["alone"], part))
                columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (
                    pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()
                ), strict=True)]
                same = pa.array(np.full(len(out), k))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(same), batch["version"].take(same), *columns],
                    ["doc_id", "version", "key", "start", "n", "alone", "part"],
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "version", "start", "n"]
        held: list[tuple] = []

        def repeated(held: list[tuple]) -> pa.RecordBatch:
            out = []
            if held[0][6] is None:  # windows dealt by their hash: all are equal
                out = [(d, v, s, 1) for d, v, _, s, _, alone, _ in held if alone] if len(held) > 1 else []
            else:
                data = np.frombuffer(b"".join(h[6] for h in held), np.uint8)
                sums = hashing.prefix_sums(hashing.BYTE[data])
                sizes = np.array([len(h[6]) for h in held])
                n = np.array([h[4] for h in held])
                owner = np.repeat(np.arange(len(held)), n)
                at = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
                start = at + (np.cumsum(sizes) - sizes)[owner]
                own = hashing.spans(sums, start, start + length)
                _, which, times = np.unique(own, return_inverse=True, return_counts=True)
                twice = np.flatnonzero((times[which] > 1) & np.array([h[5] for h in held])[owner])
                new = np.ones(len(twice), bool)
                new[1:] = (np.diff(twice) > 1) | (np.diff(owner[twice]) > 0)
                first = np.flatnonzero(new)
                for i, m in zip(twice[first].tolist(), np.diff(np.append(first, len(twice))).tolist(), strict=True):
                    h = held[owner[i]]
                    out.append((h[0], h[1], h[3] + int(at[i]), m))
            columns = zip(*out, strict=True) if out else [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and row[2] != held[0][2]:
                    yield repeated(held)
                    held = []
                held.append(row)
                if row[6] is None and len(held) > GROUP_RUNS:
                    yield repeated(held)
                    held = [(*row[:5], False, None)]  # it is known that there is another
        if held:
            yield repeated(held)

    pieces = runs.mapInArrow(
        cut, "doc_id long, version long, key long, start long, n long, alone boolean, part binary"
    )
    # Equal keys of the two kinds, a chance in 2**64, would only meet as one group.
    return pieces.repartition("key").sortWithinPartitions("key", F.col("part").isNull()).mapInArrow(
        compare, "doc_id long, version long, start long, n long"
    )


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, version and ``spans``: start and n of the stretches of repeated
    windows in each document that has any. ``docs`` has doc_id, version, text."""
    runs = _find_runs(docs, length)
    shared = runs.groupBy("anchor").agg(F.count("*").alias("uses")).where("uses > 1").select("anchor")
    runs = written(runs.join(shared, "anchor"))
    first = F.min(F.struct("doc_id", "version", "start", "n")).alias("first")
    contents = written(runs.groupBy("anchor", "content").agg(F.count("*").alias("uses"), first))
    whole = runs.join(contents.where("uses > 1").select("anchor", "content"), ["anchor", "content"])
    mixed = contents.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    open_runs = contents.join(mixed, "anchor").select(
        "first.doc_id", "first.version",
        F.struct(
            "first.start", "first.n", "anchor", (F.col("uses") == 1).alias("alone"),
            (F.col("kinds") > GROUP_RUNS).alias("many"),
        ).alias("run"),
    )
    by_document = open_runs.groupBy("doc_id", "version").agg(F.collect_list("run").alias("runs"))
    partly = _windows(
        docs.join(by_document, ["doc_id", "version"]).select("doc_id", "version", "text", "runs"), length
    )
    found = whole.select("doc_id", "version", "start", "n").unionByName(partly)
    return found.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "n")).alias("spans"))


def _kept(text: bytes, spans: list[dict], length: int) -> tuple[bytes, int]:
    """What is left of a text, and the number of stretches removed."""
    change = np.zeros(len(text) + 1, np.int32)
    for s in spans:
        change[s["start"]] += 1
        change[s["start"] + s["n"] - 1 + length] -= 1
    gone = np.cumsum(change[:-1]) > 0
    stretches = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()) if len(gone) else 0
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), stretches


def _with_spans(docs: DataFrame, length: int) -> DataFrame:
    """The columns of ``docs`` as struct ``doc``, with doc_id, text and spans."""
    rows = docs.select(
        F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("version", F.xxhash64("text"))
    return rows.join(repeated_spans(rows.select("doc_id", "version", "text"), length), ["doc_id", "version"], "left")


def removal_report(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (stretches removed) and kept_sha256
    of every document."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"], strict=True):
                body = text.as_py().encode()
                kept, n = _kept(body, spans.as_py() or [], length)
                rows.append((len(body), len(body) - len(kept), n, hashlib.sha256(kept).hexdigest()))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    return _with_spans(docs.select("doc_id", "text"), length).select("doc_id", "text", "spans").mapInArrow(
        report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents without their repeated passages, in their own columns.
    Characters cut in two at the edge of a passage go too; documents of which
    nothing but white space is left go as a whole."""

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [
                _kept(t.as_py().encode(), s.as_py(), length)[0].decode(errors="ignore") if s.is_valid else t.as_py()
                for t, s in zip(batch["text"], batch["spans"], strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(kept, pa.string())], ["doc", "text"])

    rows = _with_spans(docs, length).select("doc", "text", "spans")
    schema = StructType([rows.schema["doc"], rows.schema["text"]])
    kept = rows.mapInArrow(strip, schema).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.select(*[F.col("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
