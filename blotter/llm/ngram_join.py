"""Groups documents whose word shingles overlap (Jaccard similarity).

Words are split at white space and compared with A-Z in lower case. A
document's set holds its runs of five words; a shorter document has its whole
sequence as one element, and one without words has an empty set and no links.

Documents with equal sets are one from the start. The others are compared
without missing a pair:

1. Two similar documents share a known number of the first elements of their
   sets in any common order. In the order of hashes this rules out most
   documents cheaply, as their first elements occur nowhere else.
2. The rest are ordered by how rare an element is. The first elements (the
   prefix, extended by one) are indexed: rare ones singly, and frequent ones in
   pairs, of which similar documents must share one if they share no single.
   Frequent elements of documents that have many of them stay single, as the
   pairs would be too many.
3. Within an index entry all documents are compared with one of them. Similar
   ones form groups, and only documents of different groups are compared
   further, so large groups of copies cost about one comparison a document.

Comparisons are exact. Null texts count as empty. Repeated rows share a group
and are returned as often as they occur. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm import hashing
from blotter.llm.components import components
from blotter.llm.saving import saved, written
from blotter.llm.selection import one_of_each_id, with_ids, without_ids

WIDTH = 5
#: Similarity in percent.
SIMILAR = 80
#: Documents of an index entry above which its element counts as frequent, and
#: frequent elements of a document up to which they are paired.
FREQUENT, PAIRED = 50, 12

_LOWER = hashing.BYTE.copy()
_LOWER[65:91] = hashing.BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PLACES = hashing.powers(0xC2B2AE3D27D4EB4F, WIDTH + 1)


def _sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The hashes of each text's shingles, ascending."""
    parts = [(t or "").encode() for t in texts]
    ends = np.cumsum([len(p) + 1 for p in parts])
    data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    start, end = edge[::2], edge[1::2]
    words = hashing.spans(hashing.prefix_sums(_LOWER[data]), start, end)
    runs = np.zeros(max(len(words) - WIDTH + 1, 0), np.uint64)
    for k in range(WIDTH):
        runs += words[k : k + len(runs)] * _PLACES[k]
    runs = hashing.mixed(runs)
    last = np.searchsorted(start, ends)
    for a, b in zip([0, *last[:-1].tolist()], last.tolist(), strict=True):
        if b - a >= WIDTH:
            found = np.sort(runs[a : b - WIDTH + 1])
            yield found[np.diff(found, prepend=~found[:1]) != 0]
        elif b > a:
            yield hashing.mixed((words[a:b] * _PLACES[: b - a]).sum(keepdims=True) + _PLACES[b - a])
        else:
            yield runs[:0]


def _in_groups(batch: pa.RecordBatch, size: int = 1_000_000) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """A batch in parts of about ``size`` characters."""
    first, held, chars = 0, [], 0
    for i, text in enumerate(batch["text"]):
        held.append(text.as_py())
        chars += len(held[-1] or "")
        if chars >= size or i == len(batch) - 1:
            yield batch.slice(first, len(held)), held
            first, held, chars = i + 1, [], 0


def _needed(n: int) -> int:
    """Elements that a set of n shares at least with a similar one."""
    return -(-SIMILAR * n // 100)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    """An array of lists of hashes."""
    offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*parts, np.empty(0, np.uint64)]).view(np.int64)))


def _outlines(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a signature of the set and its first hashes."""

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in _in_groups(batch):
                sets = list(_sets(texts))
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum() for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([np.bitwise_xor.reduce(hashing.mixed(s)) for s in sets], np.uint64).view(np.int64)),
                    _lists([s[: len(s) - _needed(len(s)) + len(s) // 20 + 1] for s in sets]),
                ], ["doc_id", "n_shingles", "sum", "xor", "first"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        outline, "doc_id long, n_shingles long, sum long, xor long, first array<long>"
    )


def _full_sets(docs: DataFrame) -> DataFrame:
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in _in_groups(batch):
                yield pa.RecordBatch.from_arrays([part["doc_id"], _lists(list(_sets(texts)))], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(full, "doc_id long, shingles array<long>")


def _possible(outlines: DataFrame, equal: DataFrame) -> DataFrame:
    """Documents that can have a partner, judged by their first hashes.
    ``equal`` has the first document of each class of equal sets as ``same``
    and the number of its ``copies``; only these documents are returned."""
    first = outlines.select("doc_id", "n_shingles", F.explode("first").alias("h"))
    shared = first.groupBy("h").agg(F.count("*").cast("int").alias("uses")).where("uses > 1")
    found = first.join(shared, "h").groupBy("doc_id", "n_shingles").agg(F.collect_list("uses").alias("uses"))
    # A hash that only the document's own copies have doesn't count. Similar sets of
    # n and m elements share min(n, m) // 20 + 1 of these hashes, and m >= 0.8 n.
    own = equal.select(F.col("same").alias("doc_id"), "copies")
    hits = F.size(F.filter("uses", lambda n: n > F.col("copies")))
    return found.join(own, "doc_id").where(hits >= F.floor(F.col("n_shingles") * SIMILAR / 2000) + 1).select("doc_id")


def _index(sets: DataFrame) -> DataFrame:
    """key, doc_id, n and at (position of the key's first element) of every
    index entry with two documents or more."""
    n = F.size("shingles")
    elements = sets.select("doc_id", n.alias("n"), F.explode("shingles").alias("h"))
    uses = elements.groupBy("h").agg(F.count("*").alias("uses")).where("uses > 1")
    # Elements of one document only come first and need no row.
    ranked = elements.join(uses, "h").groupBy("doc_id", "n").agg(
        F.sort_array(F.collect_list(F.struct("uses", "h"))).alias("known")
    )
    length = F.col("n") - F.ceil(F.col("n") * SIMILAR / 100).cast("int") + 2 - F.col("alone")
    prefix = saved(
        ranked.withColumn("alone", F.col("n") - F.size("known"))
        .where(length > 0)
        .withColumn("known", F.slice("known", F.lit(1), length))
        .select("doc_id", "n", F.size(F.filter("known", lambda x: x["uses"] > FREQUENT)).alias("frequent"),
                F.posexplode("known").alias("at", "e"), "alone")
        .select("doc_id", "n", "frequent", (F.col("at") + F.col("alone")).alias("at"), "e.h", "e.uses")
    )
    paired = prefix.where(F.col("uses") > FREQUENT).groupBy("h").agg(F.max("frequent").alias("most")).where(
        F.col("most") <= PAIRED
    ).select("h", F.lit(True).alias("paired"))
    marked = prefix.join(paired, "h", "left")
    single = marked.where("paired is null").select(F.col("h").alias("key"), "doc_id", "n", "at")
    pairs = (
        marked.where("paired").groupBy("doc_id", "n").agg(F.sort_array(F.collect_list(F.struct("at", "h"))).alias("e"))
        .select("doc_id", "n", F.explode(F.flatten(F.transform("e", lambda x, i: F.transform(
            F.filter("e", lambda y: y["at"] > x["at"]),
            lambda y: F.struct(F.xxhash64(x["h"], y["h"]).alias("key"), x["at"].alias("at")),
        )))).alias("p"))
        .select("p.key", "doc_id", "n", "p.at")
    )
    return single.unionByName(pairs)


def _may_match(a: str, b: str) -> Column:
    """Whether sizes and positions leave room for the overlap that two similar
    sets need; one common element may come before the key."""
    size = F.col(f"{a}.n") + F.col(f"{b}.n")
    left = F.least(F.col(f"{a}.n") - F.col(f"{a}.at"), F.col(f"{b}.n") - F.col(f"{b}.at")) + 1
    return left * (100 + SIMILAR) >= SIMILAR * size


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar."""
    side = lambda c: sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"set_{c}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return both.where(100 * common >= SIMILAR * union).select("a", "b")


def _links(sets: DataFrame) -> DataFrame:
    """Links that connect all similar documents of ``sets``."""
    index = saved(_index(sets))
    # The largest set has lost the fewest elements, so most copies are close to it.
    leaders = index.groupBy("key").agg(
        F.count("*").alias("uses"), F.min(F.struct("at", "doc_id", "n")).alias("leader")
    ).where("uses > 1").select("key", F.col("leader.doc_id").alias("doc_id"), "leader.n", "leader.at")
    to_leader = index.alias("x").join(leaders.alias("y"), "key").where(
        (F.col("x.doc_id") != F.col("y.doc_id")) & _may_match("x", "y")
    ).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
    links = saved(_verified(to_leader, sets))

    group = components(links).withColumnsRenamed({"node": "doc_id", "component": "label"})
    grouped = index.join(group, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    main = grouped.groupBy("key").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.min(F.struct("at", "doc_id", "n", "label")).alias("leader")
    ).where("low != high").select("key", F.col("leader.label").alias("main"), F.col("leader.doc_id").alias("leader"))
    rows = saved(grouped.join(main, "key"))
    rest = rows.where("label != main").alias("x").join(rows.alias("y"), "key").where(
        (F.col("x.label") != F.col("y.label")) & (F.col("y.doc_id") != F.col("y.leader"))
        & ((F.col("y.label") == F.col("y.main")) | (F.col("x.doc_id") < F.col("y.doc_id"))) & _may_match("x", "y")
    ).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
    return links.union(_verified(rest, sets))


def group_similar(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id that links
    lead to, itself included) of every document. ``docs`` has doc_id and text."""
    outlines = written(_outlines(docs))
    equal = outlines.where("n_shingles > 0").groupBy("n_shingles", "sum", "xor").agg(
        F.min("doc_id").alias("same"), F.count("*").alias("copies")
    )
    equal = saved(equal)
    possible = saved(_possible(outlines, equal))
    texts = with_ids(docs.select(F.col("doc_id").cast("long"), "text"), possible)
    sets = written(_full_sets(one_of_each_id(texts)))
    groups = components(_links(sets)).withColumnsRenamed({"node": "same", "component": "label"})
    return (
        outlines.drop("first").join(equal.drop("copies"), ["n_shingles", "sum", "xor"], "left").join(groups, "same", "left")
        .select("doc_id", "n_shingles", F.coalesce("label", "same", "doc_id").alias("component_id"))
    )


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of each group of similar ones, with its own columns:
    the one with the smallest doc_id. Rows without a doc_id stay."""
    others = saved(group_similar(docs).where("doc_id != component_id").select("doc_id").distinct())
    return one_of_each_id(without_ids(docs, others)).select(docs.columns)
