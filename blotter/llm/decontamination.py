"""Finds benchmark items inside training documents.

Words are compared without case and punctuation, as runs of five. A document
window of an item's length is fingerprinted (SimHash) where it shares at least
one run of words with the item set; other windows have similarity 0. Blocks of
the fingerprint, each with its close variants, index the items so that every
fingerprint within ``RADIUS`` bits is found. Candidates are then compared
exactly: the runs count as often as they occur (weighted Jaccard similarity).

Null and empty texts match nothing, and neither do items of under five words.
Repeated rows are reported once. Other columns are ignored.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.saving import saved
from blotter.llm.selection import without_ids
from blotter.llm.words import let, shingles

#: Of windows that are 0.8 similar to an item, the least that counts, 97 % and more
#: are within this radius; closer ones nearly always are. An unrelated item of the
#: same length meets a window in 4 % of cases in the index, and hardly ever
#: within the radius.
BITS, BLOCKS, RADIUS = 64, 4, 15
#: Two fingerprints within RADIUS differ by at most this many bits in some block.
#: The items, which are few, are indexed with all such changes.
NEAR = RADIUS // BLOCKS
#: An index of up to this many rows (about 50 MB) is sent to every executor.
BROADCAST_ROWS = 1_000_000


def plain_words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def fingerprint(hashes: Column) -> Column:
    """SimHash: each bit is the majority of that bit over all hashes."""
    ones = lambda b: F.aggregate(
        hashes, F.lit(0), lambda n, h: n + F.call_function("shiftright", h, b).bitwiseAND(1).cast("int")
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("bigint"),
        lambda bits, b: bits.bitwiseOR(F.when(
            2 * ones(b) > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("bigint"), b)
        ).otherwise(F.lit(0).cast("bigint"))),
    )


def _entries(rows: DataFrame, hashes: str, changes: int) -> DataFrame:
    """Adds the fingerprint of a column as ``bits``, once for each ``block`` and
    each ``value`` that up to ``changes`` other bits give the block."""
    width = BITS // BLOCKS
    masks = [sum(1 << b for b in c) for n in range(changes + 1) for c in combinations(range(width), n)]
    blocks = let(fingerprint(F.col(hashes)), lambda bits: F.array(*[
        F.struct(
            bits.alias("bits"), F.lit(k).alias("block"),
            F.shiftright(bits, k * width).bitwiseAND(2**width - 1).alias("value"),
        )
        for k in range(BLOCKS)
    ]))
    changed = rows.select("*", F.inline_outer(blocks)).select(
        "*", F.explode_outer(F.array(*[F.lit(m).cast("bigint") for m in masks])).alias("mask")
    )
    return changed.withColumn("value", F.col("value").bitwiseXOR(F.col("mask"))).drop("mask")


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two lists of hashes: each hash weighs as
    often as it occurs."""
    times = lambda xs, h: F.size(F.filter(xs, lambda x: x == h))
    common = F.aggregate(
        F.array_intersect(a, b), F.lit(0), lambda n, h: n + F.least(times(a, h), times(b, h))
    )
    return common / (F.size(a) + F.size(b) - common)


def _checked(index: DataFrame) -> DataFrame:
    """With a broadcast hint if the rows are few enough; a shuffle join else."""
    few = index.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return F.broadcast(index) if few else index


def candidates(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, first_word, window, item_id and item (both as hashed runs) of the
    windows whose fingerprints are within RADIUS of an item's."""
    # Generators are the outer kind: for others Spark adds a filter that computes
    # the exploded array a second time. The joins drop the null rows.
    known = items.select("item_id", let(plain_words(F.col("text")), shingles).alias("runs")).where(
        F.size("runs") > 0
    )
    places = known.select(F.size("runs").alias("length"), F.posexplode_outer("runs").alias("at", "run")).distinct()
    found = (
        docs.select("doc_id", let(plain_words(F.col("text")), shingles).alias("runs"))
        .select("doc_id", "runs", F.posexplode_outer("runs").alias("pos", "run"))
        .join(_checked(places), "run")
    )
    start = F.greatest(F.col("pos") - F.col("at"), F.lit(0))
    windows = (
        found.select("doc_id", start.alias("first_word"), "length", F.slice("runs", start + 1, F.col("length")).alias("window"))
        .dropDuplicates(["doc_id", "first_word", "length", "window"])
    )
    index = _entries(known.select("item_id", F.col("runs").alias("item"), F.size("runs").alias("length")), "item", NEAR)
    # The runs are added to the few pairs that are near, not to each entry.
    index = index.select("item_id", "length", "block", "value", F.col("bits").alias("item_bits"))
    near = (
        _entries(windows, "window", 0).join(index, ["length", "block", "value"])
        .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
        .dropDuplicates(["doc_id", "first_word", "length", "window", "item_id"])
    )
    sized = known.select("item_id", F.size("runs").alias("length"), F.col("runs").alias("item")).distinct()
    return near.join(_checked(sized), ["item_id", "length"]).select("doc_id", "first_word", "window", "item_id", "item")


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id, item_id, similarity and first_word (position of the window,
    from 0) for each item that a document holds; the best window of each pair,
    the first of equally good ones.

    ``docs`` has doc_id and text, ``items`` item_id and text.
    """
    scored = candidates(docs, items).withColumn("similarity", similarity(F.col("window"), F.col("item")))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("first")))
    return (
        scored.where(F.col("similarity") >= threshold)
        .groupBy("doc_id", "item_id").agg(best.alias("best"))
        .select("doc_id", "item_id", "best.similarity", (-F.col("best.first")).alias("first_word"))
    )


def remove_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    leaks = saved(find_leaks(docs, items, threshold).select("doc_id").distinct())
    return without_ids(docs, leaks).select(docs.columns)
