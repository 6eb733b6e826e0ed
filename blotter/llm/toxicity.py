"""Toxicity scores from the nearest labelled examples.

Documents and examples are compared by TF-IDF cosine over all words and word
stems of the examples. Each word also weighs by how telling it is: how far, in
standard errors, its share of toxic examples is from that of all examples. The
document frequencies count the whole corpus. The nearest examples vote with
their similarity, smoothed towards the share of toxic examples.

The index holds blocks of similar examples and the largest weight of each word
in each block. Blocks that can't hold a nearer example are skipped. In the
others, words that many examples share are compared as dense matrices, the
rest through lists of the examples that have them; together that is every word.

Words are runs of letters, without case. A document without any word of the
examples (null and empty texts too) has no neighbours and gets the share of
toxic examples among such examples. Without labelled rows every score is 0.
Repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.saving import saved

#: Labelled rows that the model uses at most.
EXAMPLES = 20_000
NEIGHBOURS, BATCH = 25, 500
#: Weight of the share of toxic examples in a vote. Five-fold cross-validation on
#: teaching rows chose it, as it did the use of stems.
PRIOR_WEIGHT = 1.0
STEM = 4
#: Blocks of examples, and the share of a block from which a word counts as common
#: in it; only speed depends on them.
BLOCKS, COMMON = 2, 0.05
#: The share of all examples from which a word counts when blocks are chosen.
GROUPING = 0.2
#: Examples whose common terms are laid out as a matrix at a time.
DENSE_ROWS = 2000
#: Examples of which only the nearest is looked at in a first choice.
GROUPED = 16
#: More than rounding can change a similarity.
ROUNDING = 1e-4
#: Documents whose words are looked up together.
COUNTED = 4000
#: Words of a document that are reported.
SHOWN = 10


def letters(text: Column) -> Column:
    """The words of a text in lower case, with single spaces between them."""
    return F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\P{L}+", " ")


class Vocabulary:
    """The words and stems of the examples, with a weight for each. A stem is
    the first STEM letters of a word."""

    def __init__(self, words: pa.Array, stems: pa.Array):
        self.words, self.stems, self.size = words, stems, len(words) + len(stems)

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text in turn the places of its words and stems, ascending,
        and how often each occurs; and where the next text begins."""
        split = pc.split_pattern(texts, " ")
        coded = split.flatten().dictionary_encode()
        found, number = coded.dictionary, coded.indices.to_numpy()
        word = pc.fill_null(pc.index_in(found, self.words), -1).to_numpy()
        stem = pc.fill_null(pc.index_in(pc.utf8_slice_codeunits(found, 0, STEM), self.stems), -1).to_numpy()
        text = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy())) * self.size
        stem = np.where(stem < 0, -1, stem + len(self.words))
        both = np.concatenate([(text + place[number])[place[number] >= 0] for place in (word, stem)])
        both, times = np.unique(both, return_counts=True)
        ends = np.searchsorted(both, np.arange(1, len(texts) + 1) * self.size)
        return both % max(1, self.size), times, ends


def unit_vectors(at: np.ndarray, times: np.ndarray, ends: np.ndarray, weight: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Places and weights of each text's terms, of length one together, from
    what ``Vocabulary.count`` returns and the weight of each term."""
    weights = (1 + np.log(times)) * weight[at]
    rows = zip(np.split(at.astype(np.int32), ends[:-1]), np.split(weights, ends[:-1]), strict=True)
    return [(places, (w / (np.linalg.norm(w) or 1)).astype(np.float32)) for places, w in rows]


def _texts(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of the batches, with their texts."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            part = batch.slice(start, rows)
            yield part, part["text"].cast(pa.large_string())
    # Arrow would keep it while the worker process runs other tasks.
    pa.default_memory_pool().release_unused()


class Block:
    """Similar examples, by the weights of their terms."""

    def __init__(self, at: np.ndarray, row: np.ndarray, weights: np.ndarray, rows: int, size: int):
        """An entry for each term of each example, ascending by ``at``, its term."""
        n = np.bincount(at, minlength=size)
        filled = np.flatnonzero(n)
        self.rows, self.maxima = rows, np.zeros(size, np.float32)
        self.maxima[filled] = np.maximum.reduceat(weights, (np.cumsum(n) - n)[filled]) if len(at) else 0
        common = n > COMMON * rows
        dense = common[at]
        self.columns = int(common.sum())
        self.column_of = np.where(common, np.cumsum(common) - 1, self.columns).astype(np.int32)
        # Common terms by example, the others by term.
        order = np.flatnonzero(dense)[np.argsort(row[dense], kind="stable")]
        self.column, self.value = self.column_of[at[order]], weights[order]
        self.end = np.append(0, np.cumsum(np.bincount(row[order], minlength=rows)))
        self.listed = np.empty(len(at) - len(order), [("row", np.int32), ("weight", np.float32)])
        self.listed["row"], self.listed["weight"] = row[~dense], weights[~dense]
        self.start = np.append(0, np.cumsum(np.where(common, 0, n)))

    def _common(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """What the common terms add to each similarity. Their matrix is made
        for some examples at a time, as all of it would take much memory."""
        asked = np.zeros((len(vectors), self.columns + 1), np.float32)
        for own, (at, weights) in zip(asked, vectors, strict=True):
            own[self.column_of[at]] = weights
        found = np.empty((len(vectors), self.rows), np.float32)
        space = np.empty((min(DENSE_ROWS, self.rows), self.columns + 1), np.float32)
        for first in range(0, self.rows, DENSE_ROWS):
            end = self.end[first : first + DENSE_ROWS + 1]
            matrix, entries = space[: len(end) - 1], slice(end[0], end[-1])
            matrix.fill(0)  # the last column, for all other terms, stays empty
            matrix[np.repeat(np.arange(len(matrix)), np.diff(end)), self.column[entries]] = self.value[entries]
            found[:, first : first + len(matrix)] = asked @ matrix.T
        return found

    def similarities(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Cosine of each vector with each example."""
        found = self._common(vectors)
        for own, (at, weights) in zip(found, vectors, strict=True):
            start = self.start[at]
            length = self.start[at + 1] - start
            some = np.flatnonzero(length)
            start, length, weights = start[some], length[some], weights[some]
            ends = np.cumsum(length)
            places = np.repeat(start - ends + length, length)
            places += np.arange(len(places))
            entries = self.listed.view(np.int64).take(places).view(self.listed.dtype)
            products = np.multiply(entries["weight"], np.repeat(weights, length), dtype=float)
            own += np.bincount(entries["row"], products, len(own))
        return found


def _grouped(at: np.ndarray, row: np.ndarray, weights: np.ndarray, rows: int, size: int) -> np.ndarray:
    """A number below BLOCKS for each example, alike for similar ones. It is
    found by k-means over the most common terms; only speed depends on it."""
    common = np.bincount(at, minlength=size) > GROUPING * rows
    dense = common[at]
    points = np.zeros((rows, int(common.sum())), np.float32)
    points[row[dense], (np.cumsum(common) - 1)[at[dense]]] = weights[dense]
    points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
    # Each new centre is the example farthest from the others; empty ones don't count.
    centres, nearest = points[:1], np.where(points.any(axis=1), -1, 2).astype(np.float32)
    while 0 < len(centres) < min(BLOCKS, rows):
        nearest = np.maximum(nearest, points @ centres[-1])
        centres = np.vstack([centres, points[nearest.argmin()]])
    group = np.zeros(rows, np.int64)
    for _ in range(5 if rows else 0):
        group = (points @ centres.T).argmax(axis=1)
        centres = np.vstack([points[group == g].sum(axis=0) for g in range(len(centres))])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return group


def _reached(near: np.ndarray) -> float:
    """A similarity that at least NEIGHBOURS examples reach, 0 if there are few
    examples: the largest ones of separate groups are compared."""
    groups = len(near) // GROUPED
    if groups < NEIGHBOURS:
        return 0.0
    return np.partition(near[: groups * GROUPED].reshape(GROUPED, groups).max(axis=0), -NEIGHBOURS)[-NEIGHBOURS]


class Index:
    """Blocks of similar examples, with the largest weight of each term in each
    block. A block whose largest weights can't add up to the similarity of the
    neighbours found so far is skipped, so the nearest examples are exact."""

    def __init__(self, ids: np.ndarray, toxic: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], size: int):
        """``vectors``: places and weights of each example, out of ``size`` terms."""
        filled = np.array([len(at) > 0 for at, _ in vectors], bool)
        self.base = float(toxic.mean()) if len(toxic) else 0.0
        self.without = float((toxic[~filled].sum() + self.base) / ((~filled).sum() + 1)) if len(toxic) else 0.0
        vectors = [v for v in vectors if len(v[0])]
        row = np.repeat(np.arange(len(vectors), dtype=np.int32), [len(at) for at, _ in vectors])
        at = np.concatenate([np.empty(0, np.int32), *(a for a, _ in vectors)]).astype(np.int32)
        weights = np.concatenate([np.empty(0, np.float32), *(w for _, w in vectors)])
        group = _grouped(at, row, weights, len(vectors), size)
        order = np.argsort(at, kind="stable")
        # One after the other, as each takes much memory.
        at = at[order]
        row = row[order]
        weights = weights[order]
        del order, vectors
        self.members = [np.flatnonzero(group == g) for g in np.unique(group)]
        self.ids, self.toxic, self.blocks = ids[filled], toxic[filled], []
        for members in self.members:
            own = (group == group[members[0]])[row]
            place = np.zeros(len(group), np.int32)
            place[members] = np.arange(len(members))
            self.blocks.append(Block(at[own], place[row[own]], weights[own], len(members), size))
        self.maxima = np.stack([b.__dict__.pop("maxima") for b in self.blocks], axis=1) if self.blocks else np.zeros((size, 0), np.float32)

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each vector the similarities and rows of the NEIGHBOURS nearest
        examples, and of all others that are as near as the last of them."""
        found = [(np.empty(0, np.float32), np.empty(0, np.int64))] * len(vectors)
        if not self.blocks:
            return found
        bounds = np.array([weights @ self.maxima[at] for at, weights in vectors]).reshape(len(vectors), -1)
        bounds = np.where(bounds > 0, bounds + ROUNDING, -1)
        least, best = np.zeros(len(vectors)), bounds.argmax(axis=1)
        # The most promising block of each vector comes first, so others are skipped.
        for first in (True, False):
            for b, (block, members) in enumerate(zip(self.blocks, self.members, strict=True)):
                asked = np.flatnonzero(((best == b) == first) & (bounds[:, b] >= least))
                for part in np.split(asked, range(BATCH, len(asked), BATCH)):
                    for k, near in zip(part, block.similarities([vectors[k] for k in part]), strict=True):
                        rows = np.flatnonzero(near >= max(least[k], _reached(near)) - ROUNDING)
                        near = near[rows].round(5)
                        kept = (near >= least[k]) & (near > 0)
                        near, rows = near[kept], rows[kept]
                        near, rows = np.append(found[k][0], near), np.append(found[k][1], members[rows])
                        if len(near) > NEIGHBOURS:
                            least[k] = np.partition(near, -NEIGHBOURS)[-NEIGHBOURS]
                            near, rows = near[near >= least[k]], rows[near >= least[k]]
                        found[k] = near, rows
        return found

    def scores(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[float, list[int]]]:
        """For each vector the vote of the nearest examples, and the ids of the
        first three. Equally near ones count by their id."""
        for near, rows in self.nearest(vectors):
            if not len(rows):
                yield self.without, []
                continue
            order = np.lexsort((self.ids[rows], -near))[:NEIGHBOURS]
            near, rows = near[order].astype(float), rows[order]
            vote = (near @ self.toxic[rows] + PRIOR_WEIGHT * self.base) / (near.sum() + PRIOR_WEIGHT)
            yield float(vote), self.ids[rows[:3]].tolist()


class Examples:
    """The examples' terms, packed to be sent to the executors, and the weight
    of each term. Every Python worker makes the index of them once."""

    def __init__(self, rows: pa.Table, weight: np.ndarray):
        self.ids, self.toxic, self.weight = rows["doc_id"].to_numpy(), rows["toxic"].to_numpy().astype(float), weight
        joined = lambda name, kind: np.frombuffer(b"".join(v.as_py() for v in rows[name]), kind)
        at, times = joined("at", np.int32), joined("times", np.int32)
        self.ends = np.cumsum(np.array([len(v.as_buffer()) // 4 for v in rows["at"]], np.int64))
        # Places ascend within a text, so their steps pack well.
        self.packed = [pa.compress(np.diff(at, prepend=np.int32(0)), "zstd", asbytes=True), pa.compress(times, "zstd", asbytes=True)]

    @cached_property
    def index(self) -> Index:
        size = 4 * int(self.ends[-1]) if len(self.ends) else 0
        steps, times = (np.frombuffer(pa.decompress(p, size, "zstd", asbytes=True), np.int32) for p in self.packed)
        vectors = unit_vectors(np.cumsum(steps, dtype=np.int32), times, self.ends, self.weight) if len(self.ends) else []
        return Index(self.ids, self.toxic, vectors, len(self.weight))


def _vocabulary(known: DataFrame) -> tuple[Vocabulary, np.ndarray]:
    """The examples' words and stems, and how telling each one is."""
    words = F.array_distinct(F.array_remove(F.split("text", " "), ""))
    terms = known.select("toxic", words.alias("word")).select(
        "toxic", F.explode(F.array(F.struct(F.lit(False).alias("stem"), F.col("word").alias("terms")), F.struct(
            F.lit(True).alias("stem"), F.array_distinct(F.transform("word", lambda w: F.substring(w, 1, STEM))).alias("terms")
        ))).alias("kind")
    ).select("toxic", "kind.stem", F.explode("kind.terms").alias("term"))
    counts = terms.groupBy("stem", "term").agg(F.count("*").alias("n"), F.sum("toxic").alias("k")).toArrow()
    counts = counts.sort_by([("stem", "ascending"), ("term", "ascending")]).combine_chunks()
    n, k = (counts[c].to_numpy().astype(float) for c in ("n", "k"))
    p = known.agg(F.avg("toxic")).first()[0] or 0.0
    telling = 1 + np.abs(k - n * p) / np.sqrt(n * p * (1 - p) + 1)
    names = pa.concat_arrays([pa.array([], pa.large_string()), *counts["term"].cast(pa.large_string()).chunks])
    n_words = len(names) - (pc.sum(counts["stem"]).as_py() or 0)
    return Vocabulary(names.slice(0, n_words), names.slice(n_words)), telling


def score_documents(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """doc_id, score (0 to 1), evidence (doc_ids of the nearest examples) and
    words (those that weigh most, SHOWN at most) of every document.

    ``docs`` has doc_id and text; ``labels`` has doc_id and toxic, and only
    its rows teach. At most ``examples`` of them are used, drawn by hash. The
    driver receives their words and vectors, but no texts.
    """
    context = docs.sparkSession.sparkContext
    chosen = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    chosen = saved(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples))
    rows = docs.select(F.col("doc_id").cast("long"), letters(F.col("text")).alias("text"))
    known = saved(rows.join(F.broadcast(chosen), "doc_id"))
    vocabulary, telling = _vocabulary(known)
    shared = context.broadcast(vocabulary)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, documents = np.zeros(shared.value.size, np.int64), 0
        for part, texts in _texts(batches, COUNTED):
            documents += len(part)
            found += np.bincount(shared.value.count(texts)[0], minlength=len(found))
        at = np.flatnonzero(found)
        # The number of documents comes along as place -1.
        yield pa.RecordBatch.from_pydict({"at": np.append(at, -1), "n": np.append(found[at], documents)})

    counted = rows.select("text").mapInArrow(frequencies, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(vocabulary.size + 1)
    frequency[counted["at"].to_numpy()] = counted["n"].to_numpy()
    weight = (telling * np.log(1 + frequency[-1] / np.maximum(frequency[:-1], 1))).astype(np.float32)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _texts(batches, COUNTED):
            at, times, ends = shared.value.count(texts)
            split = lambda values: [v.astype(np.int32).tobytes() for v in np.split(values, ends[:-1])]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"], "toxic": part["toxic"].cast(pa.int32()), "at": split(at), "times": split(times),
            })

    taught = known.mapInArrow(terms, "doc_id long, toxic int, at binary, times binary").toArrow()
    model = context.broadcast(Examples(taught.sort_by([("doc_id", "ascending")]), weight))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weight, index = shared.value, model.value.weight, model.value.index
        n_words = len(vocabulary.words)
        for part, texts in _texts(batches, COUNTED):
            asked = unit_vectors(*vocabulary.count(texts), weight)
            found = list(index.scores(asked))
            best = []
            for at, weights in asked:
                last = np.searchsorted(at, n_words)
                best.append(at[np.argsort(-weights[:last], kind="stable")[:SHOWN]])
            words = vocabulary.words.take(pa.array(np.concatenate([*best, np.empty(0, np.int32)]))).cast(pa.string())
            ends = np.cumsum([0, *map(len, best)]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"], "score": [s for s, _ in found],
                "evidence": pa.array([e for _, e in found], pa.list_(pa.int64())),
                "words": pa.ListArray.from_arrays(pa.array(ends), words),
            })

    return rows.mapInArrow(score, "doc_id long, score double, evidence array<long>, words array<string>")
