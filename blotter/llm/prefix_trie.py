"""The prefix trie of conversations: every distinct beginning that they share.

Truncation peeling builds it from the deepest level up. At each depth the
conversations that end there join the nodes that are left of deeper ones;
equal ones merge, are counted, lose their last turn, and go on to the next
level. Conversations are sorted by their turns and dealt out in blocks, so
equal beginnings are neighbours. A block finishes all nodes but those on its
first and its last path, which other blocks may share. These few are merged in
further passes, until one block holds what is left. A deep conversation costs
no further pass, and a beginning shared by any number of conversations is
spread over as many blocks as they fill.

Null roles and texts count as empty. Turns are ordered by ``turn``, nulls
first, and equal turn numbers by their content. Repeated rows are further
turns. Rows without a conv_id are left out; other columns are ignored. An
empty table has no nodes. A task holds the outlines of one block, 24 bytes for
each turn, and at least those of one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.saving import saved

#: A block ends at this many turns, with at least so many conversations.
BLOCK_TURNS, BLOCK_ROWS = 300_000, 64
#: Nodes in one row of a pass's result.
ROW_NODES = 2000
NO_ENDS = hashlib.sha256(b"").hexdigest()

_KEY = 16  # bytes of a turn's hash in a path
_NONE = np.iinfo(np.int64).max
_SUMS = ("n_convs", "first", "n_children", "n_leaves", "saved_tokens")
_NODE = pa.schema(
    [(c, pa.int64()) for c in ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("key", pa.binary()), ("parent_key", pa.binary()), ("ends_sha256", pa.string())]
)
_EDGE = pa.struct(
    [("path", pa.binary()), ("chars", pa.list_(pa.int32())), ("start", pa.int64())]
    + [(c, pa.list_(pa.int64())) for c in _SUMS]
)
_ENDS = pa.struct([("key", pa.binary()), ("first", pa.int64()), ("ids", pa.binary())])
_FOUND = pa.schema([("nodes", pa.list_(pa.struct(list(_NODE)))), ("edges", pa.list_(_EDGE)), ("ends", pa.list_(_ENDS))])
_FOUND_DDL = (
    "nodes array<struct<depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long,"
    " saved_tokens long, key binary, parent_key binary, ends_sha256 string>>,"
    " edges array<struct<path binary, chars array<int>, start long, n_convs array<long>, first array<long>,"
    " n_children array<long>, n_leaves array<long>, saved_tokens array<long>>>,"
    " ends array<struct<key binary, first long, ids binary>>"
)


def _shared(a: bytes, b: bytes) -> int:
    """Turns that two paths have in common at their beginning."""
    low, high = 0, min(len(a), len(b)) // _KEY
    if a[: high * _KEY] == b[: high * _KEY]:
        return high
    while low < high - 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[: middle * _KEY] == b[: middle * _KEY] else (low, middle)
    return low


def _keys(path: bytes) -> list[bytes]:
    """A key for each beginning of a path, the empty one first."""
    state, keys = hashlib.md5(), [hashlib.md5().digest()]
    for i in range(0, len(path), _KEY):
        state.update(path[i : i + _KEY])
        keys.append(state.digest())
    return keys


class _Block:
    """Neighbouring rows in the order of their paths. Each row holds sums for
    its beginnings from depth ``start`` on. A conversation has them for its
    full length only, and lists no sums."""

    def __init__(self, rows: list[dict], whole: bool):
        self.rows, self.whole = rows, whole
        self.paths = [r["path"] for r in rows]
        self.length = np.array([len(p) // _KEY for p in self.paths])
        self.common = np.array([-1, *map(_shared, self.paths, self.paths[1:])])
        # Depths shared with the block's first and last path.
        self.head = np.minimum.accumulate(np.append(self.length[0], self.common[1:]))
        self.tail = np.minimum.accumulate(np.append(self.length[-1], self.common[:0:-1]))[::-1]
        self.key_lists: dict[int, list[bytes]] = {}

    def key(self, row: int, depth: int) -> bytes:
        if row not in self.key_lists:
            self.key_lists[row] = _keys(self.paths[row])
        return self.key_lists[row][depth]

    def edge_of(self, row: int, depth: int) -> int:
        """The block's first or last row, whichever begins with this node."""
        return 0 if depth <= self.head[row] else len(self.rows) - 1

    def _own_sums(self, row: int, depth: int) -> tuple[int, ...]:
        """What a row itself adds to its node of a depth."""
        values = self.rows[row]
        if "conv_id" in values:
            return 1, values["conv_id"], 0, 0, 0
        return tuple(values[c][depth - values["start"]] for c in _SUMS)

    def _ended(self, row: int, depth: int) -> list[int]:
        """Conversations that are exactly the first ``depth`` turns of a row."""
        if self.length[row] != depth or "conv_id" not in self.rows[row]:
            return []
        end = row + 1
        while end < len(self.rows) and self.common[end] == depth == self.length[end]:
            end += 1
        return [r["conv_id"] for r in self.rows[row:end]]

    def peel(self) -> dict:
        """The finished nodes, the sums of the others, and who ends at those."""
        by_length = np.argsort(self.length, kind="stable")
        sorted_length = self.length[by_length]
        sums = np.zeros((len(_SUMS), len(self.rows)), np.int64)
        sums[1] = _NONE
        listed = np.array(["conv_id" not in r for r in self.rows])
        begin = np.array([r.get("start", 0) for r in self.rows])
        left, nodes, ends = np.empty(0, np.int64), [], []
        children: list[tuple[int, dict]] = []  # first row and node, one level down
        edge_sums: dict[tuple[int, int], np.ndarray] = {}
        for depth in range(int(sorted_length[-1]), -1, -1):
            new = by_length[np.searchsorted(sorted_length, depth) : np.searchsorted(sorted_length, depth, "right")]
            at = np.sort(np.concatenate([left, new]))
            starts = np.flatnonzero(self.common[at] < depth)
            left = at[starts]
            total = np.add.reduceat(sums[:, at], starts, axis=1)
            total[1] = np.minimum.reduceat(sums[1, at], starts)
            # Rows with sums add them at every depth, merged or not.
            own = np.flatnonzero(listed & (begin <= depth) & (depth <= self.length)) if listed[0] else new
            for row, k in zip(own.tolist(), np.searchsorted(left, own, "right") - 1, strict=True):
                n, first, *more = self._own_sums(row, depth)
                total[:, k] = total[0, k] + n, min(total[1, k], first), *(total[2:, k] + more)
            is_open = (depth <= self.head[left]) | (depth <= self.tail[left]) if not self.whole else np.zeros(len(left), bool)

            for (row, node), k in zip(children, np.searchsorted(left, [r for r, _ in children], "right") - 1, strict=True):
                if is_open[k]:
                    node["parent_key"] = self.key(self.edge_of(left[k], depth), depth)
                else:
                    node["parent_conv_id"] = int(total[1, k])
            children = []
            for k, row in enumerate(left.tolist()):
                ended = self._ended(row, depth)
                if is_open[k]:
                    edge = self.edge_of(row, depth)
                    edge_sums[edge, depth] = total[:, k].copy()
                    if ended:
                        ids = ",".join(map(str, ended)).encode()
                        ends.append({"key": self.key(edge, depth), "first": ended[0], "ids": ids})
                    total[:, k] = 0, _NONE, 0, 0, 0
                    continue
                n, first, kids, leaves, tokens = total[:, k].tolist()
                leaves = leaves if kids else 1
                tokens += (n - 1) * self.rows[row]["chars"][depth - 1] if depth else 0
                late = bool(listed[row])  # others may have ended here in earlier blocks
                node = {
                    "depth": depth, "conv_id": first, "n_convs": n, "n_children": kids, "n_leaves": leaves,
                    "saved_tokens": tokens, "key": self.key(row, depth) if late else None,
                    "ends_sha256": None if late else hashlib.sha256(",".join(map(str, ended)).encode()).hexdigest(),
                }
                nodes.append(node)
                children.append((row, node))
                total[:, k] = n, first, 1, leaves, tokens
            sums[:, left] = total
        return {"nodes": nodes, "edges": [*self._edges(edge_sums)], "ends": ends}

    def _edges(self, edge_sums: dict[tuple[int, int], np.ndarray]) -> Iterator[dict]:
        for row in sorted({r for r, _ in edge_sums}):
            depths = sorted(d for r, d in edge_sums if r == row)
            values = np.stack([edge_sums[row, d] for d in depths], axis=1)
            yield {"path": self.paths[row], "chars": self.rows[row]["chars"], "start": depths[0]} | {
                c: v.tolist() for c, v in zip(_SUMS, values, strict=True)
            }


def _peeler(whole: bool, block_turns: int, block_rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Peels the sorted rows of a partition block by block; all in one block
    if there is no other partition."""

    def peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, turns = [], 0

        def found() -> pa.RecordBatch:
            out = _Block(rows, whole).peel()
            nodes = [{"nodes": out["nodes"][i : i + ROW_NODES]} for i in range(0, len(out["nodes"]), ROW_NODES)]
            return pa.RecordBatch.from_pylist([{"edges": out["edges"], "ends": out["ends"]}, *nodes], _FOUND)

        for batch in batches:
            for row in batch.to_pylist():
                rows.append(row)
                turns += len(row["chars"]) + 1
                if turns >= block_turns and len(rows) >= block_rows and not whole:
                    yield found()
                    rows, turns = [], 0
        if rows:
            yield found()

    return peel


def _digests(ends: DataFrame) -> DataFrame:
    """key and ends_sha256 of the conversation lists that came in pieces."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        out = lambda: pa.RecordBatch.from_pydict({"end_key": pa.array([key], pa.binary()), "ends": [state.hexdigest()]})
        for batch in batches:
            for row in batch.to_pylist():
                if row["key"] != key:
                    if state:
                        yield out()
                    key, state = row["key"], hashlib.sha256()
                else:
                    state.update(b",")
                state.update(row["ids"])
        if state:
            yield out()

    ordered = ends.repartition("key").sortWithinPartitions("key", "first")
    return ordered.mapInArrow(digest, "end_key binary, ends string")


def _outlines(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id, path (the turns' hashes in a row) and chars (of each text)."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    said = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", content.alias("key"), F.length(text).alias("chars")).alias("said"),
    )
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long").alias("conv_id"))
        said = said.unionByName(silent, allowMissingColumns=True)
    rows = said.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return rows.select("conv_id", F.unhex(F.array_join("said.key", "")).alias("path"), F.col("said.chars").alias("chars"))


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None,
    block_turns: int = BLOCK_TURNS, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (conv_id,
    turn, role, text), the empty one included. ``conversations`` (conv_id) may
    name others that have no turns.

    Returns depth (turns of the beginning), conv_id (the smallest one that
    starts with it), parent_conv_id (that of the beginning without its last
    turn), n_convs (conversations that start with it), n_children, n_leaves
    (below it, or itself), saved_tokens (characters that needn't be processed
    again if each beginning below and including it is processed once) and
    ends_sha256 (hash of the ids, in order, of those that end with it)."""
    rows = saved(_outlines(turns, conversations))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order, passes, whole, before = ("path", "conv_id"), [], False, float("inf")
    while True:
        dealt = rows.coalesce(1) if whole else rows.repartitionByRange(parts, *order)
        found = saved(dealt.sortWithinPartitions(*order).mapInArrow(_peeler(whole, block_turns, block_rows), _FOUND_DDL))
        passes.append(found)
        if whole:
            break
        rows, order = found.select(F.inline("edges")), ("path", "start")
        edges, size = rows.agg(F.count("*"), F.sum(F.size("chars") + 1)).first()
        parts = min(edges // block_rows, (size or 0) // block_turns)
        # Each block leaves two rows, so every pass leaves far fewer than it got.
        whole, before = parts <= 1 or edges > before / 2, edges
    # Few nodes: those on the borders of the first pass's blocks.
    late = passes[1].select(F.inline("nodes"))
    for found in passes[2:]:
        late = late.unionByName(found.select(F.inline("nodes")))
    ends = _digests(passes[0].select(F.inline("ends")))
    late = saved(
        late.join(ends, F.col("key") == F.col("end_key"), "left").withColumn("ends_sha256", F.coalesce("ends", F.lit(NO_ENDS)))
        .drop("end_key", "ends")
    )
    nodes = passes[0].select(F.inline("nodes")).unionByName(late)
    parents = late.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    below = nodes.where("parent_key IS NOT NULL").join(parents, "parent_key").withColumn("parent_conv_id", F.col("parent"))
    return nodes.where("parent_key IS NULL").unionByName(below.drop("parent")).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
