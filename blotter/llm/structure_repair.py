"""Repairs the order of turns in damaged conversations.

A sound conversation alternates between user and assistant, ends with the
assistant and may begin with a system turn; it may also be empty. Each
conversation is aligned with every such sequence of roles, and the cheapest
edits make the repair:

* Keep a turn (0). If its text was cut off, keeping it costs 5 more.
* Rerole: say that the user or the assistant spoke (1, and as above).
* Delete a turn (2). Blank turns and repeated ones must go.
* Insert an empty turn of the user or the assistant (5).

The sequences of one parity end alike, so one table of alignment costs
(Wagner-Fischer, from the end) serves all lengths. A simple repair gives a
first cost, and the table is filled only where a cheaper one can pass
(Ukkonen's band). Among repairs of equal cost the one whose edits, written as
their initials, come first in the alphabet is taken.

Null roles and texts count as empty. Turns are ordered by ``turn``, nulls
first, and equal turn numbers by role and text. Rows without a conv_id form a
conversation of their own; other columns are ignored. An empty table gives no
rows. A task holds the turns of one conversation at a time, and for each of
them the costs within the band.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

_FAR = 1 << 40
_LEGAL = {"su", "ua", "au"}
_RESULT = pa.schema(
    [("conv_id", pa.int64())]
    + [(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)


def faults(turns: Sequence[tuple[str, str]]) -> list[int]:
    """The first fault of each turn (role, text)."""
    out, earlier = [], set()
    for turn in turns:
        end = turn[1].rstrip(" \t\n\v\f\r")[-1:]
        if not end:
            out.append(BLANK)
        elif turn in earlier:
            out.append(DUPLICATE)
        else:
            out.append(SOUND if end in ".!?" else TRUNCATED)
        earlier.add(turn)
    return out


def _simple_cost(initials: Sequence[str], fault: Sequence[int]) -> int:
    """Cost of a plain repair: what must go goes, as does an odd last turn,
    and all others take the role that is due."""
    left = [i for i, f in enumerate(fault) if f not in (BLANK, DUPLICATE)]
    cost = DELETE * (len(fault) - len(left))
    if len(left) > 2 and initials[left[0]] == "s":
        cost += CUT_OFF * (fault[left[0]] == TRUNCATED)
        left = left[1:]
    if len(left) % 2:
        cost += DELETE
        left = left[:-1]
    return cost + sum(
        REROLE * (initials[i] != "ua"[k % 2]) + CUT_OFF * (fault[i] == TRUNCATED) for k, i in enumerate(left)
    )


class Alignment:
    """Costs of turning the turns from ``i`` on into the last ``r`` roles of an
    alternating sequence that ends with the assistant."""

    def __init__(self, initials: Sequence[str], fault: Sequence[int]):
        self.initials, self.fault, n = initials, fault, len(fault)
        self.gone = [f in (BLANK, DUPLICATE) for f in fault]
        most = _simple_cost(initials, fault)
        # What any repair pays for turns that are blank, repeated or cut off.
        spare = most - DELETE * sum(f != SOUND for f in fault)
        self.rows: list[tuple[int, np.ndarray]] = [(0, np.empty(0))] * (n + 1)
        sound = cut = 0
        for i in range(n, -1, -1):
            if i < n:
                sound += fault[i] == SOUND
                cut += fault[i] == TRUNCATED
            kept = spare // (CUT_OFF - DELETE)
            more = kept if kept <= cut else cut + (spare - (CUT_OFF - DELETE) * cut) // INSERT
            low, high = max(0, sound - spare // DELETE), sound + more
            r = np.arange(low, high + 1)
            if i == n:
                self.rows[i] = low, INSERT * r
                continue
            cost = self._part(i + 1, low, high) + DELETE
            if not self.gone[i]:
                wrong = np.where(r % 2 == 0, initials[i] != "u", initials[i] != "a")
                meet = self._part(i + 1, low - 1, high - 1) + REROLE * wrong + CUT_OFF * (fault[i] == TRUNCATED)
                cost = np.minimum(cost, meet)
            self.rows[i] = low, np.minimum.accumulate(cost - INSERT * r) + INSERT * r

    def _part(self, i: int, low: int, high: int) -> np.ndarray:
        """Row i from ``low`` to ``high``; far too much outside the band."""
        first, costs = self.rows[i]
        out = np.full(high - low + 1, _FAR)
        a, b = max(low, first), min(high + 1, first + len(costs))
        if a < b:
            out[a - low : b - low] = costs[a - first : b - first]
        return out

    def cost(self, i: int, r: int) -> int:
        first, costs = self.rows[i]
        return int(costs[r - first]) if 0 <= r - first < len(costs) else _FAR

    def audit(self, i: int, r: int) -> str:
        """The initials of the cheapest edits from here on, the first in the
        alphabet among equals."""
        out, n = [], len(self.fault)
        while i < n or r:
            cost = self.cost(i, r)
            if i < n and cost == self.cost(i + 1, r) + DELETE:
                out.append("D")
                i += 1
            elif r and cost == self.cost(i, r - 1) + INSERT:
                out.append("I")
                r -= 1
            else:
                out.append("K" if self.initials[i] == "ua"[r % 2] else "R")
                i, r = i + 1, r - 1
        return "".join(out)

    def best(self) -> tuple[int, str]:
        """Cost and audit of the best repair over all lengths."""
        first, costs = self.rows[0]
        found = [(int(c), "", 0, r) for r, c in enumerate(costs.tolist(), first) if r % 2 == 0]
        least = min((f[0] for f in found), default=_FAR)
        # A system turn may lead, once all before it are deleted.
        for i, initial in enumerate(self.initials):
            if DELETE * i > least:
                break
            if initial == "s" and not self.gone[i]:
                before = DELETE * i + CUT_OFF * (self.fault[i] == TRUNCATED)
                first, costs = self.rows[i + 1]
                found += [
                    (before + int(c), "D" * i + "K", i + 1, r) for r, c in enumerate(costs.tolist(), first) if r and r % 2 == 0
                ]
                least = min(least, min((f[0] for f in found), default=_FAR))
        return least, min(start + self.audit(i, r) for cost, start, i, r in found if cost == least)


def apply_audit(turns: Sequence[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits of an audit."""
    left, out, i = len(audit) - audit.count("D"), [], 0
    for edit in audit:
        due = ("user", "assistant")[left % 2]
        if edit == "I":
            out.append((due, ""))
        elif edit != "D":
            out.append(turns[i] if edit == "K" else (due, turns[i][1]))
        left -= edit != "D"
        i += edit != "I"
    return out


def repair_one(turns: Sequence[tuple[int | None, str, str]]) -> dict:
    """Faults and repair of one conversation (turn, role, text), in order."""
    said = [t[1:] for t in turns]
    fault, initials = faults(said), [r[:1] for r, _ in said]
    numbers = {t for t, _, _ in turns if t is not None}
    cost, audit = Alignment(initials, fault).best()
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": fault.count(BLANK), "duplicate": fault.count(DUPLICATE), "truncated": fault.count(TRUNCATED),
        "illegal": sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:], strict=False)),
        "cost": cost, "audit": audit,
        "repaired": [{"role": r, "text": t} for r, t in apply_audit(said, audit)],
    }


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repairs sorted rows, one conversation after the other."""
    turns, current, begun, done = [], None, False, []
    for batch in batches:
        columns = [batch[c].to_pylist() for c in ("conv_id", "said", "turn", "role", "text")]
        for conv_id, said, turn, role, text in zip(*columns, strict=True):
            if begun and conv_id != current:
                done.append({"conv_id": current} | repair_one(turns))
                turns = []
            current, begun = conv_id, True
            if said:
                turns.append((turn, role, text))
        if done:
            yield pa.RecordBatch.from_pylist(done, _RESULT)
            done = []
    if begun:
        yield pa.RecordBatch.from_pylist([{"conv_id": current} | repair_one(turns)], _RESULT)


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and repair of every conversation in ``turns`` (conv_id, turn,
    role, text). ``conversations`` (conv_id) may name others of which no turn
    is left.

    Returns conv_id, gaps (missing turn numbers), the number of blank,
    duplicate and truncated turns, illegal (neighbours that can't follow each
    other), cost and audit of the repair, and the repaired turns (role,
    text)."""
    filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("long"), F.lit(True).alias("said"), F.col("turn").cast("long"), *filled)
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long"), F.lit(False).alias("said"))
        rows = rows.unionByName(silent, allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(
        _repaired,
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,"
        " repaired array<struct<role string, text string>>",
    )
