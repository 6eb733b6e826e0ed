"""Prefix trie, structure repair and even packing against brute-force versions,
on small rows made up here, with nulls, empty texts, repeats and extra columns."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from blotter.llm import even_packing, prefix_trie, structure_repair

TURNS = "conv_id long, turn long, role string, text string, depth string, said int"


def _brute_trie(turns, silent=()):
    said = defaultdict(list)
    for conv_id in silent:
        said[conv_id] = []
    for conv_id, turn, role, text, *_ in turns:
        if conv_id is not None:
            said[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(rows, key=lambda t: (t[:2], hashlib.md5(f"{len(t[2])}:{t[2]}{t[3]}".encode()).hexdigest()))) for c, rows in said.items()}
    members = defaultdict(list)
    for c, p in sorted(paths.items()):
        for d in range(len(p) + 1):
            members[p[:d]].append(c)
    out = set()
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        kids = [m for m in below if len(m) == len(node) + 1]
        leaves = sum(not any(len(x) > len(m) and x[: len(m)] == m for x in below) for m in below)
        tokens = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m)
        ends = ",".join(str(c) for c in convs if paths[c] == node)
        parent = members[node[:-1]][0] if node else None
        out.add((convs[0], len(node), parent, len(convs), len(kids), leaves, tokens, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def _made_up_turns(seed: int):
    rng = random.Random(seed)
    rows = []
    for c in range(60):
        for t in range(rng.choice([1, 2, 2, 3, 4, 25 if c % 20 == 0 else 5])):
            rows.append((c * 7 + 2, t, rng.choice(["user", "user", "assistant", None]), rng.choice(["a", "a", "é", "", None]), "x", 1))
    rows += [(9, None, "system", "first", "x", 1), rows[0], (None, 1, "user", "lost", "x", 1)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("limits", [(300_000, 64), (20, 5)])
def test_trie_equals_counted_prefixes(spark, limits):
    rows = _made_up_turns(limits[0])
    silent = spark.createDataFrame([(5,), (9,), (1000,), (1000,)], "conv_id long")
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), silent, *limits).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == _brute_trie(rows, (5, 9, 1000))


def test_trie_of_one_crowded_path_and_of_nothing(spark):
    rows = [(c, t, "user", "hello", "x", 1) for c in range(400) for t in range(2)]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), None, 50, 4).collect()
    assert {tuple(r) for r in found} == _brute_trie(rows)
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def _brute_repair(turns):
    """Every edit list up to three insertions long."""
    fault, n, best = structure_repair.faults(turns), len(turns), None
    for length in range(n + 4):
        for edits in itertools.product("DIKR", repeat=length):
            if sum(e != "I" for e in edits) != n:
                continue
            size = length - edits.count("D")
            roles = ["s"] * (size % 2) + ["u", "a"] * (size // 2)
            if size == 1:
                continue
            i = at = cost = 0
            for e in edits:
                if e == "D":
                    cost, i = cost + 2, i + 1
                    continue
                role, at = roles[at], at + 1
                if e == "I":
                    cost += 5 if role != "s" else 10**6
                    continue
                bad = fault[i] in (structure_repair.BLANK, structure_repair.DUPLICATE)
                bad |= turns[i][0][:1] != role if e == "K" else role == "s"
                cost += 10**6 * bad + (e == "R") + 5 * (fault[i] == structure_repair.TRUNCATED)
                i += 1
            best = min(best or (cost, "~"), (cost, "".join(edits)))
    return best


def test_repair_equals_all_edit_lists():
    rng = random.Random(3)
    for _ in range(150):
        roles = rng.choices(["user", "assistant", "system", " ", ""], [5, 5, 2, 1, 1], k=rng.randint(0, 4))
        turns = [(r, rng.choice(["One.", "Two!", "Three?", "cut off", " ", "Four. "])) for r in roles]
        found = structure_repair.repair_one([(i, *t) for i, t in enumerate(turns)])
        assert (found["cost"], found["audit"]) == _brute_repair(turns), turns


def test_long_conversation_is_sound_after_repair():
    rng = random.Random(5)
    turns = [(i, rng.choice(["user", "assistant"]), f"Turn {i}.") for i in range(3000)]
    found = structure_repair.repair_one(turns)
    roles = "".join(t["role"][0] for t in found["repaired"])
    assert roles == "ua" * (len(roles) // 2)
    again = [(i, t["role"], t["text"]) for i, t in enumerate(found["repaired"]) if t["text"]]
    assert len(again) < len(roles) or structure_repair.repair_one(again)["cost"] == 0


def test_repair_counts_faults(spark):
    rows = [
        (1, None, "system", "Be kind.", "x", 1), (1, 2, "user", "Hi!", "x", 1), (1, 2, "user", "Hi!", "x", 1),
        (1, 5, "user", "and then", "x", 1), (1, 6, None, None, "x", 1), (None, 1, "user", "Who?", "x", 1),
    ]
    silent = spark.createDataFrame([(8,), (1,)], "conv_id long")
    found = {r.conv_id: r for r in structure_repair.repair(spark.createDataFrame(rows, TURNS), silent).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 1, 1, 1, 3)
    assert [tuple(t) for t in one.repaired] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "and then")] or one.cost < 10
    assert (found[8].cost, found[8].audit, found[8].repaired) == (0, "", [])
    assert set(found) == {1, 8, None}
    assert structure_repair.repair(spark.createDataFrame([], TURNS)).count() == 0


def test_even_windows_hold_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, rng = Tokenizer.from_file(path), random.Random(2)
    texts = [None, "", " ", "one", "long word " * 3000, *("some words " * rng.randint(1, 900) for _ in range(60))]
    rows = [(i % 50, t, 5, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, piece string")
    found = even_packing.pack_evenly(docs, path).collect()
    want = defaultdict(int)
    for doc_id, text, *_ in rows:
        want[doc_id] += len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
    got, windows = defaultdict(int), defaultdict(list)
    for r in found:
        got[r.doc_id] += r.length
        windows[r.sequence_id].append((r.offset, r.length))
    assert got == want
    for parts in windows.values():
        parts.sort()
        assert [a for a, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]]
        assert sum(n for _, n in parts) <= 1024
    assert len(windows) * 1024 <= sum(want.values()) * 1.05 + 1024
    ids = np.array([*tokenizer.encode(texts[4], add_special_tokens=False).ids, 0], "<u4")
    for r in (r for r in found if r.doc_id == 4 and r.doc_tokens == len(ids)):
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length])
    assert even_packing.pack_evenly(docs.limit(0), path).count() == 0


def test_differencing_balances():
    assert sorted(np.bincount(even_packing.balanced(np.array([8, 7, 6, 5, 4]), 2), [8, 7, 6, 5, 4])) == [14, 16]
    sizes = np.random.default_rng(1).integers(1, 400, 500)
    filled = np.bincount(even_packing.balanced(sizes, 100), sizes, 100)
    assert filled.sum() == sizes.sum() and filled.max() - filled.min() <= sizes.max()
