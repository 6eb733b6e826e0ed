"""Corpus operators against brute-force versions and exact round trips, on
small rows made up here, with nulls, empty texts, repeats and extra columns."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blotter.llm import (
    decontamination, license_scan, ngram_join, packing, quality_rules, repeat_removal, saving, selection, token_files, tool_chat,
    toxicity, url_filter,
)

SCHEMA = "doc_id long, text string, lang string, n_words long, spans string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(2, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    base, passage = text(120).split(" "), text(60)
    near = []
    for k in range(12):
        copy = list(base)
        for _ in range(k % 4):
            copy[rng.randrange(len(copy))] = word()
        near.append(" ".join(copy))
    odd = [None, "", " \n\t ", "one", "One", "a b c", "x " * 400, "é" * 300, "é" * 301, "A  b\n\nc   d", "| # $ %"]
    return [*near, *odd, *(f"{text(80)} {passage} {text(20)}" for _ in range(6)), *(text(50) for _ in range(20)), near[0]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 + 1, t, "en" if i % 2 else None, 5, "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).cache()


def _by_id(frame) -> dict:
    return {r.doc_id: r for r in frame.collect()}


def test_groups_equal_pairwise_comparison(docs):
    sets = {}
    for r in docs.collect():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(r.text or "")]
        runs = {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        sets[r.doc_id] = runs or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = min(group[a], group[b])
    found = _by_id(ngram_join.group_similar(docs))
    assert {i: (len(s), group[i]) for i, s in sets.items()} == {i: (r.n_shingles, r.component_id) for i, r in found.items()}
    kept = ngram_join.keep_one(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_frequent_elements_lose_no_pair(docs, monkeypatch):
    before = _by_id(ngram_join.group_similar(docs))
    monkeypatch.setattr(ngram_join, "FREQUENT", 1)
    assert _by_id(ngram_join.group_similar(docs)) == before


@pytest.mark.parametrize("group_runs", [1, 20_000])
def test_removed_bytes_equal_brute_force(docs, monkeypatch, group_runs):
    monkeypatch.setattr(repeat_removal, "GROUP_RUNS", group_runs)
    length, texts, seen = 200, {r.doc_id: (r.text or "").encode() for r in docs.collect()}, {}
    for t in texts.values():
        for i in range(len(t) - length + 1):
            seen[t[i : i + length]] = seen.get(t[i : i + length], 0) + 1
    found = _by_id(repeat_removal.removal_report(docs))
    assert len(found) == len(texts)
    for i, t in texts.items():
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                gone[k : k + length] = True
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert tuple(found[i])[1:] == (len(t), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = saving.new_folder(spark, "tokens")
    token_files.write_tokens(docs, folder, path, length=64, file_tokens=1000)
    found, start, tokenizer = _by_id(token_files.token_index(spark, folder)), 0, Tokenizer.from_file(path)
    for r in docs.orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(found[r.doc_id])[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    content = spark.read.format("binaryFile").load(folder).where("length > 0").first().content
    assert len(token_files.read_sequence(content, 0)[0]) == 64


def test_any_sequence_is_read_from_a_mapped_file(scratch_dir):
    ids = [np.arange(n, dtype="<u2") for n in (5000, 1, 9000, 20000)]
    content = token_files._stream(list(enumerate(ids)), 16, {"part": 0, "file": 0})
    path = os.path.join(scratch_dir, "tokens.arrow")
    with open(path, "wb") as file:
        file.write(content + b"\n")
    whole = np.pad(np.concatenate(ids), (0, 15))
    for row in (0, 255, 256, 700, 2125):
        tokens, starts = token_files.read_sequence(path, row)
        assert tokens.tolist() == whole[row * 16 : row * 16 + 16].tolist()
        assert len(starts) == 16 and starts[0].as_py() == (row == 0)
        assert not tokens.flags.owndata and not tokens.flags.writeable
    with pytest.raises(IndexError):
        token_files.read_sequence(path, 2560)


def test_encoder_looks_words_up_once(monkeypatch):
    from tokenizers import Tokenizer

    from blotter.llm import tokens

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made up: new words between known ones, some of which begin with white space.
    groups = [["one two \tthree four", "", "two \n five"], ["six two \u00a0seven one", "eight \tthree nine", None]]
    calls, look_up = [], tokens.pc.index_in
    monkeypatch.setattr(tokens.pc, "index_in", lambda *a, **k: calls.append(1) or look_up(*a, **k))
    encoder, tokenizer = tokens.Encoder(tokens.definition(path)), Tokenizer.from_file(path)
    for texts in groups:
        expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert [ids.tolist() for ids in encoder.ids(texts)] == expected
    assert len(calls) == len(groups)


def test_packing_places_every_token_once(spark):
    rows = [(i, n) for i, n in enumerate([1, 1, 100, 511, 512, 513, 8192, 8193, 20_000, *range(1, 700, 7)])]
    found = packing.pack(spark.createDataFrame(rows, "doc_id long, n_tokens long")).collect()
    total, bins = {}, {}
    for r in found:
        total[r.doc_id] = total.get(r.doc_id, 0) + r.n_tokens
        bins.setdefault((r.sequence_id, r.sequence_length), []).append((r.position, r.n_tokens))
    assert total == dict(rows)
    for (_, length), parts in bins.items():
        used = sum(n for _, n in parts)
        assert length == min(x for x in packing.LENGTHS if x >= used)
        assert sorted(p for p, _ in parts) == [sum(n for q, n in parts if q < p) for p, _ in sorted(parts)]
    assert packing.pack(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0


def test_quality_measures_and_verdicts(spark, docs):
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    found = _by_id(quality_rules.judge(quality_rules.measure(docs), labels))
    for r in docs.collect():
        words, lines = WORD.findall(r.text or ""), [x for x in (r.text or "").split("\n") if WORD.search(x)]
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {i + k for i, x in enumerate(runs) if runs.count(x) > 1 for k in range(5)}
        f = found[r.doc_id]
        assert (f.n_words, f.word_chars, f.n_symbols, f.n_dup_lines, f.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.text or "")),
            len(lines) - len(set(lines)), len(covered),
        )
        assert f.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert f.kept == (not f.base_failed)  # no bad example, so no further rule
    assert quality_rules.keep_good(docs, labels).columns == docs.columns


def test_cutoffs_need_enough_proof(spark):
    def cutoffs(n_good: int):
        good = [(i, "en", 1, 0) for i in range(n_good)]
        rows = good + [(n_good + i, "en", 0, 80) for i in range(50)]
        frame = spark.createDataFrame(rows, "doc_id long, stratum string, quality int, n_symbols long").selectExpr(
            "*", "100L n_words", "400L word_chars", "0L n_dup_lines", "0L n_repeat_words", "false base_failed"
        )
        return quality_rules.fit_cutoffs(frame).collect()

    assert cutoffs(200) == []
    assert cutoffs(6000)[0].cut_symbols == 0.6
    assert cutoffs(458) == []
    assert cutoffs(459)[0].cut_symbols == 0.6


def test_cutoffs_hold_for_all_rules_together(spark):
    # Each rule alone rejects 8 of 2000 good documents, both together 16.
    rows = [("en", 1, 80 * (i < 8), 30 * (8 <= i < 16)) for i in range(2000)]
    rows += [("en", 0, 80, 0), ("en", 0, 0, 30)]
    frame = spark.createDataFrame(rows, "stratum string, quality int, n_symbols long, n_dup_lines long").selectExpr(
        "*", "100L n_words", "400L word_chars", "0L n_repeat_words", "false base_failed"
    )
    found = quality_rules.fit_cutoffs(frame).first()
    assert (found.cut_symbols, found.cut_repeated_lines) == (0.6, None)


def test_url_rules(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    cases = {
        "http://a.example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "HTTP://WWW.Example.com/en/1?q#f": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://b.NET/es/x#/y": ("b.net", "/es/x", "net/es/", "block"),
        "http://b.com": ("b.com", "", None, "allow"), "no address": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(pages, rules).collect()}
    assert found == dict(enumerate(cases.values()))


def test_templates_judge_unlisted_hosts_by_their_pages(spark):
    # Made-up pages of one host, whose paths differ in the fourth segment only.
    good, junk = " ".join(f"word{i}" for i in range(30)), "| # $ % " * 10
    rows = [(i, f"http://a.org/x/y/z/{'good' if i % 2 else 'junk'}/{i}", f"<p>{good if i % 2 else junk}</p>") for i in range(60)]
    rows += [(100, "http://a.org/x/y/z/junk/100", None), (101, "http://a.org/x/y/z/good/101", None)]
    pages = url_filter.with_text_labels(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_pages(pages, {"com/": "allow"}).collect()}
    assert found == {i: (None, "allow" if i % 2 else "block") for i, _, _ in rows}


def _judged(spark, rows, rules=None):
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean, host string, template string")
    return {r.page_id: r for r in url_filter.judge_pages(pages, rules or {"com/": "allow"}).collect()}


@pytest.mark.parametrize("broadcast", [50_000_000, -1])
def test_url_branches_are_judged_at_every_level(spark, monkeypatch, broadcast):
    monkeypatch.setattr(selection, "BROADCAST_BYTES", broadcast)
    # Made-up pages: (branch, labelled good, labelled bad, blocked in the end).
    branches = [
        ("/good/a/x/", 40, 0, False), ("/good/b/x/", 30, 0, False), ("/good/new/x/", 0, 0, False),
        ("/mixed/bad/x/", 0, 40, True), ("/mixed/fine/x/", 40, 0, False), ("/mixed/new/x/", 0, 0, False),
        ("/junk/a/", 0, 20, True), ("/junk/b/", 0, 20, True), ("/junk/c/", 0, 20, True), ("/junk/new/", 0, 0, True),
    ]
    rows, expected = [], {}
    for path, good, bad, blocked in branches:
        for label in [False] * good + [True] * bad + [None] * 10:
            expected[len(rows)] = "block" if blocked else "allow"
            rows.append((len(rows), f"http://h.org{path}{len(rows)}", label, "x", "y"))
    found = _judged(spark, rows)
    assert {i: r.verdict for i, r in found.items()} == expected


def test_url_pages_without_evidence_are_allowed(spark):
    # Made-up pages: bad texts without an address, and a bad branch beside an unlabelled one.
    rows = [(i, None if i % 2 else "no address", True, None, None) for i in range(40)]
    rows += [(100 + i, f"http://a.org/bad/{i}", True, None, None) for i in range(40)]
    rows += [(200 + i, f"http://a.org/new/{i}", None, None, None) for i in range(10)]
    found = _judged(spark, rows)
    assert {i: r.verdict for i, r in found.items()} == {i: "block" if 100 <= i < 200 else "allow" for i, *_ in rows}
    assert _judged(spark, []) == {}


def test_url_paths_of_any_depth_and_many_names(spark):
    deep = "/".join(f"{chr(97 + k % 26)}" for k in range(1000))
    name = lambda i: "".join(chr(97 + i // 26**k % 26) for k in range(3))
    rows = [(0, f"http://trap.org/{deep}", None, None, None), (1, f"http://trap.org/{deep}/b", True, None, None)]
    rows += [(10 + i, f"http://n.org/user/{name(i)}/photos", True, None, None) for i in range(60)]
    found = _judged(spark, rows)
    assert found[0].template == f"/{deep}" and found[0].verdict == "allow"
    assert {(found[10 + i].template, found[10 + i].verdict) for i in range(60)} == {("/user/*/photos", "block")}


def test_leaks_equal_a_comparison_of_all_windows(spark):
    rng = random.Random(11)  # made-up words
    text = lambda n: ["".join(rng.choice("abcdefghij") for _ in range(4)) for _ in range(n)]
    items = [text(30 + i % 3) for i in range(60)]
    docs = []
    for i, item in enumerate(items * 3):
        cut = i % 5  # words lost at the end of the copy
        docs.append(text(i % 7) + item[: len(item) - cut] + text(20))
    docs += [text(60) for _ in range(20)] + [items[0] + text(3) + items[0], items[1][:6] + text(40)]
    runs = lambda words: [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    expected, compared = {}, 0
    for d, doc in enumerate(map(runs, docs)):
        for k, item in enumerate(map(runs, items)):
            for at in range(len(doc)):
                window = doc[at : at + len(item)]
                common = sum(min(window.count(x), item.count(x)) for x in set(window) & set(item))
                near = common / (len(window) + len(item) - common)
                compared += 1
                if near >= 0.8:
                    expected.setdefault((d, k), {})[at] = near
    frame = lambda name, texts: spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], f"{name} long, text string")
    left, right = frame("doc_id", docs), frame("item_id", items)
    found = decontamination.find_leaks(left, right).collect()
    assert all(expected[r.doc_id, r.item_id][r.first_word] == r.similarity for r in found)
    assert len(found) >= 0.95 * len(expected) > 100
    assert decontamination.candidates(left, right).count() < 2 * len(docs) < compared / 1000
    assert decontamination.find_leaks(left.limit(0), right).count() == decontamination.find_leaks(left, right.limit(0)).count() == 0


def test_leaks_and_licenses(spark, docs):
    item = " ".join(f"word{i}" for i in range(30))
    rows = [(1, f"Before it, {item}. After."), (2, item.upper()), (3, " ".join(item.split()[:15])), (4, None),
            (5, "x y z Licensed under the Apache License, Version 2.0. more"), (6, "")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (8, None), (7, "a b")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.first_word) for r in decontamination.find_leaks(texts, items).collect()} == {(1, 9, 2), (2, 9, 0)}
    assert {r.doc_id for r in decontamination.remove_leaks(texts, items).collect()} == {3, 4, 5, 6}
    assert [tuple(r) for r in license_scan.find_licenses(texts).collect()] == [(5, "Apache-2.0", 1.0, 3, 10)]
    assert decontamination.remove_leaks(docs, items).columns == docs.columns


def test_filters_let_rows_without_an_id_through(spark):
    text = " ".join(f"w{i}" for i in range(40))  # made up for the test
    rows = [(None, text), (None, text), (1, text), (2, text), (2, text), (3, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in ngram_join.keep_one(frame).collect()) == ["1", "3", "None", "None"]


def test_toxicity_finds_held_out_documents(spark):
    rng = random.Random(3)  # texts and the marker word are made up for the test
    rows = [(i, " ".join([rng.choice("abcdefgh") * 3 for _ in range(30)] + ["grumbleword"] * (i % 5 == 0)), int(i % 5 == 0)) for i in range(900)]
    rows += [(1000, None, 0), (1001, "", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = _by_id(toxicity.score_documents(frame.drop("toxic"), frame.where("doc_id % 3 != 0").select("doc_id", "toxic")))
    assert all((found[i].score >= 0.7) == bool(t) for i, _, t in rows)
    assert {r.score for r in toxicity.score_documents(frame, frame.limit(0)).collect()} == {0.0}


def test_toxicity_compares_all_words(spark):
    # Made-up texts: every toxic one repeats a word that only one example has.
    rows = [(i, f"plain{chr(97 + i % 26)} words here", 0) for i in range(300)]
    rows += [(1000 + i, f"{chr(97 + i) * 6} {chr(65 + i) * 6}", 1) for i in range(20)]
    rows += [(2000 + i, chr(97 + i) * 6, None) for i in range(20)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = _by_id(toxicity.score_documents(frame.drop("toxic"), frame.select("doc_id", "toxic")))
    assert all(found[2000 + i].evidence == [1000 + i] for i in range(20))
    assert min(found[2000 + i].score for i in range(20)) > max(found[i].score for i in range(300))


def test_similarities_are_exact_cosines():
    rng = np.random.default_rng(5)
    weights = rng.random((90, 40)) * (rng.random((90, 40)) < np.linspace(0.01, 0.9, 40))
    vectors = [(np.flatnonzero(w), (w[w > 0] / np.linalg.norm(w)).astype(np.float32)) for w in weights if w.any()]
    full = np.zeros((len(vectors), 40))
    for row, (at, w) in zip(full, vectors, strict=True):
        row[at] = w
    index = toxicity.Index(np.arange(len(vectors)), np.zeros(len(vectors)), vectors, 40)
    exact = full @ full.T
    for block, members in zip(index.blocks, index.members, strict=True):
        assert np.allclose(block.similarities(vectors), exact[:, members], atol=1e-5)
    assert sorted(np.concatenate(index.members)) == list(range(len(vectors))) and len(index.blocks) > 1
    for own, (near, rows) in zip(exact, index.nearest(vectors), strict=True):
        assert np.allclose(np.sort(near)[-toxicity.NEIGHBOURS :], np.sort(own[own > 0])[-toxicity.NEIGHBOURS :], atol=2e-5)
        assert np.allclose(near, own[rows], atol=2e-5)


def test_common_terms_are_laid_out_for_some_examples_at_a_time(monkeypatch):
    monkeypatch.setattr(toxicity, "DENSE_ROWS", 7)
    weights = np.random.default_rng(6).random((60, 12))
    vectors = [(np.arange(12), (w / np.linalg.norm(w)).astype(np.float32)) for w in weights]
    index = toxicity.Index(np.arange(60), np.zeros(60), vectors, 12)
    full = np.array([w for _, w in vectors])
    for block, members in zip(index.blocks, index.members, strict=True):
        assert np.allclose(block.similarities(vectors), full @ full[members].T, atol=1e-5)


def test_tool_calls_are_ordered_and_checked(spark):
    # A made-up conversation: the second call uses the first one's late result.
    rows = [
        (1, 0, "user", "hi", None, None, None, None),
        (1, 1, "assistant", None, "b", "a", "add", '{"y": 2.0, "x": 1}'),
        (1, 2, "assistant", None, "a", None, "add", '{"x": "1"}'),
        (1, 3, "tool", "3", "a", None, None, None),
        (1, 4, "tool", "?", "z", None, None, None),
    ]
    names = "conv_id long, turn long, role string, text string, call_id string, parent_id string, name string, arguments string"
    schema = {"add": {"properties": {"x": {"type": "integer"}, "y": {"type": "number"}}, "required": ["x", "y"]}}
    found = sorted(tool_chat.link_calls(spark.createDataFrame(rows, names), schema).collect(), key=lambda r: r.place)
    assert [(r.turn, r.status) for r in found] == [(0, "ok"), (2, "invalid"), (3, "ok"), (1, "unanswered"), (4, "orphan")]
    assert '{\\"x\\":1,\\"y\\":2}' in found[3].json
    assert found[1].errors == ["missing y", "x is not of type integer"]


def _resident_mb() -> float:
    return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_encoding_returns_unused_memory():
    from blotter.llm import tokens
    from blotter.llm.queries import tokenizer_path

    # Made-up words, all different, so that many are looked up and learned.
    texts = [" ".join(f"w{i}x{k}" for k in range(1000)) for i in range(1200)]
    encode = tokens.Encoder(tokens.definition(tokenizer_path()))
    assert sum(len(ids) > 0 for ids in encode.ids(texts)) == len(texts)
    held = _resident_mb()
    pa.default_memory_pool().release_unused()
    assert held - _resident_mb() < 20
