"""Finds license texts and notices inside documents.

Each template's runs of three words are hashed, and of every window of runs
the smallest hash is kept (winnowing). These fingerprints form an inverted
index. Where a document has an indexed run, its words around the place are
aligned with the template in a band around the diagonal, which tolerates
changed, missing and additional words. Reported are the matched share of the
template and the span of words in the document.

Words are compared without case and punctuation. Null and empty texts have no
match, and neither have templates of under three words. Repeated rows are
reported once. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.decontamination import plain_words
from blotter.llm.words import let, shingles

RUN, WINDOW, BAND = 3, 2, 8

#: Public license statements: one-line notices and the opening of full texts.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "MIT-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files (the \"Software\"), to deal in the Software without restriction"
    ),
    "GPL-text": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation"
    ),
    "BSD-text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met"
    ),
}


def winnow(hashes: list[int]) -> list[tuple[int, int]]:
    """(position, hash) of the smallest hash in each window."""
    starts = range(max(len(hashes) - WINDOW + 1, min(len(hashes), 1)))
    best = {min(range(i, min(i + WINDOW, len(hashes))), key=lambda k: (hashes[k], -k)) for i in starts}
    return [(k, hashes[k]) for k in sorted(best)]


def align(template: list[str], words: list[str], shift: int) -> tuple[int, int, int]:
    """Most template words that can be matched in order within BAND of the
    diagonal ``shift``, with the first and last word matched (-1: none)."""
    best: dict[int, tuple[int, int, int]] = {}  # by document position: matched, -first, -last
    none = (0, 1, 1)
    for i, word in enumerate(template):
        row: dict[int, tuple[int, int, int]] = {}
        low = max(i + shift - BAND, 0)
        for j in range(low, min(i + shift + BAND + 1, len(words))):
            options = [best.get(j, none), row.get(j - 1, none)]
            if words[j] == word:
                n, first, _ = best.get(j - 1, none)
                options.append((n + 1, first if n else -j, -j))
            row[j] = max(options)
        best = row or best
    n, first, last = max(best.values(), default=none)
    return n, -first, -last


def find_licenses(
    docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, min_coverage: float = 0.8
) -> DataFrame:
    """doc_id, license, coverage (matched share of the template's words),
    first_word and last_word (positions in the document, from 0) of every
    match. ``docs`` has doc_id and text; ``templates`` holds up to some
    thousand short texts."""
    spark = docs.sparkSession
    named = spark.createDataFrame(list(templates.items()), "license string, template string")
    read = named.select("license", plain_words(F.col("template")).alias("words")).select(
        "license", "words", let(F.col("words"), lambda w: shingles(w, RUN)).alias("runs")
    ).collect()
    known = {r.license: r.words for r in read}
    index = spark.createDataFrame(
        [(r.license, k, h, len(r.words)) for r in read for k, h in winnow(r.runs)],
        "license string, at int, run long, length int",
    )
    start = F.greatest(F.col("pos") - F.col("at") - BAND, F.lit(0))
    # The outer generator keeps Spark from computing the runs twice for a filter.
    places = (
        docs.select("doc_id", plain_words(F.col("text")).alias("words"))
        .select("doc_id", "words", F.posexplode_outer(let(F.col("words"), lambda w: shingles(w, RUN))).alias("pos", "run"))
        .join(F.broadcast(index), "run")
        .select(
            "doc_id", "license", start.alias("start"), (F.col("pos") - F.col("at") - start).alias("shift"),
            F.slice("words", start + 1, F.col("length") + 2 * BAND).alias("words"),
        )
        .distinct()
    )

    def aligned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            found = [
                align(known[name], list(words), shift)
                for name, words, shift in zip(f["license"], f["words"], f["shift"], strict=True)
            ]
            n, first, last = np.array(found, np.int64).reshape(-1, 3).T
            share = n / np.array([len(known[name]) for name in f["license"]], float)
            yield f[["doc_id", "license"]].assign(
                coverage=share, first_word=f["start"] + first, last_word=f["start"] + last
            )[share >= min_coverage]

    matches = places.mapInPandas(
        aligned, "doc_id long, license string, coverage double, first_word long, last_word long"
    )
    # Several fingerprints of one place find the same match.
    best = F.max(F.struct("coverage", (-F.col("last_word")).alias("last")))
    return matches.groupBy("doc_id", "license", "first_word").agg(best.alias("best")).select(
        "doc_id", "license", "best.coverage", "first_word", (-F.col("best.last")).alias("last_word")
    )
