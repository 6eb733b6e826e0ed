"""Token ids of whole texts.

A byte-level tokenizer never joins a word with the next one's leading space,
so texts are cut there and each distinct word of many texts is encoded once,
together with other new words. Texts where white space could span such a cut,
and texts with an added token, are encoded whole. The ids equal those of the
tokenizer for the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_SPACES = re.compile(r"\s \s")
#: Words remembered by a process, some 40 MB; beyond that it starts anew.
CACHE_WORDS = 1_500_000
#: Characters of the texts that are encoded together.
GROUP_CHARS = 4_000_000
#: New words encoded as one text, and such texts encoded in one call (the
#: tokenizer's own results take some 150 bytes a token until they are copied).
JOINED, ROWS = 2000, 8


class Encoder:
    """Encodes texts with the tokenizer that ``definition`` (its JSON) names."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join([_SPACES.pattern, *added]))
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 65536 else "<u4")
        # "Ġ" is how byte-level vocabularies write a space.
        self.opens = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())  # words that follow a space
        self.table, self.ends = np.empty(0, self.dtype), np.zeros(1, np.int64)  # their ids

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        parts = (texts[i : i + ROWS] for i in range(0, len(texts), ROWS))
        calls = (self.tokenizer.encode_batch_fast(part, add_special_tokens=False) for part in parts)
        return [np.array(e.ids, self.dtype) for found in calls for e in found]

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encodes new words and returns their places in ``known``. In a row of
        words, each one's first token is the only one that begins with a space."""
        listed = words.to_pylist()
        # Empty words and those that begin with white space are encoded alone.
        alone = np.array([not w[:1].strip() for w in listed])
        order = np.argsort(alone, kind="stable")
        split = len(listed) - int(alone.sum())
        plain = [listed[i] for i in order[:split].tolist()] if split < len(listed) else listed
        rows = [plain[i : i + JOINED] for i in range(0, split, JOINED)]
        found = self._encode([*(" " + " ".join(r) for r in rows), *(" " + listed[i] for i in order[split:])])
        cuts = [np.flatnonzero(self.opens[ids]) for ids in found[: len(rows)]]
        sizes = [np.diff(np.append(c, len(ids))) for c, ids in zip(cuts, found, strict=False)]
        sizes.append(np.array([len(ids) for ids in found[len(rows) :]], np.int64))
        ends = self.ends[-1] + np.cumsum(np.concatenate(sizes))
        if len(ends) != len(words):
            raise ValueError("the tokenizer joins words across spaces")
        places = np.empty(len(words), np.int64)
        places[order] = len(self.known) + np.arange(len(words))
        self.known = pa.concat_arrays([self.known, words.take(pa.array(order))])
        self.table, self.ends = np.concatenate([self.table, *found]), np.concatenate([self.ends, ends])
        return places

    def _group(self, texts: list[str]) -> list[np.ndarray]:
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        firsts = split.offsets.to_numpy()[:-1] - split.offsets[0].as_py()
        coded = split.flatten().dictionary_encode()
        if len(self.known) > CACHE_WORDS:
            self._forget()
        found = pc.index_in(coded.dictionary, self.known)
        place = found.fill_null(0).to_numpy().astype(np.int64)
        if found.null_count:
            place[found.is_null().to_numpy(zero_copy_only=False)] = self._learn(coded.dictionary.filter(found.is_null()))
        place = place[coded.indices.to_numpy()]
        # A text's first word has no space before it.
        starts = self._encode([t.split(" ", 1)[0] for t in texts])
        place[firsts] = len(self.known) + np.arange(len(texts))
        table = np.concatenate([self.table, *starts])
        ends = np.concatenate([self.ends, len(self.table) + np.cumsum([len(s) for s in starts])])
        begin, size = ends[place], ends[place + 1] - ends[place]
        last = np.cumsum(size)
        ids = table[np.repeat(begin - last + size, size) + np.arange(last[-1])]
        return np.split(ids, (last - size)[firsts[1:]])

    def ids(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; none for a null."""
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= GROUP_CHARS:
                yield from self._mixed(group)
                group, size = [], 0
        if group:
            yield from self._mixed(group)
        # Arrow would keep some 200 MB for as long as the worker process waits for tasks.
        pa.default_memory_pool().release_unused()

    def _mixed(self, texts: list[str]) -> Iterator[np.ndarray]:
        whole = [bool(self.whole.search(t)) for t in texts]
        cut = iter(self._group([t for t, w in zip(texts, whole, strict=True) if not w]) if not all(whole) else [])
        for text, w in zip(texts, whole, strict=True):
            yield self._encode([text])[0] if w else next(cut)


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """One encoder for all tasks of a worker process, as it learns words."""
    return Encoder(definition)


def definition(path: str) -> str:
    """The tokenizer file's JSON, to be sent to the executors."""
    return Tokenizer.from_file(path).to_str()
