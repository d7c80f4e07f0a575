"""Token ids of many texts by a byte-level BPE tokenizer, each distinct piece encoded once.

A byte-level BPE tokenizer splits a text by a fixed pattern and encodes the parts one by one, so
equal parts have equal ids wherever they stand. Texts are cut only where that pattern always
cuts too: before white space, and between an ASCII letter and an ASCII punctuation mark. The
``tokenizers`` library then encodes each distinct piece once per worker process, and numpy puts
the ids of the whole texts together. New pieces are encoded many at a time, joined where the pattern
cuts them apart again. Tokenizers of any other kind encode whole texts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from marketstats.llm.text import span_hashes, text_pieces, words_of

# Pieces that a worker remembers before it starts anew: about 15 MB.
MOST_KNOWN = 1 << 19
# Pieces encoded as one text: each text costs the library as much as several words.
JOINED = 256

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[33:48] = _MARK[58:65] = _MARK[91:97] = _MARK[123:127] = True


def _splits_by_pattern(settings: dict) -> bool:
    """Whether the tokenizer is byte-level BPE with the usual pattern and nothing around it."""
    before = settings.get("pre_tokenizer") or {}
    return (
        before.get("type") == "ByteLevel"
        and before.get("use_regex", True)
        and not before.get("add_prefix_space")
        and not settings.get("normalizer")
        and (settings.get("post_processor") or {"type": "ByteLevel"})["type"] == "ByteLevel"
    )


def _after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether white space outside the usual six characters ends right before ``at`` (or might)."""
    last, second, third = (data[np.maximum(at - i, 0)] for i in (1, 2, 3))
    three = (third == 0xE1) & (second == 0x9A) | (third == 0xE2) & ((second == 0x80) | (second == 0x81))
    three |= (third == 0xE3) & (second == 0x80)
    return (last >= 0x1C) & (last <= 0x1F) | three | (second == 0xC2) & ((last == 0x85) | (last == 0xA0))


class Encoder:
    """Encodes pieces of Arrow text columns and remembers the ids of every part it has seen."""

    def __init__(self, settings: str) -> None:
        self.tokenizer = Tokenizer.from_str(settings)
        parsed = json.loads(settings)
        self.by_parts = _splits_by_pattern(parsed)
        self.added = [x["content"].encode() for x in parsed.get("added_tokens", [])]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        # Byte-level tokens are spelled with one character per byte.
        self.id_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.id_bytes[list(vocabulary.values())] = [len(x) for x in vocabulary]
        self.forget()

    def forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.starts = self.sizes = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def _encode_spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = data.tobytes()
        return self._encode([raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])

    def _encode_joined(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode_spans``, for spans that begin with white space and end without."""
        bounds = np.concatenate(([0], np.cumsum(ends - starts)))
        joined = data[np.repeat(starts - bounds[:-1], ends - starts) + np.arange(bounds[-1])]
        cuts = np.append(bounds[:-1:JOINED], bounds[-1])
        ids, _ = self._encode_spans(joined, cuts[:-1], cuts[1:])
        reached = np.concatenate(([0], np.cumsum(self.id_bytes[ids])))
        places = np.searchsorted(reached, bounds)
        if reached[-1] != bounds[-1] or (reached[places] != bounds).any():
            return self._encode_spans(data, starts, ends)  # an added token spans two of them, or a byte has no id
        return ids, np.diff(places)

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        if self.keys.size + keys.size > MOST_KNOWN:
            self.forget()
        joins = _SPACE[data[starts]] & ~_SPACE[data[ends - 1]] & ~_after_wide_space(data, ends)
        places, sizes = np.empty((2, keys.size), np.int64)
        for some, encode in ((joins, self._encode_joined), (~joins, self._encode_spans)):
            if some.any():
                ids, sizes[some] = encode(data, starts[some], ends[some])
                places[some] = self.ids.size + np.cumsum(sizes[some]) - sizes[some]
                self.ids = np.concatenate([self.ids, ids])
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.starts = np.insert(self.starts, at, places)
        self.sizes = np.insert(self.sizes, at, sizes)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the number of ids of each."""
        raw = data.tobytes()
        if not self.by_parts or any(x in raw for x in self.added):
            return self._encode([raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
        words = words_of(data, offsets)
        # White space belongs to the word after it; what ends a text stands alone.
        cuts = words.ends[words.ends < data.size]
        cuts = cuts[~_after_wide_space(data, cuts)]
        marks = np.flatnonzero(_LETTER[data[:-1]] & _MARK[data[1:]]) + 1
        begins = np.zeros(data.size + 1, dtype=bool)
        begins[cuts] = begins[marks] = begins[offsets] = True
        begins[-1] = False
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], data.size)[: starts.size]
        keys, first, part = np.unique(
            span_hashes(words.prefix, starts, ends), return_index=True, return_inverse=True
        )
        at = np.searchsorted(self.keys, keys)
        new = np.ones(keys.size, dtype=bool)
        if self.keys.size:
            new = self.keys[np.minimum(at, self.keys.size - 1)] != keys
        if self.keys.size + int(new.sum()) > MOST_KNOWN:
            self.forget()
            new[:] = True
        if new.any():
            self._learn(keys[new], data, starts[first[new]], ends[first[new]])
        at = np.searchsorted(self.keys, keys)[part]
        sizes = self.sizes[at]
        total = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(self.starts[at] - total[:-1], sizes) + np.arange(total[-1])]
        return ids, np.diff(total[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=2)
def encoder(settings: str) -> Encoder:
    """One encoder per worker process and tokenizer."""
    # A task has one core: threads of the library would only take turns on it.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(settings)


def batch_ids(column: pa.Array, settings: str, end_id: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, ids, number of ids per row), each text closed by ``end_id``."""
    for first, end, data, offsets in text_pieces(column):
        ids, sizes = encoder(settings).encode(data, offsets)
        yield first, end, np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
