"""Texts cut into segments that a tokenizer treats alike wherever they stand.

A segment is a run of white space with the characters up to the next white
space.  Tokenizers that split at white space never join a character with white
space after it, so a text's tokens are those of its segments, and each
different segment needs to be tokenized only once per worker.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from offsetlens.llm.text_arrays import SPACE, span_hashes

#: Segments a worker remembers (about 60 bytes each) before it starts anew.
REMEMBERED = 3_000_000


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all segments, and each text's first one.

    A cut needs a printable ASCII character or a two-byte character other than a no-break space or
    control before it: other characters could be white space themselves.
    """
    cut = np.zeros(len(data), bool)
    plain = (data > 0x20) & (data < 0x7F)
    cut[1:] = plain[:-1]
    cut[2:] |= (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    cut &= SPACE[data]
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)


class SegmentTokenizer:
    """Token ids of whole texts, with every different segment tokenized once."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.begins = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        if len(self.known) + len(hashes) > REMEMBERED:
            self._forget()
        whole = data.tobytes()
        texts = [whole[a:b].decode("utf-8") for a, b in zip(starts, ends, strict=True)]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        begins = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, np.fromiter((i for f in found for i in f), np.uint32, counts.sum())])
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.begins = np.insert(self.begins, at, begins)
        self.counts = np.insert(self.counts, at, counts)

    def transitions(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each segment its place among the known ones, and each text's first segment."""
        starts, ends, first = segments(data, offsets)
        hashes = span_hashes(data, starts, ends)
        distinct, example, back = np.unique(hashes, return_index=True, return_inverse=True)
        for _ in range(2):  # a second time only if the worker had to start anew
            at = np.searchsorted(self.known, distinct)
            new = np.ones(len(distinct), bool)
            inside = at < len(self.known)
            new[inside] = self.known[at[inside]] != distinct[inside]
            if not new.any():
                break
            self._learn(data, distinct[new], starts[example[new]], ends[example[new]])
        else:
            at = np.searchsorted(self.known, distinct)
            if not np.array_equal(self.known[np.minimum(at, len(self.known) - 1)], distinct):
                self._forget()
                self._learn(data, distinct, starts[example], ends[example])
                at = np.arange(len(distinct))
        return at[back], first

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and each text's first one."""
        at, first = self.transitions(data, offsets)
        counts = self.counts[at]
        bounds = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.arange(bounds[-1]) + np.repeat(self.begins[at] - bounds[:-1], counts)]
        return ids, bounds[first]


@lru_cache(maxsize=2)
def segment_tokenizer(path: str) -> SegmentTokenizer:
    """One tokenizer per worker process and file."""
    return SegmentTokenizer(path)
