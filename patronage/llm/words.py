"""The words of a batch of texts as numpy arrays, for operators that compare words within each text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that end a word: tab to carriage return, and the space.
SPACES = np.isin(np.arange(256), [*range(0x09, 0x0E), 0x20])
#: Bytes that begin a code point of UTF-8, white space aside.
LETTERS = (np.arange(256) & 0xC0 != 0x80) & ~SPACES


@dataclass
class BatchWords:
    """All words of several texts in a row. Text t has the words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray  # bytes of all texts, each closed by a line end
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> BatchWords:
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        text_starts = np.cumsum(sizes) - sizes
        edges = np.flatnonzero(np.diff(SPACES[data], prepend=True))
        starts, ends = edges[::2], edges[1::2]
        return cls(data, text_starts, starts, ends, np.append(np.searchsorted(starts, text_starts), len(starts)))

    def numbers(self) -> np.ndarray:
        """A number for each word; two words have the same one exactly if they are equal."""
        return self.encoded().indices.to_numpy().astype(np.int64)

    def encoded(self) -> pa.DictionaryArray:
        """The words as numbers into the list of different words."""
        letters = self.data[~SPACES[self.data]]
        offsets = np.concatenate(([0], np.cumsum(self.ends - self.starts))).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_binary(), len(self.starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        return words.dictionary_encode()

    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.text_starts)), np.diff(self.first))


def scattered(numbers: np.ndarray) -> np.ndarray:
    """Small numbers spread over 64 bits, a different value for each (the finaliser of SplitMix64)."""
    x = (numbers.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)
