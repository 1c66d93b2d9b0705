"""Represent a batch of texts as flat arrays of bytes, words or characters."""

import sys
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from tillwise.llm.arrays import hash_spans, segment_ids, sum_ranges

LINE_FEED, SPACE = 0x0A, 0x20
_TAB, _RETURN = 0x09, 0x0D
# There are no cased or whitespace characters beyond the first two Unicode planes.
_CASED_CODES = 0x20000


def as_bytes(column: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


class Texts:
    """Texts concatenated into one UTF-8 ``data`` array, with a line feed after each and seven more as padding."""

    def __init__(self, column: pa.Array, lower_ascii: bool = False):
        texts = as_bytes(column)
        joined = b"\n".join(texts) + b"\n" * 8
        self.data = np.frombuffer(joined.lower() if lower_ascii else joined, np.uint8)
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self.ends = np.cumsum(self.lengths + 1) - 1
        self.starts = self.ends - self.lengths

    def __len__(self) -> int:
        return len(self.lengths)

    def count(self, characters: str) -> np.ndarray:
        """Count the total occurrences of the given ASCII characters in each text."""
        return self._histograms[:, list(characters.encode("ascii"))].sum(axis=1)

    @cached_property
    def words(self) -> "Words":
        return Words(self)

    @cached_property
    def _histograms(self) -> np.ndarray:
        counts = [
            np.bincount(self.data[start:end], minlength=256)
            for start, end in zip(self.starts, self.ends)
        ]
        return np.array(counts, np.int64).reshape(-1, 256)


class Words:
    """Word byte offsets (``starts`` and ``ends``), with each text's ``first`` word index and word ``counts``."""

    def __init__(self, texts: Texts):
        self._data = data = texts.data
        is_whitespace = (data == SPACE) | ((data >= _TAB) & (data <= _RETURN))
        boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, texts.starts)
        self.counts = np.diff(self.first, append=len(self.starts))

    def __len__(self) -> int:
        return len(self.starts)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return sum_ranges(values, self.first, self.first + self.counts)

    @cached_property
    def text(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return segment_ids(self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.first + self.counts, self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self._data, self.starts, self.ends - self.starts)

    @cached_property
    def characters(self) -> np.ndarray:
        """The number of code points in each word."""
        continuation_offsets = np.flatnonzero((self._data & 0xC0) == 0x80)
        word_idx = np.searchsorted(self.starts, continuation_offsets, "right") - 1
        return self.ends - self.starts - np.bincount(word_idx, minlength=len(self))


class Characters:
    """Texts as one ``codes`` array of lowercase code points, each with a single space at both ends and between words."""

    def __init__(self, column: pa.Array):
        texts = [f" {text.decode(errors='replace')} " for text in as_bytes(column)]
        self._sizes = np.array([len(text) for text in texts], np.int64)
        self._origins = np.cumsum(self._sizes) - self._sizes
        codes = _case_folding_table().take(
            np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        )
        is_whitespace = codes == SPACE
        self._kept = ~(is_whitespace & np.roll(is_whitespace, 1))
        self._kept[self._origins] = True
        self.codes = codes[self._kept]
        self.starts = self._origins - np.searchsorted(
            np.flatnonzero(~self._kept), self._origins
        )
        self.lengths = np.diff(self.starts, append=len(self.codes))
        self.ends = self.starts + self.lengths

    def original_offsets(
        self, text_idx: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Map positions in ``codes`` to code point offsets in the given texts before normalization."""
        raw_positions = np.append(np.flatnonzero(self._kept), len(self._kept)).take(
            positions, mode="clip"
        )
        return np.clip(
            raw_positions - self._origins[text_idx] - 1, 0, self._sizes[text_idx] - 2
        )


@cache
def _case_folding_table() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table[:_CASED_CODES] = [
        SPACE if c.isspace() else ord(c.lower()[0])
        for c in map(chr, range(_CASED_CODES))
    ]
    return table
