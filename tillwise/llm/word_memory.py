"""Word splitting and caching, so that frequent words in a corpus are tokenized only once.

A word includes its leading whitespace, and punctuation after a letter starts a new word. The byte-level
pre-tokenizer never merges across these boundaries, so a text's tokens are the concatenation of its words' tokens.
"""

import json
import string
from collections.abc import Callable, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.tasks import Columns, to_binary_array

_BLANKS, _MARKS = b" \n", b".,;:!?"
_MAX_CACHED_WORD_LENGTH = 64
# The ideographic space is the highest whitespace code point.
_MAX_WHITESPACE_CODE_POINT = 0x3000


def read_byte_level_bpe(tokenizer_file: str) -> str:
    """Read a ``tokenizers`` file as text. Raise ValueError unless it is a byte-level BPE that works per word."""
    text = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(text)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(map(model.get, unsupported_options))
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        or any(len(word_breaks(token["content"].encode())) for token in added_tokens)
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    return text


def word_breaks(text: bytes) -> np.ndarray:
    """Return the byte offsets of the word boundaries inside ``text``."""
    data, (byte_classes, is_break) = (
        np.frombuffer(b"  " + text, np.uint8),
        _break_tables(),
    )
    offsets = np.flatnonzero(byte_classes.take(data[2:]) > 0)
    return offsets[
        is_break[byte_classes.take(data[offsets + 2]), data[offsets], data[offsets + 1]]
    ]


def split_words(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and the offsets that delimit each text in it, from 0 to the word count."""
    joined = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[text_offsets] = is_boundary[word_breaks(joined)] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(joined, np.diff(word_offsets)), np.searchsorted(
        word_offsets, text_offsets
    )


class WordCache:
    """LRU cache of ``compute_columns`` results for up to ``capacity`` words. Long words are not cached."""

    def __init__(
        self, compute_columns: Callable[[list[bytes]], Columns], capacity: int
    ):
        self._describe = compute_columns
        self._capacity = capacity
        self._known = self._described(pa.array([], pa.binary()))

    def look_up(self, words: pa.Array) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return a batch with one row per distinct word, and the row index of each input word."""
        encoded = words.dictionary_encode()
        cached = self._known
        positions = pc.index_in(cached["word"], encoded.dictionary)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(encoded.dictionary)), hits)
        entries = pa.concat_batches(
            [
                cached.filter(positions.is_valid()),
                self._described(encoded.dictionary.take(misses)),
            ]
        )

        recent = entries.filter(
            pc.less_equal(pc.binary_length(entries["word"]), _MAX_CACHED_WORD_LENGTH)
        )[: self._capacity]
        self._known = pa.concat_batches(
            [recent, cached.filter(positions.is_null())[: self._capacity - len(recent)]]
        )
        row_indices = np.empty(len(entries), np.int32)
        row_indices[np.append(hits, misses)] = np.arange(len(entries))
        return entries, row_indices.take(encoded.indices.to_numpy())

    def _described(self, words: pa.Array) -> pa.RecordBatch:
        return pa.record_batch({"word": words, **self._describe(words.to_pylist())})


@cache
def _break_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for byte classes and word boundaries.

    The first maps each byte to its class: 1 for space or newline, 2 for punctuation, otherwise 0.
    The second flags whether a byte starts a word, indexed by its class and the two preceding bytes.
    """
    byte_classes = np.zeros(256, np.uint8)
    is_break = np.zeros((3, 256, 256), bool)
    byte_classes[list(_BLANKS)], byte_classes[list(_MARKS)] = 1, 2
    is_break[1] = True
    for space in filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))):
        *leading_bytes, last_byte = space.encode()
        is_break[1, leading_bytes[-1] if leading_bytes else slice(None), last_byte] = (
            False
        )
    is_break[2][:, list(string.ascii_letters.encode())] = True
    return byte_classes, is_break
