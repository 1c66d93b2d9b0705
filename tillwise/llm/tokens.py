"""Tokenize documents with a pretrained ``tokenizers`` file and split the token IDs into pieces."""

import json
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from tokenizers import Tokenizer

from tillwise.llm.frames import select_id_and_text, deduplicate_by_key
from tillwise.llm.tasks import Columns, records_to_columns, iter_chunks, map_batches

# Token IDs are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 1_000_000
_MAX_CACHED_WORD_LENGTH = 64
_TOKENIZE_BATCH_SIZE = 1 << 22
_WORDS_PER_CALL = 256
# Normalizers whose output for a word does not depend on text beyond the surrounding whitespace.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_PUNCTUATION = ".,;:!?"
_TRAILING_PUNCTUATION_PATTERN = f"([A-Za-zÀ-ÖØ-öø-ÿ])([{_PUNCTUATION}]+)$"
_PROBE_TEXT = " It's  12,5 \t e\u0301 \u0301x\n\n- -\r\n'll\x0b3\x0c4 b c "


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document and append ``eos_id``. Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Documents longer than ``max_tokens`` are split into full pieces plus a remainder. Null or empty text yields
    only ``eos_id``. Rows with a null ID are dropped, and rows are deduplicated by ID, keeping the greatest text.
    The tokenizer file is read on the driver.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    bytes_per_piece = max_tokens * ID_TYPE.itemsize

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "text", _TOKENIZE_BATCH_SIZE):
            pieces = []
            for doc_id, ids in zip(
                chunk["doc_id"].to_pylist(),
                _get_cached_encoder(definition.value).encode(chunk["text"]),
            ):
                ids += eos_bytes
                for piece, offset in enumerate(range(0, len(ids), bytes_per_piece)):
                    piece_ids = ids[offset : offset + bytes_per_piece]
                    pieces.append(
                        (
                            doc_id,
                            piece,
                            piece * max_tokens,
                            len(piece_ids) // ID_TYPE.itemsize,
                            piece_ids,
                        )
                    )
            yield records_to_columns(
                pieces, ("doc_id", "piece", "start", "length", "ids")
            )
        pa.default_memory_pool().release_unused()

    texts = deduplicate_by_key(select_id_and_text(docs)).withColumn(
        "text", make_valid_utf8(coalesce("text", lit("")))
    )
    return map_batches(
        texts, tokenize, "doc_id LONG, piece INT, start LONG, length LONG, ids BINARY"
    )


class Encoder:
    """Encodes text to the same IDs as the underlying tokenizer, without adding special tokens.

    If the tokenizer drops whitespace and splits punctuation from letters, each distinct word is tokenized once and
    stored in a bounded cache, which is several times faster. Otherwise each text is tokenized in full.
    """

    def __init__(self, definition: str, remembered_words: int = WORD_CACHE_SIZE):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._capacity = remembered_words
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())
        self.by_word = self._works_word_by_word(json.loads(definition))

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self.by_word:
            return [self._encode_whole(text) for text in texts.to_pylist()]
        return _encode_by_distinct_words(
            texts.cast(pa.string()), self._look_up_without_marks
        ).to_pylist()

    def _look_up_without_marks(self, words: pa.Array) -> pa.Array:
        """Look up trailing punctuation separately, so punctuated variants of a word share one cache entry."""
        return _encode_by_distinct_words(
            pc.replace_substring_regex(words, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2"),
            self._look_up,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token IDs for an array of distinct words, tokenizing any cache misses."""
        input_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        is_hit = input_indices >= 0
        cache_indices[input_indices[is_hit]] = np.flatnonzero(is_hit)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(is_hit) + np.arange(len(new_words))
        batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        new_ids = [
            ids
            for batch in batches
            for ids in self._encode_words(batch.to_numpy(zero_copy_only=False).tolist())
        ]
        words = pa.concat_arrays([self._known_words, new_words])
        ids = pa.concat_arrays([self._known_ids, pa.array(new_ids, pa.binary())])

        # Frequent words tend to appear early, so entries beyond the capacity are evicted as soon as they go unused.
        keep_mask = np.append(is_hit, np.ones(len(new_words), bool)) | (
            np.arange(len(words)) < self._capacity
        )
        keep_mask &= pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        self._known_words, self._known_ids = (
            (words, ids)
            if keep_mask.all()
            else (words.filter(keep_mask), ids.filter(keep_mask))
        )
        return ids.take(cache_indices)

    def _encode_whole(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        ).tobytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE).tobytes()
        offsets = (
            ID_TYPE.itemsize
            * np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        ).tolist()
        return [ids[start:end] for start, end in zip(offsets, offsets[1:])]

    def _works_word_by_word(self, definition: dict) -> bool:
        normalizer = definition["normalizer"] or {"normalizers": []}
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_token_chars = "".join(
            token["content"] for token in definition["added_tokens"]
        )
        return (
            all(
                step in _LOCAL_NORMALIZERS
                for step in normalizer.get("normalizers", [normalizer])
            )
            and not any(
                character.isspace() or character in _PUNCTUATION
                for character in added_token_chars
            )
            and pre_tokenizer is not None
            and all(
                len(pre_tokenizer.pre_tokenize_str(letter + punct)) == 2
                for letter in "aé"
                for punct in _PUNCTUATION
            )
            and self._encode_whole(_PROBE_TEXT)
            == b"".join(self._encode_words(_PROBE_TEXT.split()))
        )


def _encode_by_distinct_words(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Return the concatenated token IDs of each text's words, passing each distinct word to ``encode_words`` once."""
    words = pc.ascii_split_whitespace(texts)
    encoded = words.values.dictionary_encode()
    ids = encode_words(encoded.dictionary).take(encoded.indices)
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> Encoder:
    """Return one encoder per worker process, so its word cache is reused across tasks."""
    return Encoder(definition)
