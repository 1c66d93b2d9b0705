"""Align the output of two tokenizers into groups, splitting at byte offsets where both have a token boundary."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillwise.llm.arrays import segment_ids, concat_ranges, find_set_bits, sum_ranges
from tillwise.llm.tasks import (
    Columns,
    to_binary_array,
    from_binary_array,
    to_list_array,
)
from tillwise.llm.word_memory import word_breaks

COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
# A link is packed into one integer, from high bits to low: the A ID, the B ID and the exponent of a power-of-two count.
ID_BITS, POWER_BITS = 22, 6

# Prepended before tokenizing to absorb the leading space that tokenizer B adds to a text.
_DUMMY_PREFIX = b" a"
_WORDS_PER_CALL = 64
# Bytes that a byte-level vocabulary maps to themselves. The rest map to consecutive code points from U+0100.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class TokenAligner:
    """Aligns a byte-level BPE tokenizer from ``tokenizers`` (A) with a SentencePiece model (B)."""

    def __init__(self, definition_a: str, model_b: bytes):
        self._sides = _load_byte_level_tokenizer(
            definition_a
        ), _load_sentencepiece_tokenizer(model_b)
        if any(len(word_breaks(token)) for token in self._sides[1].tokens):
            raise ValueError(
                "The SentencePiece model has pieces that reach from one word into the next"
            )
        self._vocabulary = max(len(tokenizer.tokens) for tokenizer in self._sides)
        self._spellings = pa.array(
            [
                b"%d%c" % (token_id, sep)
                for sep in b",|;"
                for token_id in range(self._vocabulary)
            ]
        )

    def describe(self, words: Sequence[bytes]) -> Columns:
        """Return each word's :data:`COUNT_COLUMNS`, ``groups`` (serialized as ``a1,a2|b1;``) and ``links``.

        A word that fails to round-trip through either tokenizer is flagged ``lossy`` and its other values are empty.
        """
        lossy, ids = [], ([], [])
        for num_words, encodings in self._encode(words):
            lossy += [encodings is None] * num_words
            for side_ids, new_ids in zip(ids, encodings or ()):
                side_ids += new_ids
        lossy, (ids_a, ids_b) = np.array(lossy, bool), (
            np.array(side_ids, np.int64) for side_ids in ids
        )

        token_ends = [
            np.cumsum(tokenizer.lengths[side_ids])
            for tokenizer, side_ids in zip(self._sides, (ids_a, ids_b))
        ]
        group_ends = np.intersect1d(*token_ends, assume_unique=True)
        sizes_a, sizes_b = (
            np.diff(np.searchsorted(side_ends, group_ends), prepend=-1)
            for side_ends in token_ends
        )
        word_ends = np.cumsum(
            np.fromiter(map(len, words), np.int64, len(words)) * ~lossy
        )
        offsets = np.append(0, np.searchsorted(group_ends, word_ends, "right"))

        def sum_per_word(values: np.ndarray) -> np.ndarray:
            return sum_ranges(values, offsets[:-1], offsets[1:])

        serialized, serialized_sizes = self._spell(ids_a, sizes_a, ids_b, sizes_b)
        links, link_sizes = _links(ids_a, sizes_a, ids_b, sizes_b)
        counts = map(
            sum_per_word, (sizes_a, sizes_b, np.ones_like(sizes_a), sizes_a * sizes_b)
        )
        return dict(zip(COUNT_COLUMNS, counts)) | {
            "lossy": lossy,
            "groups": to_binary_array(serialized, sum_per_word(serialized_sizes)),
            "links": to_list_array(links, sum_per_word(link_sizes)),
        }

    def _encode(
        self, words: Sequence[bytes]
    ) -> Iterator[tuple[int, list[list[int]] | None]]:
        """Yield each batch's word count and both encodings. Words are batched only if that preserves their boundaries."""
        starts = np.cumsum([0, *map(len, words)])[:-1]
        can_batch = np.isin(starts, word_breaks(b"".join(words)), kind="table")
        can_batch[::_WORDS_PER_CALL] = False
        for start, end in pairwise([*np.flatnonzero(~can_batch).tolist(), len(words)]):
            if encodings := self._both(b"".join(words[start:end])):
                yield end - start, encodings
            else:
                yield from ((1, self._both(word)) for word in words[start:end])

    def _both(self, text: bytes) -> list[list[int]] | None:
        encodings = [tokenizer.encode(text) for tokenizer in self._sides]
        return encodings if all(encodings) else None

    def _spell(
        self,
        ids_a: np.ndarray,
        sizes_a: np.ndarray,
        ids_b: np.ndarray,
        sizes_b: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Serialize all groups, returning the concatenated text and the length of each group."""
        ends = np.cumsum(sizes_a + sizes_b)
        starts_b = ends - sizes_b
        indices = np.empty(len(ids_a) + len(ids_b), np.int64)
        (
            indices[concat_ranges(starts_b - sizes_a, sizes_a)],
            indices[concat_ranges(starts_b, sizes_b)],
        ) = (ids_a, ids_b)
        indices[starts_b - 1] += self._vocabulary
        indices[ends - 1] += 2 * self._vocabulary
        text, lengths = from_binary_array(self._spellings.take(indices))
        return text, sum_ranges(lengths, starts_b - sizes_a, ends)


class _TokenizerAdapter:
    """Wraps a tokenizer's encode function and its mapping from token ID to bytes."""

    def __init__(self, encode: Callable[[str], list[int]], tokens: list[bytes]):
        self._encode, self.tokens = encode, tokens
        self.lengths = np.array([len(token) for token in tokens])
        self._lead = len(encode(_DUMMY_PREFIX.decode()))

    def encode(self, words: bytes) -> list[int] | None:
        """Encode words as if they appeared mid-text. Return None if the IDs do not decode to the same bytes."""
        ids = self._encode((_DUMMY_PREFIX + words).decode(errors="replace"))[
            self._lead :
        ]
        return ids if b"".join(map(self.tokens.__getitem__, ids)) == words else None


def _load_byte_level_tokenizer(definition: str) -> _TokenizerAdapter:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    unicode_to_byte = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100))
    vocab = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    tokens = [
        token.translate(unicode_to_byte).encode("latin-1", "replace") for token in vocab
    ]
    return _TokenizerAdapter(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids, tokens
    )


def _load_sentencepiece_tokenizer(model: bytes) -> _TokenizerAdapter:
    tokenizer = SentencePieceProcessor(model_proto=model)
    tokens = [
        (
            bytes.fromhex(piece[3:5])
            if tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in enumerate(
            map(tokenizer.id_to_piece, range(tokenizer.get_piece_size()))
        )
    ]
    return _TokenizerAdapter(lambda text: tokenizer.encode(text[1:]), tokens)


def _links(
    ids_a: np.ndarray, sizes_a: np.ndarray, ids_b: np.ndarray, sizes_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed links of all groups and the number of entries per group.

    In periodic text the tokenizers may never share a boundary, so group size is unbounded. To limit the cross
    product, IDs are counted within each group first and only distinct IDs are paired.
    """
    (keys_a, counts_a), (keys_b, counts_b) = (
        np.unique(segment_ids(sizes) << ID_BITS | ids, return_counts=True)
        for ids, sizes in ((ids_a, sizes_a), (ids_b, sizes_b))
    )
    groups = keys_a >> ID_BITS
    nunique_b = np.bincount(keys_b >> ID_BITS)
    id_mask = (1 << ID_BITS) - 1
    left = segment_ids(nunique_b[groups])
    right = concat_ranges((np.cumsum(nunique_b) - nunique_b)[groups], nunique_b[groups])
    pairs = (keys_a[left] & id_mask) << ID_BITS | keys_b[right] & id_mask
    pair_indices, exponents = find_set_bits(counts_a[left] * counts_b[right])
    order = np.argsort(pair_indices, kind="stable")
    return (pairs[pair_indices] << POWER_BITS | exponents)[order], np.bincount(
        groups[left[pair_indices]]
    )
