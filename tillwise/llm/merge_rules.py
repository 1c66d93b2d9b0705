"""Byte-pair encoding (BPE) merge ranks and initial symbols for each supported tokenizer format.

Normalization and pre-tokenization are delegated to each tokenizer's own library, because character classes depend on
the library's Unicode version. The libraries are never used to encode documents.
"""

import base64
import json
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillwise.llm.tokens import Encoder
from tillwise.llm.word_memory import read_byte_level_bpe, split_words, word_breaks

Ranks = Mapping[tuple[str, str], float]

_SPACE_MARK = "▁"


class MergeRules(ABC):
    """Base class for BPE merge rules. Lower-ranked pairs merge first; pairs missing from ``ranks`` never merge."""

    ranks: Ranks

    def words(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split texts at boundaries that no token can span. See :func:`split_words`."""
        return split_words(texts)

    @abstractmethod
    def pieces(self, word: str) -> Iterable[Sequence[str]]:
        """Split a word into independently merged pieces and return the initial symbols of each."""

    def known_counts(self) -> Mapping[bytes, int]:
        """Return reference token counts by text, used to verify that a model of undeclared type is a BPE."""
        return {}


def read_merge_rules(tokenizer_file: str) -> tuple[type[MergeRules], str | bytes]:
    """Return the rules class and its constructor argument for a ``.json``, ``.tiktoken`` or ``.model`` file."""
    path = Path(tokenizer_file)
    if path.suffix in (".tiktoken", ".model"):
        return (
            TiktokenRules if path.suffix == ".tiktoken" else SentencePieceRules
        ), path.read_bytes()
    definition = path.read_text(encoding="utf-8")
    if json.loads(definition)["model"].get("end_of_word_suffix"):
        return EndOfWordBpeRules, definition
    return ByteLevelBpeRules, read_byte_level_bpe(tokenizer_file)


class ByteLevelBpeRules(MergeRules):
    """Merge rules for a ``tokenizers`` byte-level BPE. Each special token is treated as a single symbol."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def pieces(self, word: str) -> list[Sequence[str]]:
        first_segment, *remaining_segments = self._special.split(word)
        pieces = self._plain_pieces(first_segment)
        for segment in remaining_segments:
            pieces += [["special"], *self._plain_pieces(segment)]
        return pieces

    def _plain_pieces(self, text: str) -> list[Sequence[str]]:
        return [piece for piece, _ in self._split(text)]


class EndOfWordBpeRules(ByteLevelBpeRules):
    """Merge rules for a ``tokenizers`` byte-level BPE that drops whitespace and uses an end-of-word suffix."""

    def __init__(self, definition: str):
        super().__init__(definition)
        tokenizer = Tokenizer.from_str(definition)
        model = tokenizer.model
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._suffix = model.end_of_word_suffix
        symbols = (
            symbol + suffix
            for symbol in ByteLevel.alphabet()
            for suffix in ("", self._suffix)
        )
        if (
            any((model.dropout, model.continuing_subword_prefix, model.ignore_merges))
            or any(token.single_word or token.normalized for token in added_tokens)
            or None in map(tokenizer.token_to_id, symbols)
            or not Encoder(definition).by_word
            or sum(
                len(piece) for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str("é")
            )
            != len("é".encode())
        ):
            raise ValueError(
                "The tokenizer marks word ends, but is not a plain byte-level BPE over words"
            )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def _plain_pieces(self, text: str) -> list[Sequence[str]]:
        return [
            [*piece[:-1], piece[-1] + self._suffix]
            for piece, _ in self._split(self._normalize(text))
        ]


class TiktokenRules(MergeRules):
    """Merge rules for a ``tiktoken`` rank file, using the byte-level split pattern and no special tokens.

    A piece found in the vocabulary is a single token, even if no sequence of merges produces it.
    """

    def __init__(self, lines: bytes):
        entries = (line.split() for line in lines.splitlines() if line)
        self._entries = {
            base64.b64decode(token).decode("latin-1"): int(rank)
            for token, rank in entries
        }
        self.ranks = _pair_ranks(self._entries)
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        # The pre-tokenizer maps non-printable bytes to code points starting at U+0100.
        self._as_bytes = dict(
            enumerate(
                sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet()))), 0x100
            )
        )

    def pieces(self, word: str) -> Iterator[Sequence[str]]:
        for encoded_piece, _ in self._split(word):
            piece = encoded_piece.translate(self._as_bytes)
            yield [piece] if piece in self._entries else piece


class SentencePieceRules(MergeRules):
    """Merge rules for a SentencePiece BPE. Symbols are characters, with byte fallback for out-of-vocabulary ones."""

    def __init__(self, model_proto: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model_proto)
        token_ids = range(processor.get_piece_size())
        self._entries = {
            processor.id_to_piece(token_id).replace(
                _SPACE_MARK, " "
            ): -processor.get_score(token_id)
            for token_id in token_ids
            if not (
                processor.is_byte(token_id)
                or processor.is_control(token_id)
                or processor.is_unknown(token_id)
            )
        }
        if not any(map(processor.is_byte, token_ids)) or any(
            len(word_breaks(token.encode())) for token in self._entries
        ):
            raise ValueError(
                "The SentencePiece model lacks byte fallback, or has pieces that reach into the next word"
            )
        self.ranks = _pair_ranks(self._entries)

    def words(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        normalized = (
            self._model.normalize(text.decode(errors="replace")) for text in texts
        )
        return split_words(
            [text.replace(_SPACE_MARK, " ").encode() for text in normalized]
        )

    def pieces(self, word: str) -> list[Sequence[str]]:
        symbols = []
        for character in word:
            # Fallback bytes never merge, so an empty placeholder symbol is enough.
            symbols += (
                character
                if character in self._entries
                else [""] * len(character.encode())
            )
        return [symbols]

    def known_counts(self) -> Mapping[bytes, int]:
        texts = (separator.join(self._entries) for separator in ("", "\n"))
        return {text.encode(): len(self._model.encode(text)) for text in texts}


def _pair_ranks(vocab: Mapping[str, float]) -> Ranks:
    """Convert token ranks to pair ranks by giving every valid two-symbol split of a token that token's rank."""
    splits = ((token[:i], token[i:]) for token in vocab for i in range(1, len(token)))
    return {
        pair: vocab["".join(pair)]
        for pair in splits
        if all(len(symbol) == 1 or symbol in vocab for symbol in pair)
    }
