"""Count BPE tokens using a heap and a linked list, without producing token IDs.

Each piece of text starts as one symbol per byte or character. The lowest-ranked adjacent pair is merged until no ranked
pair remains, and each merge removes one symbol. Texts are counted independently, so no shuffle is needed.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, zeroifnull

from tillwise.llm.arrays import sum_ranges
from tillwise.llm.frames import select_id_and_text
from tillwise.llm.merge_rules import MergeRules, Ranks, read_merge_rules
from tillwise.llm.tasks import Columns, iter_chunks, map_batches
from tillwise.llm.texts import as_bytes
from tillwise.llm.word_memory import WordCache

WORD_CACHE_SIZE = 1_000_000
_COUNT_BATCH_SIZE = 1 << 22


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 size (``n_bytes``) and BPE token count (``n_tokens``).

    Counts match the file's library without added tokens, truncation or padding: ``tokenizers`` for ``.json``,
    ``sentencepiece`` for ``.model`` and ``tiktoken`` for ``.tiktoken``. A special token string in the text counts as
    one token for ``tokenizers`` and as plain text for the others. The file is read and validated on the driver, and is
    rejected if its tokens are not produced by BPE merges.

    Null and empty texts have zero tokens, and empty input returns no rows. Rows with null or duplicate IDs are kept.
    All other columns are ignored, regardless of name. A very long text uses about 20 times its size in memory, and a
    word of n bytes takes O(n log n) time.
    """
    kind, content = read_merge_rules(tokenizer_file)
    TokenCounter(kind(content)).verify()
    broadcast_rules = docs.sparkSession.sparkContext.broadcast((kind, content))

    def merge_byte_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "text", _COUNT_BATCH_SIZE):
            counts = _get_cached_counter(*broadcast_rules.value).count(
                as_bytes(chunk["text"])
            )
            yield {
                "doc_id": chunk["doc_id"],
                "n_bytes": chunk["n_bytes"],
                "n_tokens": counts,
            }

    sized_df = select_id_and_text(docs).withColumn(
        "n_bytes", zeroifnull(octet_length("text")).cast("long")
    )
    return map_batches(
        sized_df, merge_byte_pairs, "doc_id LONG, n_bytes LONG, n_tokens LONG"
    )


def count_merges(piece: Sequence[str], ranks: Ranks) -> int:
    """Count the BPE merges applied to ``piece``. Pairs of equal rank are merged leftmost first."""
    heap = [
        (rank, pos)
        for pos, rank in enumerate(map(ranks.get, pairwise(piece)))
        if rank is not None
    ]
    heapify(heap)
    # The last node is a sentinel for both ends of the linked list.
    symbols = [*piece, None]
    prev_index = list(range(-1, len(piece)))
    next_index = list(range(1, len(piece) + 1))
    num_merges, get_rank = 0, ranks.get
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        # Lazy deletion: stale entries stay in the heap and are skipped when popped.
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        prev_node = prev_index[left]
        next_node = next_index[right]
        next_index[left], prev_index[next_node] = next_node, left
        num_merges += 1
        if (rank := get_rank((symbols[prev_node], merged))) is not None:
            heappush(heap, (rank, prev_node))
        if (rank := get_rank((merged, symbols[next_node]))) is not None:
            heappush(heap, (rank, left))
    return num_merges


class TokenCounter:
    """Counts tokens from a tokenizer's merge rules, without needing its token IDs."""

    def __init__(self, rules: MergeRules, remembered_words: int = WORD_CACHE_SIZE):
        self._rules = rules
        self._memory = WordCache(self._count_words, remembered_words)

    def count(self, texts: list[bytes]) -> np.ndarray:
        words, offsets = self._rules.words(texts)
        word_stats, row_indices = self._memory.look_up(words)
        return sum_ranges(
            word_stats["tokens"].to_numpy().take(row_indices), offsets[:-1], offsets[1:]
        )

    def verify(self) -> None:
        """Raise ValueError if BPE merging does not reproduce the known token counts for these rules."""
        if any(
            self.count([text])[0] != expected
            for text, expected in self._rules.known_counts().items()
        ):
            raise ValueError(
                "The tokenizer's tokens do not come from byte-pair merging alone"
            )

    def _count_words(self, words: list[bytes]) -> Columns:
        return {
            "tokens": np.fromiter(map(self._count_word, words), np.int32, len(words))
        }

    def _count_word(self, word: bytes) -> int:
        num_tokens, ranks = 0, self._rules.ranks
        for piece in self._rules.pieces(word.decode(errors="replace")):
            num_tokens += len(piece) - count_merges(piece, ranks)
        return num_tokens


@lru_cache(maxsize=1)
def _get_cached_counter(kind: type[MergeRules], content: str | bytes) -> TokenCounter:
    """Return one counter per worker process, so its word cache is reused across tasks."""
    return TokenCounter(kind(content))
