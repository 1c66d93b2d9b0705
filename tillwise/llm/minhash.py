"""Circulant MinHash (Li and Li, 2021) over word shingles, with exact Jaccard verification of candidate pairs."""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillwise.llm.arrays import (
    mix64,
    concat_ranges,
    rolling_hashes,
    find_runs,
    sum_ranges,
)
from tillwise.llm.tasks import Columns, matrix_to_list_array
from tillwise.llm.texts import Texts

# Shingle hashes are truncated to this many bits for signatures only. Verification uses the full hashes.
UNIVERSE_BITS = 20
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class CirculantMinHash:
    """Near-duplicate matching, with candidate pairs generated by locality-sensitive hashing (LSH).

    Each text is represented by the set of 64-bit hashes of its word n-grams (n = ``shingle_words``), after ASCII
    lowercasing. A text with fewer words has one shingle, and a text with no words has none. Two texts match if the
    Jaccard similarity of their sets is at least ``threshold``. The number of bands is chosen so that a pair exactly
    at the threshold shares no band with probability at most ``miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 5
    miss_rate: float = 1e-7
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.band_rows) > 0
        ):
            raise ValueError(
                "threshold and miss_rate must be shares, and shingle_words and band_rows positive"
            )

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    def sketch(self, column: pa.Array) -> Columns:
        """Return ``n_shingles``, a ``digest`` of the shingle set and the LSH ``bands`` for each text."""
        shingle_sets = self.shingle_sets(column)
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [
                hashlib.blake2b(shingles, digest_size=16).digest()
                for shingles in shingle_sets
            ],
            "bands": matrix_to_list_array(self.band_keys(shingle_sets)),
        }

    def shingle_sets(self, column: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text, in ascending order."""
        words = Texts(column, lower_ascii=True).words
        shingles = mix64(rolling_hashes(words.hashes, self.shingle_words))
        shingle_sets = []
        for start, count in zip(words.first.tolist(), words.counts.tolist()):
            if count < self.shingle_words:
                shingle_sets.append(
                    mix64(
                        rolling_hashes(
                            words.hashes[start : start + count], max(count, 1)
                        )
                    )
                )
            else:
                sorted_shingles = np.sort(
                    shingles[start : start + count - self.shingle_words + 1]
                )
                shingle_sets.append(
                    sorted_shingles[
                        np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                    ]
                )
        return shingle_sets

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature row per set. The first permutation maps shingles to indices, and element k
        is the minimum, over those indices, of the second permutation shifted by k positions.
        """
        length = self.bands * self.band_rows
        initial_permutation, shifts = permutations(self.seed, length)
        signatures = np.full((len(shingle_sets), length), 1 << UNIVERSE_BITS, np.int32)
        for signature, shingles in zip(signatures, shingle_sets):
            indices = initial_permutation[shingles >> (64 - UNIVERSE_BITS)]
            for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    signature,
                    shifts[indices[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                    out=signature,
                )
        return signatures

    def band_keys(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of LSH bucket keys per set. Each key hashes a band's number and signature values."""
        signatures = (
            self.signatures(shingle_sets)
            .astype(np.uint64)
            .reshape(len(shingle_sets), self.bands, self.band_rows)
        )
        keys = mix64(np.arange(1, self.bands + 1))
        for row in range(self.band_rows):
            keys = mix64(keys + signatures[:, :, row])
        return keys.view(np.int64)

    def merge_similar(
        self, shingle_sets: list[np.ndarray], labels: np.ndarray
    ) -> np.ndarray:
        """Merge the components of matching sets and return the minimum label in each set's component.

        Sets with equal labels start out connected. Exact similarity is computed only for pairs that share a band
        and are not yet connected.
        """
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        starts = np.cumsum(sizes) - sizes
        labels = labels.copy()
        bands = self.band_keys(shingle_sets)
        _, shingle_ids, doc_freq = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        eligible = np.flatnonzero(
            denominator * sum_ranges(doc_freq[shingle_ids] > 1, starts, starts + sizes)
            >= numerator * sizes
        )
        in_current = np.zeros(len(doc_freq), bool)
        for i, current in enumerate(eligible):
            candidates = eligible[i + 1 :]
            candidates = candidates[labels[candidates] != labels[current]]
            if not len(candidates):
                break
            candidates = candidates[(bands[candidates] == bands[current]).any(axis=1)]
            current_shingles = shingle_ids[
                starts[current] : starts[current] + sizes[current]
            ]
            ends = np.cumsum(sizes[candidates])
            in_current[current_shingles] = True
            overlap = sum_ranges(
                in_current[
                    shingle_ids[concat_ranges(starts[candidates], sizes[candidates])]
                ],
                ends - sizes[candidates],
                ends,
            )
            in_current[current_shingles] = False
            matches = candidates[
                denominator * overlap
                >= numerator * (sizes[candidates] + sizes[current] - overlap)
            ]
            if len(matches):
                labels_to_merge = np.append(labels[matches], labels[current])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels


@lru_cache(maxsize=2)
def permutations(seed: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a view whose column k is the second, circularly shifted by k positions."""
    sort_keys = mix64(
        np.arange(2 << UNIVERSE_BITS, dtype=np.uint64) + mix64(np.array([seed + 1]))
    )
    first, second = np.argsort(sort_keys.reshape(2, -1), axis=1).astype(np.int32)
    return first, sliding_window_view(np.append(second, second[: length - 1]), length)


def deduplicate_shingles(
    shingles: np.ndarray, is_exclusive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct shingle, and whether that shingle occurs once and has ``is_exclusive`` set."""
    order = np.argsort(shingles)
    starts, lengths = find_runs(shingles[order])
    return order[starts], (lengths == 1) & is_exclusive[order[starts]]
