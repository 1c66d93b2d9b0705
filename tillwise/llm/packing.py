"""Pack pieces into fixed-capacity sequences using the minimum bin slack heuristic (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so a single packing plan is computed from the corpus's length histogram.
The size of the histogram and the plan depends on the capacity, not on the number of pieces.
Spark then numbers the pieces of each length and joins each one to its slot in the plan.
"""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from tillwise.llm.frames import hash_bucket
from tillwise.session import create_small_dataframe
from tillwise.sources.scratch import materialize

_SLOT_SCHEMA = "slot_length LONG, first_number LONG, end_number LONG, per_sequence LONG, first_sequence LONG, base LONG"


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Each sequence is filled contiguously from offset 0.

    Requires ``doc_id``, ``piece`` and ``length``. Raises ValueError unless every length is from 1 to ``capacity``.
    Sequence ids start at 0. The result is independent of row order and partitioning. Empty input returns no rows.
    Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )

    slots = create_small_dataframe(
        pieces.sparkSession, _slots(histogram, capacity), _SLOT_SCHEMA
    )
    piece_number = col("number")
    index_in_slot = col("number") - col("first_number")
    join_condition = (
        (col("length") == col("slot_length"))
        & (index_in_slot >= 0)
        & (piece_number < col("end_number"))
    )
    assigned_pieces = _number_pieces_by_length(pieces, histogram).join(
        broadcast(slots), join_condition
    )
    return assigned_pieces.select(
        "row.*",
        (
            col("first_sequence")
            + call_function("div", index_in_slot, col("per_sequence"))
        ).alias("sequence_id"),
        (col("base") + index_in_slot % col("per_sequence") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id``, keeping the pieces' ``doc_ids`` and ``offsets`` for masking."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) and the number of bins that use it.

    Each bin starts with the longest remaining piece, which must be placed anyway, and is filled to minimize slack.
    A pattern stays optimal while enough of its pieces remain, so all bins that use it are allocated in one step.
    """
    available = dict(histogram)
    lengths = sorted(histogram)
    length_mask = sum(1 << length for length in lengths)
    while lengths:
        longest, remaining_capacity = lengths[-1], capacity - lengths[-1]
        short_lengths = (
            lengths[i]
            for i in reversed(range(bisect_right(lengths, remaining_capacity // 2)))
        )
        short_counts = (
            (length, available[length] - (length == longest))
            for length in short_lengths
        )
        remaining_mask = (
            length_mask if available[longest] > 1 else length_mask ^ (1 << longest)
        )
        over_half_mask = remaining_mask & (
            (2 << remaining_capacity) - (2 << remaining_capacity // 2)
        )
        pattern = Counter([longest]) + solve_subset_sum(
            short_counts, remaining_capacity, over_half_mask
        )
        n_bins = min(available[length] // count for length, count in pattern.items())
        yield pattern, n_bins
        for length, count in pattern.items():
            available[length] -= n_bins * count
            if not available[length]:
                del lengths[bisect_left(lengths, length)]
                length_mask ^= 1 << length


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int, over_half_mask: int = 0
) -> Counter:
    """Select pieces from ``(length, count)`` pairs to maximize their total length without exceeding ``capacity``.

    Uses a bitset in which bit s is set if sum s is reachable. Lengths are added in the given order until an exact fit
    exists, so passing the longest first saves short pieces for gaps that only they can fill.

    ``over_half_mask`` is a bitset of additional lengths. No two of them fit together, so all are added in one step.
    """
    reachable = 1 | over_half_mask
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts:
        if reachable >> capacity:
            break
        # Binary decomposition: groups of 1, 2, 4, ... pieces can be combined into any count.
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << (length * group_size)) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    if total:
        selected[total] += 1
    return selected


def _slots(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple]:
    """Yield one slot per pattern and length, mapping a range of piece numbers to sequences and offsets."""
    assigned, sequence_id = Counter(), 0
    for pattern, n_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            yield length, assigned[length], assigned[
                length
            ] + n_bins * count, count, sequence_id, offset
            assigned[length] += n_bins * count
            offset += length * count
        sequence_id += n_bins


def _number_pieces_by_length(
    pieces: DataFrame, histogram: Mapping[int, int]
) -> DataFrame:
    """Return each ``row`` with its ``length`` and its zero-based ``number`` among pieces of that length.

    One window numbers the pieces within a hash bucket, and another sums the sizes of the preceding buckets. Using
    sqrt(count) buckets per length keeps window partitions to about 100,000 rows, even for ten billion pieces.
    """
    keys = ["length", "part"]
    buckets_per_length = (
        (length, math.isqrt(count)) for length, count in histogram.items()
    )
    bucketed = (
        pieces.select("length", struct("*").alias("row"))
        .join(
            broadcast(
                create_small_dataframe(
                    pieces.sparkSession, buckets_per_length, "length LONG, parts LONG"
                )
            ),
            "length",
        )
        .select(
            "length",
            hash_bucket("parts", "row.doc_id", "row.piece").alias("part"),
            "row",
        )
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    bucket_offsets = (
        bucketed.groupBy(*keys).count().select(*keys, preceding_count.alias("earlier"))
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy(*keys).orderBy("row.doc_id", "row.piece"))
        - 1
    )
    numbered = bucketed.withColumn("in_part", index_in_bucket).join(
        bucket_offsets, keys
    )
    return numbered.select(
        "row", "length", (col("earlier") + col("in_part")).alias("number")
    )
