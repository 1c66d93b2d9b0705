"""Pack many small integer records into one row, for shuffles where one row per record would cost several times more.

Uses frame-of-reference encoding: each column is stored as offsets from its minimum, in the fewest whole bytes needed.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tillwise.llm.arrays import LOW_BYTE_MASKS, sliding_uint64_view
from tillwise.llm.tasks import (
    Columns,
    to_binary_array,
    from_binary_array,
    matrix_to_list_array,
)

PACKED_SCHEMA = "layout ARRAY<LONG>, records BINARY"


def pack(columns: Sequence[np.ndarray], record_counts: np.ndarray) -> Columns:
    """Encode non-empty columns as :data:`PACKED_SCHEMA` rows, with ``record_counts[i]`` consecutive records in row i."""
    layout = [
        (int(column.min()), (int(column.max()) - int(column.min())).bit_length())
        for column in columns
    ]
    layout = [(min_value, max((bits + 7) // 8, 1)) for min_value, bits in layout]
    records = np.hstack(
        [
            (column - min_value)
            .astype("<i8", copy=False)
            .view(np.uint8)
            .reshape(-1, 8)[:, :width]
            for column, (min_value, width) in zip(columns, layout)
        ]
    )
    layouts = np.tile(np.array(layout, np.int64).ravel(), (len(record_counts), 1))
    return {
        "layout": matrix_to_list_array(layouts),
        "records": to_binary_array(records.ravel(), record_counts * records.shape[1]),
    }


def unpack(batch: pa.RecordBatch, n_columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode a batch into a matrix of shape ``(n_columns, n_records)`` and the record count of each packed row."""
    data, lengths = from_binary_array(batch["records"])
    min_values, widths = (
        batch["layout"].flatten().to_numpy().reshape(-1, n_columns, 2).T
    )
    record_counts = lengths // widths.sum(axis=0)
    offsets = np.repeat(widths.sum(axis=0), record_counts)
    offsets = np.cumsum(offsets) - offsets
    uint64_view = sliding_uint64_view(np.append(data, np.zeros(7, np.uint8)))
    matrix = np.empty((n_columns, len(offsets)), np.int64)
    for column, min_value, width in zip(matrix, min_values, widths):
        column[:] = (
            uint64_view[offsets] & np.repeat(LOW_BYTE_MASKS[width], record_counts)
        ).view(np.int64) + np.repeat(min_value, record_counts)
        offsets += np.repeat(width, record_counts)
    return matrix, record_counts
