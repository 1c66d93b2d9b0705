"""Helpers for running NumPy code inside Spark tasks on size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.llm.arrays import find_runs
from tillwise.session import get_missing_settings
from tillwise.shipping import ship_package

# Arrays or lists of equal length, keyed by column name.
Columns = Mapping[str, Sequence]

# Small enough that the arrays derived from a chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 18
# Per-row overhead added to the text size, which bounds the number of rows in a chunk.
_ROW_BYTES = 64
_RECORD_BATCH_SIZE = 512
# Both Spark and Python hold several off-heap copies of a batch, and chunked processing gains nothing from large ones.
_DEFAULT_ARROW_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    columns: str,
) -> DataFrame:
    """Apply ``function`` to each partition's Arrow batches. ``columns`` is the output schema as a DDL string."""
    to_batch = _batch_maker(rows.sparkSession, columns)

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(to_batch, function(batches))

    return rows.mapInArrow(_copy_function_name(function, wrapper), columns)


def map_records(
    rows: DataFrame, function: Callable[[Iterator[dict]], Iterable[tuple]], columns: str
) -> DataFrame:
    """Apply ``function`` to each partition's row iterator, producing tuples that match the DDL schema ``columns``."""
    names = StructType.fromDDL(columns).names

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_RECORD_BATCH_SIZE)
        )
        results = iter(
            function(record for chunk in chunks for record in chunk.to_pylist())
        )
        while records := list(islice(results, _RECORD_BATCH_SIZE)):
            yield records_to_columns(records, names)

    return map_batches(rows, _copy_function_name(function, wrapper), columns)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Columns],
    columns: str,
) -> DataFrame:
    """Apply ``function`` to each group, with DDL output schema ``columns``. The caller must bound the group size."""
    to_batch = _batch_maker(rows.sparkSession, columns)

    def wrapper(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([to_batch(function(group))])

    return rows.groupBy(*keys).applyInArrow(
        _copy_function_name(function, wrapper), columns
    )


def make_text_udf(
    spark: SparkSession, function: Callable[..., Columns], columns: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text and any extra arguments to a struct with the DDL schema ``columns``."""
    to_batch = _batch_maker(spark, columns)

    def wrapper(*args: pa.Array) -> pa.Array:
        chunks = (
            [arg.slice(*span) for arg in args] for span in _parts(args[0], CHUNK_BYTES)
        )
        return pa.concat_arrays(
            [to_batch(function(*chunk)).to_struct_array() for chunk in chunks]
        )

    return arrow_udf(
        _copy_function_name(function, wrapper), StructType.fromDDL(columns)
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``size`` bytes of ``column`` plus one row."""
    for batch in batches:
        yield from (batch.slice(*span) for span in _parts(batch[column], size))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup input sorted by an integer ``key`` into batches of about ``rows`` rows, without splitting a key."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), rows):
            chunk = batch.slice(start, rows)
            last_group_start = find_runs(chunk[key].to_numpy())[0][-1]
            if last_group_start or (pending and pending[-1][key][-1] != chunk[key][0]):
                yield pa.concat_batches([*pending, chunk.slice(0, last_group_start)])
                pending = []
            pending.append(chunk.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by an integer ``key``, yielding each key with a lazy iterator of its batch slices."""
    chunks = (
        batch.slice(*run)
        for batch in batches
        for run in zip(*find_runs(batch[key].to_numpy()))
    )
    return groupby(chunks, lambda chunk: chunk[key][0].as_py())


def columns_to_numpy(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Convert numeric or boolean columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_binary_array(data: bytes | np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Wrap a byte buffer as a zero-copy binary array with values of the given lengths."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def from_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and value lengths of a binary array. Inverse of :func:`to_binary_array`."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(*matrix.shape))


def records_to_columns(records: Sequence[tuple], names: Sequence[str]) -> Columns:
    """Transpose row tuples into named columns."""
    return {name: [record[i] for record in records] for i, name in enumerate(names)}


def _parts(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    row_sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    return zip(*find_runs((np.cumsum(row_sizes) - row_sizes) // size))


def _batch_maker(
    spark: SparkSession, columns: str
) -> Callable[[Columns], pa.RecordBatch]:
    ship_package(spark)
    for name, value in get_missing_settings(spark, _DEFAULT_ARROW_CONF).items():
        spark.conf.set(name, value)
    schema = to_arrow_schema(StructType.fromDDL(columns))
    return lambda values: pa.record_batch(
        [values[name] for name in schema.names], schema=schema
    )


def _copy_function_name(function: Callable, wrapper: Callable) -> Callable:
    """Copy the wrapped function's name to ``wrapper`` so that it appears in query plans."""
    wrapper.__name__ = getattr(function, "func", function).__name__
    return wrapper
