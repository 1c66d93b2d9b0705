"""Compress vectors with product quantization, using codebooks fitted to all rows by ball k-means.

All arithmetic uses integers, so results do not depend on partitioning. Each iteration is a single pass that does not
shuffle the vectors. It materializes them in blocks with their latest codes, which serve as the next iteration's initial
cluster assignments and survive executor loss. Only the per-centroid sums are shuffled and collected.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrays_zip,
    col,
    conv,
    count,
    desc,
    flatten,
    from_json,
    get,
    inline,
    length,
    lit,
    posexplode,
    struct,
    substring,
    transform,
    try_sum,
    when,
)

from tillwise.llm.ball_kmeans import assign, compute_cluster_totals
from tillwise.llm.frames import materialize_and_free_shuffle
from tillwise.llm.tasks import Columns, to_list_array, map_batches
from tillwise.operators.joins import lookup
from tillwise.session import create_small_dataframe
from tillwise.sources.scratch import release

_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class Quantizer:
    """Product quantization settings.

    Each component x is quantized to floor(``scale`` * x). A vector is split into ``parts`` equal-length subvectors,
    each assigned to one of ``entries`` centroids.
    """

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096

    def __post_init__(self):
        if not (
            self.parts >= 1
            and 1 <= self.entries <= 256
            and self.rounds >= 0
            and self.scale >= 1
        ):
            raise ValueError(
                "parts and scale must be positive, entries from 1 to 256, and rounds at least 0"
            )


class CompressedVectors(NamedTuple):
    """Encoded rows (``vec_id``, ``label``, ``code``, ``error``) and ``codebooks`` indexed by part, entry and component.

    A code has one byte per subvector. The error is the squared reconstruction error, or null on BIGINT overflow.
    """

    codes: DataFrame
    codebooks: np.ndarray

    def decode(self, code: bytes) -> np.ndarray:
        """Reconstruct the integer vector for a code."""
        return self.codebooks[np.arange(len(code)), list(code)].ravel()

    def codebooks_sha256(self) -> str:
        """Hash the comma-separated decimal components, to identify which codebooks produced a code."""
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.ravel())).encode()
        ).hexdigest()


def compress_vectors(
    vectors: DataFrame, quantizer: Quantizer = Quantizer()
) -> CompressedVectors:
    """Fit codebooks to ``embedding`` and encode the rows, passing through ``vec_id`` and the optional ``label``.

    Centroids are initialized from the rows with the smallest IDs, so codebooks are smaller if there are too few rows.
    Each iteration assigns every subvector to its nearest centroid (lowest index on ties), then updates each non-empty
    cluster's centroid to the floor of its mean. A final assignment follows the last update.

    Rows are dropped if the ID or vector is null, or if a component is null, non-finite or overflows BIGINT when scaled.
    Among the dimensions that split into equal subvectors, only the most common is kept (the smallest on ties). Empty
    vectors are also dropped. Duplicate rows and IDs are all counted, ordered by vector. Other columns are ignored.
    If no valid rows remain, both the codes and the codebooks are empty.
    """
    valid_df = _filter_valid_vectors(vectors, quantizer)
    length_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        return CompressedVectors(
            _empty_codes(valid_df), np.zeros((quantizer.parts, 0, 0), np.int64)
        )

    valid_df = valid_df.filter(F.size("vector") == most_common.length)
    seeds = [
        row.vector
        for row in valid_df.orderBy("vec_id", "vector").take(quantizer.entries)
    ]
    codebooks = (
        _quantize_components(np.array(seeds), quantizer)
        .reshape(len(seeds), quantizer.parts, -1)
        .swapaxes(0, 1)
    )
    blocks = _assign_codes(valid_df, codebooks, quantizer)
    for _ in range(quantizer.rounds):
        codebooks = _update_codebooks(blocks, codebooks)
        blocks, prev_blocks = _assign_codes(blocks, codebooks, quantizer), blocks
        release(prev_blocks)
    return CompressedVectors(_codes(blocks, quantizer.parts), codebooks)


def encode_vectors(
    vectors: DataFrame, codebooks: np.ndarray, scale: int = Quantizer.scale
) -> CompressedVectors:
    """Encode new rows in one pass using codebooks fitted at ``scale``. Existing codes remain valid.

    Rows are handled as in :func:`compress_vectors`, except that the codebooks determine the required dimension. Empty
    codebooks produce no codes.
    """
    num_parts, _, part_dim = codebooks.shape
    quantizer = Quantizer(parts=max(num_parts, 1), scale=scale)
    valid_df = _filter_valid_vectors(vectors, quantizer).filter(
        F.size("vector") == num_parts * part_dim
    )
    codes = (
        _codes(_assign_codes(valid_df, codebooks, quantizer), num_parts)
        if codebooks.size
        else _empty_codes(valid_df)
    )
    return CompressedVectors(codes, codebooks)


def decode_vector(
    code_col: str, codebooks: np.ndarray, scale: int = Quantizer.scale
) -> Column:
    """Decode a column of codes into vectors in the original units, without using a Python worker.

    Each component is the midpoint of its quantization interval. The result is null if the code is null, has the wrong
    length or references a missing codebook entry.
    """
    codebooks_col = from_json(
        lit(str(((codebooks + 0.5) / scale).tolist())), "ARRAY<ARRAY<ARRAY<DOUBLE>>>"
    )

    def get_centroid(codebook: Column, part: Column) -> Column:
        return get(
            codebook, conv(F.hex(substring(code_col, part + 1, 1)), 16, 10).cast("int")
        )

    return when(
        length(code_col) == len(codebooks),
        flatten(transform(codebooks_col, get_centroid)),
    )


def codebook_table(spark: SparkSession, codebooks: np.ndarray) -> DataFrame:
    """Convert codebooks to rows of ``part``, ``entry`` and ``components`` for storage alongside the codes."""
    rows = (
        (part, entry, codebooks[part, entry].tolist())
        for part, entry in np.ndindex(codebooks.shape[:2])
    )
    return create_small_dataframe(
        spark, rows, "part INT, entry INT, components ARRAY<BIGINT>"
    )


def read_codebooks(table: DataFrame) -> np.ndarray:
    """Collect the output of :func:`codebook_table` back into an array. The table has at most 256 rows per part."""
    rows = sorted(table.select("part", "entry", "components").collect())
    if not rows:
        return np.zeros((0, 0, 0), np.int64)
    shape = rows[-1].part + 1, rows[-1].entry + 1
    if [row[:2] for row in rows] != list(np.ndindex(shape)):
        raise ValueError("The codebooks must have each entry of each part exactly once")
    return np.array([row.components for row in rows], np.int64).reshape(*shape, -1)


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the total error of all rows with the same label. Null labels form a single group."""
    keyed_df = codes.withColumn("same_label", struct("label"))
    total_error = when(count("error") == count("*"), try_sum("error"))
    errors = materialize_and_free_shuffle(
        keyed_df.groupBy("same_label").agg(total_error.alias("label_error"))
    )
    return lookup(keyed_df, errors, "same_label").drop("same_label")


def _filter_valid_vectors(vectors: DataFrame, quantizer: Quantizer) -> DataFrame:
    label = col("label") if "label" in vectors.columns else lit(None).cast("int")
    df = vectors.select(
        col("vec_id").cast("long"),
        label.alias("label"),
        col("embedding").alias("vector"),
    )
    # Spark sorts NaN above every number, so the array_max check also rejects NaN.
    limit = _MAX_LONG / quantizer.scale
    size = F.size("vector")
    is_in_range = (array_min("vector") > -limit) & (array_max("vector") < limit)
    is_well_formed = array_contains("vector", float("inf")).isNotNull() & (
        size % quantizer.parts == 0
    )
    return df.filter(col("vec_id").isNotNull() & is_in_range & is_well_formed)


def _quantize_components(components: np.ndarray, quantizer: Quantizer) -> np.ndarray:
    return np.floor(components.astype(np.float64) * quantizer.scale).astype(np.int64)


def _assign_codes(
    df: DataFrame, codebooks: np.ndarray, quantizer: Quantizer
) -> DataFrame:
    """Assign subvectors to their nearest centroids and materialize blocks with ``codes``, ``error`` and ``totals``.

    ``df`` holds either the previous iteration's blocks or individual vectors, which all start in the first cluster.
    """
    (num_parts, num_centroids, part_dim), has_blocks = (
        codebooks.shape,
        "codes" in df.columns,
    )

    def iter_blocks(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]]:
        if not has_blocks:
            points = _quantize_components(
                batch["vector"].flatten().to_numpy(), quantizer
            )
            downcast_points = points.astype(
                np.min_scalar_type(min(points.min(), ~points.max(), -1))
            )
            yield batch["vec_id"], batch["label"], downcast_points, np.zeros(
                len(batch) * num_parts, np.uint8
            )
            return
        for ids, labels, points, codes in zip(*batch.columns):
            points = points.as_py()
            codes = np.frombuffer(codes.as_py(), np.uint8)
            yield ids.values, labels.values, np.frombuffer(
                points, f"<i{len(points) // len(codes) // part_dim}"
            ), codes

    def reassign_clusters(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for ids, labels, points, prev_codes in (
            block for batch in filter(len, batches) for block in iter_blocks(batch)
        ):
            subvectors, block_size = points.reshape(-1, num_parts, part_dim).swapaxes(
                0, 1
            ), np.array([len(ids)])
            codes, errors, _ = zip(
                *map(assign, subvectors, codebooks, prev_codes.reshape(-1, num_parts).T)
            )
            sums = np.stack(
                [
                    compute_cluster_totals(part, part_codes, num_centroids)
                    for part, part_codes in zip(subvectors, codes)
                ]
            )
            yield {
                "vec_id": to_list_array(ids, block_size),
                "label": to_list_array(labels, block_size),
                "points": [points.tobytes()],
                "codes": [np.column_stack(codes).tobytes()],
                "error": to_list_array(_sum_errors(np.stack(errors)), block_size),
                "totals": [sums.ravel().tolist()],
            }

    label_type = df.schema["label"].dataType.simpleString()
    schema = f"""vec_id ARRAY<LONG>, label {label_type if has_blocks else f"ARRAY<{label_type}>"}, points BINARY, codes BINARY,
        error ARRAY<LONG>, totals ARRAY<DECIMAL(38,0)>"""
    return materialize_and_free_shuffle(
        map_batches(df.drop("error", "totals"), reassign_clusters, schema)
    )


def _sum_errors(errors: np.ndarray) -> pa.Array:
    """Sum each column, returning null where the sum overflows BIGINT."""
    if int(errors.max()) * len(errors) <= _MAX_LONG:
        return pa.array(errors.sum(axis=0).astype(np.int64))
    return pa.array(
        [total if total <= _MAX_LONG else None for total in sum(errors.astype(object))],
        pa.int64(),
    )


def _update_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Recompute the centroids. Only each cluster's component sums and count are collected to the driver."""
    total_rows = (
        blocks.select(posexplode("totals")).groupBy("pos").agg(F.sum("col")).collect()
    )
    totals = np.array([int(total) for _, total in sorted(total_rows)], object).reshape(
        *codebooks.shape[:2], -1
    )
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks).astype(
        np.int64
    )


def _codes(blocks: DataFrame, num_parts: int) -> DataFrame:
    row_codes = transform(
        "vec_id", lambda _, i: substring("codes", i * num_parts + 1, num_parts)
    )
    return blocks.select(
        inline(arrays_zip("vec_id", "label", row_codes.alias("code"), "error"))
    )


def _empty_codes(df: DataFrame) -> DataFrame:
    return df.limit(0).select(
        "vec_id", "label", lit(b"").alias("code"), lit(0).cast("long").alias("error")
    )
