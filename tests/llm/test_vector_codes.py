"""Compare ball k-means product quantization with a brute-force nearest-centroid search."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import add_conflicting_columns
from tests.support import collect_tuples
from tillwise.llm import jobs
from tillwise.llm.ball_kmeans import assign
from tillwise.llm.vector_codes import (
    Quantizer,
    codebook_table,
    compress_vectors,
    decode_vector,
    encode_vectors,
    read_codebooks,
    with_label_errors,
)
from tillwise.session import create_small_dataframe

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label STRING"
POINTS = st.lists(
    st.tuples(st.integers(-3, 3), st.integers(-3, 3)), min_size=1, max_size=12
)


def nearest(point, entries):
    return min(
        (sum((x - y) ** 2 for x, y in zip(point, centroid)), code)
        for code, centroid in enumerate(entries)
    )


def brute_force_quantize(rows, quantizer=Quantizer()):
    """Return the expected (vec_id, label, code, error, label_error) rows and the codebooks."""
    rows = sorted(rows, key=lambda row: row[:2])
    subvector_dim = len(rows[0][1]) // quantizer.parts
    codebooks = []
    assignments = []
    for start in range(0, len(rows[0][1]), subvector_dim):
        points = [
            [
                math.floor(quantizer.scale * x)
                for x in vector[start : start + subvector_dim]
            ]
            for _, vector, _ in rows
        ]
        centroids = points[: quantizer.entries]
        for _ in range(quantizer.rounds):
            codes = [nearest(point, centroids)[1] for point in points]
            clusters = [
                [point for point, assigned in zip(points, codes) if assigned == code]
                for code in range(len(centroids))
            ]
            centroids = [
                [sum(column) // len(cluster) for column in zip(*cluster)] or previous
                for cluster, previous in zip(clusters, centroids)
            ]
        codebooks.append(centroids)
        assignments.append([nearest(point, centroids) for point in points])
    encoded_rows, label_errors = [], Counter()
    for (vec_id, _, label), row_assignments in zip(rows, zip(*assignments)):
        errors, codes = zip(*row_assignments)
        encoded_rows.append((vec_id, label, bytes(codes), sum(errors)))
        label_errors[label] += sum(errors)
    return [(*row, label_errors[row[1]]) for row in encoded_rows], codebooks


@given(POINTS, POINTS, st.randoms(use_true_random=False), st.sampled_from([1, 2**60]))
def test_assign_finds_nearest_centroid_from_any_start_with_ties_and_large_values(
    points, centroids, rng, factor
):
    points, centroids = np.array(points) * factor, np.array(centroids) * factor
    codes, errors, _ = assign(
        points, centroids, np.array([rng.randrange(len(centroids)) for _ in points])
    )
    assert list(zip(errors, codes)) == [
        nearest(point, centroids.tolist()) for point in points.tolist()
    ]


def test_assign_skips_stable_region_and_compares_annulus_with_neighbors_only():
    centroids = np.array([[0], [10], [-30], [1000]])
    initial_codes = np.zeros(1, np.int64)
    assert [
        assign(np.array([[x]]), centroids, initial_codes).tried
        for x in (4, 5, -14, 15, 499)
    ] == [0, 1, 1, 2, 2]


def test_codes_match_brute_force_on_sample_embeddings(spark, sample_shop):
    rows, codebooks = brute_force_quantize(
        collect_tuples(pq.read_table(f"{sample_shop}/embeddings.parquet"))
    )
    digest = hashlib.sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    )
    expected = [
        (vec_id, code.hex(), *errors, digest.hexdigest())
        for vec_id, _, code, *errors in rows
    ]
    assert sorted(collect_tuples(jobs.vector_codes(spark, sample_shop))) == expected


def test_handles_skew_null_labels_duplicate_ids_and_invalid_rows(hostile):
    rng = random.Random(1)
    quantizer = Quantizer(parts=2, entries=5, rounds=3, scale=3)
    valid_rows = [
        (n // 2, [rng.uniform(-1, 1) for _ in range(4)], rng.choice(["a", "", None]))
        for n in range(200)
    ]
    valid_rows += [(-1, [0.5] * 4, "a")] * 2 + [
        (n, [-0.5] * 4, None) for n in range(200, 300)
    ]
    invalid_vectors = [
        None,
        [],
        [1.0] * 3,
        [1.0] * 6,
        *([0.0, x, 0.0, 0.0] for x in (None, math.nan, -math.inf, 1e30)),
    ]
    df = create_small_dataframe(
        hostile,
        [
            *valid_rows,
            (None, [0.0] * 4, "a"),
            *((-9, vector, "a") for vector in invalid_vectors),
        ],
        SCHEMA,
    )
    compressed = compress_vectors(
        add_conflicting_columns(df.coalesce(3), "code error vector codes"), quantizer
    )
    expected, codebooks = brute_force_quantize(valid_rows, quantizer)
    assert sorted(
        collect_tuples(with_label_errors(compressed.codes)), key=repr
    ) == sorted(expected, key=repr)
    assert compressed.codebooks.tolist() == codebooks


def test_small_input_uses_rows_as_centroids_and_empty_input_has_no_centroids(spark):
    df = create_small_dataframe(
        spark, [(1, [1e12, -0.5], "a"), (2, [0.25, -1e12], "a")], SCHEMA
    )
    compressed = compress_vectors(
        df.drop("label"), Quantizer(parts=2, rounds=1, scale=4)
    )
    assert sorted(collect_tuples(compressed.codes)) == [
        (1, None, b"\0\0", 0),
        (2, None, b"\1\1", 0),
    ]
    assert compressed.decode(b"\1\0").tolist() == [1, -2]
    overflow_df = compress_vectors(df, Quantizer(parts=2, entries=1, rounds=0)).codes
    assert sorted(
        collect_tuples(with_label_errors(overflow_df).drop("label", "code"))
    ) == [(1, 0, None), (2, None, None)]
    empty = compress_vectors(df.limit(0))
    assert (
        collect_tuples(with_label_errors(empty.codes)) == []
        and empty.codebooks.size == 0
    )
    assert empty.codes.dtypes == overflow_df.dtypes


def test_subsequent_run_reuses_stored_codebooks(spark, data_root, tmp_path):
    first_run = collect_tuples(
        jobs.vector_codes(spark, data_root / "sf0.001", tmp_path / "model")
    )
    subset = pq.read_table(data_root / "sf0.001/embeddings.parquet")[-30:]
    pq.write_table(subset, tmp_path / "embeddings.parquet")
    second_run = collect_tuples(
        jobs.vector_codes(spark, tmp_path, tmp_path / "model").drop("label_error")
    )
    assert sorted(second_run) == sorted(
        (*row[:3], row[4])
        for row in first_run
        if row[0] in subset["vec_id"].to_pylist()
    )


def test_encode_decode_returns_nearest_centroids(spark):
    rng = random.Random(2)
    codebooks = np.array([[[0, 0], [3, -2], [3, -2]], [[-4, 1], [2, 2], [0, -3]]])
    vectors = [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(40)]
    df = create_small_dataframe(
        spark,
        [(n, vector, None) for n, vector in enumerate([*vectors, [0.0] * 6, None])],
        SCHEMA,
    )
    codes_df = encode_vectors(
        df, read_codebooks(codebook_table(spark, codebooks)), scale=4
    ).codes
    actual = sorted(
        collect_tuples(
            codes_df.select(
                "vec_id", "code", "error", decode_vector("code", codebooks, scale=4)
            )
        )
    )
    for vector, (_, code, error, decoded) in zip(vectors, actual, strict=True):
        errors, indices = zip(
            *map(nearest, np.floor(4 * np.reshape(vector, (2, 2))), codebooks)
        )
        assert (code, error) == (bytes(indices), sum(errors))
        assert decoded == [
            (x + 0.5) / 4
            for codebook, index in zip(codebooks, indices)
            for x in codebook[index]
        ]

    invalid_codes_df = create_small_dataframe(
        spark, [(None,), (b"",), (b"\0",), (b"\0\3",), (b"\0\0\0",)], "code BINARY"
    )
    assert (
        collect_tuples(invalid_codes_df.select(decode_vector("code", codebooks)))
        == [(None,)] * 5
    )
    assert (
        collect_tuples(
            encode_vectors(
                df, read_codebooks(codebook_table(spark, codebooks[:, :0]))
            ).codes
        )
        == []
    )
    with pytest.raises(ValueError, match="exactly once"):
        read_codebooks(codebook_table(spark, codebooks).filter("entry != 1"))
