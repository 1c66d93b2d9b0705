"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
    load_sample_texts,
    add_conflicting_columns,
)
from tests.support import collect_tuples
from tillwise.llm import jobs
from tillwise.llm.minhash import UNIVERSE_BITS, CirculantMinHash, permutations
from tillwise.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups

STRICT = CirculantMinHash(shingle_words=3, threshold=0.85)


def brute_force_near_duplicates(texts, similarity):
    shingle_sets, width = [], similarity.shingle_words
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[pos : pos + width])
                for pos in range(max(len(words) - width + 1, bool(words)))
            }
        )
    labels, threshold = list(range(len(texts))), Fraction(str(similarity.threshold))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and labels[a] != labels[b]
            and overlap
            >= threshold * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def test_signature_values_derive_from_same_two_permutations():
    (shingles,) = STRICT.shingle_sets(pa.array([TextGenerator().text(3000)]))
    (signature,) = STRICT.signatures([shingles])
    initial_perm, shifts = permutations(STRICT.seed, len(signature))
    circulant_perm = shifts[:, 0]
    assert all(
        (np.sort(permutation) == np.arange(1 << UNIVERSE_BITS)).all()
        for permutation in (initial_perm, circulant_perm)
    )
    for k in (0, 1, 77, len(signature) - 1):
        assert (
            signature[k]
            == np.roll(circulant_perm, -k)[
                initial_perm[shingles >> (64 - UNIVERSE_BITS)]
            ].min()
        )


def test_signature_and_band_collision_rates_follow_jaccard_similarity():
    generator = TextGenerator()
    minhash = CirculantMinHash(shingle_words=1)
    vocabularies = [
        [f"{generator.word()}{pair}-{i}" for i in range(100)] for pair in range(300)
    ]
    left_sets = minhash.shingle_sets(
        pa.array([" ".join(words[:90]) for words in vocabularies])
    )
    right_sets = minhash.shingle_sets(
        pa.array([" ".join(words[10:]) for words in vocabularies])
    )
    assert (
        minhash.signatures(left_sets) == minhash.signatures(right_sets)
    ).mean() == pytest.approx(0.8, abs=0.01)
    assert (
        minhash.band_keys(left_sets) == minhash.band_keys(right_sets)
    ).mean() == pytest.approx(0.8**5, abs=0.02)


def test_sample_documents_match_brute_force(spark, sample_shop):
    texts = load_sample_texts(sample_shop)
    assert sorted(
        collect_tuples(jobs.near_duplicates(spark, sample_shop))
    ) == brute_force_near_duplicates(texts, STRICT)


@pytest.mark.parametrize(
    "similarity, block_shingles", [(STRICT, 700), (CirculantMinHash(), 500_000)]
)
def test_borderline_clusters_transitive_chains_and_boilerplate_match_brute_force(
    hostile, similarity, block_shingles
):
    generator = TextGenerator(1)
    base_text = generator.text(120)
    boilerplate = generator.text(90)
    chain = [generator.text(100)]
    for _ in range(30):
        chain.append(generator.change_words(chain[-1], 1))
    outliers = [generator.change_words(base_text, 5) for _ in range(15)]
    texts = [
        *(
            generator.change_words(base_text, generator.random.randint(0, 5))
            for _ in range(150)
        ),
        *outliers,
        *(generator.change_words(outlier, 1) for outlier in outliers),
        *(
            f"{generator.text(generator.random.randint(3, 40))} {boilerplate}"
            for _ in range(80)
        ),
        *chain,
        *EDGE_CASE_TEXTS * 2,
        *["Two words", "two\tWORDS\n", "É", "é"],
    ]
    generator.random.shuffle(texts)
    groups_df = near_duplicate_groups(
        documents(hostile, texts), similarity, block_shingles
    )
    assert sorted(collect_tuples(groups_df)) == brute_force_near_duplicates(
        texts, similarity
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(22)]
    long_text = TextGenerator().text(150_000)
    texts = [
        " ".join(words),
        " ".join(words[:19]),
        " ".join(words[4:]),
        long_text,
        f"{long_text} end",
        long_text[: len(long_text) // 2],
    ]
    groups = collect_by_id(near_duplicate_groups(documents(spark, texts), STRICT))
    assert [groups[doc_id]["component_id"] for doc_id in range(6)] == [0, 0, 2, 3, 3, 5]


def test_handles_edge_case_ids_extra_columns_and_empty_input(spark):
    text = TextGenerator().text(40)
    docs = documents(spark, [text, text, text, "other", None], [2**62, -5, -5, None, 7])
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(docs, "kept component_id unwanted")
    )
    assert sorted(collect_tuples(deduplicated_df)) == [
        (-5, text, *["extra"] * 3),
        (7, None, *["extra"] * 3),
    ]
    assert collect_tuples(near_duplicate_groups(documents(spark, []))) == []
