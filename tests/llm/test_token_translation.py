"""Compare vocabulary translation with a brute-force token alignment."""

from collections import Counter
from itertools import accumulate, product

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import TextGenerator, documents, add_conflicting_columns
from tests.support import create_df, collect_tuples
from tillwise.llm import jobs
from tillwise.llm.token_alignment import index_pairs
from tillwise.llm.token_translation import (
    find_documents_with_pairs,
    vocabulary_translation,
)


@pytest.fixture(scope="module")
def files():
    return jobs.default_tokenizer(jobs.BYTE_BPE), jobs.default_tokenizer(jobs.PIECE_BPE)


def get_aligned_token_pairs(texts, file_a, file_b):
    """Yield (token_a, token_b, doc_id) per alignment link. Assumes plain ASCII, so each token character is one byte."""
    tokenizer = Tokenizer.from_file(file_a)
    model = SentencePieceProcessor(model_file=file_b)
    for doc_id, text in enumerate(texts):
        tokenizations = tokenizer.encode(
            f" {text}", add_special_tokens=False
        ).tokens, model.encode(text, out_type=str)
        end_offsets = [list(accumulate(map(len, tokens))) for tokens in tokenizations]
        boundaries = set(end_offsets[0]) & set(end_offsets[1])
        grouped = (
            zip(tokens, (sum(pos < end for pos in boundaries) for end in ends))
            for tokens, ends in zip(tokenizations, end_offsets)
        )
        yield from (
            (a, b, doc_id)
            for (a, group_a), (b, group_b) in product(*grouped)
            if group_a == group_b
        )


def test_pair_weights_and_document_lookup_match_brute_force(hostile, files):
    generator = TextGenerator(4, syllables="ba de fi go the ing".split())
    texts = [*(generator.text(20) for _ in range(30)), "the " * 37, "the " * 37]
    links = Counter(get_aligned_token_pairs(texts, *files))
    pair_counts = Counter(link[:2] for link in links.elements())
    doc_counts = Counter(link[:2] for link in links)
    counts_a, counts_b = (
        Counter(link[side] for link in links.elements()) for side in (0, 1)
    )

    index = index_pairs(documents(hostile, [*texts, None, ""]), *files)
    translation = collect_tuples(vocabulary_translation(index, *files).drop("is_best"))
    assert sorted(row[2:] for row in translation) == sorted(
        (a, b, doc_counts[a, b], count, count / counts_a[a], count / counts_b[b])
        for (a, b), count in pair_counts.items()
    )

    pair_ids = {
        (token_a, token_b): (a, b)
        for a, b, token_a, token_b, *_ in translation
        if "e" in token_a
    }
    pairs_df = create_df(
        hostile,
        "a INT, b INT",
        [*pair_ids.values(), *pair_ids.values(), (None, 1), (0, 0)],
    )
    actual = collect_tuples(
        find_documents_with_pairs(
            index, add_conflicting_columns(pairs_df, "block links")
        )
    )
    assert sorted(actual) == sorted(
        (*pair_ids[a, b], doc_id, n)
        for (a, b, doc_id), n in links.items()
        if (a, b) in pair_ids
    )


def test_empty_corpus_returns_no_rows(spark, files):
    index = index_pairs(documents(spark, []), *files)
    assert collect_tuples(vocabulary_translation(index, *files)) == []
    assert (
        collect_tuples(
            find_documents_with_pairs(index, create_df(spark, "a INT, b INT", [(1, 1)]))
        )
        == []
    )
