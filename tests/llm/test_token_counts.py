"""Compare token counts with the reference tokenizer libraries, and heap-based BPE merging with a linear scan."""

import base64
import json
from itertools import pairwise
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_FRAGMENTS,
    TextGenerator,
    documents,
    load_sample_texts,
    add_conflicting_columns,
)
from tests.support import collect_tuples
from tillwise.llm import jobs
from tillwise.llm.merge_rules import read_merge_rules
from tillwise.llm.token_counts import TokenCounter, count_merges, count_tokens

# Pre-tokenization regex used by byte-level BPE tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(
    scope="module",
    params=[
        jobs.BYTE_BPE,
        jobs.WORD_BPE,
        jobs.PIECE_BPE,
        "byte_bpe_multi_50k.tiktoken",
    ],
)
def file(request):
    return jobs.default_tokenizer(request.param)


@pytest.fixture(scope="module")
def expected(file):
    if file.endswith(".model"):
        model = SentencePieceProcessor(model_file=file)
        return lambda text: len(model.encode(text or ""))
    if file.endswith(".tiktoken"):
        entries = map(bytes.split, Path(file).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        encoding = tiktoken.Encoding(
            "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return lambda text: len(encoding.encode_ordinary(text or ""))
    tokenizer = Tokenizer.from_file(file)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def forgetful(file):
    rules_cls, content = read_merge_rules(file)
    return TokenCounter(rules_cls(content), remembered_words=20)


@given(
    st.text("ab", max_size=30),
    st.permutations([(x, y) for x in ("a", "b", "ab", "aa") for y in ("a", "b", "ba")]),
)
def test_heap_merge_matches_linear_scan(piece, pairs):
    ranks = {pair: rank for rank, pair in enumerate(pairs[:8])}
    symbols = list(piece)
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]:
        _, pos = min(candidates)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    assert len(piece) - count_merges(piece, ranks) == len(symbols)


@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=25
        ).map("".join),
        max_size=5,
    )
)
@settings(max_examples=500)
def test_counts_match_reference_on_arbitrary_text(forgetful, expected, texts):
    assert forgetful.count([text.encode() for text in texts]).tolist() == list(
        map(expected, texts)
    )


def test_counts_match_reference_on_sample_documents(spark, sample_shop, file, expected):
    sizes = [
        (len(text.encode()), expected(text)) for text in load_sample_texts(sample_shop)
    ]
    actual = sorted(
        collect_tuples(
            jobs.token_counts(
                spark, sample_shop, None if jobs.BYTE_BPE in file else file
            )
        )
    )
    assert actual == [
        (doc_id, n_bytes, n_tokens, n_tokens > 1024)
        for doc_id, (n_bytes, n_tokens) in enumerate(sizes)
    ]


def test_handles_edge_case_documents_extra_columns_and_empty_input(
    spark, file, expected
):
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 200_000,
        " " * 50_000,
        TextGenerator().text(200_000),
        "twice",
        "twice",
        "no id",
    ]
    ids = [*range(len(texts) - 3), -1, -1, None]
    result_df = count_tokens(
        add_conflicting_columns(documents(spark, texts, ids), "n_bytes n_tokens word"),
        file,
    )
    expected_rows = [
        (doc_id, len((text or "").encode()), expected(text))
        for doc_id, text in zip(ids, texts)
    ]
    assert sorted(collect_tuples(result_df), key=repr) == sorted(
        expected_rows, key=repr
    )
    assert collect_tuples(count_tokens(documents(spark, []), file)) == []


@pytest.mark.parametrize("name", [jobs.BYTE_BPE, jobs.WORD_BPE])
def test_rejects_tokenizer_with_bpe_dropout(spark, tmp_path, name):
    config = json.loads(Path(jobs.default_tokenizer(name)).read_text(encoding="utf-8"))
    config["model"]["dropout"] = 0.1
    (tmp_path / name).write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), tmp_path / name)


def test_rejects_non_bpe_sentencepiece_model(spark, tmp_path):
    # The last occurrence of a protobuf field takes precedence, so appending this sets the model type to unigram.
    unigram_override = b"\x12\x02\x18\x01"
    (tmp_path / "unigram.model").write_bytes(
        Path(jobs.default_tokenizer(jobs.PIECE_BPE)).read_bytes() + unigram_override
    )
    with pytest.raises(ValueError, match="merging"):
        count_tokens(documents(spark, []), tmp_path / "unigram.model")
