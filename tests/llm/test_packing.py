import os
import random
import zlib
from collections import Counter
from itertools import combinations_with_replacement, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from loadproof.llm.packing_plan import (
    combinations,
    non_negative_least_squares,
    plan_packing,
)
from loadproof.llm.token_ids import TextEncoder

# Synthetic fragments that place a segment boundary next to every tokenizer special case.
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "\xa0",
    " ",
    "\x1c",
    "\0",
    "'",
    "'s",
    "'ll",
    ".",
    ",",
    "!",
    "the",
    "A",
    "7",
]
FRAGMENTS += [
    "é",
    "é",
    "語",
    "😀",
    "<|endoftext|>",
    "<|",
    "[",
    "`",
    "@",
    "ß",
    "×",
    "÷",
    "À",
    "$$",
    "_",
    "|",
    ">",
]


def ids_in(packed):
    return np.frombuffer(packed, "<u4").tolist()


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return TextEncoder(tokenizer_json, 1), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
    )
)
def test_segmented_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [1] for text in texts
    ]
    assert list(map(ids_in, encoder.encode(pa.array(texts)).to_pylist())) == expected


def test_encoder_matches_tokenizer_on_all_fragment_triples(encoders):
    encoder, tokenizer = encoders
    texts = list(map("".join, product(FRAGMENTS, repeat=3)))
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [1] for text in texts
    ]
    assert list(map(ids_in, encoder.encode(pa.array(texts)).to_pylist())) == expected


def test_combinations_up_to_max_depth_are_enumerated_exactly_once():
    sizes = [1, 2, 3, 5, 6, 7, 11, 12]
    expected = [
        c
        for n in (1, 2, 3)
        for c in combinations_with_replacement(sizes, n)
        if sum(c) == 12
    ]
    assert sorted(
        tuple(filter(None, pattern)) for pattern in combinations(sizes, 12, 3)
    ) == sorted(expected)


def test_repeat_counts_satisfy_nnls_optimality_conditions():
    patterns = np.array(list(combinations(list(range(1, 41)), 40, 3)))
    demand = np.append(0, np.random.default_rng(0).integers(0, 1000, 40)).astype(float)
    repeats = non_negative_least_squares(patterns, demand)
    packing_matrix = np.array(
        [np.bincount(pattern, pattern > 0, 41) for pattern in patterns]
    )
    negative_gradient = packing_matrix @ (demand - repeats @ packing_matrix)
    assert repeats.min() == 0 and (repeats > 0).sum() <= 40
    assert (
        negative_gradient.max() < 0.01
        and np.abs(negative_gradient[repeats > 0]).max() < 0.01
    )


def test_plan_for_billion_chunks_has_few_runs_low_padding_and_few_splits():
    lengths = np.random.default_rng(1).lognormal(6.5, 1, 100_000).astype(int) % 2048 + 1
    histogram = {
        length: count * 10_000 for length, count in Counter(lengths.tolist()).items()
    }
    runs = plan_packing(histogram, 2048, 4)
    assigned_counts = Counter()
    for run in runs:
        assert run.first_rank == assigned_counts[run.length]
        assigned_counts[run.length] = run.end_rank
    total_tokens = sum(length * count for length, count in histogram.items())
    end_offset = max(
        run.position + (run.end_rank - run.first_rank) * run.stride for run in runs
    )
    bin_packed_tokens = sum(
        run.length * (run.end_rank - run.first_rank)
        for run in runs
        if run.stride == 2048
    )
    assert assigned_counts == histogram and len(runs) < 4000
    assert total_tokens / end_offset > 0.99 and bin_packed_tokens / total_tokens > 0.95
