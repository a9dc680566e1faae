import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from loadproof.llm import near_duplicates
from loadproof.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from loadproof.llm.shingles import EMPTY_BIN, build_shingle_sets, sketch_sets
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    reference_components,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, make_df


def get_shingles(text):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_duplicate_groups(rows, threshold_pct):
    shingle_sets = {
        doc_id: get_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets.items(), 2)
        if 100 * len(a & b) >= threshold_pct * len(a | b) > 0
    ]
    return [
        (i, len(shingle_sets[i]), min_id, i == min_id)
        for i, min_id in reference_components(shingle_sets, edges).items()
    ]


def make_numbered_words(start, count, prefix="w"):
    return " ".join(f"{prefix}{n}" for n in range(start, start + count))


def test_sketches_are_densified_independently_of_other_texts_in_chunk():
    texts = ["one", "", make_numbered_words(0, 9), make_numbered_words(0, 5000)]
    batch_sketches = sketch_sets(build_shingle_sets(pa.array(texts), 5), 180)
    assert (batch_sketches == EMPTY_BIN).sum(axis=1).tolist() == [0, 180, 0, 0]
    assert (
        batch_sketches
        == np.vstack(
            [
                sketch_sets(build_shingle_sets(pa.array([text]), 5), 180)
                for text in texts
            ]
        )
    ).all()


@pytest.mark.parametrize("size", [3, 30, 900])
def test_jaccard_estimates_are_at_least_as_precise_as_independent_minhashes(size):
    texts = [
        make_numbered_words(start, size, f"p{pair}-")
        for pair in range(300)
        for start in (0, size // 3)
    ]
    sketches = sketch_sets(build_shingle_sets(pa.array(texts), 1), 128)
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.std() < 1.1 * (0.25 / 128) ** 0.5


def test_duplicate_groups_match_brute_force(spark):
    rng = random.Random(1)
    variants = [words(rng, 110)]
    while len(variants) < 150:
        edited = list(rng.choice(variants))
        for position in rng.sample(range(110), rng.randint(1, 3)):
            edited[position] = f"edit{len(variants)}"
        variants.append(edited)
    texts = [" ".join(variant) for variant in variants]
    texts += [
        f"{make_numbered_words(0, 60, 'passage')} {make_numbered_words(0, rng.randint(1, 30), f'own{n}-')}"
        for n in range(80)
    ]
    # The first pair shares 17 of 20 shingles (exactly at the threshold); the second shares 16 of 19 (just below).
    texts += [
        make_numbered_words(0, 21),
        make_numbered_words(0, 24),
        make_numbered_words(100, 20),
        make_numbered_words(100, 23),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "a b",
        "A\tB ",
        "a b c",
        "b a",
        "É",
        "é",
        "x " * 5,
        "x " * 50,
    ]
    texts += [
        make_numbered_words(0, 60_000, "long"),
        make_numbered_words(10, 60_000, "long"),
        make_numbered_words(0, 30_000, "long"),
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    rows += [*rows[:5], (None, texts[0])]

    documents = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)
    )
    assert_rows_equal(
        find_near_duplicate_groups(documents, SimilarityConfig(0.85), block_texts=20),
        brute_force_duplicate_groups(rows, 85),
    )


def test_large_groups_and_shared_passages_scale_linearly(spark, monkeypatch):
    tile_inputs = []
    compare_tiles = near_duplicates._links_in_tiles
    monkeypatch.setattr(
        near_duplicates,
        "_links_in_tiles",
        lambda *args: tile_inputs.append(args[0]) or compare_tiles(*args),
    )
    texts = [make_numbered_words(0, 50, "exact")] * 1500 + [
        f"{make_numbered_words(0, 100, 'near')} end{n}" for n in range(1500)
    ]
    texts += [
        f"{make_numbered_words(0, 60, 'passage')} {make_numbered_words(0, 15, f'own{n}-')}"
        for n in range(1500)
    ]
    documents = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, [*enumerate(texts), (0, texts[0])])
    )

    deduplicated_df = drop_near_duplicates(documents, SimilarityConfig(0.85))
    assert_rows_equal(
        deduplicated_df,
        documents.where("doc_id IN (0, 1500) OR doc_id >= 3000").distinct(),
    )
    assert tile_inputs[0].count() < 100


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(
        find_near_duplicate_groups(make_df(spark, DOCUMENT_SCHEMA, [])), []
    )
