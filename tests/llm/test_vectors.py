import numpy as np
import pytest

from loadproof.llm.__main__ import main
from loadproof.llm.binary_codes import fit_multi_index, learn_rotation
from loadproof.llm.nearest_neighbours import Quantiser, build_index, nearest_neighbours
from loadproof.llm.vector_duplicates import find_vector_duplicate_groups
from loadproof.llm.vectors import normalize_rows, nearest_orthonormal_matrix
from loadproof.sql_forms import load_sql
from tests.llm.corpus import (
    EMBEDDING_SCHEMA,
    INVALID_VECTORS,
    reference_components,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, collect_rows, run_sql


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    """For each unit vector, return a random vector with exactly the given cosine similarity to it."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )[0]
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_embeddings_with_edge_cases(spark, matrix):
    """Build embeddings keyed by row index, plus duplicate rows, a null ID and invalid vectors with negative IDs."""
    rows = list(enumerate(matrix.tolist()))
    rows += [
        *rows[:3],
        (None, rows[0][1]),
        *((-1 - n, vector) for n, vector in enumerate(INVALID_VECTORS)),
    ]
    return with_conflicting_columns(
        make_df(spark, EMBEDDING_SCHEMA, rows).repartition(3)
    )


def test_one_bit_estimates_are_unbiased_and_within_error_bound():
    rng = np.random.default_rng(0)
    vectors = rng.normal(1, 1, (500, 48)) * rng.uniform(0.1, 9, (500, 1))
    queries = normalize_rows(rng.normal(size=(200, 48)))[0]
    quantiser = Quantiser(
        vectors.mean(axis=0), nearest_orthonormal_matrix(rng.normal(size=(48, 256)))
    )
    codes, scale, error = quantiser.encode(vectors)
    z_scores = (
        np.array(list(quantiser.estimates(codes, scale, queries))) - queries @ vectors.T
    ) / error
    assert codes.shape == (500, 32)
    assert (
        abs(z_scores.mean()) < 0.05
        and 0.85 < z_scores.std() < 1.1
        and (z_scores < -3).mean() < 0.004
    )


def test_neighbours_have_exact_scores_and_high_recall(spark):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(0.3, 1, (3000, 40)) * rng.uniform(0.5, 2, (3000, 1))).astype(
        np.float32
    )
    matrix[2000:] = matrix[0] = 3 * matrix[0]
    embeddings = make_embeddings_with_edge_cases(spark, matrix)
    matrix_f64 = matrix.astype(float)
    neighbours_df = nearest_neighbours(
        build_index(embeddings), embeddings.where("vec_id % 3 = 0"), 10, block_rows=700
    )

    query, rank, neighbour, score = (
        column.reshape(-1, 10)
        for column in map(np.array, zip(*sorted(collect_rows(neighbours_df))))
    )
    assert (query.T == np.arange(0, 3000, 3)).all() and (rank == np.arange(1, 11)).all()
    assert np.allclose(
        score, (matrix_f64[query] * matrix_f64[neighbour]).sum(axis=2), rtol=1e-12
    )
    assert (np.diff(score) <= 0).all() and (neighbour != query).all()
    assert neighbour[0].tolist() == list(range(2000, 2010))
    dot_products = np.where(
        np.eye(3000, dtype=bool), -np.inf, matrix_f64 @ matrix_f64.T
    )[::3]
    assert (score >= np.sort(dot_products)[:, [-10]] - 1e-9).mean() > 0.995


def test_small_index_returns_all_entries_and_empty_index_returns_no_rows(spark):
    small_df = make_df(spark, EMBEDDING_SCHEMA, [(1, [1, 2]), (3, [-2]), (2, [-2, 0])])
    empty_df = make_df(spark, EMBEDDING_SCHEMA, [])
    index = build_index(small_df)
    assert_rows_equal(
        nearest_neighbours(index, small_df.where("vec_id = 1"), 20),
        [(1, 1, 2, -2), (1, 2, 3, -2)],
    )
    assert_rows_equal(
        nearest_neighbours(index, small_df.where("vec_id = 1"), 1, skip_own_id=False),
        [(1, 1, 1, 5)],
    )
    assert_rows_equal(nearest_neighbours(index, empty_df, 20), [])
    assert_rows_equal(nearest_neighbours(build_index(empty_df), small_df, 20), [])


def test_search_job_has_high_recall_against_exact_sql(spark, data_dir, output):
    input_dir = str(data_dir / "sf0.1")
    expected = {
        (query, neighbour)
        for query, _, neighbour, _ in run_sql(
            input_dir, load_sql("exact_nearest_embeddings")
        )[1]
    }
    main(["nearest_embeddings", "--input", input_dir, "--output", output])
    actual = collect_rows(spark.read.parquet(output).select("query_id", "vec_id"))
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.99 * len(expected)


def test_learned_rotation_has_lower_quantisation_error_than_random_rotation():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(20, 64))[rng.integers(20, size=2000)] + rng.normal(
        0, 0.3, (2000, 64)
    )
    points -= points.mean(axis=0)
    learned_rotation = learn_rotation(points, rng)
    random_rotation = nearest_orthonormal_matrix(rng.normal(size=(64, 64)))
    assert np.allclose(learned_rotation @ learned_rotation.T, np.eye(64))
    assert (
        np.abs(points @ learned_rotation).mean()
        > 1.1 * np.abs(points @ random_rotation).mean()
    )
    assert np.abs((points @ learned_rotation > 0).mean(axis=0) - 0.5).mean() < 0.1


@pytest.mark.parametrize(
    ("dimension", "shift", "rows"),
    [(64, 0, 10**5), (64, 0, 10**9), (300, 1, 10**5), (4, 0, 50)],
)
def test_pairs_at_threshold_collide_in_at_least_one_hash_table(dimension, shift, rows):
    rng = np.random.default_rng(3)
    unit_vectors = normalize_rows(rng.normal(shift, 1, (2000, dimension)))[0]
    index = fit_multi_index(unit_vectors[: min(rows, 1000)], rows, 0.95, 0.995, seed=0)
    (left_codes, left_keys), (right_codes, right_keys) = index.encode(
        unit_vectors[1000:]
    ), index.encode(make_vectors_at_cosine(rng, unit_vectors[1000:], 0.95))
    within_radius = (
        np.bitwise_count((left_codes ^ right_codes).view(np.uint64)).sum(axis=1)
        <= index.radius
    )
    assert ((left_keys == right_keys).any(axis=1) & within_radius).mean() > 0.98


def test_vector_duplicate_groups_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base_vectors = normalize_rows(rng.normal(size=(600, 32)))[0]
    chain = [base_vectors[:1]]
    for _ in range(15):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.97))
    dense_cluster = make_vectors_at_cosine(rng, base_vectors[[1] * 400], 0.995)
    scaled_copies = base_vectors[[2] * 200] * 5
    near_threshold = [
        make_vectors_at_cosine(rng, base_vectors[3:50], 0.98),
        make_vectors_at_cosine(rng, base_vectors[50:100], 0.9499),
    ]
    matrix = rng.permutation(
        np.vstack(
            [base_vectors, *chain[1:], dense_cluster, scaled_copies, *near_threshold]
        )
    ).astype(np.float32)

    unit_vectors = normalize_rows(matrix.astype(float))[0]
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    groups = reference_components(range(len(matrix)), zip(*np.nonzero(adjacency)))
    expected = [
        (n, adjacency[n].sum() - 1, min_id, n == min_id) for n, min_id in groups.items()
    ]
    expected += [(-1 - n, 0, -1 - n, True) for n in range(len(INVALID_VECTORS))]
    assert_rows_equal(
        find_vector_duplicate_groups(
            make_embeddings_with_edge_cases(spark, matrix), block_rows=100
        ),
        expected,
    )
