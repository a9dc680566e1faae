import random

import pytest

from loadproof.operators import similarity
from tests.support import assert_rows_equal, make_df


def edit_distance(left, right):
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        prev_row = row
    return prev_row[-1]


def make_random_names(rng, count):
    """Generate names from a small alphabet, many sharing a suffix, so near matches and hot keys are common."""
    stems = (
        "".join(rng.choices("AB É😀", k=rng.randrange(1, 8))) for _ in range(count)
    )
    return [
        rng.choice(["{}", "{} & CO", "{} & CO", "X{}"]).format(stem) for stem in stems
    ]


@pytest.mark.parametrize(("max_edits", "crowd"), [(2, 10_000), (2, 6), (1, 6)])
def test_similar_pairs_match_brute_force(spark, max_edits, crowd):
    rng = random.Random(max_edits)
    long_name = "".join(rng.choices("ABC", k=300))
    left = [*make_random_names(rng, 150), long_name]
    right = [*make_random_names(rng, 150), long_name[1:], long_name[:-3] + "DDD"]
    distances = {
        (a, b): edit_distance(a, b)
        for a in left
        for b in right
        if abs(len(a) - len(b)) <= max_edits
    }

    input_dfs = (
        make_df(spark, "text string", [[name] for name in names])
        for names in (left, right)
    )
    pairs_df = similarity.find_similar_pairs(*input_dfs, max_edits, crowd)
    assert_rows_equal(
        pairs_df,
        [
            (*pair, distance)
            for pair, distance in distances.items()
            if distance <= max_edits
        ],
    )


def test_long_common_suffix_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    def make_names_df(salt):
        return spark.range(1500).selectExpr(
            f"concat(left(md5(concat('{salt}', id)), 12), ' LLC INC') AS text"
        )

    candidate_dfs = []
    original_union_all = similarity.union_all
    monkeypatch.setattr(
        similarity,
        "union_all",
        lambda dfs: candidate_dfs.append(original_union_all(dfs)) or candidate_dfs[-1],
    )
    assert_rows_equal(
        similarity.find_similar_pairs(make_names_df("a"), make_names_df("b"), 2), []
    )
    assert candidate_dfs[-1].count() < 1500 * 1500 / 100
