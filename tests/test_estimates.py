import math
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql.functions import expr

from loadproof.functions import fold_literal
from loadproof.land.estimates import profiles, suggestions
from loadproof.operators.profile import find_frequent_values
from loadproof.sql_forms import expand_sql_references
from tests.support import assert_rows_equal, collect_rows, run_sql


@pytest.fixture(scope="module")
def medium_folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(params=["sf0.1", "hostile"])
def folder(request, data_dir, hostile_folder):
    return (
        hostile_folder if request.param == "hostile" else str(data_dir / request.param)
    )


def read_owner_numbers(folder, table):
    rows = run_sql(
        folder, f"SELECT owner_number FROM {table} WHERE owner_number IS NOT NULL"
    )[1]
    return [fold_literal(number) for (number,) in rows]


def read_provision_types(folder):
    return dict(
        run_sql(
            folder,
            "SELECT provision_id, upper(rtrim(provision_type_code, ' ')) FROM provision",
        )[1]
    )


def test_owner_number_coverage_is_close_to_exact_counts(spark, folder):
    loaded_numbers = set(read_owner_numbers(folder, "land_owner"))
    coverage = collect_rows(profiles.approx_owner_number_coverage(spark, folder))
    assert sorted(row[0] for row in coverage) == [
        "acctg_feed",
        "land_owner",
        "payee",
        "tract_doi",
    ]
    for table, non_null_count, distinct_count, union_count in coverage:
        numbers = read_owner_numbers(folder, table)
        assert non_null_count == len(numbers)
        assert [distinct_count, union_count] == pytest.approx(
            [len(set(numbers)), len(loaded_numbers | set(numbers))], rel=0.02
        )


def test_finds_all_frequent_owner_numbers_with_counts_within_tolerance(spark, folder):
    counts = Counter(read_owner_numbers(folder, "tract_doi"))
    estimates = dict(
        collect_rows(profiles.approx_frequent_owner_numbers(spark, folder))
    )
    assert {
        number for number, count in counts.items() if count > 0.002 * counts.total()
    } <= set(estimates)
    for number, estimate in estimates.items():
        assert counts[number] >= 0.001 * counts.total()
        assert abs(estimate - counts[number]) <= 0.0005 * counts.total()


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_col = expr(
        "CASE WHEN id % 480 = 0 THEN -1 WHEN id % 1100 = 1 THEN -2 ELSE id END"
    )
    ((frequent_value, estimate),) = collect_rows(
        find_frequent_values(spark.range(480_000, numPartitions=7), value_col, 0.002)
    )
    assert (frequent_value, estimate) == (-1, pytest.approx(1000, abs=240))


def test_profiles_of_empty_tables_are_zero(spark, land):
    staging = land()
    assert {
        row[1:]
        for row in collect_rows(profiles.approx_owner_number_coverage(spark, staging))
    } == {(0, 0, 0)}
    assert [
        row[2:] for row in collect_rows(profiles.missing_value_profile(spark, staging))
    ] == [(0, 0, 0)] * 112
    assert_rows_equal(profiles.approx_frequent_owner_numbers(spark, staging), [])


def test_imbalance_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    provision_types = read_provision_types(folder)
    imbalances = defaultdict(list)
    query = expand_sql_references(
        "SELECT provision_id, abs(difference) AS gap FROM ${payee_imbalances} ORDER BY gap"
    )
    for provision_id, imbalance in run_sql(folder, query)[1]:
        imbalances[provision_types[provision_id]].append(imbalance)

    summary = collect_rows(profiles.approx_imbalance_quantiles(spark, folder))
    assert_rows_equal(
        [(row[0], row[1], row[-1]) for row in summary],
        [(k, len(v), v[-1]) for k, v in imbalances.items()],
    )
    for type_code, count, *quantiles, _ in summary:
        for probability, estimate in zip([0.5, 0.9, 0.99], quantiles):
            ranks = [
                rank
                for rank, imbalance in enumerate(imbalances[type_code], start=1)
                if imbalance == estimate
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.001 * count + 1
            )


def test_suggested_categories_outperform_per_type_majority_baseline(
    spark, medium_folder, output
):
    rows = suggestions.suggest_jib_category(spark, medium_folder, output).collect()
    provision_types = read_provision_types(medium_folder)
    train_counts = defaultdict(Counter)
    for row in rows:
        if row.row_use == "train":
            train_counts[provision_types[row.provision_id]][row.known_code] += 1
    baseline = {
        type_code: counts.most_common(1)[0][0]
        for type_code, counts in train_counts.items()
    }
    test_rows = [row for row in rows if row.row_use == "test"]
    correct_count = sum(row.suggested_code == row.known_code for row in test_rows)

    assert len(rows) == len(provision_types) and len(test_rows) > 500
    assert correct_count > sum(
        baseline.get(provision_types[row.provision_id]) == row.known_code
        for row in test_rows
    )
    assert {row.suggested_code for row in rows} <= set().union(*train_counts.values())
    assert all(0 < row.confidence < 1 for row in rows)
    assert collect_rows(spark.read.parquet(f"{output}/quality")) == [
        (len(test_rows), pytest.approx(correct_count / len(test_rows)))
    ]


def test_estimated_amounts_outperform_per_type_median_baseline(
    spark, medium_folder, output
):
    rows = suggestions.estimate_provision_amounts(
        spark, medium_folder, output
    ).collect()
    provision_types = read_provision_types(medium_folder)
    train_amounts = defaultdict(list)
    for row in rows:
        if row.row_use == "train":
            train_amounts[provision_types[row.provision_id]].append(
                float(row.provision_amount)
            )
    test_rows = [row for row in rows if row.row_use == "test"]

    def median_abs_log_error(predict):
        return median(
            abs(math.log(predict(row) / float(row.provision_amount)))
            for row in test_rows
        )

    model_error = median_abs_log_error(lambda row: row.estimated_amount)
    assert (
        model_error
        < median_abs_log_error(
            lambda row: median(train_amounts[provision_types[row.provision_id]])
        )
        / 4
    )
    assert all(0 < row.estimated_amount < math.inf for row in rows)
    assert collect_rows(spark.read.parquet(f"{output}/quality")) == [
        (len(test_rows), pytest.approx(model_error, rel=0.02))
    ]


@pytest.mark.parametrize(
    ("trained", "category", "amount"), [(True, "RENT", 10.0), (False, None, None)]
)
def test_models_fit_only_training_rows_and_handle_unseen_features(
    spark, land, trained, category, amount
):
    columns = [
        "provision_id",
        "provision_type_code",
        "jib_category_code",
        "provision_amount",
        "agreement_id",
    ]
    rows = [(5, "BN", "ACQ", 99, 1), (-10, "BN", "ACQ", 99, None), (2, "SI", " ", 0, 1)]
    rows += [(1, "RN", "rent ", 10, None)] if trained else []
    tracts = [{"agreement_tract_id": 1, "agreement_id": 1, "gross_acres": 40}]
    staging = land(
        provision=[dict(zip(columns, row)) for row in rows], agreement_tract=tracts
    )
    splits = ["test", "test", "missing", "train"][: len(rows)]

    categories_df = suggestions.suggest_jib_category(spark, staging).select(
        "row_use", "suggested_code"
    )
    amounts_df = suggestions.estimate_provision_amounts(spark, staging).select(
        "row_use", "estimated_amount"
    )
    assert_rows_equal(categories_df, [(split, category) for split in splits])
    assert_rows_equal(amounts_df, [(split, amount) for split in splits])
