"""Every job with an exact result, compared with its SQL statement on realistic and on hostile tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loadproof.land.audit import jobs
from loadproof.land.catalog import REPAIRS, REPORTS
from loadproof.land.checks import by_subject
from loadproof.orders import jobs as order_jobs
from loadproof.sql_forms import load_sql
from tests.support import assert_matches_sql

# These have no single right result, and are tested in test_summaries and test_estimates.
APPROXIMATE_JOBS = {
    "review_sample",
    "approx_failing_records",
    "approx_frequent_owner_numbers",
    "approx_owner_number_coverage",
    "approx_imbalance_quantiles",
    "suggest_jib_category",
    "estimate_provision_amounts",
}
JOBS = [
    *(job for name, job in vars(by_subject).items() if name.startswith("check_")),
    by_subject.provision_side_findings,
    jobs.migration_audit_all_checks,
    jobs.migration_audit_without_accounting,
    jobs.audit_restart_after_stop,
    jobs.audit_with_client_waivers,
    jobs.export_open_findings,
    *(job for name, job in (REPAIRS | REPORTS).items() if name not in APPROXIMATE_JOBS),
    order_jobs.check_order_lines,
    order_jobs.check_order_relations,
    order_jobs.check_order_totals_and_duplicates,
    order_jobs.order_audit,
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_folder, hostile_folder):
    """Runs the selected comparisons side by side; on such small tables one job leaves most cores idle."""
    folders = {"sample": sample_folder, "hostile": hostile_folder}

    def compare(job, tables):
        assert_matches_sql(
            job(spark, folders[tables]), folders[tables], load_sql(job.__name__)
        )

    selected = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["tables"]): pool.submit(compare, **case) for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "hostile"])
@pytest.mark.parametrize("job", JOBS)
def test_job_returns_what_its_sql_states(comparisons, job, tables):
    comparisons[job, tables].result()
