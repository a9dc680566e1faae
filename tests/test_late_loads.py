import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from loadproof.errors import StorageError
from loadproof.land.audit.late_loads import InterestLineAudit
from loadproof.land.checks.by_subject import run_checks
from loadproof.land.layout import open_staging
from loadproof.land.rules import SINGLE_LINE_CHECKS
from loadproof.operators.findings import explode_copies
from tests.support import assert_rows_equal


def test_incremental_findings_match_full_audit_after_each_batch(
    spark, hostile_folder, output
):
    staging = open_staging(spark, hostile_folder)
    lines_df = staging.table("tract_doi")
    batch_col = pmod(F.hash("doi_id"), lit(3))
    for batch_id in (0, 1, 2, 2):
        audit = InterestLineAudit(staging, output)
        audit.apply(batch_id, lines_df.where(batch_col == batch_id))
        loaded_staging = staging.replacing(
            tract_doi=lines_df.where(batch_col <= batch_id)
        )
        full_audit_df = run_checks(
            spark, loaded_staging, *SINGLE_LINE_CHECKS, "tract_lessor_and_company"
        )
        assert_rows_equal(explode_copies(audit.findings()), full_audit_df)
    with pytest.raises(StorageError, match="cannot follow"):
        audit.apply(1, lines_df)


def test_later_batch_rewrites_only_tracts_with_new_lines(spark, land, output):
    lines = [
        {"doi_id": 1, "agreement_tract_id": 1, "interest_type_code": "LESSOR"},
        {"doi_id": 2, "agreement_tract_id": 1, "company_int": 1},
    ]
    staging = land(
        agreement_tract=[{"agreement_tract_id": n} for n in (1, 2)], tract_doi=lines
    )
    audit = InterestLineAudit(staging, output)
    for batch_id in (1, 2):
        audit.apply(
            batch_id, staging.table("tract_doi").where(col("doi_id") == batch_id)
        )
    rewritten_df = spark.read.parquet(f"{output}/tract_findings/batch=2")
    assert_rows_equal(rewritten_df.select("record_id", "status"), [(1, "PASS")])
