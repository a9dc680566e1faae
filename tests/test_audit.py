from dataclasses import dataclass, field
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error, when

from loadproof.errors import RuleError, StagingError, StorageError
from loadproof.land.audit.jobs import audit_separate_tables, migration_audit
from loadproof.land.layout import SEPARATE_LAYOUT, open_staging
from loadproof.land.rules import LAND_RULES, SEPARATE_TABLE_RULES
from loadproof.operators.findings import FINDING_COLUMNS, Verdict
from loadproof.operators.row_checks import Required, RowCheck
from loadproof.plans.audit import (
    REPORT_COLUMNS,
    export_log,
    export_report,
    read_report,
    select_report_metrics,
    run_audit,
)
from loadproof.plans.log import LOG_TYPES, SIGN_OFF_COLUMNS, AuditLog
from loadproof.plans.rules import Rule, RulePack
from loadproof.plans.signoffs import SignedReport
from loadproof.sources.staging import Input, Layout, Staging
from loadproof.sql_forms import load_sql
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    write_tables,
)

ITEM_LAYOUT = Layout({"item": "id bigint, name string"}, {"item": Input("item", "id")})


@dataclass
class FaultInjectingCheck(RowCheck):
    """A check that fails its Spark tasks while ``broken`` is set and otherwise passes every row."""

    broken: bool = field(default=True, repr=False)

    def verdict(self, table):
        injected_error = when(
            lit(self.broken) & (table.col("id") > 1), raise_error("outage")
        )
        return Verdict(injected_error.otherwise("PASS"), lit("PASS"))


def items(spark, folder, *names):
    return Staging(
        spark,
        ITEM_LAYOUT,
        write_tables(folder, ITEM_LAYOUT.schemas, {"item": enumerate(names, start=1)}),
    )


def make_required_name_rules(*areas):
    return RulePack(
        [Rule(area, f"named_{area}", "item", Required("name")) for area in areas]
    )


def get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


class TestLandAudit:
    @pytest.fixture(scope="class")
    @staticmethod
    def audit(spark, sample_folder, tmp_path_factory):
        output = str(tmp_path_factory.mktemp("audit"))
        return (
            migration_audit(spark, sample_folder, output),
            AuditLog(spark, output),
            output,
        )

    def test_report_is_sorted_with_one_row_per_area_and_checklist(
        self, audit, sample_folder
    ):
        report_df, _, _ = audit
        assert tuple(report_df.columns) == REPORT_COLUMNS
        keys = [row[:2] for row in collect_rows(report_df)]
        assert keys == sorted(keys) and len(keys) == 48
        assert_matches_sql(
            select_report_metrics(report_df),
            sample_folder,
            load_sql("migration_audit_figures"),
        )

    def test_log_and_side_findings_are_stored_separately(
        self, spark, audit, sample_folder
    ):
        _, log, output = audit
        assert dict(log.read().dtypes) == LOG_TYPES
        log_df = spark.read.parquet(log.location).select(*FINDING_COLUMNS)
        assert_matches_sql(log_df, sample_folder, load_sql("logged_findings"))
        side_findings_df = spark.read.parquet(f"{output}/side_findings")
        assert_matches_sql(
            side_findings_df, sample_folder, load_sql("provision_side_findings")
        )

    def test_log_ids_are_unique(self, audit):
        ids = [log_id for (log_id,) in collect_rows(audit[1].read().select("log_id"))]
        assert len(set(ids) - {None}) == len(ids)

    def test_log_and_report_have_matching_audit_metadata(self, audit):
        report_df, log, _ = audit
        pack, run_at = LAND_RULES.logged(), log.run_at
        expected = [
            (name, pack.guidance.get(name), run_at, None, None, None)
            for name in pack.checklists
        ]
        for df in (log.read(), report_df):
            assert_rows_equal(
                df.select(
                    "checklist", "guidance", "reviewed_at", *SIGN_OFF_COLUMNS
                ).distinct(),
                expected,
            )

    def test_log_export_writes_full_matching_rows_and_overwrites_previous_export(
        self, audit
    ):
        _, log, output = audit
        assert_rows_equal(
            export_log(log.read(), output, ["FAIL"], "parquet"),
            log.read().where("status = 'FAIL'"),
        )
        assert_rows_equal(
            export_log(log.read(), output, ["CHECK"]),
            log.read().where("status = 'CHECK'"),
        )

    def test_report_export_writes_single_lossless_csv(self, audit):
        report_df, _, output = audit
        export_report(report_df, output)
        assert collect_rows(export_report(report_df, output)) == collect_rows(report_df)
        assert len(list(Path(output, "report_export").glob("*.csv"))) == 1


def test_separate_and_packed_tables_produce_same_results(
    spark, hostile_folder, tmp_path, output
):
    packed_staging = open_staging(spark, hostile_folder)
    inputs = {
        name: table.rows.toArrow().to_pylist() for name, table in packed_staging.items()
    }
    folder = write_tables(tmp_path / "flat", SEPARATE_LAYOUT.schemas, inputs)
    report_df = audit_separate_tables(
        spark, {name: f"{folder}/{name}.parquet" for name in packed_staging}, output
    )

    assert len(SEPARATE_LAYOUT.schemas) == 24
    assert_matches_sql(
        select_report_metrics(report_df),
        hostile_folder,
        load_sql("migration_audit_figures"),
    )
    log_df = AuditLog(spark, output).read()
    side_findings_df = spark.read.parquet(f"{output}/side_findings")
    assert_matches_sql(
        log_df.select(*FINDING_COLUMNS), hostile_folder, load_sql("logged_findings")
    )
    assert_matches_sql(
        side_findings_df, hostile_folder, load_sql("provision_side_findings")
    )


def test_orphan_rows_in_separate_tables_are_checked(spark, tmp_path):
    orphans = {"area_tract": [(99, 1, "12")], "asset_interest": [(9, 2)]}
    folder = write_tables(tmp_path, SEPARATE_LAYOUT.schemas, orphans)
    pack = SEPARATE_TABLE_RULES.select("area_tract_number", "interest_fields")
    findings_df = pack.log_rows(Staging(spark, SEPARATE_LAYOUT, folder))
    assert_rows_equal(
        findings_df.select("record_id", "status"), [(1, "FAIL"), (2, "FAIL")]
    )


def test_stale_report_cannot_be_read_or_signed_after_crashed_rerun(
    spark, tmp_path, output
):
    faulty_check = FaultInjectingCheck(broken=False)
    pack = RulePack([Rule("A", "unreliable", "item", faulty_check)])
    staging = items(spark, tmp_path / "in", "x", "y")
    signed_report = SignedReport(spark, output)
    signed_report.merge(run_audit(pack, staging, output))

    faulty_check.broken = True
    with pytest.raises(Exception, match="outage"):
        run_audit(pack, staging, output)
    assert (
        spark.read.parquet(f"{output}/report").isEmpty()
        and not Path(output, "report", "_SUCCESS").exists()
    )
    # The initials are fictitious.
    for action in (
        lambda: read_report(spark, output),
        signed_report.read,
        lambda: signed_report.sign("AB"),
    ):
        with pytest.raises(StorageError, match="has not finished"):
            action()

    faulty_check.broken = False
    run_audit(pack, staging, output)
    assert_rows_equal(signed_report.sign("AB").select("reviewed"), [["Y"]])


def test_string_record_id_is_rejected_before_writing(spark, tmp_path, output):
    pack = RulePack([Rule("A", "named", "item", Required("name"), record_id="name")])
    with pytest.raises(
        RuleError, match="'name' of input 'item' is string, not an integer"
    ):
        run_audit(pack, items(spark, tmp_path / "in", "x"), output)
    assert not Path(output).exists()


def test_all_guidance_belongs_to_a_checklist_item():
    assert set(LAND_RULES.guidance) <= set(LAND_RULES.checklists)


def test_rerun_overwrites_all_previous_output(spark, tmp_path, output):
    unlogged_rule = Rule("A", "aside", "item", Required("name"), logged=False)
    run_audit(
        RulePack([*make_required_name_rules("A", "B").rules, unlogged_rule]),
        items(spark, tmp_path / "one", None, None),
        output,
    )
    staging = items(spark, tmp_path / "two", "x")
    input_mtimes = get_file_mtimes(tmp_path / "two")

    assert_rows_equal(
        select_report_metrics(
            run_audit(make_required_name_rules("B"), staging, output)
        ),
        [("B", "named_B", "PASS", 0, None)],
    )
    assert spark.read.parquet(f"{output}/log").count() == 1
    assert spark.read.parquet(f"{output}/side_findings").count() == 0
    assert get_file_mtimes(tmp_path / "two") == input_mtimes


def test_invalid_staging_schema_is_rejected_before_writing(spark, tmp_path, output):
    staging = Staging(
        spark, ITEM_LAYOUT, write_tables(tmp_path, {"item": "id bigint"}, {})
    )
    with pytest.raises(StagingError, match="'name' is missing"):
        run_audit(make_required_name_rules("A"), staging, output)
    assert not Path(output).exists()


def test_crashed_run_is_unreadable_and_resume_writes_only_missing_partitions(
    spark, tmp_path, output
):
    faulty_check = FaultInjectingCheck()
    pack = RulePack(
        [
            *make_required_name_rules("A", "B").rules,
            Rule("C", "unreliable", "item", faulty_check),
        ]
    )
    staging = items(spark, tmp_path, "x", None)
    log = AuditLog(spark, output)
    log.write(make_required_name_rules("Old"), staging)

    with pytest.raises(Exception, match="outage"):
        log.write(pack, staging)
    with pytest.raises(StorageError, match="no finished log"):
        log.read()
    started_at = log.run_at
    partition_mtimes = get_file_mtimes(f"{log.location}/area=B")

    faulty_check.broken = False
    AuditLog(spark, output).write(pack, staging)
    assert (
        partition_mtimes
        and get_file_mtimes(f"{log.location}/area=B") == partition_mtimes
    )
    expected = [(area, record_id, started_at) for area in "ABC" for record_id in (1, 2)]
    assert_rows_equal(log.read().select("area", "record_id", "reviewed_at"), expected)


def test_partial_run_is_recomputed_when_input_changes(spark, tmp_path, output):
    log = AuditLog(spark, output)
    log.write(
        make_required_name_rules("A", "B"), items(spark, tmp_path, None), areas=["A"]
    )
    assert not log.finished
    log.write(make_required_name_rules("A", "B"), items(spark, tmp_path, "reloaded"))
    assert_rows_equal(
        log.read().select("area", "status"), [("A", "PASS"), ("B", "PASS")]
    )


def test_audit_of_empty_tables_reports_only_table_level_checks(spark, land, output):
    report_df = migration_audit(spark, land(), output)
    assert {row.checklist: row.failed_count for row in report_df.collect()} == {
        "company_loaded": 1,
        "basin_loaded": 1,
        "hierarchy_loaded": 1,
        "document_review": 0,
        "well_accounting": 0,
        "owner_accounting": 0,
    }
