from pathlib import Path

import pytest

from loadproof.cli import ERROR, FAILURES_FOUND, LOG_SUMMARIES, OK, main
from loadproof.land.audit.jobs import EXAMPLE_CLIENT_CONFIG
from loadproof.land.layout import SCHEMAS
from loadproof.plans.signoffs import SignedReport
from tests.support import assert_rows_equal, write_tables

pytestmark = pytest.mark.usefixtures("spark")

RULES_TOML = """
tables.item = { columns = "id bigint, name string, size int", id_column = "id" }
rules = [
    { checklist = "named", input = "item", operator = "required", column = "name" },
    { checklist = "sized", input = "item", operator = "required", column = "size" },
]
guidance.named = "Ask the client for the name that the old system printed on its monthly statements."
"""


def test_audit_export_sign_off_and_reaudit_workflow(spark, tmp_path, output):
    Path(tmp_path, "rules.toml").write_text(RULES_TOML)

    def run_audit_command(name):
        folder = write_tables(
            tmp_path / "in",
            {"item": "id bigint, name string, size int"},
            {"item": [(1, name, 3)]},
        )
        return main(
            [
                "audit",
                "--rules",
                f"{tmp_path}/rules.toml",
                "--input",
                folder,
                "--output",
                output,
            ]
        )

    assert run_audit_command(None) == FAILURES_FOUND
    assert [
        main(["summary", summary_type, "--output", output])
        for summary_type in LOG_SUMMARIES
    ] == [OK] * len(LOG_SUMMARIES)
    assert_rows_equal(
        spark.read.parquet(f"{output}/log_messages").select("checklist"), [["named"]]
    )
    assert main(["export", "--output", output]) == OK
    assert "name is missing" in "".join(
        path.read_text() for path in Path(output, "export").glob("*.csv")
    )
    # The initials are fictitious.
    assert (
        main(["sign", "named", "sized", "--initials", "AB", "--output", output]) == OK
    )

    assert run_audit_command("fixed") == OK
    assert_rows_equal(
        SignedReport(spark, output).read().select("checklist", "reviewed"),
        [("named", None), ("sized", "Y")],
    )


def test_output_shows_untruncated_guidance_and_notes_on_unsigned_items(
    tmp_path, output, capsys
):
    Path(tmp_path, "rules.toml").write_text(RULES_TOML)
    folder = write_tables(
        tmp_path / "in",
        {"item": "id bigint, name string, size int"},
        {"item": [(1, None, 3)]},
    )
    main(
        [
            "audit",
            "--rules",
            f"{tmp_path}/rules.toml",
            "--input",
            folder,
            "--output",
            output,
        ]
    )
    assert "printed on its monthly statements." in capsys.readouterr().out

    assert (
        main(["note", "named", "--text", "asked on Monday", "--output", output]) == OK
    )
    capsys.readouterr()
    assert main(["review", "--export", "--output", output]) == FAILURES_FOUND
    stdout, (csv_path,) = capsys.readouterr().out, Path(output, "report_export").glob(
        "*.csv"
    )
    assert "asked on Monday" in stdout and "signed by" not in stdout
    assert "asked on Monday" in csv_path.read_text()


def test_fix_client_defaults_requires_explicit_client_config(sample_folder, output):
    command = [
        "repair",
        "fix_client_defaults",
        "--input",
        sample_folder,
        "--output",
        output,
    ]
    assert main(command) == ERROR
    assert main([*command, "--client", str(EXAMPLE_CLIENT_CONFIG)]) == OK


def test_waived_failures_do_not_fail_a_check(sample_folder):
    command = ["check", "provision_jib", "--input", sample_folder]
    assert main(command) == FAILURES_FOUND
    assert main([*command, "--waivers", str(EXAMPLE_CLIENT_CONFIG)]) == OK


def test_report_can_read_repaired_table(spark, sample_folder, output):
    assert (
        main(["repair", "upsert_owners", "--input", sample_folder, "--output", output])
        == OK
    )
    input_args = [
        "--input",
        sample_folder,
        "--table",
        "land_owner",
        f"{output}/land_owner.parquet",
    ]
    assert (
        main(
            ["report", "accounting_unmatched_numbers", *input_args, "--output", output]
        )
        == OK
    )
    unmatched_df = spark.read.parquet(f"{output}/accounting_unmatched_numbers").where(
        "feed_name = 'OWNER'"
    )
    assert_rows_equal(unmatched_df.select("found_in").distinct(), [["staging"]])


def test_watch_processes_existing_files_in_landing_folder(
    sample_folder, tmp_path, output, capsys
):
    link = (4711, "AGR", 1, 0, "AST", 2, 0)
    landing_folder = write_tables(
        tmp_path / "landing", {"links": SCHEMAS["cross_reference"]}, {"links": [link]}
    )
    assert (
        main(
            [
                "watch",
                "one_way_links",
                "--input",
                sample_folder,
                "--landing",
                landing_folder,
                "--output",
                output,
            ]
        )
        == OK
    )
    assert "4711" in capsys.readouterr().out


def test_flat_files_load_as_a_staging_table(spark, tmp_path, output):
    Path(tmp_path, "payees.csv").write_text("payee_id,owner_number\n1,007\n")
    file_args = [
        "--files",
        f"{tmp_path}/payees.csv",
        "--columns",
        "payee_id",
        "owner_number",
    ]
    assert main(["load", "payee", *file_args, "--output", output]) == OK
    assert_rows_equal(
        spark.read.parquet(f"{output}/payee.parquet"), [(1, None, None, "007", None)]
    )


def test_missing_table_is_reported_without_traceback(tmp_path, capsys):
    assert main(["report", "payee_imbalances", "--input", str(tmp_path)]) == ERROR
    assert "staging table 'payee' is missing" in capsys.readouterr().err


def test_unexpected_exception_returns_error_exit_code(tmp_path, output, capsys):
    assert (
        main(["load", "payee", "--files", f"{tmp_path}/none.csv", "--output", output])
        == ERROR
    )
    assert "Traceback" in capsys.readouterr().err
