from loadproof.land.triage.documents import (
    DOCUMENT_LAYOUT,
    audit_document_files,
    document_file_audit,
    unclaimed_files,
)
from loadproof.sql_forms import load_sql
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    largest_task_share,
    write_tables,
)


def test_validates_each_document_against_its_file(spark, tmp_path):
    # The files and file names are synthetic.
    storage_root = tmp_path / "the store"
    (storage_root / "leases" / "2024" / "8_folder.pdf").mkdir(parents=True)
    for name in ["1_bail é.pdf", "deed.pdf", "5_acres.XLSX"]:
        (storage_root / "leases" / "2024" / name).write_text("content")
    (storage_root / "4_empty.pdf").touch()
    (tmp_path / "7_outside.pdf").write_text("content")
    cases = [
        (1, "\\leases\\2024\\", "bail é.pdf", "PASS", "PASS"),
        (2, "leases/2024", "deed.pdf", "FAIL", "The file's name lacks the document id"),
        (3, "leases", "lost.pdf", "FAIL", "There is no file at the recorded path"),
        (4, "", "empty.pdf", "FAIL", "The file is empty"),
        (
            5,
            "leases/2024",
            "acres.XLSX",
            "CHECK",
            "This type has no preview; download the file to see it",
        ),
        (6, None, "deed.pdf", "FAIL", "No folder or file name is recorded"),
        (7, "..", "outside.pdf", "FAIL", "There is no file at the recorded path"),
        (
            8,
            "leases/2024",
            "folder.pdf",
            "FAIL",
            "There is no file at the recorded path",
        ),
        (9, "leases", "x" * 300, "FAIL", "There is no file at the recorded path"),
    ]
    register_df = make_df(
        spark, "document_id bigint, folder string, file_name string", cases
    )
    findings_df = audit_document_files(register_df, str(storage_root)).select(
        "record_id", "status", "message"
    )
    assert_rows_equal(findings_df, [(case[0], *case[3:]) for case in cases])


def test_file_checks_stay_distributed_across_tasks_with_aqe(spark, tmp_path):
    register_df = spark.range(400, numPartitions=1).selectExpr(
        "id AS document_id", "'a' AS folder", "'b' AS file_name"
    )
    assert (
        largest_task_share(
            audit_document_files(register_df, str(tmp_path)).where("status = 'FAIL'")
        )
        < 0.25
    )


def test_listing_jobs_detect_moved_and_unreferenced_files(spark, tmp_path):
    # The files and file names are synthetic.
    register_rows = [
        (1, "a\\b\\", "x.pdf"),
        (2, "a", "x.pdf"),
        (3, "a", "y.pdf"),
        (4, "", "z.tif"),
        (7, "a", "w.pdf"),
    ]
    files = [
        ("a/b/1_x.pdf", 0),
        ("a/b/1_x.pdf", 5),
        ("copy/1_x.pdf", 5),
        ("d/2_x.pdf", 1),
        ("c/2_x.pdf", 1),
    ]
    files += [
        ("a/y.pdf", 1),
        ("4_z.tif", None),
        ("a/007_w.pdf", 2),
        ("a/007_w.pdf", None),
        ("9_v.pdf", 3),
        (None, 1),
    ]
    tables = {
        "document_register": [*register_rows, (8, None, "u.pdf")],
        "stored_file": files,
    }
    folder = write_tables(tmp_path, DOCUMENT_LAYOUT.schemas, tables)
    assert_rows_equal(
        document_file_audit(spark, folder).select(
            "record_id", "status", "message", "found_path"
        ),
        [
            (1, "PASS", "PASS", "a/b/1_x.pdf"),
            (2, "FAIL", "The file lies in another folder", "c/2_x.pdf"),
            (3, "FAIL", "The file's name lacks the document id", "a/y.pdf"),
            (
                4,
                "CHECK",
                "This type has no preview; download the file to see it",
                "4_z.tif",
            ),
            (7, "FAIL", "There is no file at the recorded path", None),
            (8, "FAIL", "No folder or file name is recorded", None),
        ],
    )
    unreferenced_files = [
        ("copy/1_x.pdf", 5, 1),
        ("d/2_x.pdf", 1, 2),
        ("a/007_w.pdf", 2, None),
        ("9_v.pdf", 3, None),
    ]
    assert_rows_equal(unclaimed_files(spark, folder), unreferenced_files)


def test_listing_jobs_match_reference_sql(spark, sample_folder):
    locations_df = document_file_audit(spark, sample_folder).select(
        "record_id", "expected_path", "found_path"
    )
    assert_matches_sql(locations_df, sample_folder, load_sql("document_locations"))
    assert_matches_sql(
        unclaimed_files(spark, sample_folder),
        sample_folder,
        load_sql("unclaimed_files"),
    )
