"""Validate migrated document files, which the audit leaves to manual review.

Each file is expected in its document's folder as ``<document id>_<file name>``. This can be checked against
a file store listing, which also detects moved and unreferenced files, or by querying the store directly.
Paths must match exactly, except that backslashes and redundant slashes in folders are normalized.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    ltrim,
    regexp_extract,
    regexp_replace,
    substring_index,
)

from loadproof.functions import first_case
from loadproof.operators.findings import CHECK, FAIL, PASS
from loadproof.operators.joins import lookup_join, repartition_by_hash
from loadproof.sources.file_probe import file_size
from loadproof.sources.staging import Layout, Staging
from loadproof.sources.storage import qualify_path

DOCUMENT_LAYOUT = Layout(
    schemas={
        "document_register": "document_id bigint, folder string, file_name string",
        "stored_file": "path string, size_bytes bigint",
    },
    inputs={},
)

# File extensions that the application offers for download but cannot preview.
DOWNLOAD_ONLY_EXTENSIONS = ["xls", "xlsx", "tif", "tiff"]


def document_file_audit(spark: SparkSession, source: str | Staging) -> DataFrame:
    """Validate every registered document against the file store listing.

    Returns one finding per document, with its ``expected_path`` and ``found_path``. In order of precedence,
    ``found_path`` is the expected path, the lexicographically smallest other path with the expected file name, or
    the expected path without the id prefix. A correctly placed file with no preview gets CHECK for manual review.
    """
    register, files = _load_register_and_files(spark, source)
    paths_by_name = files.groupBy(_extract_file_name().alias("name")).agg(
        F.min("path").alias("elsewhere")
    )
    path_lookup = files.selectExpr(
        "path AS expected_path", "size_bytes AS size", "true AS in_place"
    )
    documents = lookup_join(_with_paths(register), path_lookup, "expected_path")
    documents = lookup_join(
        documents,
        files.selectExpr("path AS bare_path", "true AS lacks_id"),
        "bare_path",
    )
    documents = lookup_join(documents, paths_by_name, "name").fillna(
        False, ["in_place", "lacks_id"]
    )
    found_path = expr(
        "coalesce(if(in_place, expected_path, NULL), elsewhere, if(lacks_id, bare_path, NULL))"
    )
    return documents.select(
        *_build_finding_columns(moved=isnotnull("elsewhere")),
        "expected_path",
        found_path.alias("found_path")
    )


def unclaimed_files(spark: SparkSession, source: str | Staging) -> DataFrame:
    """Return stored files that match no document's ``found_path``: unregistered documents and extra copies.

    Each row has the file's maximum listed size. ``document_id`` is set if the file name starts with a registered
    document's id followed by an underscore.
    """
    register, files = _load_register_and_files(spark, source)
    matched_paths = (
        document_file_audit(spark, source).selectExpr("found_path AS path").distinct()
    )
    unmatched_files = lookup_join(files, matched_paths, "path", "anti").withColumn(
        "id", regexp_extract(_extract_file_name(), r"^(-?\d+)_", 1)
    )
    document_ids = register.selectExpr("string(document_id) AS id", "document_id")
    return lookup_join(unmatched_files, document_ids, "id").select(
        "path", "size_bytes", "document_id"
    )


def audit_document_files(register: DataFrame, root: str) -> DataFrame:
    """Return one finding per document by querying the file store at ``root`` directly, without a listing.

    ``register`` must have ``document_id``, ``folder`` and ``file_name`` columns.
    """
    root_uri = qualify_path(register.sparkSession, root)
    # A file lookup is much slower than reading a row, so repartition first to increase parallelism.
    documents = (
        _with_paths(repartition_by_hash(register, "document_id"))
        .withColumn("size", file_size(root_uri, col("expected_path")))
        .withColumn("in_place", isnotnull("size"))
        .withColumn(
            "lacks_id",
            file_size(root_uri, expr("if(in_place, NULL, bare_path)")).isNotNull(),
        )
    )
    return documents.select(*_build_finding_columns(moved=lit(False)))


def _load_register_and_files(
    spark: SparkSession, source: str | Staging
) -> tuple[DataFrame, DataFrame]:
    """Return the document register and the file listing deduplicated by ``path``, keeping the max ``size_bytes``."""
    staging = (
        source
        if isinstance(source, Staging)
        else Staging(spark, DOCUMENT_LAYOUT, source)
    )
    files_by_path = (
        staging.table("stored_file").where("path IS NOT NULL").groupBy("path")
    )
    return staging.table("document_register"), files_by_path.agg(
        F.max("size_bytes").alias("size_bytes")
    )


def _extract_file_name() -> Column:
    return substring_index("path", "/", -1)


def _with_paths(register: DataFrame) -> DataFrame:
    """Add the expected file ``name``, ``expected_path`` and ``bare_path`` (the path without the id prefix)."""
    folder = ltrim(regexp_replace(concat("folder", lit("/")), r"[\\/]+", "/"), lit("/"))
    name = concat(col("document_id").cast("string"), lit("_"), "file_name")
    path_columns = {
        "name": name,
        "expected_path": concat(folder, name),
        "bare_path": concat(folder, "file_name"),
    }
    return register.withColumns(path_columns)


def _build_finding_columns(moved: Column) -> list[Column]:
    """Build a document's finding columns from ``moved`` and the ``in_place``, ``size`` and ``lacks_id`` columns."""
    is_missing = ~col("in_place")
    extension = lower(regexp_extract("file_name", r"\.(\w+)\z", 1))
    outcomes = [
        (isnull("expected_path"), FAIL, "No folder or file name is recorded"),
        (is_missing & moved, FAIL, "The file lies in another folder"),
        (is_missing & col("lacks_id"), FAIL, "The file's name lacks the document id"),
        (is_missing, FAIL, "There is no file at the recorded path"),
        (col("size") == 0, FAIL, "The file is empty"),
        (
            extension.isin(DOWNLOAD_ONLY_EXTENSIONS),
            CHECK,
            "This type has no preview; download the file to see it",
        ),
    ]
    return [
        lit("Document").alias("area"),
        lit("document_file").alias("checklist"),
        col("document_id").cast("long").alias("record_id"),
        first_case(
            [(condition, status) for condition, status, _ in outcomes], PASS
        ).alias("status"),
        first_case(
            [(condition, message) for condition, _, message in outcomes], PASS
        ).alias("message"),
    ]
