"""Recode interest lines and quarantine those that fail validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from loadproof.functions import first_case, fold, joined_names
from loadproof.land.layout import Source, open_staging
from loadproof.land.rules import (
    COMPANY_LINE_FILTER,
    LAND_RULES,
    INVALID_COMPANY_INTEREST_TYPES,
)
from loadproof.operators.findings import filter_failures
from loadproof.operators.joins import union_all
from loadproof.operators.merge import update_where
from loadproof.sources.storage import join_path, materialize, new_scratch_path

_INTEREST_TYPE_CORRECTIONS = {
    invalid: replacement
    for invalid, _, replacement in INVALID_COMPANY_INTEREST_TYPES
    if replacement != invalid
}


def fix_company_interest_types(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a copy of the interest lines with invalid company interest types recoded as the audit recommends.

    Returns every line that failed the check. Lines with no usable replacement are left unchanged and marked 'manual'.
    """
    staging = open_staging(spark, source)
    findings_df = LAND_RULES.select("doi_interest_type").findings(
        staging, carry=["interest_type_code"]
    )
    new_code = first_case(
        (fold("interest_type_code") == invalid, replacement)
        for invalid, replacement in _INTEREST_TYPE_CORRECTIONS.items()
    )
    corrections_df = filter_failures(findings_df).select(
        col("record_id").alias("doi_id"),
        col("interest_type_code").alias("old_type_code"),
        new_code.alias("new_type_code"),
        when(new_code.isNull(), "manual").otherwise("recoded").alias("outcome"),
    )
    changes_df = materialize(corrections_df, "recodings")

    def apply_corrections(df: DataFrame) -> DataFrame:
        joined_df = df.join(
            changes_df.select("doi_id", "new_type_code"), "doi_id", "left"
        )
        return joined_df.withColumn(
            "interest_type_code", coalesce("new_type_code", "interest_type_code")
        )

    lines = staging["tract_doi"]
    fixed_df = update_where(
        lines.rows,
        lines.meets(
            COMPANY_LINE_FILTER
            | {"interest_type_code": list(_INTEREST_TYPE_CORRECTIONS)}
        ),
        apply_corrections,
    )
    staging.write_copy(
        "tract_doi", fixed_df, output or new_scratch_path(spark, "repair")
    )
    return changes_df


def quarantine_interest_lines(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Split the interest lines into ``clean`` and ``quarantine`` directories, recording the failure reasons.

    A line is quarantined if it fails a line-level check; failures of its parent tract are ignored.
    """
    staging = open_staging(spark, source)
    output = output or new_scratch_path(spark, "quarantine")
    lines_df = staging.table("tract_doi")
    findings_df = LAND_RULES.in_areas("AgreementTractDOI").findings(
        staging, carry=lines_df.columns
    )
    invalid_df = (
        filter_failures(findings_df)
        .groupBy(lines_df.columns)
        .agg(joined_names("checklist").alias("reasons"))
    )

    quarantined_df = staging.write_copy(
        "tract_doi", invalid_df, join_path(output, "quarantine")
    )
    clean_df = staging.write_copy(
        "tract_doi",
        lines_df.join(quarantined_df, "doi_id", "anti"),
        join_path(output, "clean"),
    )
    written_df = union_all(
        [
            quarantined_df.withColumn("quarantined", lit(True)),
            clean_df.withColumn("quarantined", lit(False)),
        ]
    )
    return written_df.select("doi_id", "quarantined", "reasons")
