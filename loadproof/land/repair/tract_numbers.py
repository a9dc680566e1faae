"""Repair tract numbers corrupted by spreadsheet formatting or data entry errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, transform, when

from loadproof.functions import is_digits, restored_digits
from loadproof.land.layout import Source, open_staging
from loadproof.land.rules import TRACT_NUMBER_DIGITS
from loadproof.operators.joins import union_all
from loadproof.sources.storage import new_scratch_path

_AREA_BY_TABLE = {
    "agreement_tract": "AgreementTract",
    "asset_tract": "AssetTract",
    "area_tract": "AreaTract",
}


def _repair_tract_number(tract_number: Column) -> Column:
    restored_number = when(
        ~is_digits(tract_number, TRACT_NUMBER_DIGITS),
        restored_digits(tract_number, TRACT_NUMBER_DIGITS),
    )
    return coalesce(restored_number, tract_number)


def fix_tract_numbers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write copies of the three tables containing tracts, with malformed tract numbers normalized to four digits.

    Returns every tract whose number failed validation. A value that is not unambiguously a whole number of at
    most four digits is left unchanged and marked 'manual'.
    """
    staging = open_staging(spark, source)
    tract_number = col("tract_number")
    unit_tracts = transform(
        "tracts",
        lambda tract: tract.withField(
            "tract_number", _repair_tract_number(tract["tract_number"])
        ),
    )
    fixed_tables = {
        "agreement_tract": staging.table("agreement_tract").withColumn(
            "tract_number", _repair_tract_number(tract_number)
        ),
        "asset_tract": staging.table("asset_tract").withColumn(
            "tract_number", _repair_tract_number(tract_number)
        ),
        "land_area": staging.table("land_area").withColumn("tracts", unit_tracts),
    }
    staging.write_copies(fixed_tables, output or new_scratch_path(spark, "repair"))

    tracts_df = union_all(
        staging[name].rows.select(
            lit(area).alias("area"),
            staging[name].record_id.alias("record_id"),
            tract_number,
        )
        for name, area in _AREA_BY_TABLE.items()
    )
    restored_number = restored_digits(tract_number, TRACT_NUMBER_DIGITS)
    return tracts_df.where(~is_digits(tract_number, TRACT_NUMBER_DIGITS)).select(
        "area",
        "record_id",
        tract_number.alias("old_number"),
        restored_number.alias("new_number"),
        when(restored_number.isNull(), "manual").otherwise("restored").alias("outcome"),
    )
