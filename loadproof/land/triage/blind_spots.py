"""Detect defects that the audit checks skip or silently pass."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exists,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from loadproof.functions import first_case
from loadproof.land.layout import LINKED_TABLES, RECORD_TABLES, Source, open_staging
from loadproof.land.rules import COMPANY_LINE_FILTER
from loadproof.operators.joins import lookup_join, union_all
from loadproof.operators.relation_checks import join_aggregates
from loadproof.session import map_parallel
from loadproof.sources.staging import Staging

# (child table, parent table) pairs. The foreign key has the same name as the parent's id column.
CHILD_PARENT_TABLES = [
    ("agreement_tract", "agreement"),
    ("provision", "agreement"),
    ("agreement_tract", "land_area"),
    ("asset", "land_area"),
    ("tract_doi", "agreement_tract"),
    ("payee", "provision"),
    ("asset_tract", "asset"),
]


def orphan_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return records whose foreign key is null ('unset') or has no match in the direct parent table ('absent')."""
    staging = open_staging(spark, source)

    def find_orphans(table_pair: tuple[str, str]) -> DataFrame:
        child_table, parent_table = table_pair
        key = RECORD_TABLES[parent_table]
        return lookup_join(
            staging.table(child_table),
            staging.table(parent_table).select(key),
            key,
            "anti",
        ).select(
            lit(child_table).alias("table_name"),
            lit(key).alias("column_name"),
            col(RECORD_TABLES[child_table]).alias("record_id"),
            col(key).alias("parent_id"),
            when(isnull(key), "unset").otherwise("absent").alias("reason"),
        )

    return union_all(map_parallel(spark, find_orphans, CHILD_PARENT_TABLES))


def dangling_links(spark: SparkSession, source: Source) -> DataFrame:
    """Return cross reference endpoints that match no agreement, well or tract and so cannot be displayed."""
    staging = open_staging(spark, source)
    links = staging["cross_reference"]
    endpoint_structs = [
        struct(
            lit(side).alias("side"),
            links.key(f"{side}_type_code").alias("type"),
            col(f"{side}_id").alias("id"),
            nullif(f"{side}_tract_id", lit(0)).alias("tract_id"),
        )
        for side in ("parent", "child")
    ]
    entity_dfs, tract_dfs = [], []
    for type_code, (table, tract_table) in LINKED_TABLES.items():
        entity_keys = [
            lit(type_code).alias("type"),
            col(RECORD_TABLES[table]).alias("id"),
        ]
        entity_dfs.append(staging.table(table).select(*entity_keys))
        tract_dfs.append(
            staging.table(tract_table).select(
                *entity_keys, col(RECORD_TABLES[tract_table]).alias("tract_id")
            )
        )

    endpoints = links.rows.select(
        "cross_reference_id", inline(array(*endpoint_structs))
    )
    endpoints = lookup_join(
        endpoints,
        union_all(entity_dfs).withColumn("has_entity", lit(True)),
        ["type", "id"],
    )
    endpoints = lookup_join(
        endpoints,
        union_all(tract_dfs).withColumn("has_tract", lit(True)),
        ["type", "id", "tract_id"],
    )
    problem = first_case(
        [
            (isnull("type") | ~col("type").isin(list(LINKED_TABLES)), "unknown_type"),
            (isnull("has_entity"), "missing_entity"),
            (isnull("has_tract") & isnotnull("tract_id"), "missing_tract"),
        ]
    )
    return endpoints.select(
        "cross_reference_id", "side", problem.alias("problem")
    ).where("problem IS NOT NULL")


def unenforced_checklist_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Return records that violate any of four checklist requirements that no audit check enforces."""
    staging = open_staging(spark, source)
    violation_queries = {
        "well_has_tract": _find_wells_without_tracts,
        "payee_owner_active": _find_payees_of_inactive_owners,
        "bill_to_has_number": _find_provisions_missing_bill_to_number,
        "producing_tract_has_gwi": _find_producing_tracts_without_gwi,
    }

    def find_violations(rule: str) -> DataFrame:
        return (
            violation_queries[rule](staging)
            .toDF("record_id")
            .select(lit(rule).alias("rule_name"), "record_id")
        )

    return union_all(map_parallel(spark, find_violations, violation_queries))


def _find_wells_without_tracts(staging: Staging) -> DataFrame:
    wells_with_tracts = staging.table("asset_tract").select("asset_id").distinct()
    return (
        staging.table("asset")
        .select("asset_id")
        .join(wells_with_tracts, "asset_id", "anti")
    )


def _find_payees_of_inactive_owners(staging: Staging) -> DataFrame:
    aggregates = {"active_owners": count_if(col("active_flag") == 1)}
    payees = join_aggregates(
        staging["payee"], staging["land_owner"], "owner_number", aggregates, "inner"
    )
    return payees.where("active_owners = 0").select("payee_id")


def _find_provisions_missing_bill_to_number(staging: Staging) -> DataFrame:
    has_missing_number = exists(
        "bill_tos",
        lambda bill_to: bill_to.isNotNull() & bill_to["bill_to_number"].isNull(),
    )
    return staging.table("provision").where(has_missing_number).select("provision_id")


def _find_producing_tracts_without_gwi(staging: Staging) -> DataFrame:
    statuses = staging["tract_status"].only({"tract_status_category_code": "PR"})
    aggregates = {"listed": count("*")}
    producing_tracts = join_aggregates(
        staging["agreement_tract"], statuses, "tract_status_code", aggregates, "inner"
    )
    working_interests = staging["tract_doi"].only(
        COMPANY_LINE_FILTER | {"interest_type_code": "GWI"}
    )
    tracts_with_gwi = working_interests.rows.select("agreement_tract_id").distinct()
    return producing_tracts.select("agreement_tract_id").join(
        tracts_with_gwi, "agreement_tract_id", "anti"
    )
