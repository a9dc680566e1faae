"""Graph analysis with wells and agreements as nodes and cross references as edges.

An entity is identified by its type code and id. Edges are undirected, and tract ids are ignored.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, split, struct

from loadproof.functions import all_set
from loadproof.land.layout import AGREEMENT_END, Source, open_staging
from loadproof.land.rules import PRIMARY_TERM
from loadproof.operators.graph import connected_components, find_nearest_sources
from loadproof.operators.joins import lookup_join
from loadproof.sources.staging import Staging


def _encode_node_id(entity_type: Column, id_column: str) -> Column:
    """Encode an entity as the string ``<id>:<type>``, or null if either part is null."""
    return concat(col(id_column).cast("string"), lit(":"), entity_type)


def _decode_node_id() -> list[Column]:
    """Parse ``node`` into ``entity_type`` and ``entity_id``. Inverse of `_encode_node_id`."""
    parts = split("node", ":", 2)
    return [parts[1].alias("entity_type"), parts[0].cast("long").alias("entity_id")]


def _build_edges(staging: Staging) -> DataFrame:
    links = staging["cross_reference"]
    return links.rows.select(
        _encode_node_id(links.key("parent_type_code"), "parent_id").alias("src"),
        _encode_node_id(links.key("child_type_code"), "child_id").alias("dst"),
    ).dropna()


def linked_entity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group linked wells and agreements into connected components, since they must go live together.

    Each group is identified by its minimum entity, ordered by type and then id.
    """
    members = connected_components(_build_edges(open_staging(spark, source))).select(
        "component", *_decode_node_id()
    )
    min_entity = F.min(
        struct(
            col("entity_type").alias("group_type"), col("entity_id").alias("group_id")
        )
    )
    groups = members.groupBy("component").agg(
        min_entity.alias("least"), count("*").alias("group_size")
    )
    return lookup_join(members, groups, "component", "inner").select(
        "entity_type", "entity_id", "least.*", "group_size"
    )


def failure_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Return the wells and agreements reachable from an agreement with an incomplete primary term.

    Each row has the hop count to the nearest such agreement and that agreement's id.
    """
    staging = open_staging(spark, source)
    invalid_agreements = staging.table("agreement").where(~all_set(PRIMARY_TERM))
    source_nodes = invalid_agreements.select(
        _encode_node_id(lit(AGREEMENT_END), "agreement_id").alias("node"),
        col("agreement_id").alias("source"),
    )
    reachable_nodes = find_nearest_sources(_build_edges(staging), source_nodes)
    return reachable_nodes.select(
        *_decode_node_id(), "hops", col("source").alias("source_agreement_id")
    )
