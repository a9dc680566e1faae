"""Connected components and nearest sources in graphs with high-degree nodes and long chains.

Propagating labels one hop per Spark job takes as many jobs as the longest chain has edges. Instead, the
edges are range-partitioned into blocks of bounded size, each task solves its block locally, and Spark
joins and aggregates the per-block results. A high-degree node's edges span as many blocks as needed.
Every step is materialized in the shared folder, so lineage stays short and losing an executor only
loses its running tasks.

Edges are undirected, with the non-null columns ``src`` and ``dst``; nodes are longs or strings.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from loadproof.operators.graph_blocks import connect_block, relax_block
from loadproof.operators.joins import lookup_join
from loadproof.sources.storage import materialize, new_scratch_path, write_table

BLOCK_EDGES = 500_000

# Minimum number of initial blocks, regardless of graph size.
MIN_BLOCKS = 8


class _MaterializedEdges(NamedTuple):
    """Materialized, deduplicated edges, with the number of blocks required (``filled``) and to use (``blocks``)."""

    rows: DataFrame
    filled: int
    blocks: int

    @property
    def node_type(self) -> str:
        return dict(self.rows.dtypes)["src"]


def connected_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by an arbitrary member node."""
    return _contract(_stored(edges, block_edges, MIN_BLOCKS), block_edges).select(
        "node", "component"
    )


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the distance in ``hops``.

    ``sources`` has a unique ``node``, which need not have edges, and a long ``source``; ties go to the lowest
    source. One iteration solves every component that fits in a block. More are needed only where a
    shortest path crosses a block boundary, and each iteration writes only the labels that it improved.
    """
    graph = _stored(edges, block_edges, MIN_BLOCKS)
    arcs = materialize(_partition_edges(graph, block_edges), "arcs")
    members = materialize(arcs.selectExpr("block", "src AS node").distinct(), "members")
    initial_labels = sources.select("node", lit(0).alias("hops"), "source")
    improved = initial_labels.withColumn("found_in", lit(None).cast("int"))
    label_paths = []
    while True:
        # Send each improved label to every block containing its node. Mark it as new except in the block that found it.
        updated_at = when(~col("found_in").eqNullSafe(col("block")), len(label_paths))
        updates = (
            lookup_join(members, improved, "node", "inner")
            .withColumn("news_at", updated_at)
            .drop("found_in")
        )
        label_paths.append(new_scratch_path(edges.sparkSession, "labels"))
        updates = write_table(updates.sortWithinPartitions("block"), label_paths[-1])
        history = edges.sparkSession.read.schema(updates.schema).parquet(*label_paths)
        # Collects only one id per task of the next iteration. Filtering on the ids also skips inactive blocks' files.
        active_blocks = [
            row.block
            for row in updates.where("news_at IS NOT NULL")
            .select("block")
            .distinct()
            .collect()
        ]
        if not active_blocks:
            return _min_label_per_node(
                history.select(initial_labels.columns).unionByName(initial_labels)
            )
        in_active_block = col("block").isin(active_blocks)
        labels = history.where(in_active_block).withColumn(
            "news", col("news_at").eqNullSafe(len(label_paths) - 1)
        )
        blocks = (
            arcs.where(in_active_block)
            .groupBy("block")
            .cogroup(labels.groupBy("block"))
        )
        improved = _min_label_per_node(
            blocks.applyInPandas(
                relax_block,
                f"node {graph.node_type}, hops int, source bigint, found_in int",
            )
        )


def _min_label_per_node(labels: DataFrame) -> DataFrame:
    """Return the minimum label for each node, comparing the remaining columns in order."""
    min_label = F.min(struct(*labels.drop("node").columns))
    return labels.groupBy("node").agg(min_label.alias("best")).select("node", "best.*")


def _stored(
    edges: DataFrame, block_edges: int, min_blocks: int = 1
) -> _MaterializedEdges:
    normalized = edges.selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
    distinct_edges = materialize(normalized.distinct(), "edges")
    required_blocks = max(1, math.ceil(distinct_edges.count() / block_edges))
    return _MaterializedEdges(
        distinct_edges, required_blocks, max(required_blocks, min_blocks)
    )


def _contract(graph: _MaterializedEdges, block_edges: int, level: int = 0) -> DataFrame:
    """Return each ``node`` with its ``component`` and a ``path`` sort key that keeps neighbours close together.

    Every node is merged into the lowest-ranked node reachable within a single block, which ranks no higher
    than any of its neighbours. Ranks are rehashed at each level, so this shrinks any graph by a constant
    factor (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). The merged
    clusters become the nodes of the next level, until the remaining edges fit in one block.
    A path lists the node's depth-first position at each level.
    """
    ranks = {
        f"{endpoint}_rank": xxhash64(lit(level), endpoint)
        for endpoint in ("src", "dst")
    }
    ranked = graph.rows.withColumns(ranks)
    blocks = (
        ranked.repartitionByRange(graph.blocks, "src", "dst")
        if graph.blocks > 1
        else ranked.coalesce(1)
    )
    visited = blocks.mapInPandas(
        connect_block, f"node {graph.node_type}, root {graph.node_type}, rank bigint"
    )
    roots = materialize(
        visited.withColumn("place", monotonically_increasing_id()), "roots"
    )
    if graph.blocks == 1:
        return roots.selectExpr("node", "root AS component", "array(place) AS path")

    min_roots = roots.groupBy("node").agg(
        F.min(struct("rank", "root", "place")).alias("lowest")
    )
    # A level has at most two nodes per edge, so one file per block is enough for its node tables.
    leaders = min_roots.selectExpr("node", "lowest.root AS leader", "lowest.place")
    leaders = materialize(leaders.coalesce(graph.blocks), "leaders")
    # The next level's edges connect each root's leader to the leaders of the nodes under that root.
    to_roots = (
        lookup_join(roots, leaders, "node", "inner")
        .selectExpr("leader AS src", "root AS node")
        .distinct()
    )
    next_edges = (
        lookup_join(to_roots, leaders, "node", "inner")
        .selectExpr("src", "leader AS dst")
        .where("src != dst")
    )
    next_level = _contract(_stored(next_edges, block_edges), block_edges, level + 1)
    merged = lookup_join(
        leaders, next_level.withColumnRenamed("node", "leader"), "leader"
    ).selectExpr(
        "node",
        "ifnull(component, leader) AS component",
        "array_append(ifnull(path, array()), place) AS path",
    )
    return materialize(merged.coalesce(graph.blocks), "components")


def _partition_edges(graph: _MaterializedEdges, block_edges: int) -> DataFrame:
    """Return both directions of every edge, each assigned to a ``block``.

    A component that fits in a block is not split. A larger one is split in ``path`` order, which keeps long
    chain segments together. Each split can add iterations, so its blocks are filled to capacity.
    """
    arcs = graph.rows.where("src != dst").selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)"
    )
    labelled = lookup_join(
        arcs,
        _contract(graph, block_edges).withColumnRenamed("node", "src"),
        "src",
        "inner",
    )
    oversized = labelled.groupBy("component").count().where(col("count") > block_edges)
    split_key = when(isnotnull("count"), struct("path", "dst"))
    partitioned = lookup_join(labelled, oversized, "component").repartitionByRange(
        graph.blocks, "component", split_key
    )
    partitions_per_block = f"if(count IS NULL, 1, {graph.blocks // graph.filled})"
    block_expr = (
        f"spark_partition_id() - spark_partition_id() % {partitions_per_block} AS block"
    )
    return partitioned.selectExpr("src", "dst", block_expr)
