"""Compare the members of hash buckets pairwise without materialising a row per pair.

Each item is assigned to one block of bounded weight, along with items that share its buckets. Two blocks that
co-occur in a bucket form a tile, which one task compares as a matrix. A small group of similar items forms a
single tile regardless of how many buckets it occupies; a large group is split across as many tiles as needed.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, bool_or, ceil, col, min_by, pmod, xxhash64

from loadproof.llm.frames import store
from loadproof.operators.joins import lookup_join, pair_up

TILE_KEYS = ["low_block", "high_block"]


def assign_tile_members(members: DataFrame, block_weight: int) -> DataFrame:
    """Return one row per tile and item, with the `TILE_KEYS` columns and the item's ``id`` and ``block``.

    ``members`` must be materialised, with one row per ``bucket`` and ``id``. Each row has the item's ``weight``,
    a ``pivot`` that is constant within the bucket, and an ``open`` flag. Two members of a bucket both appear in
    the tile for their pair of blocks if either is open in that bucket.
    """
    item_groups = members.groupBy("id").agg(
        min_by("pivot", xxhash64("pivot")).alias("home"), F.max("weight").alias("w")
    )
    block_counts = item_groups.groupBy("home").agg(
        ceil(F.sum("w") / block_weight).alias("parts")
    )
    block_id = xxhash64("home", pmod(F.hash("id"), "parts"))
    item_blocks = lookup_join(item_groups, block_counts, "home", "inner").select(
        "id", block_id.alias("block")
    )
    assignments = store(
        lookup_join(members.select("bucket", "id", "open"), item_blocks, "id", "inner"),
        "placed",
    )
    assignments = store(_merge_equivalent_buckets(assignments), "placed")

    # Join open members to every block in their bucket, and other members only to blocks with an open member.
    open_flags_expr = "explode(if(holds_open, array(true, false), array(true))) AS open"
    target_blocks = _get_bucket_blocks(assignments).selectExpr(
        "bucket", "host", open_flags_expr
    )
    member_block_pairs = pair_up(assignments, target_blocks, ["bucket", "open"])
    return member_block_pairs.selectExpr(
        "least(block, host) AS low_block",
        "greatest(block, host) AS high_block",
        "id",
        "block",
    ).distinct()


def _get_bucket_blocks(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("bucket", col("block").alias("host")).agg(
        bool_or("open").alias("holds_open")
    )


def _merge_equivalent_buckets(assignments: DataFrame) -> DataFrame:
    """Merge buckets with the same blocks, as is typical of large groups, since they yield the same tiles."""
    signatures = (
        _get_bucket_blocks(assignments)
        .groupBy("bucket")
        .agg(bit_xor(xxhash64("host", "holds_open")).alias("kind"))
    )
    return (
        lookup_join(assignments, signatures, "bucket", "inner")
        .selectExpr("kind AS bucket", "id", "open", "block")
        .distinct()
    )


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its connected component."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
