"""Near-duplicate detection using similarity sketches, LSH banding and exact verification.

1. Documents with identical shingle sets are deduplicated to their smallest id, so exact duplicates add no more work.
2. Each band of a sketch is hashed to a bucket. Documents that share a bucket are candidates.
3. Every member of a bucket is verified against one pivot, which connects a group of any size in linear time.
4. If a bucket still has multiple components, the members outside the largest one are verified against all
   the others, tile by tile. Every candidate pair is therefore either verified or already connected.

Shingle sets are only materialised or shuffled for documents that share a bucket.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    max_by,
    min_by,
    size,
    struct,
    xxhash64,
)

from loadproof.llm.arrays import flatten_list_array
from loadproof.llm.frames import (
    annotate,
    find_connected_components,
    store,
    select_id_and_text,
)
from loadproof.llm.shingles import (
    hash_bands,
    intersection_sizes,
    build_shingle_sets,
    sketch_sets,
)
from loadproof.llm.tiles import TILE_KEYS, label_components, assign_tile_members
from loadproof.operators.graph import connected_components
from loadproof.operators.joins import lookup_join, hint_shuffle_join

Counts = TypeVar("Counts", Column, np.ndarray)

# A document uses one unit of block capacity per this many shingles.
_SHINGLES_PER_WEIGHT_UNIT = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair whose Jaccard similarity is exactly ``threshold`` shares no bucket with probability ``miss_rate``.
    The false negative rate is much lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_width: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(f"the threshold must lie in (0, 1], not {self.threshold}")

    @property
    def bands(self) -> int:
        band_miss_rate = 1 - self.threshold**self.band_width
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    def reached(self, intersection_size: Counts, union_size: Counts) -> Counts:
        """Return whether ``intersection_size / union_size`` meets the threshold, using exact integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return intersection_size * ratio.denominator >= union_size * ratio.numerator


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_texts: int = 500,
) -> DataFrame:
    """Return one row per id with ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept``.

    Null or blank texts have no shingles and never match. Rows without an id are dropped. For duplicate ids,
    one text is chosen deterministically. Long texts are not truncated, other columns are ignored, and empty
    input produces empty output. ``block_texts`` limits memory per task without affecting the result.
    """
    texts = select_id_and_text(documents, id_column, text_column)
    sketches = store(_compute_sketches(texts, similarity), "sketches")
    by_fingerprint = sketches.where("n_shingles > 0").groupBy("fingerprint")
    members = store(
        _find_candidate_buckets(
            by_fingerprint.agg(F.min("id").alias("id"), first("bands").alias("bands"))
        ),
        "buckets",
    )
    candidates = lookup_join(texts, members.select("id").distinct(), "id", "semi")
    shingle_sets = store(_compute_shingle_sets(candidates, similarity), "shingles")

    links = store(_match_to_pivots(members, shingle_sets, similarity), "links")
    unresolved = store(_find_unresolved_members(members, links), "unsettled")
    viable = store(
        lookup_join(
            unresolved,
            _prune_candidates(unresolved, shingle_sets, similarity),
            "id",
            "inner",
        ),
        "viable",
    )
    tiles = lookup_join(
        assign_tile_members(viable, block_texts), shingle_sets, "id", "inner"
    )
    components = find_connected_components(
        links.union(_links_in_tiles(tiles, similarity))
    )

    canonical_ids = lookup_join(
        by_fingerprint.agg(F.min("id").alias("id")), components, "id"
    )
    canonical_ids = canonical_ids.select(
        "fingerprint", coalesce("component_id", "id").alias("leader")
    )
    component_id = coalesce("leader", "id")
    return lookup_join(sketches, canonical_ids, "fingerprint").select(
        col("id").alias(id_column),
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one unchanged row per group from `find_near_duplicate_groups`: the first by id, then by text."""
    canonical_ids = find_near_duplicate_groups(
        documents, similarity, id_column, text_column
    ).where("kept")
    rows = documents.select(col(id_column).alias("id"), struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(col("row")[text_column])
    )
    canonical_rows = rows.join(
        canonical_ids.select(col(id_column).alias("id")), "id", "semi"
    )
    return (
        canonical_rows.withColumn("copy", row_number).where("copy = 1").select("row.*")
    )


def _deduplicate_by_id(rows: DataFrame, *columns: str) -> DataFrame:
    deduplicated = rows.groupBy("id").agg(
        max_by(struct(*columns), "fingerprint").alias("chosen")
    )
    return deduplicated.select("id", "chosen.*")


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_chunk(chunk: pa.Array) -> list:
        shingle_sets = build_shingle_sets(chunk, similarity.shingle_words)
        band_hashes = hash_bands(
            sketch_sets(shingle_sets, similarity.bands * similarity.band_width),
            similarity.band_width,
        )
        return [
            shingle_sets.fingerprints(),
            shingle_sets.sizes,
            pa.FixedSizeListArray.from_arrays(band_hashes.ravel(), similarity.bands),
        ]

    sketches = annotate(
        texts,
        "text",
        "fingerprint binary, n_shingles long, bands array<long>",
        sketch_chunk,
    )
    return _deduplicate_by_id(sketches, "fingerprint", "n_shingles", "bands")


def _compute_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def shingle_chunk(chunk: pa.Array) -> list:
        shingle_sets = build_shingle_sets(chunk, similarity.shingle_words)
        return [
            shingle_sets.fingerprints(),
            pa.LargeListArray.from_arrays(
                shingle_sets.offsets, shingle_sets.elements.view(np.int64)
            ),
        ]

    return _deduplicate_by_id(
        annotate(
            texts, "text", "fingerprint binary, shingles array<long>", shingle_chunk
        ),
        "shingles",
    )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return each ``id`` in each multi-member ``bucket``, with a ``pivot`` that overlapping buckets tend to share."""
    members = hint_shuffle_join(sketches.select("id", explode("bands").alias("bucket")))
    buckets = members.groupBy("bucket").agg(
        min_by("id", xxhash64("id")).alias("pivot"), count("*").alias("n")
    )
    return lookup_join(members, buckets.where("n > 1").drop("n"), "bucket", "inner")


def _match_to_pivots(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pairs = (
        members.where("id != pivot").selectExpr("id AS src", "pivot AS dst").distinct()
    )
    pairs = lookup_join(
        lookup_join(pairs, shingle_sets.toDF("dst", "theirs"), "dst", "inner"),
        shingle_sets.toDF("src", "own"),
        "src",
        "inner",
    )
    intersection_size = size(array_intersect("own", "theirs")).cast("long")
    return pairs.where(
        similarity.reached(
            intersection_size, size("own") - intersection_size + size("theirs")
        )
    ).select("src", "dst")


def _find_unresolved_members(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return non-pivot members of buckets with multiple components, flagging those outside the largest as ``open``."""
    components = connected_components(links).withColumnRenamed("node", "id")
    non_pivots = lookup_join(members.where("id != pivot"), components, "id").withColumn(
        "component", coalesce("component", "id")
    )
    component_sizes = (
        non_pivots.groupBy("bucket", "component").count().groupBy("bucket")
    )
    unresolved_buckets = component_sizes.agg(
        F.max(struct("count", "component")).alias("largest"), count("*").alias("n")
    ).where("n > 1")
    return lookup_join(non_pivots, unresolved_buckets, "bucket", "inner").selectExpr(
        "bucket", "id", "pivot", "component != largest.component AS open"
    )


def _prune_candidates(
    unresolved: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``id`` and ``weight`` of unresolved documents that could still meet the similarity threshold.

    A document is pruned if too many of its shingles occur in no other. This filter has no false negatives, and
    empties buckets that are large only because of shared boilerplate.
    """
    unresolved_sets = lookup_join(
        shingle_sets, unresolved.select("id").distinct(), "id", "semi"
    )
    by_shingle = unresolved_sets.select(
        "id", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    singleton_counts = (
        by_shingle.agg(F.min("id").alias("id"), count("*").alias("n"))
        .where("n = 1")
        .groupBy("id")
        .count()
    )
    shingle_counts = lookup_join(
        shingle_sets.select("id", size("shingles").cast("long").alias("size")),
        singleton_counts,
        "id",
    ).fillna({"count": 0})
    viable = shingle_counts.where(
        similarity.reached(col("size") - col("count"), col("size"))
    )
    return viable.select(
        "id", ceil(col("size") / _SHINGLES_PER_WEIGHT_UNIT).alias("weight")
    )


def _links_in_tiles(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return a spanning forest of each tile's near-duplicate groups, with at most one outgoing edge per document."""

    def find_tile_links(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        elements, sizes = flatten_list_array(tile["shingles"])
        intersections = intersection_sizes(elements, sizes)
        roots = ids[
            label_components(
                similarity.reached(
                    intersections, sizes[:, None] - intersections + sizes
                )
            )
        ]
        return pa.table({"src": ids[roots != ids], "dst": roots[roots != ids]})

    return (
        tiles.select(*TILE_KEYS, "id", "shingles")
        .groupBy(TILE_KEYS)
        .applyInArrow(find_tile_links, "src long, dst long")
    )
