"""Near-duplicate detection for embeddings using learnt binary codes, multi-index hashing and exact cosine similarity.

1. Identical vectors are deduplicated to their smallest id and a copy count.
2. Only the binary codes go into the hash tables. A vector remains a candidate in a bucket if another code there is
   within the Hamming radius, or if the bucket is too large to check cheaply.
3. The candidates' original vectors are compared tile by tile. Each tile emits a link count per vector and a single
   edge that preserves connectivity, so even a huge group is never materialised as a table of pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    struct,
    xxhash64,
)

from loadproof.llm.binary_codes import SIGNATURE_BITS, MultiIndex, fit_multi_index
from loadproof.llm.frames import find_connected_components, store
from loadproof.llm.tiles import TILE_KEYS, label_components, assign_tile_members
from loadproof.llm.vectors import (
    count_and_sample,
    normalize_rows,
    to_matrix,
    deduplicate_vectors,
)
from loadproof.operators.joins import lookup_join, hint_shuffle_join

# Maximum bucket size for which the codes are collected into a single row.
_LARGE_BUCKET_THRESHOLD = 32


def find_vector_duplicate_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = 0.995,
    sample_rows: int = 4096,
    block_rows: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return one row per id with ``n_links``, ``component_id`` (the smallest connected id) and ``kept``.

    Two vectors are linked if they are a candidate pair and their cosine similarity is at least ``threshold``.
    A pair exactly at the threshold is found with a probability of about ``recall``, and closer pairs with a higher
    one. The codes are fitted to at most ``sample_rows`` vectors, but every vector is indexed. ``block_rows`` bounds
    memory use per task.

    Vectors that are null, zero, or contain a null or non-finite element are never linked. Shorter vectors are
    zero-padded. Rows with a null id are dropped, and for duplicate ids the greatest vector is used. Other columns
    are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must lie in (0, 1], not {threshold}")
    vectors = store(
        deduplicate_vectors(embeddings, id_column, vector_column), "vectors"
    )
    distinct_vectors = (
        vectors.dropna()
        .groupBy("vector")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    distinct_vectors = store(distinct_vectors, "classes")
    row_count, sample = count_and_sample(distinct_vectors, sample_rows)
    candidates = store(
        _find_candidates(
            distinct_vectors,
            fit_multi_index(sample, row_count, threshold, recall, seed),
        ),
        "candidates",
    )

    tiles = assign_tile_members(
        candidates.withColumns({"weight": lit(1), "open": lit(True)}), block_rows
    )
    edges = store(
        _links_in_tiles(
            lookup_join(tiles, distinct_vectors, "id", "inner"),
            sample.shape[1],
            threshold,
        ),
        "links",
    )
    link_counts = edges.groupBy(col("src").alias("id")).agg(
        F.sum("links").alias("links")
    )
    link_counts = lookup_join(
        link_counts, find_connected_components(edges.where("src != dst")), "id"
    )
    vector_components = lookup_join(distinct_vectors, link_counts, "id").selectExpr(
        "vector",
        "copies - 1 + ifnull(links, 0) AS links",
        "ifnull(component_id, id) AS leader",
    )
    component_id = coalesce("leader", "id")
    return lookup_join(vectors, vector_components, "vector").select(
        col("id").alias(id_column),
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
    )


def _find_candidates(vectors: DataFrame, index: MultiIndex) -> DataFrame:
    """Return each ``bucket`` and ``id`` that may have a match in that bucket, with the bucket's ``pivot``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = index.encode(to_matrix(batch["vector"], len(index.centre)))
            list_arrays = [
                pa.ListArray.from_arrays(np.arange(len(m) + 1) * m.shape[1], m.ravel())
                for m in encoded
            ]
            yield pa.record_batch(
                [batch["id"], *list_arrays], names=["id", "code", "buckets"]
            )

    codes = store(
        vectors.mapInArrow(
            encode_batches, "id long, code array<long>, buckets array<long>"
        ),
        "codes",
    )
    entries = hint_shuffle_join(
        codes.select("id", "code", explode("buckets").alias("bucket"))
    )
    buckets = entries.groupBy("bucket").agg(
        min_by("id", xxhash64("id")).alias("pivot"), count("*").alias("n")
    )
    large_bucket_entries = lookup_join(
        entries, buckets.where(col("n") > _LARGE_BUCKET_THRESHOLD), "bucket", "inner"
    )
    small_bucket_entries = lookup_join(
        entries,
        buckets.where(col("n").between(2, _LARGE_BUCKET_THRESHOLD)),
        "bucket",
        "inner",
    )

    distance_expr = " + ".join(
        f"bit_count(a.code[{word}] ^ b.code[{word}])"
        for word in range(SIGNATURE_BITS // 64)
    )
    matches_expr = f"filter(entries, a -> exists(entries, b -> a.id != b.id AND {distance_expr} <= {index.radius}))"
    small_buckets = small_bucket_entries.groupBy("bucket", "pivot").agg(
        collect_list(struct("id", "code")).alias("entries")
    )
    return small_buckets.selectExpr(
        "bucket", "pivot", f"explode({matches_expr}.id) AS id"
    ).union(large_bucket_entries.select("bucket", "pivot", "id"))


def _links_in_tiles(tiles: DataFrame, dimension: int, threshold: float) -> DataFrame:
    """For each linked vector ``src`` in a tile, return its neighbour count and a ``dst`` in the same component."""

    def compare_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        blocks = tile["block"].to_numpy()
        unit_vectors = normalize_rows(to_matrix(tile["vector"], dimension))[0]
        adjacency = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
        if key[0] != key[1]:
            # Pairs within a block are counted in that block's diagonal tile.
            adjacency &= blocks[:, None] != blocks
        adjacency = adjacency | adjacency.T
        link_counts = adjacency @ tile["copies"].to_numpy()
        return pa.table(
            {"src": ids, "dst": ids[label_components(adjacency)], "links": link_counts}
        ).filter(link_counts > 0)

    return tiles.groupBy(TILE_KEYS).applyInArrow(
        compare_tile, "src long, dst long, links long"
    )
