"""Maximum inner product search with one-bit quantisation (Gao and Long, "RaBitQ", 2024).

Each vector's residual from the centre is randomly rotated and quantised to its signs. Two scalars turn the
inner product of those signs with a query into an unbiased estimate and an error bound. Only vectors whose
upper bound reaches the current top scores are rescored exactly.

The index and queries are partitioned into blocks. Each task searches one index block for one query block,
so neither side has to fit in the memory of a single process.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from loadproof.llm.frames import store
from loadproof.llm.vectors import (
    count_and_sample,
    normalize_rows,
    to_matrix,
    nearest_orthonormal_matrix,
    deduplicate_vectors,
)
from loadproof.llm.words import to_byte_buffer
from loadproof.operators.joins import repartition_by_hash

# Number of queries per batch when estimating inner products.
_QUERY_BATCH_SIZE = 128

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Quantiser:
    """One-bit quantiser defined by a centre and a random rotation into a space with one dimension per bit."""

    centre: np.ndarray
    rotation: np.ndarray

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the packed sign bits, and the scale and standard error of their estimates for a unit-norm query."""
        n_bits = self.rotation.shape[1]
        unit_residuals, distances = normalize_rows(vectors - self.centre)
        rotated = unit_residuals @ self.rotation
        # Cosine similarity between each residual and its code.
        cosine = np.where(
            distances > 0, np.abs(rotated).sum(axis=1) / math.sqrt(n_bits), 1
        ).clip(max=1)
        scale = distances / cosine / math.sqrt(n_bits)
        error = distances / cosine * np.sqrt((1 - cosine**2) / (n_bits - 1))
        return np.packbits(rotated > 0, axis=1), scale, error

    def estimates(
        self, codes: np.ndarray, scale: np.ndarray, queries: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each unit-norm query's estimated inner products with all encoded vectors."""
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            yield from (
                (batch @ self.rotation).astype(np.float32) @ signs.T
            ) * scale + (batch @ self.centre)[:, None]


class OneBitIndex(NamedTuple):
    """A materialised index of ``size`` entries with columns ``id``, ``vector``, ``code``, ``scale`` and ``error``."""

    quantiser: Quantiser
    entries: DataFrame
    size: int


def build_index(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    min_bits: int = 256,
    sample_rows: int = 4096,
    seed: int = 0,
) -> OneBitIndex:
    """Index all valid vectors. Only the centre is fitted, as the median of at most ``sample_rows`` vectors.

    Codes have one bit per dimension, and at least ``min_bits``. Vectors that are null, zero, or contain a null or
    non-finite component are dropped, as are rows without an id. Shorter vectors are treated as zero-padded.
    For duplicate ids, the greatest vector is kept. Other columns are ignored, and empty input produces an
    empty index.
    """
    vectors = store(
        deduplicate_vectors(embeddings, id_column, vector_column).dropna(), "vectors"
    )
    size, sample = count_and_sample(vectors, sample_rows)
    dimension = sample.shape[1]
    n_bits = 64 * math.ceil(max(dimension, min_bits) / 64)
    rotation = nearest_orthonormal_matrix(
        np.random.default_rng(seed).normal(size=(dimension, n_bits))
    )
    quantiser = Quantiser(
        np.median(sample, axis=0) if len(sample) else np.zeros(dimension), rotation
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, scale, error = quantiser.encode(
                to_matrix(batch["vector"], dimension)
            )
            packed = pa.array(list(map(bytes, codes)), pa.binary())
            yield pa.record_batch(
                [*batch.columns, packed, scale, error], names=schema.names
            )

    schema = StructType(
        [
            *vectors.schema,
            *StructType.fromDDL("code binary, scale double, error double"),
        ]
    )
    return OneBitIndex(
        quantiser, store(vectors.mapInArrow(encode_batches, schema), "index"), size
    )


def nearest_neighbours(
    index: OneBitIndex,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    confidence: float = 3.0,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return the approximate top ``k`` entries by inner product for each ``query_id``, or all if there are fewer.

    Each result has a 1-based ``rank``, its id, and the exact ``score``; ties go to the smaller id. An entry is pruned
    only if its estimate is ``confidence`` standard errors below the cutoff, so at 3 a true neighbour is missed at
    most about 0.1% of the time. Invalid, short and duplicate queries are handled like rows in `build_index`.
    """
    valid_queries = store(
        deduplicate_vectors(queries, id_column, vector_column).dropna(), "queries"
    )
    block_counts = {
        "index_block": index.size // block_rows + 1,
        "query_block": valid_queries.count() // block_rows + 1,
    }
    quantiser = index.quantiser

    def partition_and_replicate(
        df: DataFrame, block_column: str, other_column: str
    ) -> DataFrame:
        with_block = df.withColumn(
            block_column,
            pmod(xxhash64("id"), lit(block_counts[block_column])).cast("int"),
        )
        replicated = repartition_by_hash(with_block, "id").withColumn(
            other_column,
            explode(expr(f"sequence(0, {block_counts[other_column] - 1})")),
        )
        return repartition_by_hash(replicated, *block_counts)

    def search_tile(entries: pa.Table, block_queries: pa.Table) -> pa.Table:
        batches = _search_block(
            quantiser, entries, block_queries, k, skip_own_id, confidence
        )
        return pa.Table.from_batches(
            batches if entries and block_queries else [], _RESULT_SCHEMA
        ).combine_chunks()

    tiles = partition_and_replicate(
        index.entries, "index_block", "query_block"
    ).groupBy(*block_counts)
    tiles = tiles.cogroup(
        partition_and_replicate(valid_queries, "query_block", "index_block").groupBy(
            *block_counts
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked = tiles.applyInArrow(
        search_tile, "query_id long, id long, score double"
    ).withColumn("rank", rank)
    return ranked.where(col("rank") <= k).select(
        "query_id", "rank", col("id").alias(id_column), "score"
    )


def _search_block(
    quantiser: Quantiser,
    entries: pa.Table,
    queries: pa.Table,
    k: int,
    skip_own_id: bool,
    confidence: float,
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` entries of one index block for each query."""
    ids = entries["id"].to_numpy()
    margins = confidence * entries["error"].to_numpy()
    codes = to_byte_buffer(entries["code"].combine_chunks())[0].reshape(len(ids), -1)
    vectors, query_vectors = (
        to_matrix(table["vector"], len(quantiser.centre))
        for table in (entries, queries)
    )
    unit_queries, norms = normalize_rows(query_vectors)
    estimates = quantiser.estimates(codes, entries["scale"].to_numpy(), unit_queries)

    for query_id, query, norm, estimate in zip(
        queries["id"].to_numpy(), query_vectors, norms, estimates
    ):
        is_eligible = (ids != query_id) | (not skip_own_id)
        # The exact scores of the shortlisted entries set the cutoff that the other entries' upper bounds must reach.
        shortlist = np.argpartition(-estimate, min(2 * k, len(ids) - 1))[: 2 * k + 1]
        shortlist = shortlist[is_eligible[shortlist]]
        cutoff = np.sort((vectors[shortlist] * query).sum(axis=1))[-k:].min(
            initial=np.inf
        )
        is_candidate = (estimate + margins) * norm >= min(
            cutoff * (1 - 1e-9), cutoff * (1 + 1e-9)
        )
        is_candidate[shortlist] = True
        candidates = np.flatnonzero(is_candidate & is_eligible)
        # A row-wise sum gives identical vectors identical scores, which a matrix product does not guarantee.
        scores = (vectors[candidates] * query).sum(axis=1)
        top_k = np.lexsort((ids[candidates], -scores))[:k]
        yield pa.record_batch(
            [np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k]],
            _RESULT_SCHEMA,
        )
