"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadproof.llm.words import iter_chunk_slices
from loadproof.operators.graph import connected_components
from loadproof.operators.joins import lookup_join
from loadproof.session import default_settings
from loadproof.sources.storage import join_path, new_scratch_path, write_table

_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def store(rows: DataFrame, purpose: str, folder: str | None = None) -> DataFrame:
    """Write a compressed table to a shared folder (a new one by default) and let Spark clean up its shuffle files."""
    spark = rows.sparkSession
    with default_settings(spark, _WRITE_CONF):
        return write_table(
            rows,
            join_path(folder, purpose) if folder else new_scratch_path(spark, purpose),
        )


def sanitize_text(column: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_id_and_text(
    rows: DataFrame, id_column: str, text_column: str, *extras: Column
) -> DataFrame:
    """Select ``id``, ``text`` and any extra columns, dropping rows with a null id."""
    selected = rows.select(
        col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
        *extras
    )
    return selected.where("id IS NOT NULL")


def hash_to_uniform(purpose: str, column: str = "id") -> Column:
    """Hash the column, salted with ``purpose``, to a number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(purpose), column), 11) / float(1 << 53)


def annotate(
    rows: DataFrame,
    text_column: str,
    schema: str,
    compute: Callable[[pa.Array], Sequence[np.ndarray | pa.Array]],
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each chunk of texts. Does not shuffle."""
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    @arrow_udf(return_type)
    def annotate_batch(texts: pa.Array) -> pa.Array:
        outputs = [pa.array([], pa.struct(fields))]
        for chunk in iter_chunk_slices(texts):
            arrays = [
                pa.array(values).cast(field.type)
                for values, field in zip(compute(texts[chunk]), fields)
            ]
            outputs.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(outputs)

    result = annotate_batch(sanitize_text(text_column))
    return rows.withColumns({name: result[name] for name in return_type.names})


def filter_by_annotation(
    rows: DataFrame,
    text_column: str,
    annotator: Callable[[DataFrame], DataFrame],
    condition: Column,
) -> DataFrame:
    """Filter on the columns that ``annotator`` derives from ``text``, returning the matching rows unchanged."""
    wrapped = rows.select(col(text_column).alias("text"), struct("*").alias("row"))
    return annotator(wrapped).where(condition).select("row.*")


def balanced_sample(candidates: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample up to ``max_rows`` rows (``id``, ``label``, ``bytes``) totalling at most ``max_bytes``.

    Labels are sampled round-robin, so each contributes an equal share or all of its rows. Rows with a null label,
    no bytes, or more than a quarter of ``max_bytes`` are excluded. The sample is deterministic for a given input.
    """
    labelled = candidates.where("label IS NOT NULL")
    counts = (
        labelled.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .limit(max_rows)
    )
    # The "turn" column approximates a row's rank within its label under a random ordering.
    ranked = labelled.join(broadcast(counts), "label").withColumn(
        "turn", hash_to_uniform("sample") * col("count")
    )
    eligible = ranked.where(
        (col("turn") < 2 * max_rows) & col("bytes").between(1, max_bytes // 4)
    )
    sampled = (
        eligible.select(*candidates.columns, "turn")
        .orderBy("turn", "id")
        .limit(max_rows)
    )
    running_bytes = F.sum("bytes").over(
        Window.orderBy("turn", "id").rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sampled.withColumn("so_far", running_bytes)
        .where(col("so_far") <= max_bytes)
        .select(candidates.columns)
    )


def sample_texts(
    texts: DataFrame, candidates: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return deduplicated (``id``, ``label``, ``text``) rows for a `balanced_sample`, shuffling only sampled texts."""
    sampled = broadcast(balanced_sample(candidates, max_rows, max_bytes).distinct())
    matched = texts.select("id", "text", octet_length("text").alias("bytes")).join(
        sampled, ["id", "bytes"]
    )
    return matched.groupBy("id", "label").agg(F.min("text").alias("text"))


def sample_labelled(labelled: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Apply `sample_texts` to rows that already have a ``label`` column."""
    candidates = labelled.select("id", "label", octet_length("text").alias("bytes"))
    return sample_texts(labelled, candidates, max_rows, max_bytes)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node ``id`` in the edges (``src``, ``dst``) to ``component_id``, the smallest id in its component."""
    components = connected_components(edges)
    min_ids = components.groupBy("component").agg(F.min("node").alias("component_id"))
    return lookup_join(components, min_ids, "component", "inner").selectExpr(
        "node AS id", "component_id"
    )
