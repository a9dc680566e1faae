"""Pipeline that turns raw documents into packed training sequences using the `loadproof.llm` operators.

Each stage takes the session, the previous stage's output and the corpus directory, and fits any model it needs
on its own input. All stages except the last preserve the input schema and leave the retained rows unchanged.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadproof.llm.frames import store
from loadproof.llm.jobs import END_OF_DOCUMENT, default_tokenizer, read_table
from loadproof.llm.language_id import filter_by_language, train_language_profiles
from loadproof.llm.mixing import (
    MixTargets,
    apply_mixture,
    fit_mixture,
    train_domain_classifier,
)
from loadproof.llm.near_duplicates import drop_near_duplicates
from loadproof.llm.packing import pack_documents
from loadproof.llm.quality import drop_low_quality, train_quality_model

# Upsampling would undo the deduplication, so sources are balanced by downsampling the large ones,
# and only as much as the weights require.
MIX_TARGETS = MixTargets(temperature=1.5, size=None, max_rate=1)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the weakly supervised classifier rates as low quality, including null and blank ones."""
    return drop_low_quality(docs, train_quality_model(docs))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or do not confidently match one of the corpus languages.

    The ``lang`` column is nullable. If it is null for every document, no profiles can be trained and all are kept.
    """
    profiles = train_language_profiles(docs)
    return filter_by_language(docs, profiles) if profiles.languages else docs


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (80% five-word shingle overlap). Null ids are dropped."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to the `MIX_TARGETS` source weights. Null ids are dropped; rows sharing an id are sampled together."""
    return apply_mixture(
        docs,
        fit_mixture(
            docs,
            train_domain_classifier(docs, "source"),
            MIX_TARGETS,
            domain_column="source",
        ),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, returning one row per document chunk with its token ids."""
    return pack_documents(docs, default_tokenizer(), END_OF_DOCUMENT)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet. Empty input gives empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
