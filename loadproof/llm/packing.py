"""Pack tokenized documents into fixed-length training sequences with little padding.

Each document is split into pieces: full windows plus a remainder. `loadproof.llm.packing_plan` uses the histogram
of piece lengths to position the n-th piece of each length, and pieces are joined to that plan by length and rank.
Only narrow metadata rows are ranked and sorted; the token ids are materialised once and shuffled once.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from loadproof.llm.frames import sanitize_text, store
from loadproof.llm.packing_plan import PlacementRun, plan_packing
from loadproof.llm.token_ids import ID_BYTES, tokenize
from loadproof.operators.joins import (
    lookup_join,
    hint_shuffle_join,
    get_shuffle_partitions,
)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    window_size: int = 2048,
    max_depth: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece. Every token belongs to exactly one piece.

    A piece holds ``length`` token ``ids``, beginning at index ``start`` of a document with ``doc_tokens`` tokens.
    It is placed at ``offset`` in sequence ``sequence_id``, whose pieces are contiguous. ``max_depth`` is the
    maximum number of pieces in a planned sequence.

    ``eos_id`` is appended to every text, so a null or empty text yields only that token. Every row is packed in
    full, even if it is very long or has a null or duplicate id. Other columns are ignored. Empty input returns
    an empty DataFrame.
    """
    texts = documents.select(
        col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    tokens = tokenize(texts, tokenizer_file, eos_id, window_size).withColumn(
        "row", monotonically_increasing_id()
    )
    tokens = store(tokens, "tokens")
    pieces = tokens.select("row", "id", "start", "length")

    # Safe to collect and broadcast: the histogram and the plan have at most a few rows per possible length.
    runs = plan_packing(
        dict(pieces.groupBy("length").count().collect()), window_size, max_depth
    )
    plan = pa.table(
        {
            name: pa.array([getattr(run, name) for run in runs], pa.int64())
            for name in PlacementRun._fields
        }
    )
    placements = (
        _rank_within_length(pieces)
        .join(broadcast(documents.sparkSession.createDataFrame(plan)), "length")
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row", "length", "position + (rank - first_rank) * stride AS position"
        )
    )
    preceding_rows = (
        Window.partitionBy("sequence_id")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    layout = _split_at_sequence_boundaries(placements, window_size).withColumn(
        "offset", nvl(F.sum("length").over(preceding_rows), lit(0))
    )
    return lookup_join(
        hint_shuffle_join(layout), tokens.drop("length"), "row", "inner"
    ).select(
        col("id").alias(id_column),
        expr("start + skipped AS start"),
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        expr(f"substring(ids, skipped * {ID_BYTES} + 1, length * {ID_BYTES}) AS ids"),
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window_size: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with piece start ``offsets``, ``n_tokens`` and ``ids``.

    The ids are padded to ``window_size`` unless the token count is a power of two, which already batches well.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        array_sort(collect_list(struct("offset", "ids"))).alias("parts"),
    )
    pad_count_expr = f"if(bit_count(n_tokens) = 1, 0, {window_size} - n_tokens)"
    padding_expr = f"unhex(repeat('{pad_id.to_bytes(ID_BYTES, 'little').hex()}', {pad_count_expr}))"
    ids_expr = f"concat(aggregate(parts, X'', (joined, part) -> concat(joined, part.ids)), {padding_expr}) AS ids"
    return grouped.selectExpr(
        "sequence_id", "parts.offset AS offsets", "n_tokens", ids_expr
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting by ``lane`` so that common lengths do not cause skew."""
    salted = pieces.withColumn(
        "lane", pmod(xxhash64("id", "start"), lit(get_shuffle_partitions(pieces)))
    )
    salt_counts = salted.groupBy("length", "lane").count()
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    rank_offsets = salt_counts.select("length", "lane", preceding_count.alias("base"))
    local_rank = (
        row_number().over(
            Window.partitionBy("length", "lane").orderBy("id", "start", "row")
        )
        - 1
    )
    return (
        hint_shuffle_join(salted)
        .join(rank_offsets, ["length", "lane"])
        .withColumn("rank", col("base") + local_rank)
    )


def _split_at_sequence_boundaries(placements: DataFrame, window_size: int) -> DataFrame:
    """Split pieces that span two sequences, adding ``sequence_id`` and ``skipped``, the offset within the piece."""
    split_expr = "stack(2, 0L, head, position, head, length - head, position + head)"
    with_head = placements.withColumn(
        "head", expr(f"least(length, {window_size} - position % {window_size})")
    )
    parts = with_head.selectExpr("row", f"{split_expr} AS (skipped, length, position)")
    return parts.where("length > 0").withColumn(
        "sequence_id", expr(f"position div {window_size}")
    )
