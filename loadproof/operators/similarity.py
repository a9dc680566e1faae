"""An exact edit-distance join that avoids a cross join.

If a string is split into k + 1 segments, any string within k edits contains one of them unchanged at
nearly the same position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Strings are therefore bucketed by
segment and compared only within a bucket. Common substrings cause skew, though: all "... MINERALS, LLC"
names of the same length share a bucket. In a large bucket the shared segment is not selective, so it is
removed and the remainders are bucketed again until the buckets are small.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, least, levenshtein, lit

from loadproof.operators.joins import lookup_join, hint_shuffle_join, union_all
from loadproof.session import map_parallel
from loadproof.sources.storage import materialize

LARGE_BUCKET_THRESHOLD = 64


def find_similar_pairs(
    left_df: DataFrame,
    right_df: DataFrame,
    max_edits: int,
    bucket_threshold: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return all ``left_text``, ``right_text`` pairs with a Levenshtein ``distance`` of at most ``max_edits``.

    Both inputs must have a non-null ``text`` column and are scanned more than once. A bucket is split
    if both sides have more than ``bucket_threshold`` strings in it; this only affects performance.
    """
    sides = [
        df.selectExpr("text", "text AS rest", "0L AS bucket").distinct()
        for df in (left_df, right_df)
    ]
    candidate_dfs = []
    while True:
        segments_df, windows_df = _explode_segments(
            sides[0], max_edits
        ), _explode_windows(sides[1], max_edits)
        large_buckets_df = materialize(
            _find_large_buckets(segments_df, windows_df, bucket_threshold),
            "crowded-buckets",
        )
        small_bucket_texts_df = lookup_join(
            segments_df, large_buckets_df, "bucket", "anti"
        ).selectExpr("bucket", "text AS left_text")
        probes_df = hint_shuffle_join(
            windows_df.selectExpr("bucket", "text AS right_text")
        )
        candidate_dfs.append(
            lookup_join(small_bucket_texts_df, probes_df, "bucket", "inner")
        )
        if large_buckets_df.isEmpty():
            break
        remaining_dfs = [
            lookup_join(df, large_buckets_df, "bucket", "semi")
            for df in (segments_df, windows_df)
        ]
        sides = map_parallel(left_df.sparkSession, _materialize_texts, remaining_dfs)

    distance = levenshtein("left_text", "right_text", max_edits).alias("distance")
    return (
        union_all(candidate_dfs)
        .select("left_text", "right_text", distance)
        .where("distance >= 0")
        .distinct()
    )


def _materialize_texts(pieces: DataFrame) -> DataFrame:
    return materialize(
        pieces.select("text", "rest", "bucket").distinct(), "crowded-texts"
    )


def _explode_segments(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Explode each left string into one row per segment."""
    segments_df = texts_df.selectExpr(
        "*",
        "length(rest) AS size",
        f"explode(sequence(0, {max_edits})) AS part",
        "0 AS shift",
    )
    return _move_segment_to_bucket(segments_df, max_edits)


def _explode_windows(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Explode each right string into one row per position where a left segment could match.

    If two strings are within ``max_edits``, some segment is unchanged, with at most ``part`` edits before
    it and the rest after it. These counts bound its offset relative to the start and end of the string.
    """
    positions_df = (
        texts_df.selectExpr(
            "*",
            f"explode(sequence(length(rest) - {max_edits}, length(rest) + {max_edits})) AS size",
        )
        .selectExpr("*", f"explode(sequence(0, {max_edits})) AS part")
        .selectExpr("*", "explode(sequence(-part, part)) AS shift")
        .where(f"size >= 0 AND abs(length(rest) - size - shift) <= {max_edits} - part")
    )
    return _move_segment_to_bucket(positions_df, max_edits)


def _move_segment_to_bucket(positions_df: DataFrame, max_edits: int) -> DataFrame:
    """Hash the segment located by ``size``, ``part`` and ``shift`` into ``bucket`` and remove it from ``rest``."""
    num_segments = max_edits + 1
    spans_df = positions_df.selectExpr(
        "*",
        f"int(size * part DIV {num_segments}) + shift AS start",
        f"int(size * (part + 1) DIV {num_segments}) + shift AS stop",
    )
    return spans_df.where("start >= 0 AND stop <= length(rest)").selectExpr(
        "text",
        "xxhash64(bucket, size, part, substr(rest, start + 1, stop - start)) AS bucket",
        "concat(substr(rest, 1, start), substr(rest, stop + 1)) AS rest",
        f"size >= {num_segments} AS divisible",
    )


def _find_large_buckets(
    segments_df: DataFrame, windows_df: DataFrame, bucket_threshold: int
) -> DataFrame:
    """Return buckets that exceed the threshold on both sides, ignoring strings too short to split again."""
    members_df = union_all(
        df.where("divisible").select("bucket", lit(is_left).alias("is_left"))
        for df, is_left in ((segments_df, True), (windows_df, False))
    )
    min_side_count = least(count_if("is_left"), count_if(~col("is_left")))
    return (
        members_df.groupBy("bucket")
        .agg(min_side_count.alias("size"))
        .where(col("size") > bucket_threshold)
        .select("bucket")
    )
