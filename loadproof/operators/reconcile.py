"""Two-way reconciliation of a table with a feed from another system.

A record gets one finding for each distinct mismatch pattern among the feed rows that share its key.
Keys with only a few rows on either side are compared pairwise. However, a placeholder key can cover a
large part of both sides, where pairwise comparison would take quadratic time. For these hot keys, the
same findings are derived from counts; see `_compare_by_counting`. Both strategies are branches of a
single lazy plan that does not depend on the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from loadproof.functions import all_set, any_of, named, strung_together
from loadproof.operators.findings import FAIL, PASS, Check, Verdict, build_findings
from loadproof.operators.joins import (
    lookup_join,
    hint_shuffle_join,
    repartition_by_hash,
    union_all,
    cast_to_common_types,
)
from loadproof.operators.table import Inputs, JoinColumns, Table, normalize_join_columns

HOT_KEY_MIN_ROWS = 32


@dataclass(frozen=True)
class Comparison:
    """A table column, the corresponding feed column, and the message fragment that reports a mismatch."""

    column: str
    feed_column: str
    fragment: str | None = None


@dataclass(frozen=True)
class Reconcile(Check):
    """Check that every record is in the feed ``other`` with equal values, and every feed row is in the table.

    The message names the side missing the key, then each mismatched column. Unmatched feed rows have
    no record id, and identical findings are deduplicated. A null key never matches.

    Attributes:
        null_as: the value substituted for nulls, including the missing side of an unmatched row. Without
            it, a comparison with null is unknown: the record passes, but with no message.
        skip_if_empty: return no findings for an empty feed instead of failing every record.
    """

    other: str
    on: JoinColumns
    compare: Sequence[Comparison]
    missing_in_feed: str = "Missing in the feed; "
    missing_in_table: str = "Missing in the table; "
    null_as: Any = None
    skip_if_empty: bool = False

    def judge(self, table: Table, inputs: Inputs) -> DataFrame:
        records, feed = self._sides(table, inputs[self.other])
        combined = union_all(
            [
                records.withColumn("_sent", lit(False)),
                feed.withColumn("_sent", lit(True)),
            ]
        )
        min_side_count = F.expr("least(count_if(_sent), count_if(NOT _sent)) AS _rows")
        key_counts = (
            combined.where("_key IS NOT NULL").groupBy("_key").agg(min_side_count)
        )

        def filter_by_key_count(
            df: DataFrame, condition: str, how: str = "semi"
        ) -> DataFrame:
            return lookup_join(
                df, key_counts.where(condition).select("_key"), "_key", how
            )

        unmatched = filter_by_key_count(combined, "_rows > 0", "anti")
        if self.skip_if_empty:
            unmatched = unmatched.where(feed.exists())
        # Counting generates a row per column subset, so it is only cheaper above that many rows per side.
        hot_key_threshold = max(HOT_KEY_MIN_ROWS, 2 ** len(self.compare))
        hot_key_sides = [
            filter_by_key_count(side, f"_rows > {hot_key_threshold}")
            for side in (records, feed)
        ]
        outcomes = [
            self._compare_with_nothing(unmatched),
            self._compare_one_by_one(
                filter_by_key_count(records, f"_rows <= {hot_key_threshold}"), feed
            ),
            _compare_by_counting(*hot_key_sides, width=len(self.compare)),
        ]
        compared = replace(table, rows=union_all(outcomes), id_column="_id")
        return build_findings(compared, self._verdict()).distinct()

    def _sides(self, table: Table, feed: Table) -> tuple[DataFrame, DataFrame]:
        """Project both sides to ``_key`` (null if any key column is null) and the ``_values`` to compare."""
        join_columns = normalize_join_columns(self.on)
        records = table.rows.select(
            *self._key_and_values(
                table, list(join_columns), [c.column for c in self.compare]
            ),
            table.record_id.alias("_id"),
            *map(table.col, table.carry),
        )
        feed_rows = feed.rows.select(
            *self._key_and_values(
                feed, list(join_columns.values()), [c.feed_column for c in self.compare]
            )
        )
        return cast_to_common_types(records, feed_rows, ["_key", "_values"])

    def _key_and_values(
        self, side: Table, key_cols: Sequence[str], value_cols: Sequence[str]
    ) -> list[Column]:
        key_parts = side.keys(key_cols)
        composite_key = when(all_set(key_parts.values()), struct(*named(key_parts)))
        values = struct(
            *(
                side.key(name, self.null_as).alias(f"v{i}")
                for i, name in enumerate(value_cols)
            )
        )
        return [composite_key.alias("_key"), values.alias("_values")]

    def _compare_one_by_one(self, records: DataFrame, feed: DataFrame) -> DataFrame:
        joined = lookup_join(
            records, feed.withColumnRenamed("_values", "_feed_values"), "_key", "inner"
        )
        return _with_comparison_flags(
            joined,
            [f"_values.v{i} != _feed_values.v{i}" for i in range(len(self.compare))],
        )

    def _compare_with_nothing(self, unmatched: DataFrame) -> DataFrame:
        diff_exprs = [f"_values.v{i} != _absent" for i in range(len(self.compare))]
        with_default = unmatched.withColumn("_absent", lit(self.null_as))
        return _with_comparison_flags(
            with_default,
            diff_exprs,
            no_feed="NOT _sent OR _key IS NULL",
            no_record="_sent OR _key IS NULL",
        )

    def _verdict(self) -> Verdict:
        failures = [
            (col("_no_feed"), self.missing_in_feed),
            (col("_no_record"), self.missing_in_table),
        ]
        for i, comparison in enumerate(self.compare):
            failures.append(
                (
                    col(f"_differs{i}"),
                    comparison.fragment or f"Unequal {comparison.column}; ",
                )
            )
        failed = any_of(condition for condition, _ in failures)
        return Verdict(
            when(failed, FAIL).otherwise(PASS),
            when(failed, strung_together(failures)).when(~failed, PASS),
        )


def _with_comparison_flags(
    df: DataFrame,
    diff_exprs: list[str],
    no_feed: str = "false",
    no_record: str = "false",
) -> DataFrame:
    """Add the verdict's input flags: which side is missing the key, and whether each column differs (null if unknown)."""
    diff_flags = (f"{expr} AS _differs{i}" for i, expr in enumerate(diff_exprs))
    return df.selectExpr(
        "*", f"{no_feed} AS _no_feed", f"{no_record} AS _no_record", *diff_flags
    )


def _compare_by_counting(records: DataFrame, feed: DataFrame, width: int) -> DataFrame:
    """Find each record's mismatch patterns against the feed rows with its key, without a pairwise join.

    Column subsets are encoded as bitmasks. For every subset, one aggregation and one join count the feed
    rows that match a record on at least those columns. Inclusion-exclusion then gives the number that match
    on exactly those columns; each subset with a positive count is one outcome. Feed rows are counted
    separately per null mask, because comparisons with null are unknown.
    """
    null_mask = " + ".join(f"if(_values.v{i} IS NULL, {2**i}, 0)" for i in range(width))
    feed_groups = _explode_column_sets(feed, width).groupBy(
        "_key", "_set", "_shown", F.expr(null_mask).alias("_feed_nulls")
    )
    match_counts = (
        lookup_join(
            _explode_column_sets(records, width),
            hint_shuffle_join(feed_groups.count()),
            ["_key", "_set", "_shown"],
            "inner",
        )
        .groupBy("_key", "_values", "_feed_nulls")
        .agg(F.expr("map_from_entries(collect_list(struct(_set, count))) AS _at_least"))
    )
    # For each column in turn, subtract from every subset that excludes it the rows that also match on it.
    exact_counts_expr = f"""aggregate(
        transform(sequence(0, {width - 1}), i -> shiftleft(1, i)),
        transform(sequence(0, {2**width - 1}), s -> ifnull(try_element_at(_at_least, s), 0L)),
        (counts, bit) -> transform(counts, (n, s) -> if(s & bit = 0, n - counts[s + bit], n)))"""
    outcomes = match_counts.selectExpr(
        "_key",
        "_values",
        f"({null_mask}) | _feed_nulls AS _undecided",
        f"posexplode({exact_counts_expr}) AS (_agreed, _exactly)",
    )
    per_record = lookup_join(
        records,
        hint_shuffle_join(outcomes.where("_exactly > 0")),
        ["_key", "_values"],
        "inner",
    )
    diff_exprs = [
        f"if(getbit(_undecided, {i}) = 0, getbit(_agreed, {i}) = 0, NULL)"
        for i in range(width)
    ]
    return _with_comparison_flags(per_record, diff_exprs)


def _explode_column_sets(df: DataFrame, width: int) -> DataFrame:
    """Explode each distinct (key, values) into one row per column subset ``_set``, with its values in ``_shown``."""
    deduplicated = repartition_by_hash(
        df.select("_key", "_values").distinct(), "_values", "_key"
    )
    subsets = deduplicated.selectExpr(
        "*", f"explode(sequence(0, {2**width - 1})) AS _set"
    )
    masked_values = ", ".join(
        f"if(getbit(_set, {i}) = 1, _values.v{i}, NULL) AS v{i}" for i in range(width)
    )
    return subsets.selectExpr("*", f"struct({masked_values}) AS _shown")
