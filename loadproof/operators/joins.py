"""Skew-tolerant join and union helpers."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, pmod, xxhash64

_ROUTE = "_route"

# Target number of rows per salt bucket for each key in `pair_up`.
_ROWS_PER_SALT = 100


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` table with a bounded number of rows per key.

    ``how`` is left, inner, semi or anti. There is no broadcast hint: Spark broadcasts ``lookup`` only
    if it is small enough. Otherwise, adaptive query execution (AQE) splits a hot key across tasks, but
    only if the join reads two shuffles directly and no downstream operator relies on its partitioning.
    A plain join to ``x.groupBy(key)``, or one followed by ``groupBy(key)``, does not qualify and sends the
    whole key to one task. Adding the key's hash to the join keys gives the join its own shuffles, so it
    always qualifies.
    """
    keys = [on] if isinstance(on, str) else list(on)
    df, lookup = cast_to_common_types(df, lookup, keys)
    key_hash = xxhash64(*keys)
    joined = df.withColumn(_ROUTE, key_hash).join(
        lookup.withColumn(_ROUTE, key_hash), [_ROUTE, *keys], how
    )
    return joined.drop(_ROUTE)


def pair_up(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Perform a salted inner join of two deduplicated DataFrames in which a key may be hot on both sides.

    AQE detects skew from a join's input size, so it would leave such a key's cross product to one task.
    Instead, each side of a key is hashed into salt buckets in proportion to its row count, and each pair
    of buckets is joined separately. A non-skewed key has one bucket per side, so its rows are not replicated.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left, right = cast_to_common_types(left, right, keys)
    max_salts = get_shuffle_partitions(left)
    tagged_keys = left.select(*keys, lit(True).alias("_is_left")).union(
        right.select(*keys, lit(False))
    )
    salt_counts = tagged_keys.groupBy(keys).agg(
        expr(
            f"least(ceil(count_if(_is_left) / {_ROWS_PER_SALT}), {max_salts}) AS _left"
        ),
        expr(
            f"least(ceil(count_if(NOT _is_left) / {_ROWS_PER_SALT}), {max_salts}) AS _right"
        ),
    )
    salt_counts = salt_counts.where("_left > 0 AND _right > 0")
    salted_keys = [*keys, "_left", "_right"]

    def add_salts(df: DataFrame, salt_col: str, other_col: str) -> DataFrame:
        salted = lookup_join(df, salt_counts, keys, "inner").withColumn(
            salt_col, pmod(xxhash64(*df.columns), salt_col)
        )
        return repartition_by_hash(
            salted.withColumn(
                other_col, explode(expr(f"sequence(0, {other_col} - 1)"))
            ),
            *salted_keys,
        )

    joined = add_salts(left, "_left", "_right").join(
        hint_shuffle_join(add_salts(right, "_right", "_left")), salted_keys
    )
    return joined.drop("_left", "_right")


def filter_by_keys(
    df: DataFrame, keys: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows whose key is among the distinct ``keys``, preserving column order."""
    return lookup_join(df, keys.select(on), on, "semi").select(df.columns)


def cast_to_common_types(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Widen the given columns to a common type on both sides, so that equal values have equal hashes."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    mismatched = [name for name in columns if left_types[name] != right_types[name]]
    if not mismatched:
        return left, right
    common_schema = left.select(mismatched).union(right.select(mismatched)).schema
    casts = {
        field.name: col(field.name).cast(field.dataType) for field in common_schema
    }
    return left.withColumns(casts), right.withColumns(casts)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for exploded rows, whose size Spark would estimate from the rows before the explode."""
    return df.hint("merge")


def repartition_by_hash(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition rows before a step that multiplies them.

    The partition count is explicit because AQE would coalesce partitions based on their current size.
    """
    return df.repartition(get_shuffle_partitions(df), *columns)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates and filling missing columns with null."""
    first, *rest = frames = list(frames)
    if not rest:
        return first
    # A balanced union tree keeps plan analysis time close to linear in the number of DataFrames.
    middle = len(frames) // 2
    return union_all(frames[:middle]).unionByName(
        union_all(frames[middle:]), allowMissingColumns=True
    )
