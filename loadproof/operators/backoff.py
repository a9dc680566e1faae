"""Predict values from matching training rows, backing off from specific to general groupings."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from loadproof.operators.joins import lookup_join

Learner = Callable[[DataFrame, list[str]], DataFrame]
"""Takes training rows with a ``cell`` column and their level, and returns a ``prediction`` per cell where possible."""


def predict_with_backoff(
    df: DataFrame, training_df: DataFrame, levels: Sequence[list[str]], learner: Learner
) -> DataFrame:
    """Add a ``prediction`` column from the first level that has a prediction for the row, or null if none does.

    A level is a list of grouping columns, and rows with equal values in them form a cell (null-safe comparison).
    Levels are ordered from specific to general, and an empty level puts all rows in one cell.
    """
    prediction_columns = [f"_level{i}" for i in range(len(levels))]
    for name, level in zip(prediction_columns, levels):
        group_key = struct(*level) if level else lit("all")
        model = learner(training_df.withColumn("cell", group_key), level).select(
            "cell", col("prediction").alias(name)
        )
        if level:
            df = lookup_join(df.withColumn("cell", group_key), model, "cell").drop(
                "cell"
            )
        else:
            df = df.withColumn(name, model.select(name).scalar())
    return df.withColumn("prediction", coalesce(*prediction_columns)).drop(
        *prediction_columns
    )
