"""Suggestions for missing provision values, trained on the provisions where they are populated.

Every provision gets a prediction. One in five labeled provisions is held out as a test set, and the
evaluation metrics are logged and written to the ``quality`` table in ``output``.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    log,
    min_by,
    nullif,
    percentile_approx,
    struct,
    when,
)

from loadproof.functions import or_zero
from loadproof.land.layout import Source, open_staging
from loadproof.land.rules import PAYMENT_FILTER
from loadproof.operators.backoff import predict_with_backoff
from loadproof.operators.relation_checks import join_aggregates
from loadproof.sources.storage import (
    join_path,
    materialize,
    new_scratch_path,
    write_table,
)

logger = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5
MIN_EXAMPLES = 5


def suggest_jib_category(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Suggest a billing category for each provision, using the most frequent one among similar provisions.

    Provisions are grouped by type and payer, falling back to type alone when there are too few examples.
    ``confidence`` is the category's smoothed relative frequency within the group.
    """
    provisions = open_staging(spark, source)["provision"]
    features_df = provisions.rows.select(
        "provision_id",
        provisions.key("provision_type_code").alias("type"),
        provisions.key("paid_by_code").alias("payer"),
        nullif(provisions.key("jib_category_code"), lit("")).alias("known_code"),
    ).withColumn("row_use", _assign_split(isnotnull("known_code")))
    counts_df = materialize(
        _filter_training_rows(features_df)
        .groupBy("type", "payer", "known_code")
        .count(),
        "category-counts",
    )

    def fit_mode(train_df: DataFrame, group_cols: list[str]) -> DataFrame:
        code_counts_df = train_df.groupBy("cell", "known_code").agg(
            F.sum("count").alias("count")
        )
        prediction = struct(
            min_by("known_code", struct(-col("count"), "known_code")).alias(
                "suggested_code"
            ),
            ((F.max("count") + 1) / (F.sum("count") + 2)).alias("confidence"),
        )
        modes_df = code_counts_df.groupBy("cell").agg(
            prediction.alias("prediction"), F.sum("count").alias("examples")
        )
        return (
            modes_df.where(col("examples") >= MIN_EXAMPLES)
            if "payer" in group_cols
            else modes_df
        )

    predictions_df = predict_with_backoff(
        features_df, counts_df, [["type", "payer"], ["type"], []], fit_mode
    )
    suggestions_df = predictions_df.select(
        "provision_id", "row_use", "known_code", "prediction.*"
    )
    accuracy = avg((col("suggested_code") == col("known_code")).cast("int")).alias(
        "accuracy"
    )
    return _write_and_evaluate(
        suggestions_df, accuracy, output or new_scratch_path(spark, "suggestions")
    )


def estimate_provision_amounts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate each payment from its type and acreage, to suggest missing amounts and reveal outliers.

    The estimate is the type's median rate per acre times the agreement's acres; for an agreement without
    acres it is the median amount of such payments. Medians are robust to misplaced decimal points.
    """
    staging = open_staging(spark, source)
    agg_exprs = {"acres": F.sum("gross_acres")}
    joined_df = join_aggregates(
        staging["provision"].only(PAYMENT_FILTER),
        staging["agreement_tract"],
        "agreement_id",
        agg_exprs,
    )
    features_df = joined_df.select(
        "provision_id",
        _assign_split(col("provision_amount") > 0).alias("row_use"),
        "provision_amount",
        or_zero("acres").alias("agreement_acres"),
        staging["provision"].key("provision_type_code").alias("type"),
        (or_zero("acres") > 0).alias("by_acre"),
    )
    payments_df = materialize(features_df, "payments")
    amount = col("provision_amount").cast("double")
    acres = col("agreement_acres").cast("double")

    def fit_medians(train_df: DataFrame, group_cols: list[str]) -> DataFrame:
        prediction = struct(
            percentile_approx(when(col("by_acre"), amount / acres), 0.5).alias("rate"),
            percentile_approx(amount, 0.5).alias("amount"),
        )
        return train_df.groupBy("cell").agg(prediction.alias("prediction"))

    predictions_df = predict_with_backoff(
        payments_df,
        _filter_training_rows(payments_df),
        [["type", "by_acre"], ["type"], []],
        fit_medians,
    )
    estimate = coalesce(
        when(col("by_acre"), col("prediction.rate") * acres), "prediction.amount"
    )
    estimates_df = predictions_df.select(
        "provision_id",
        "row_use",
        "provision_amount",
        "agreement_acres",
        estimate.alias("estimated_amount"),
    )
    error = percentile_approx(F.abs(log(col("estimated_amount") / amount)), 0.5).alias(
        "median_log_error"
    )
    return _write_and_evaluate(
        estimates_df, error, output or new_scratch_path(spark, "estimates")
    )


def _assign_split(has_label: Column) -> Column:
    is_holdout = col("provision_id") % HOLDOUT_MODULUS == 0
    return when(has_label, when(is_holdout, "test").otherwise("train")).otherwise(
        "missing"
    )


def _filter_training_rows(provisions_df: DataFrame) -> DataFrame:
    return provisions_df.where(col("row_use") == "train")


def _write_and_evaluate(
    predictions_df: DataFrame, metric: Column, output: str
) -> DataFrame:
    written_df = write_table(predictions_df, join_path(output, "proposals"))
    metrics_df = written_df.where(col("row_use") == "test").agg(
        count("*").alias("test_rows"), metric
    )
    logger.info(
        "On held-out provisions: %s",
        write_table(metrics_df, join_path(output, "quality")).first().asDict(),
    )
    return written_df
