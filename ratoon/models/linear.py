"""Regularized linear models over mixed features: string columns are categorical and all others are numeric.

Every category, however rare, is target encoded with its smoothed label mean. Null numeric values and categories unseen
in training contribute nothing. The models are solved from aggregated normal equations, with one term per feature.
"""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expm1,
    get,
    greatest,
    lit,
    log1p,
    pmod,
    when,
)

from ratoon.operators.joins import join_groups
from ratoon.operators.sizing import broadcast_if_small
from ratoon.workspace import materialize, materialize_with_metrics

# Labeled rows are encoded with out-of-fold means to prevent target leakage.
FOLDS = 10

# The strength of the zero-effect prior, in rows. It shrinks the effects of rare categories towards zero.
PRIOR_ROWS = 5.0


def predict_amount(
    df: DataFrame, feature_cols: Sequence[str], label: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the predicted value of a non-negative ``label``, training on rows where it is not null.

    The model is fitted on a log scale, so effects are multiplicative and large outliers do not dominate.
    """
    scored = _fit_and_score(df, feature_cols, log1p(label), "gaussian")
    return scored.select(
        *df.columns, greatest(expm1("prediction"), lit(0.0)).alias(output_col)
    )


def predict_probability(
    df: DataFrame, feature_cols: Sequence[str], label: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the probability that ``label`` is true, training on rows where it is not null."""
    scored = _fit_and_score(df, feature_cols, label.cast("double"), "binomial")
    return scored.select(*df.columns, col("prediction").alias(output_col))


def _fit_and_score(
    df: DataFrame, feature_cols: Sequence[str], label: Column, family: str
) -> DataFrame:
    categorical_cols = [
        name
        for name, data_type in df.dtypes
        if name in feature_cols and data_type == "string"
    ]
    numeric_cols = [name for name in feature_cols if name not in categorical_cols]
    fold = when(label.isNull(), FOLDS).otherwise(pmod(F.hash(*df.columns), lit(FOLDS)))
    prepared, label_stats = materialize_with_metrics(
        df.fillna(0, numeric_cols).withColumns({"label": label, "fold": fold}),
        "cases",
        mean=avg("label"),
        count=count("label"),
        least=F.min("label"),
        greatest=F.max("label"),
    )
    if label_stats["least"] == label_stats["greatest"]:
        return prepared.withColumn("prediction", lit(label_stats["least"] or 0.0))
    encoded = _with_target_encoding(prepared, categorical_cols, label_stats["mean"])
    input_cols = [*(f"{name}_effect" for name in categorical_cols), *numeric_cols]
    assembled = VectorAssembler(inputCols=input_cols, outputCol="features").transform(
        encoded
    )
    regression = GeneralizedLinearRegression(
        family=family, regParam=PRIOR_ROWS / label_stats["count"], tol=1e-3
    )
    return regression.fit(assembled.where(col("label").isNotNull())).transform(
        assembled
    )


def _with_target_encoding(
    df: DataFrame, categorical_cols: Sequence[str], global_mean: float
) -> DataFrame:
    """Add ``<column>_effect`` per categorical column: the smoothed out-of-fold label mean minus ``global_mean``."""
    if not categorical_cols:
        return df

    def out_of_fold_effect(fold: int) -> Column:
        residual = when(col("fold") != fold, col("label") - global_mean)
        return F.sum(residual) / (count(residual) + PRIOR_ROWS)

    effects = materialize(
        df.where(col("label").isNotNull())
        .unpivot(["label", "fold"], list(categorical_cols), "attribute", "value")
        .groupBy("attribute", "value")
        .agg(array(*map(out_of_fold_effect, range(FOLDS + 1))).alias("by_fold")),
        "category_effects",
    )
    for name in categorical_cols:
        lookup = effects.where(col("attribute") == name).select(
            col("value").alias(name), "by_fold"
        )
        df = (
            join_groups(df, broadcast_if_small(lookup), [name], "left")
            .withColumn(f"{name}_effect", coalesce(get("by_fold", "fold"), lit(0.0)))
            .drop("by_fold")
        )
    return materialize(df, "encoded_cases")
