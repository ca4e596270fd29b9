"""Predict pay from a post's title, level, work mode, employer and year.

Uses ridge regression on log pay, so each title word and categorical value has its own
multiplicative effect. Features are hashed and the solver is iterative, so there is no vocabulary
to truncate.
"""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    concat_ws,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    when,
)

from payscope.functions.numbers import is_valid_amount, to_number
from payscope.functions.text import clean_field
from payscope.models.learning import tokenize_title
from payscope.operators.frames import with_columns_no_pushdown
from payscope.schemas import AMOUNT_FIELDS, SOURCE_FIELDS
from payscope.sources.scratch import cached, materialize_with_metrics

HASHED_FEATURES = 2**15

# Pay that differs from the initial fit by more than this factor (e.g. monthly or 100x amounts) is
# treated as a reporting error and excluded from the refit.
OUTLIER_FACTOR = 3.0

# For the initial fit, pay is clipped to within this factor of the approximate median, so that a few
# extreme values cannot make all other rows look like outliers.
_INITIAL_CLIP_FACTOR = 30.0

# The L2 penalty shrinks each multiplier towards one with roughly the weight of this many rows.
_RIDGE_PENALTY = 0.05
_MAX_ITERATIONS = 40
_MAX_LOG_PAY = 700.0


def reported_pay() -> Column:
    """Parse the raw USD salary, returning null unless it is finite and positive."""
    salary_usd = to_number(col("salary_in_usd"))
    return when(is_valid_amount(salary_usd), salary_usd)


def train_salary_model(
    raw_df: DataFrame, n_features: int = HASHED_FEATURES
) -> PipelineModel | None:
    """Train on the raw rows with a valid salary, or return None if there are none."""
    median_log_pay = F.round(percentile_approx("label", 0.5))
    examples_df, metrics = materialize_with_metrics(
        _build_training_examples(raw_df), typical=median_log_pay, n=F.sum("weight")
    )
    if metrics["typical"] is None:
        return None
    encoder = HashingTF(numFeatures=n_features, inputCol="tokens", outputCol="features")
    regression = LinearRegression(
        solver="l-bfgs",
        maxIter=_MAX_ITERATIONS,
        regParam=_RIDGE_PENALTY / metrics["n"],
        standardization=False,
        weightCol="weight",
    )
    with cached(encoder.transform(examples_df).drop("tokens")) as features_df:
        regression_model = _fit_without_outliers(
            regression, features_df, metrics["typical"]
        )
    return PipelineModel([encoder, regression_model])


def predict_salaries(raw_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `predicted_usd`, which is finite and positive, or null if `model` is None."""
    if model is None:
        return raw_df.withColumn("predicted_usd", lit(None).cast("double"))
    log_pay = _clip(col("prediction"), 0, _MAX_LOG_PAY)
    scored_df = model.transform(raw_df.withColumn("tokens", _feature_tokens(raw_df)))
    return scored_df.select(*raw_df.columns, exp(log_pay).alias("predicted_usd"))


def _build_training_examples(raw_df: DataFrame) -> DataFrame:
    """Aggregate rows with the same features and log pay bucket into one weighted example.

    Weighted least squares on the group means gives the same fit as on the individual rows.
    """
    log_pay = col("log_pay")
    return (
        with_columns_no_pushdown(raw_df, {"log_pay": log(reported_pay())})
        .filter(log_pay.isNotNull())
        .groupBy("job_title", *_categorical_fields(raw_df), floor(log_pay))
        .agg(avg(log_pay).alias("label"), count("*").alias("weight"))
        .select(_feature_tokens(raw_df).alias("tokens"), "label", "weight")
    )


def _fit_without_outliers(
    regression: LinearRegression, features_df: DataFrame, median_log_pay: float
) -> LinearRegressionModel:
    clipped_label = _clip(col("label"), median_log_pay, math.log(_INITIAL_CLIP_FACTOR))
    initial_model = regression.fit(features_df.withColumn("label", clipped_label))
    is_outlier = F.abs(col("prediction") - col("label")) > math.log(OUTLIER_FACTOR)
    inliers_df = (
        initial_model.transform(features_df).filter(~is_outlier).drop("prediction")
    )
    return initial_model if inliers_df.isEmpty() else regression.fit(inliers_df)


def _clip(value: Column, centre: float, radius: float) -> Column:
    return greatest(least(value, lit(centre + radius)), lit(centre - radius))


def _categorical_fields(raw_df: DataFrame) -> list[str]:
    candidates = [
        field for field in SOURCE_FIELDS if field not in ("job_title", *AMOUNT_FIELDS)
    ]
    return [field for field in candidates if field in raw_df.columns]


def _feature_tokens(raw_df: DataFrame) -> Column:
    """Return the title's words plus a `field=value` token for each available categorical field."""
    categorical_tokens = [
        concat_ws("", lit(f"{field}="), clean_field(col(field)))
        for field in _categorical_fields(raw_df)
    ]
    return concat(
        tokenize_title(clean_field(col("job_title"))), array(*categorical_tokens)
    )
