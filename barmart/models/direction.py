"""Predict the probability that a ticker closes higher from its lagged returns."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, ln, when

from barmart.functions.measures import clip_return
from barmart.functions.windows import lag_by_ticker
from barmart.models.linear import LinearModel, fit_logistic
from barmart.schemas import BAR_KEY
from barmart.scratch import materialize

FEATURES = tuple(f"return_{lag}" for lag in range(1, 6))


def build_direction_examples(bars: DataFrame) -> DataFrame:
    """Build one example per bar with five prior returns: the clipped lagged returns and a ``went_up`` label."""
    returns = bars.withColumn("before", lag_by_ticker("close")).withColumns(
        {
            "change": clip_return(col("close") / col("before") - 1),
            "went_up": col("close") > col("before"),
        }
    )
    lag_features = [
        lag_by_ticker("change", lag).alias(name)
        for lag, name in enumerate(FEATURES, start=1)
    ]
    return returns.select(*BAR_KEY, "went_up", *lag_features).filter(
        col(FEATURES[-1]).isNotNull()
    )


def score_directions(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Return each example's label and predicted ``probability_up``."""
    return examples.select(
        *BAR_KEY, "went_up", model.probability().alias("probability_up")
    )


def train_direction_classifier(
    bars: DataFrame, holdout_start: date, model_dir: str
) -> tuple[DataFrame, dict]:
    """Train on the bars before ``holdout_start`` and save the model.

    Returns the holdout scores, and the log loss and accuracy of both the model and a training base-rate baseline.
    """
    examples = materialize(build_direction_examples(bars))
    train_df = examples.filter(col("date") < holdout_start)
    model = fit_logistic(train_df, FEATURES, "went_up")
    scores = score_directions(examples.filter(col("date") >= holdout_start), model)
    with_baseline = scores.withColumn(
        "base_rate", train_df.agg(avg(col("went_up").cast("double"))).scalar()
    )
    metric_exprs = [
        *_classification_metrics("model", col("probability_up")),
        *_classification_metrics("base_rate", col("base_rate")),
    ]
    metrics = (
        with_baseline.agg(count("*").alias("held_out_rows"), *metric_exprs)
        .first()
        .asDict()
    )
    model.save(bars.sparkSession, model_dir, metrics)
    return scores, metrics


def _classification_metrics(prefix: str, probability_up: Column) -> list[Column]:
    likelihood = when(col("went_up"), probability_up).otherwise(1 - probability_up)
    is_correct = (probability_up > 0.5) == col("went_up")
    loss = when(likelihood == 0, float("inf")).otherwise(-ln(likelihood))
    return [
        avg(loss).alias(f"{prefix}_log_loss"),
        avg(is_correct.cast("double")).alias(f"{prefix}_accuracy"),
    ]
