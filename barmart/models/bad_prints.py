"""Detect likely bad prints among newly loaded closes, using later corrections as training labels."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    ln,
    log1p,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from barmart.functions.measures import clip_return
from barmart.functions.rounding import round_half_away
from barmart.functions.rules import has_valid_price
from barmart.functions.windows import ticker_window, lag_by_ticker
from barmart.models.linear import LinearModel, fit_logistic
from barmart.operators.ranking import with_group_position
from barmart.schemas import BAR_KEY, LOAD_ORDER, PRICES
from barmart.scratch import materialize

FEATURES = ("outside_range", "at_range_edge", "surprise", "surprise_at_edge")

# A close is labelled as corrected when the relative difference between its first and last versions exceeds this.
CORRECTION_THRESHOLD = 0.01

_TYPICAL_MOVE = 0.015
_MIN_MOVE = 0.001


def build_bad_print_examples(deliveries: DataFrame) -> DataFrame:
    """Build one example per bar from its first version. Features exclude corrections and later days to avoid leakage.

    A bad close either lies outside the day's range or has extended it, and is far from both the open and
    the previous close. A split or a gap is far from only one of them, so the smaller distance is used,
    normalized by the ticker's average daily move.
    """
    bars = (
        deliveries.filter(has_valid_price())
        .groupBy("date", "ticker")
        .agg(
            F.min(struct(*LOAD_ORDER, *PRICES)).alias("first"),
            F.max(struct(*LOAD_ORDER, "close")).alias("last"),
        )
        .select(
            *BAR_KEY,
            *[f"first.{name}" for name in PRICES],
            col("last.close").alias("last_close"),
        )
    )
    close = col("close")
    bars = bars.withColumn("move", F.abs(ln(close / lag_by_ticker("close"))))
    avg_move = avg(clip_return(col("move"))).over(
        ticker_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    scale = greatest(coalesce(avg_move, lit(_TYPICAL_MOVE)), lit(_MIN_MOVE))
    distance = coalesce(least("move", F.abs(ln(close) - ln("open"))), lit(0.0))
    examples = bars.select(
        *BAR_KEY,
        close.alias("first_close"),
        (
            round_half_away(F.abs(close / col("last_close") - 1), 6)
            > CORRECTION_THRESHOLD
        ).alias("corrected"),
        _indicator((close > col("high")) | (close < col("low"))).alias("outside_range"),
        _indicator((close == col("high")) | (close == col("low"))).alias(
            "at_range_edge"
        ),
        round_half_away(log1p(distance / scale), 2).alias("surprise"),
    )
    return examples.withColumn(
        "surprise_at_edge", col("surprise") * col("at_range_edge")
    )


def score_prints(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Return each first close with its ``score``, the predicted probability that it will be corrected."""
    return examples.select(
        *BAR_KEY, "first_close", "corrected", model.probability().alias("score")
    )


def train_bad_print_classifier(
    deliveries: DataFrame, holdout_start: date, model_dir: str
) -> tuple[DataFrame, dict]:
    """Train on dates before ``holdout_start``, save the model, and return the holdout scores and metrics."""
    examples = materialize(build_bad_print_examples(deliveries))
    # The features have low cardinality, so fit on aggregated counts rather than individual examples. The small
    # regularization penalty keeps the weights finite when the classes are perfectly separable.
    counts = materialize(
        examples.filter(col("date") < holdout_start)
        .groupBy(*FEATURES, "corrected")
        .count()
    )
    model = fit_logistic(
        counts, FEATURES, "corrected", copies="count", penalty=1e-5, tolerance=1e-5
    )
    scores = score_prints(examples.filter(col("date") >= holdout_start), model)
    metrics = compute_roc_summary(scores, "score", "corrected")
    model.save(deliveries.sparkSession, model_dir, metrics)
    return scores, metrics


def compute_roc_summary(df: DataFrame, score_col: str, label_col: str) -> dict:
    """Return the class counts and the area under the ROC curve (AUC), which is null unless both classes occur.

    The AUC is exact. It is computed from the rank sum of the positive rows, with tied scores given their mean rank.
    """
    # Break ties by input partition id so that a frequent score is ranked across multiple tasks.
    salted_df = df.select(score_col, label_col, spark_partition_id().alias("origin"))
    by_score = with_group_position(salted_df, [], [score_col, "origin"]).groupBy(
        score_col
    )
    class_counts = count_if(label_col).alias("positives"), count_if(
        ~col(label_col)
    ).alias("negatives")
    by_score = by_score.agg(*class_counts, avg("position").alias("rank"))
    n_positives = F.sum("positives").cast("double")
    u_statistic = (
        F.sum(col("positives") * col("rank")) - n_positives * (n_positives + 1) / 2
    )
    auc = try_divide(u_statistic, n_positives * F.sum("negatives"))
    class_totals = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("positives", "negatives")
    ]
    return by_score.agg(*class_totals, auc.alias("area_under_roc")).first().asDict()


def _indicator(condition: Column) -> Column:
    return when(condition, 1.0).otherwise(0.0)
