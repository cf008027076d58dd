"""Next-bar volume forecasting from each ticker's history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    ln,
    row_number,
)

from barmart.functions.measures import clip_return
from barmart.functions.windows import ticker_window, preceding_window, lag_by_ticker
from barmart.models.linear import LinearModel, fit_least_squares
from barmart.schemas import BAR_KEY
from barmart.scratch import materialize

LOOKBACK = 20
FEATURES = ("last_day", "day_before", "last_week", "all_time", "last_move")

# Clamp log volumes to this magnitude so that exp() returns a positive finite double.
_LOG_LIMIT = 700.0


def build_volume_examples(bars: DataFrame) -> DataFrame:
    """Build one example per bar with a full lookback window. Features use only earlier bars.

    Log volumes are centered on their lookback mean, so one model fits tickers of any size.
    """
    with_log_volume = bars.withColumn("log_volume", ln("volume"))
    log_volume_exprs = {
        "last_day": lag_by_ticker("log_volume"),
        "day_before": lag_by_ticker("log_volume", 2),
        "last_week": avg("log_volume").over(preceding_window(5)),
        "all_time": avg("log_volume").over(
            ticker_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
        "target": col("log_volume"),
    }
    auxiliary_exprs = {
        "baseline": avg("log_volume").over(preceding_window(LOOKBACK)),
        "last_move": lag_by_ticker("close") / lag_by_ticker("close", 2) - 1,
        "naive_volume": lag_by_ticker("volume"),
        "bar_no": row_number().over(ticker_window()),
    }
    return (
        with_log_volume.withColumns(log_volume_exprs | auxiliary_exprs)
        .filter(col("bar_no") > LOOKBACK)
        .select(
            *BAR_KEY,
            "volume",
            "naive_volume",
            "baseline",
            F.abs(clip_return(col("last_move"))).alias("last_move"),
            *[(col(name) - col("baseline")).alias(name) for name in log_volume_exprs],
        )
    )


def forecast_volumes(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Return the actual volume, naive forecast and model prediction for each example."""
    log_volume = greatest(
        least(col("baseline") + model.score(), lit(_LOG_LIMIT)), lit(-_LOG_LIMIT)
    )
    return examples.select(
        *BAR_KEY, "volume", "naive_volume", exp(log_volume).alias("predicted_volume")
    )


def train_volume_forecast(
    bars: DataFrame, holdout_start: date, model_dir: str
) -> tuple[DataFrame, dict]:
    """Train on bars before ``holdout_start``, save the model, and return holdout forecasts and error metrics."""
    examples = materialize(build_volume_examples(bars))
    model = fit_least_squares(
        examples.filter(col("date") < holdout_start), FEATURES, "target"
    )
    forecasts = forecast_volumes(examples.filter(col("date") >= holdout_start), model)
    error_metrics = [
        avg(F.abs(ln(f"{forecast_type}_volume") - ln("volume"))).alias(
            f"{forecast_type}_log_error"
        )
        for forecast_type in ("predicted", "naive")
    ]
    report = (
        forecasts.agg(count("*").alias("held_out_rows"), *error_metrics)
        .first()
        .asDict()
    )
    model.save(bars.sparkSession, model_dir, report)
    return forecasts, report
