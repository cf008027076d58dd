"""Tests that compare fitted models with single-node reference implementations and evaluate them on holdout data."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from barmart.models import bad_prints, direction, factors, regimes, segments, volume
from barmart.models.linear import LinearModel
from barmart.models.volatility import fit_sector_regressions
from barmart.operators.series import build_return_series
from barmart.plans import inputs, learning
from barmart.plans.learning import HOLDOUT_START_DATE
from tests.compare import assert_same_rows, return_matrix, collect_sorted_rows, select
from tests.tables import make_bars_from_closes, day, make_table_df

KEY_COLUMNS = ["ticker", "date"]


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(KEY_COLUMNS, ignore_index=True)


def with_intercept(features: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def test_volume_forecast_outperforms_naive_baseline(spark, sample_dir, tmp_path):
    bars_df = inputs.bars(spark, sample_dir)
    forecasts_df, report = volume.train_volume_forecast(
        bars_df, HOLDOUT_START_DATE, str(tmp_path)
    )
    forecasts_pdf = to_sorted_pandas(forecasts_df)
    errors = [
        np.abs(np.log(forecasts_pdf[name] / forecasts_pdf.volume)).mean()
        for name in ("predicted_volume", "naive_volume")
    ]
    assert errors[0] <= 0.9 * errors[1]
    assert [report["predicted_log_error"], report["naive_log_error"]] == pytest.approx(
        errors
    )
    holdout_df = volume.build_volume_examples(bars_df).where(
        col("date") >= HOLDOUT_START_DATE
    )
    assert_same_rows(
        volume.forecast_volumes(holdout_df, LinearModel.load(spark, str(tmp_path))),
        forecasts_df,
    )


def test_volume_forecast_covers_all_holdout_bars_with_enough_history(spark, odd_dir):
    actual_pdf = to_sorted_pandas(learning.volume_forecast(spark, odd_dir))
    expected_sql = """
        SELECT ticker, date, volume, lag(volume) OVER (PARTITION BY ticker ORDER BY date) AS naive_volume
        FROM steps QUALIFY bar_no > 20 AND date >= '2024-07-01' ORDER BY ALL"""
    pd.testing.assert_frame_equal(
        actual_pdf.drop(columns="predicted_volume"), select(odd_dir, expected_sql)
    )
    assert actual_pdf.predicted_volume.between(0, np.inf, inclusive="neither").all()


def test_volume_features_do_not_leak_same_day_data(spark):
    history = make_bars_from_closes("AAA", range(10, 35))
    modified_history = [
        *history[:-1],
        history[-1] | {"volume": 1e9, "close_price": 1.0},
    ]
    example_dfs = [
        volume.build_volume_examples(make_table_df(spark, "daily_bars", bars))
        for bars in (history, modified_history)
    ]
    assert_same_rows(
        *[df.select("date", "baseline", *volume.FEATURES) for df in example_dfs]
    )


def test_direction_probabilities_match_maximum_likelihood_fit(
    spark, data_dir, tmp_path
):
    lag_exprs = ", ".join(
        f"lag(capped, {lag}) OVER (PARTITION BY ticker ORDER BY date) AS r{lag}"
        for lag in range(1, 6)
    )
    query = f"SELECT ticker, date, close > prev_close AS went_up, {lag_exprs} FROM moves QUALIFY r5 IS NOT NULL ORDER BY ALL"
    examples_pdf = select(data_dir, query)
    x = with_intercept(examples_pdf.iloc[:, 3:])
    y = examples_pdf.went_up.to_numpy()
    is_holdout = examples_pdf.date >= HOLDOUT_START_DATE
    weights = np.zeros(6)
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(
            (x.T * p * (1 - p))[:, ~is_holdout] @ x[~is_holdout],
            (y - p)[~is_holdout] @ x[~is_holdout],
        )

    scores_df, report = direction.train_direction_classifier(
        inputs.bars(spark, data_dir), HOLDOUT_START_DATE, str(tmp_path)
    )
    expected_pdf = (
        examples_pdf.iloc[:, :3]
        .assign(probability_up=p)[is_holdout]
        .reset_index(drop=True)
    )
    pd.testing.assert_frame_equal(
        to_sorted_pandas(scores_df), expected_pdf, rtol=0, atol=1e-7
    )
    for name, probability in {"model": p, "base_rate": y[~is_holdout].mean()}.items():
        assert report[f"{name}_log_loss"] == pytest.approx(
            -np.log(np.where(y, probability, 1 - probability))[is_holdout].mean()
        )
        assert report[f"{name}_accuracy"] == pytest.approx(
            ((probability > 0.5) == y)[is_holdout].mean()
        )
    assert LinearModel.load(spark, str(tmp_path)).intercept == pytest.approx(
        weights[0], abs=1e-6
    )


@pytest.mark.parametrize(
    "values", [range(10, 50), [10, 11] * 20], ids=["one class", "separable"]
)
def test_direction_probabilities_are_valid_for_degenerate_training_data(
    spark, tmp_path, values
):
    bars_df = make_table_df(spark, "daily_bars", make_bars_from_closes("AAA", values))
    scores_df, _ = direction.train_direction_classifier(bars_df, day(30), str(tmp_path))
    assert scores_df.where(col("probability_up").between(0, 1)).count() == 10


def test_bad_prints_score_higher_than_good_prints(spark, sample_dir, tmp_path):
    deliveries_df = inputs.deliveries(spark, sample_dir)
    scores_df, report = bad_prints.train_bad_print_classifier(
        deliveries_df, HOLDOUT_START_DATE, str(tmp_path)
    )
    scores_pdf = to_sorted_pandas(scores_df)
    positive_scores = scores_pdf.score[scores_pdf.corrected].to_numpy()
    negative_scores = scores_pdf.score[~scores_pdf.corrected].to_numpy()
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert len(positive_scores) >= 40 and auc >= 0.85
    assert report == {
        "positives": len(positive_scores),
        "negatives": len(negative_scores),
        "area_under_roc": pytest.approx(auc, abs=1e-3),
    }


def test_bad_print_labels_compare_first_and_last_delivery(spark, odd_dir):
    actual_pdf = to_sorted_pandas(learning.bad_print_classifier(spark, odd_dir))
    expected_sql = """
        SELECT ticker, date, first(close ORDER BY ingestion_timestamp, bar_id) AS first_close,
               round(abs(first_close / last(close ORDER BY ingestion_timestamp, bar_id) - 1), 6) > 0.01 AS corrected
        FROM facts WHERE ticker IS NOT NULL AND close > 0 AND date >= '2024-07-01' GROUP BY ticker, date ORDER BY ALL"""
    pd.testing.assert_frame_equal(
        actual_pdf.drop(columns="score"), select(odd_dir, expected_sql)
    )
    assert actual_pdf.score.between(0, 1).all()


def test_bad_print_features_do_not_leak_corrections_or_future_data(spark):
    history = make_bars_from_closes("AAA", [10, 11, 30, 12])
    extended_history = [*history, *make_bars_from_closes("AAA", [10, 11, 11.5, 12, 50])]
    example_dfs = [
        bad_prints.build_bad_print_examples(make_table_df(spark, "daily_bars", bars))
        for bars in (history, extended_history)
    ]
    assert_same_rows(
        *[
            df.where(col("date") <= day(3)).select("date", *bad_prints.FEATURES)
            for df in example_dfs
        ]
    )


def test_sector_regressions_match_least_squares(spark, data_dir):
    trailing_avg_sql = "avg(abs(capped)) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN {0} PRECEDING AND 1 PRECEDING)"
    query = f"""
        SELECT coalesce(sector, 'unknown') AS sector, abs(capped) AS target, {", ".join(map(trailing_avg_sql.format, (1, 5, 22)))}
        FROM moves LEFT JOIN listings USING (ticker) QUALIFY bar_no > 23"""
    expected = []
    for sector, examples_pdf in select(data_dir, query).groupby("sector"):
        coefficients, rss, rank, _ = np.linalg.lstsq(
            with_intercept(examples_pdf.iloc[:, 2:]), examples_pdf.target
        )
        if len(examples_pdf) >= 100 and rank == 4:
            r_squared = 1 - rss[0] / len(examples_pdf) / np.var(examples_pdf.target)
            expected.append(
                (
                    sector,
                    len(examples_pdf),
                    *[
                        pytest.approx(value, rel=1e-7)
                        for value in (*coefficients, r_squared)
                    ],
                )
            )
    assert (
        expected
        and collect_sorted_rows(learning.volatility_regression(spark, data_dir))
        == expected
    )


@pytest.mark.parametrize(
    "pattern",
    [[5], [100, 101], [100, 101, 103]],
    ids=["flat", "two sizes", "three sizes"],
)
def test_regression_skips_rank_deficient_sectors(spark, pattern):
    bars_df = make_table_df(
        spark, "daily_bars", make_bars_from_closes("AAA", pattern * 150)
    )
    assert fit_sector_regressions(
        bars_df, make_table_df(spark, "listings", [])
    ).isEmpty()


def test_garch_likelihood_matches_or_exceeds_grid_search(spark, data_dir):
    query = "SELECT ticker, list(capped ORDER BY date) AS returns FROM moves GROUP BY ticker"
    returns_by_ticker = dict(
        select(
            data_dir, f"{query} HAVING count(*) >= 250 AND max(abs(capped)) > 0"
        ).values
    )
    param_grid = [
        (a / 50, b / 50) for a, b in product(range(50), repeat=2) if a + b < 50
    ]
    fits = learning.garch_volatility(spark, data_dir).collect()
    assert sorted(fit.ticker for fit in fits) == sorted(returns_by_ticker)
    for fit in fits:
        returns, (alpha, beta) = (
            returns_by_ticker[fit.ticker],
            np.array([(fit.alpha, fit.beta), *param_grid]).T,
        )
        variance = long_run_variance = np.mean(returns**2)
        log_likelihood = 0
        for daily_return in returns:
            log_likelihood -= (np.log(variance) + daily_return**2 / variance) / 2
            variance = (
                long_run_variance * (1 - alpha - beta)
                + alpha * daily_return**2
                + beta * variance
            )
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert log_likelihood[0] >= log_likelihood.max() - 1e-6
        assert (fit.observations, fit.next_volatility) == (
            len(returns),
            pytest.approx(np.sqrt(variance[0]), rel=1e-9),
        )


def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, data_dir, tmp_path
):
    segments_df = segments.segment_tickers(inputs.bars(spark, data_dir), str(tmp_path))
    actual_pdf = segments_df.toPandas().sort_values("ticker", ignore_index=True)
    expected_sql = """
        SELECT ticker, avg(least(abs(simple_return), 0.1)) FILTER (bar_no > 1) AS avg_move,
               avg(ln(volume)) AS log_volume, avg(ln(close)) AS log_close
        FROM steps GROUP BY ticker HAVING count(*) > 60 ORDER BY ticker"""
    pd.testing.assert_frame_equal(
        actual_pdf.drop(columns="segment"), select(data_dir, expected_sql)
    )

    scaled_features = actual_pdf[list(segments.FEATURES)].transform(
        lambda feature: (feature - feature.mean()) / feature.std()
    )
    centroids = scaled_features.groupby(actual_pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert (squared_distances.argmin(axis=1) + 1 == actual_pdf.segment).mean() >= 0.98
    assert (
        squared_distances[actual_pdf.index, actual_pdf.segment - 1].sum()
        <= (scaled_features.to_numpy() ** 2).sum() / 2
    )
    assert_same_rows(
        segments.Segmentation.load(spark, str(tmp_path)).assign(
            segments_df.drop("segment")
        ),
        segments_df,
    )


def test_few_distinct_feature_vectors_get_one_segment_each(spark, tmp_path):
    bars = [
        bar
        for ticker, close in {"A": 1, "B": 1, "C": 7}.items()
        for bar in make_bars_from_closes(ticker, [close] * 61)
    ]
    segments_df = segments.segment_tickers(
        make_table_df(spark, "daily_bars", bars), str(tmp_path)
    )
    assert collect_sorted_rows(segments_df, "ticker", "segment") == [
        ("A", 1),
        ("B", 1),
        ("C", 2),
    ]


def test_factors_match_numpy_svd(spark, data_dir):
    returns = return_matrix(data_dir)
    _, singular_values, vectors = np.linalg.svd(returns, full_matrices=False)
    vectors = np.array(
        [vector * np.sign(vector[np.abs(vector).argmax()]) for vector in vectors[:3]]
    )

    factors_pdf, loadings_pdf = (
        df.toPandas()
        for df in factors.compute_return_factors(inputs.bars(spark, data_dir))
    )
    actual_pdf = factors_pdf.pivot(
        index="factor", columns="date", values="factor_value"
    )
    assert (list(actual_pdf.index), list(actual_pdf.columns)) == (
        [1, 2, 3],
        list(returns.columns),
    )
    np.testing.assert_allclose(actual_pdf, vectors, atol=1e-9)
    np.testing.assert_allclose(
        factors_pdf.groupby("factor").explained_share.max(),
        singular_values[:3] ** 2 / (singular_values**2).sum(),
    )
    np.testing.assert_allclose(
        loadings_pdf.pivot(index="ticker", columns="factor"),
        returns @ vectors.T,
        atol=1e-9,
    )


def test_factor_count_does_not_exceed_matrix_rank(spark):
    bars_df = make_table_df(
        spark,
        "daily_bars",
        [
            bar
            for ticker in "ABCD"
            for bar in make_bars_from_closes(ticker, range(100, 170))
        ],
    )
    assert collect_sorted_rows(
        factors.compute_return_factors(bars_df)[0].select("factor").distinct()
    ) == [(1,)]


def test_recovers_simulated_regimes(spark, tmp_path):
    rng = np.random.default_rng(3)
    is_stressed = (np.arange(400) + 13 * np.arange(12)[:, None]) % 100 >= 70
    returns = (
        rng.normal(size=is_stressed.shape)
        * np.where(is_stressed, 3, 1)
        * rng.uniform(0.002, 0.008, (12, 1))
    )
    bars = [
        bar
        for i, ticker_returns in enumerate(returns)
        for bar in make_bars_from_closes(
            f"T{i:02d}", np.cumprod([50, *(1 + ticker_returns)])
        )
    ]
    bars = make_table_df(spark, "daily_bars", bars)

    regimes_df = regimes.detect_market_regimes(bars, str(tmp_path))
    assert (
        (to_sorted_pandas(regimes_df).regime == "stressed") == is_stressed.ravel()
    ).mean() > 0.93
    model = regimes.RegimeModel.load(spark, str(tmp_path))
    assert model.variances[1] / model.variances[0] == pytest.approx(9, rel=0.15)
    assert_same_rows(
        regimes.label_regimes(build_return_series(bars), model), regimes_df
    )


def test_regime_probabilities_match_brute_force_path_enumeration(spark):
    model = regimes.RegimeModel()
    closes_by_ticker = {
        "A": [100, 101, 99, 107, 100, 100, 101],
        "B": [50, 54, 53, 53.5],
    }
    bars_df = make_table_df(
        spark,
        "daily_bars",
        [
            bar
            for ticker, closes in closes_by_ticker.items()
            for bar in make_bars_from_closes(ticker, closes)
        ],
    )
    expected = []
    for closes in map(np.array, closes_by_ticker.values()):
        squared_returns = (closes[1:] / closes[:-1] - 1) ** 2
        state_paths = np.array(list(product([0, 1], repeat=len(squared_returns))))
        variances = np.array(model.variances)[state_paths]
        exit_probs = np.array(model.exits)[state_paths[:, :-1]]
        prior = np.array(model.starts)[state_paths[:, 0]] * np.where(
            np.diff(state_paths), exit_probs, 1 - exit_probs
        ).prod(axis=1)
        weights = prior * (
            np.exp(-squared_returns / squared_returns.mean() / variances / 2)
            / np.sqrt(variances)
        ).prod(axis=1)
        expected += list(weights @ state_paths / weights.sum())
    actual_pdf = to_sorted_pandas(
        regimes.label_regimes(build_return_series(bars_df, min_returns=1), model)
    )
    np.testing.assert_allclose(actual_pdf.stress_probability, expected)
    assert actual_pdf.stress_as_known.iloc[-1] == pytest.approx(expected[-1])


def test_filtered_stress_probability_predicts_higher_next_day_volatility(
    spark, sample_dir
):
    regimes_pdf = to_sorted_pandas(learning.market_regimes(spark, sample_dir))
    next_abs_returns = (
        regimes_pdf.capped_return.abs()
        .groupby(regimes_pdf.ticker)
        .transform(lambda x: (x / x.mean()).shift(-1))
    )
    is_stressed = regimes_pdf.stress_as_known > 0.5
    assert (
        next_abs_returns[is_stressed].mean()
        > 1.2 * next_abs_returns[~is_stressed].mean()
    )


def test_regimes_cover_all_returns_including_short_and_flat_series(spark, odd_dir):
    regimes_pdf = to_sorted_pandas(learning.market_regimes(spark, odd_dir))
    counts_pdf = select(
        odd_dir, "SELECT ticker, count(*) AS n FROM moves GROUP BY ticker"
    )
    assert regimes_pdf.ticker.value_counts().to_dict() == dict(
        zip(counts_pdf.ticker, counts_pdf.n, strict=True)
    )
    assert (
        regimes_pdf.stress_probability.between(0, 1).all() and counts_pdf.n.min() < 60
    )


def test_regime_fit_reports_non_convergence_at_iteration_limit(spark, odd_dir):
    _, report = regimes.fit_regimes(
        build_return_series(inputs.bars(spark, odd_dir)), max_passes=1
    )
    assert not report["converged"]


def test_roc_auc_distinguishes_nearly_equal_scores(spark):
    scores = [
        (0.5, False),
        (0.5 + 1e-12, True),
        (0.5 + 1e-12, False),
        (0.5 + 2e-12, True),
    ]
    summary = bad_prints.compute_roc_summary(
        spark.createDataFrame(scores, "score double, bad boolean"), "score", "bad"
    )
    assert summary == {"positives": 2, "negatives": 2, "area_under_roc": 3.5 / 4}
