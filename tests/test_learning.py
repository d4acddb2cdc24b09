"""Tests for regression models, checked against optimality conditions and MLlib."""

import logging
import math
from itertools import product
from pathlib import PurePosixPath

import numpy as np
import pytest
from pyspark.sql import functions as F
from candlewick.ml import by_year, converged, evaluation, models
from candlewick.ml.design import OPEN_PRICE, OPEN_PRICE_BY_SECTOR, Design, Factor
from candlewick.ml.solver import ElasticNet
from candlewick.operators.returns import daily_returns, return_history
from candlewick.queries import inputs, learning
from candlewick.schema import OHLC_COLUMNS
from candlewick.sources.scratch import materialize
from tests.markets import NEW_YEAR, write_market
from tests.support import assert_same_rows, column

RANGE_FEATURES = ["high", "low", "close"]
RANGE_ELASTIC_NET = models.OPEN_FROM_RANGE_NET
INTERACTION_DESIGN = Design("y", ("x", "z"), (Factor("kind", ("x",)),))


@pytest.fixture(scope="module")
def examples(spark):
    """Build synthetic rows with a slope and intercept per ``kind`` and an offset per ``shift``."""
    rng = np.random.default_rng(4)
    kind = rng.choice(4, 400, p=[0.5, 0.25, 0.15, 0.1])
    shift = rng.choice(3, 400, p=[0.5, 0.3, 0.2])
    x, z, noise = rng.normal(size=(3, 400))
    y = (
        2
        + (1 + 2 * (kind == 1) - (kind == 2)) * x
        + 3 * (kind == 2)
        + 2 * (shift == 1)
        + noise / 2
    )
    rows = zip(
        range(400), map(str, kind), map(str, shift), x.tolist(), z.tolist(), y.tolist()
    )
    schema = "bar_id INT, kind STRING, shift STRING, x DOUBLE, z DOUBLE, y DOUBLE"
    return spark.createDataFrame(spark.createDataFrame(list(rows), schema).toArrow())


def load_complete_prices(spark, data_dir):
    prices = inputs.prices(spark, data_dir).withColumn("year", F.year("date"))
    return (
        prices.dropna(subset=list(OHLC_COLUMNS)).drop("loaded_at").toArrow().to_pandas()
    )


def fit_coordinate_descent(bars, elastic_net):
    """Fit a reference elastic net by coordinate descent and return the intercept and slopes."""
    x = bars[RANGE_FEATURES].to_numpy()
    y = bars["open"].to_numpy()
    scaled = (x - x.mean(axis=0)) / x.std(axis=0)
    gram = scaled.T @ scaled / len(y)
    xty = scaled.T @ y / len(y)
    beta = np.zeros(3)
    for j in list(range(3)) * 2000:
        rho = xty[j] - gram[j] @ beta + beta[j]
        soft_thresholded = np.sign(rho) * max(
            abs(rho) - elastic_net.penalty * elastic_net.l1_share, 0
        )
        beta[j] = soft_thresholded / (
            1 + elastic_net.penalty * (1 - elastic_net.l1_share) / y.std()
        )
    slopes = beta / x.std(axis=0)
    return y.mean() - x.mean(axis=0) @ slopes, slopes


def compute_residuals(bars, intercept, slopes):
    return bars["open"] - intercept - bars[RANGE_FEATURES].to_numpy() @ slopes


def assert_minimizes_objective(model, bars):
    """Assert that the model minimizes the convex objective, i.e. that zero is a subgradient."""
    x = bars[RANGE_FEATURES].to_numpy()
    slopes = np.array([model[f"{name}_slope"] for name in RANGE_FEATURES])
    residual = compute_residuals(bars, model.intercept, slopes).to_numpy()
    lasso = 0.1 * 0.6
    ridge = 0.1 * 0.4 / bars["open"].std(ddof=0)
    beta = slopes * x.std(axis=0)
    for feature, weight in zip(x.T, beta):
        if np.ptp(feature) == 0:
            assert weight == 0
            continue
        neg_gradient = (feature - feature.mean()) @ residual / len(
            x
        ) / feature.std() - ridge * weight
        if weight:
            assert neg_gradient == pytest.approx(lasso * np.sign(weight), abs=1e-6)
        else:
            assert abs(neg_gradient) <= lasso + 1e-6
    assert residual.mean() == pytest.approx(0, abs=1e-8)
    assert model.row_count == len(x)
    penalty = lasso * abs(beta).sum() + ridge * beta @ beta / 2
    assert model.objective == pytest.approx((residual**2).mean() / 2 + penalty)


def r2(scored, prediction_col="prediction"):
    return 1 - ((scored["label"] - scored[prediction_col]) ** 2).mean() / scored[
        "label"
    ].var(ddof=0)


@pytest.mark.parametrize("folder", ["odd_market", "larger_market"])
def test_converged_models_minimize_objective(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    bars = load_complete_prices(spark, data_dir)
    assert_minimizes_objective(
        learning.elastic_net_coefficients(spark, data_dir).first(), bars
    )

    groups = {
        ticker: rows
        for ticker, rows in bars.groupby("ticker")
        if rows["open"].nunique() > 1
    }
    ticker_models = learning.per_ticker_open_models(spark, data_dir).collect()
    assert sorted(model.ticker for model in ticker_models) == sorted(groups)
    for model in ticker_models:
        assert_minimizes_objective(model, groups[model.ticker])


def test_constant_columns_have_zero_slope(spark):
    df = spark.range(999).selectExpr("0.1D AS flat", "double(id) AS x")
    constant_label_model = converged.fit_converged(
        df, Design("flat", ("x",)), RANGE_ELASTIC_NET
    ).first()
    assert constant_label_model == (999, 0.0, 0.0, 0.1, 0.0)
    assert (
        converged.fit_converged(df, Design("x", ("flat",)), RANGE_ELASTIC_NET)
        .first()
        .flat_slope
        == 0
    )
    scored = df.selectExpr("flat AS label", "x AS prediction")
    assert evaluation.compute_regression_metrics(scored).first().r2 is None


def test_converged_model_metrics_and_residuals_match_reference(spark, odd_market):
    bars = load_complete_prices(spark, odd_market)
    bars["error"] = compute_residuals(
        bars, *fit_coordinate_descent(bars, RANGE_ELASTIC_NET)
    )
    mse = (bars["error"] ** 2).mean()
    expected_metrics = len(bars), math.sqrt(mse), 1 - mse / bars["open"].var(ddof=0)
    assert tuple(
        learning.regression_metrics(spark, odd_market).first()
    ) == pytest.approx(expected_metrics)

    actual = learning.residuals_by_ticker(spark, odd_market).collect()
    assert {row.ticker or "": row[1:] for row in actual} == {
        ticker: pytest.approx(
            (len(e), e.mean(), math.sqrt((e**2).mean()), e.abs().max())
        )
        for ticker, e in bars["error"].groupby(bars["ticker"].fillna(""))
    }


def test_saved_model_is_trained_on_earlier_years_only(spark, odd_market):
    bars = load_complete_prices(spark, odd_market)
    intercept, slopes = fit_coordinate_descent(
        bars[bars["year"] < 2022], RANGE_ELASTIC_NET
    )
    test_df = (
        inputs.prices(spark, odd_market)
        .where("year(date) = 2022")
        .select("bar_id", *RANGE_FEATURES)
    )
    expected = {
        i: None if None in x else intercept + slopes @ x for i, *x in test_df.collect()
    }
    scored = learning.saved_model_scoring(spark, odd_market).select(
        "bar_id", "prediction"
    )
    assert dict(scored.collect()) == pytest.approx(expected)


def test_tuning_matches_refitting_each_fold(spark, odd_market):
    bars = load_complete_prices(spark, odd_market).dropna(subset="year")
    actual = learning.elastic_net_tuning(spark, odd_market).collect()
    assert len(actual) == 6
    for row in actual:
        elastic_net = ElasticNet(row.penalty, row.l1_share)
        fold_rmses = [
            math.sqrt(
                (
                    compute_residuals(
                        held_out,
                        *fit_coordinate_descent(
                            bars[bars["year"] != year], elastic_net
                        ),
                    )
                    ** 2
                ).mean()
            )
            for year, held_out in bars.groupby("year")
        ]
        assert (row.fold_count, row.validation_rmse) == (
            3,
            pytest.approx(np.mean(fold_rmses)),
        )
    assert [row for row in actual if row.is_best] == [
        min(actual, key=lambda r: r.validation_rmse)
    ]


@pytest.mark.parametrize(
    "design", [OPEN_PRICE_BY_SECTOR, "open ~ close + sector:close"]
)
def test_sector_model_handles_high_ticker_cardinality(spark, design):
    price_exprs = (
        f"double(id % 97 + {n}) AS {name}" for n, name in enumerate(OHLC_COLUMNS)
    )
    key_exprs = (
        "string(id) AS ticker",
        "string(id % 3) AS sector",
        "bigint(NULL) AS volume",
    )
    bars = spark.range(125_000).selectExpr(*price_exprs, *key_exprs)
    assert (
        models.fit_open_price_model(bars, design=design).metrics.first().row_count
        == 125_000
    )


@pytest.mark.parametrize("huge", [["close"], OHLC_COLUMNS])
def test_models_tolerate_extreme_price_outlier(spark, sample_market, huge):
    prices = inputs.prices(spark, sample_market).dropna()
    is_outlier = F.col("bar_id") == prices.first().bar_id
    prices = prices.withColumns(
        {n: F.when(is_outlier, 1e160).otherwise(F.col(n)) for n in huge}
    )
    history = materialize(return_history(daily_returns(prices)))
    for regression in (
        models.fit_open_price_model(prices, scale=True),
        models.fit_open_from_range_model(prices),
        models.fit_returns_model(history),
    ):
        assert regression.metrics.first().r2 > -0.01


def test_metrics_are_stored_alongside_predictions(spark, sample_market):
    predictions = learning.open_from_range_model(spark, sample_market)
    output_dir = PurePosixPath(predictions.inputFiles()[0]).parents[1]
    stored_metrics = spark.read.parquet(f"{output_dir}/metrics")
    assert_same_rows(stored_metrics, evaluation.compute_regression_metrics(predictions))


@pytest.mark.parametrize("folder", ["odd_market", "sample_market"])
@pytest.mark.parametrize(
    "query, needed",
    [
        (learning.open_price_model, ["volume", "ticker"]),
        (learning.open_price_model_scaled, ["volume", "ticker"]),
        (learning.open_price_model_holdout, ["volume", "ticker"]),
        (learning.open_price_model_categorical, ["volume", "ticker", "date"]),
        (learning.open_price_model_by_sector, []),
        (learning.open_from_range_model, []),
    ],
)
def test_open_models_are_no_worse_than_close_baseline(
    spark, request, caplog, folder, query, needed
):
    data_dir = request.getfixturevalue(folder)
    valid_df = inputs.prices(spark, data_dir).dropna(subset=[*OHLC_COLUMNS, *needed])
    with caplog.at_level(logging.INFO, "candlewick"):
        predictions = query(spark, data_dir)
    assert "rmse" in caplog.text
    scored = predictions.join(
        valid_df.select("bar_id", "open", "close"), "bar_id", "full"
    ).toPandas()
    assert (scored["label"] == scored["open"]).all()
    assert scored["prediction"].notna().all()
    train = scored[scored["subset"] == "train"] if "subset" in scored else scored
    assert r2(train) >= r2(train, "close") - 0.01
    if "subset" in scored:
        held_out = scored[scored["subset"] == "test"]
        assert r2(held_out) >= r2(held_out, "close") - 0.05


@pytest.mark.parametrize("folder", ["sample_market", "larger_market"])
def test_open_model_beats_close_baseline_on_held_out_bars(spark, request, folder):
    prices = inputs.prices(spark, request.getfixturevalue(folder))
    held_out = models.fit_open_price_model(prices, holdout=0.3).predictions.where(
        "subset = 'test'"
    )
    scored = held_out.select("label", "prediction", "close").toPandas()
    assert r2(scored) > r2(scored, "close")


@pytest.mark.parametrize("folder", ["odd_market", "sample_market"])
def test_return_models_fit_well_and_are_scale_invariant(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    history = inputs.history(spark, data_dir)
    unscaled, scaled, holdout = (
        query(spark, data_dir).orderBy("bar_id").toPandas()
        for query in (
            learning.return_model,
            learning.return_model_scaled,
            learning.return_model_holdout,
        )
    )
    assert len(unscaled) == len(holdout) == history.drop("date").dropna().count()
    np.testing.assert_allclose(
        unscaled["residual"], unscaled["label"] - unscaled["prediction"]
    )
    np.testing.assert_allclose(unscaled["prediction"], scaled["prediction"], atol=1e-6)
    assert (
        min(r2(unscaled), *(r2(subset) for _, subset in holdout.groupby("subset")))
        > 0.9
    )


@pytest.mark.parametrize(
    "query, sign",
    [
        (learning.open_price_model_categorical, 1),
        (learning.return_model_categorical, -1),
    ],
)
def test_categorical_models_recover_known_effects(spark, tmp_path, query, sign):
    """Recover synthetic offsets of open from close: +8 on one date and -5 at one volume."""
    rng, rows = np.random.default_rng(1), []
    levels = product(range(1, 9), (5, 50, 500, 5000), "ABCDE" * 5)
    for n, (day, volume, ticker) in enumerate(levels):
        close = rng.uniform(80, 120)
        prices = (
            close + 8 * (day == 3) - 5 * (volume == 50),
            close + 9,
            close - 6,
            close,
        )
        rows.append(
            (n, f"2021-3-{day}", *map(str, (*prices, volume)), ticker, NEW_YEAR)
        )
    scored = (
        query(spark, write_market(tmp_path, price_bars=rows))
        .orderBy("bar_id")
        .toPandas()
    )
    assert len(scored) == len(rows)
    design_matrix = [
        [1, float(row[5]), row[1] == "2021-3-3", row[6] == "50"] for row in rows
    ]
    effects = np.linalg.lstsq(np.array(design_matrix), scored["prediction"])[0][2:]
    assert effects == pytest.approx([8 * sign, -5 * sign], abs=0.6)


def test_shared_coefficients_plus_ticker_effects_reproduce_predictions(
    spark, odd_market
):
    regression = models.fit_open_price_model(inputs.prices(spark, odd_market))
    shared_terms = sum(
        slope * F.col(name) for name, slope in regression.model.slopes.items()
    )
    ticker_terms = F.col("intercept_shift") + sum(
        F.col(f"{x}_slope_shift") * F.col(x) for x in RANGE_FEATURES
    )
    effects_df = learning.open_price_ticker_effects(spark, odd_market)
    reconstructed = (
        regression.model.intercept + shared_terms + F.coalesce(ticker_terms, F.lit(0.0))
    )
    assert not effects_df.isEmpty()
    assert_same_rows(
        regression.predictions.join(effects_df, "ticker", "left").select(
            "bar_id", reconstructed
        ),
        regression.predictions.select("bar_id", "prediction"),
    )


def test_forecast_covers_later_years_and_is_no_worse_than_zero_baseline(
    spark, larger_market
):
    bars = inputs.current_returns(spark, larger_market).orderBy("date").toPandas()
    expected = bars[
        bars.duplicated("ticker") & (bars["date"].map(lambda day: day.year) > 2020)
    ]
    actual = learning.walk_forward_return_forecast(spark, larger_market).toPandas()
    assert sorted(zip(actual.ticker, actual.date)) == sorted(
        zip(expected.ticker, expected.date)
    )
    assert np.isfinite(actual["prediction"]).all()
    assert ((actual["label"] - actual["prediction"]) ** 2).mean() <= (
        actual["label"] ** 2
    ).mean()


def test_forecast_has_no_lookahead_bias(spark, odd_market):
    returns = inputs.current_returns(spark, odd_market)
    cutoff = "DATE '2021-06-03'"
    perturbed = returns.withColumn(
        "daily_return", F.expr(f"if(date >= {cutoff}, 1e9, daily_return)")
    )
    left, right = (
        by_year.walk_forward_forecast(df).drop("label") for df in (returns, perturbed)
    )
    assert left.select("prediction").distinct().count() > 100
    assert_same_rows(left.where(f"date <= {cutoff}"), right.where(f"date <= {cutoff}"))


@pytest.mark.parametrize(
    "query, rows",
    [
        (learning.elastic_net_coefficients, 1),
        (learning.regression_metrics, 1),
        (learning.elastic_net_tuning, 6),
        (learning.residuals_by_ticker, 0),
        (learning.saved_model_scoring, 0),
        (learning.per_ticker_open_models, 0),
        (learning.walk_forward_return_forecast, 0),
        (learning.return_model_scaled, 0),
        (learning.open_price_model_categorical, 0),
        (learning.open_price_ticker_effects, 0),
        (learning.open_from_range_model, 0),
    ],
)
def test_empty_training_data(spark, empty_market, query, rows):
    assert len(query(spark, empty_market).collect()) == rows
