"""Features, splits and regressions.

A query that returns a model's predictions stores them in scratch space, with their RMSE and R² as
the table ``metrics`` beside them. The tables that only the fit needed are removed at once.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.ml import by_year, converged, evaluation, features, models, split
from candlewick.ml.design import (
    DAILY_RETURN,
    OPEN_FROM_RANGE,
    OPEN_PRICE,
    OPEN_PRICE_BY_SECTOR,
    OPEN_PRICE_CATEGORICAL,
    Design,
)
from candlewick.ml.effects import fit_effects
from candlewick.ml.encoding import Encoding
from candlewick.operators.filters import drop_null_rows, filter_without_pushdown
from candlewick.operators.lookup import with_company_field
from candlewick.operators.returns import return_history, with_daily_return
from candlewick.plans.regression_job import HOLDOUT, export_models, store_with_metrics
from candlewick.queries import inputs
from candlewick.schema import BAR_COLUMNS
from candlewick.sources import files
from candlewick.sources.scratch import materialize, scratch_folder, scratch_scope

_ID_COLUMNS = ("bar_id", "date", "ticker")
_PREDICTION_COLUMNS = (*_ID_COLUMNS, "label", "prediction")
_SUBSET_PREDICTION_COLUMNS = (*_ID_COLUMNS, "subset", "label", "prediction")

Query = Callable[[SparkSession, str], DataFrame]


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.prices(spark, data_dir).select(*BAR_COLUMNS)


def _materialized_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed bars, parsed once for a model that passes over them several times."""
    return materialize(_prices(spark, data_dir))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(inputs.history(spark, data_dir))


def _materialize_predictions(*metric_keys: str) -> Callable[[Query], Query]:
    """Store a query's predictions with their metrics, and release its other scratch tables."""

    def decorate(predict: Query) -> Query:
        @wraps(predict)
        def query(spark: SparkSession, data_dir: str) -> DataFrame:
            output = scratch_folder(spark, predict.__name__)
            with scratch_scope():
                return store_with_metrics(
                    predict(spark, data_dir), output, *metric_keys
                )

        return query

    return decorate


def _encode_features(bars: DataFrame, design: Design) -> DataFrame:
    rows = drop_null_rows(bars, design.columns)
    encoded = Encoding.fit(rows, design).encode(rows)
    return encoded.select(
        "bar_id",
        F.col(design.label).alias("label"),
        F.col("features.size").alias("feature_count"),
        F.col("features.indices").alias("positions"),
        F.col("features.values").alias("feature_values"),
    )


def _fit_range_model(prices: DataFrame) -> DataFrame:
    return converged.fit_converged(prices, OPEN_FROM_RANGE, models.OPEN_FROM_RANGE_NET)


def _score_range_model(model: DataFrame, prices: DataFrame) -> DataFrame:
    return converged.score(
        model, prices.withColumn("label", F.col("open")), OPEN_FROM_RANGE
    )


def _range_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    prices = _prices(spark, data_dir)
    return _score_range_model(
        _fit_range_model(prices), drop_null_rows(prices, OPEN_FROM_RANGE.columns)
    )


def price_formula_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The non-zero features of the opening-price model."""
    return _encode_features(_prices(spark, data_dir), OPEN_PRICE)


def return_formula_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The non-zero features of the return model."""
    return _encode_features(_history(spark, data_dir), DAILY_RETURN)


def scaled_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """High, low and close as a feature vector, before and after scaling to unit spread."""
    design = OPEN_FROM_RANGE
    assembled = features.assemble_features(
        _prices(spark, data_dir), design.numbers, design.label
    )
    arrays = (
        vector_to_array(F.col(name)).alias(name)
        for name in ("old_features", "features")
    )
    return features.scale_features(assembled).select("bar_id", "label", *arrays)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar's side of a repeatable 70/30 split."""
    return split.with_subset(
        _prices(spark, data_dir).select("bar_id", "ticker", "date")
    )


def elastic_net_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The converged elastic net of the open on high, low and close."""
    return _fit_range_model(_prices(spark, data_dir)).drop("rmse")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The RMSE and R² of the converged model over all bars."""
    return evaluation.compute_regression_metrics(_range_predictions(spark, data_dir))


def residuals_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the converged model misses: each ticker's mean, typical and largest residual."""
    return evaluation.summarise_residuals(_range_predictions(spark, data_dir), "ticker")


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest year's bars, scored by a model fitted on earlier years, stored and loaded."""
    prices = _prices(spark, data_dir)
    year = F.year("date")
    latest = prices.agg(F.max(year)).first()[0]
    path = f"{scratch_folder(spark, 'model')}/open_from_range"
    files.write_parquet(
        _fit_range_model(filter_without_pushdown(prices, year < latest)), path
    )
    scored = _score_range_model(
        files.read_parquet(spark, path), prices.filter(year == latest)
    )
    return evaluation.with_rounded_prediction(scored).select(
        *_PREDICTION_COLUMNS, "prediction_round"
    )


def elastic_net_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six settings of the opening-price regression, compared by leaving out a year at a time."""
    prices = _prices(spark, data_dir)
    return by_year.tune_by_year(prices, OPEN_FROM_RANGE, (0.1, 0.3), (0.1, 0.6, 0.8))


def per_ticker_open_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """A converged opening-price regression for each ticker."""
    prices = _prices(spark, data_dir)
    return converged.fit_per_group(
        prices, OPEN_FROM_RANGE, models.OPEN_FROM_RANGE_NET, "ticker"
    )


def walk_forward_return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar's return as forecast from earlier days, by a model refitted every year."""
    output = scratch_folder(spark, "forecast")
    with scratch_scope():
        forecast = by_year.walk_forward_forecast(
            inputs.current_returns(spark, data_dir)
        )
        return store_with_metrics(forecast, output, "year").drop("year")


@_materialize_predictions()
def return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily return as explained by the rest of the history, with residuals."""
    predictions = models.fit_returns_model(_history(spark, data_dir)).predictions
    return evaluation.with_residuals(predictions).select(
        *_PREDICTION_COLUMNS, "residual"
    )


@_materialize_predictions()
def return_model_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The return model on features scaled to unit spread."""
    return models.fit_returns_model(
        _history(spark, data_dir), scale=True
    ).predictions.select(*_PREDICTION_COLUMNS)


@_materialize_predictions("subset")
def return_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The return model fitted on 70% of the history and tested on the rest."""
    regression = models.fit_returns_model(_history(spark, data_dir), holdout=HOLDOUT)
    return regression.predictions.select(*_SUBSET_PREDICTION_COLUMNS)


@_materialize_predictions()
def return_model_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily return as the sum of effects of its date, its ticker and the size of its volume."""
    returns = with_daily_return(_materialized_prices(spark, data_dir))
    return models.fit_return_attribution_model(returns).predictions.select(
        *_PREDICTION_COLUMNS
    )


@_materialize_predictions()
def open_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The open as explained by the day's other figures, with slopes per ticker."""
    return models.fit_open_price_model(
        _materialized_prices(spark, data_dir)
    ).predictions.select(*_PREDICTION_COLUMNS)


@_materialize_predictions()
def open_price_model_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The opening-price model on features scaled to unit spread."""
    regression = models.fit_open_price_model(
        _materialized_prices(spark, data_dir), scale=True
    )
    return regression.predictions.select(*_PREDICTION_COLUMNS)


@_materialize_predictions("subset")
def open_price_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The opening-price model fitted on 70% of the bars and tested on the rest."""
    regression = models.fit_open_price_model(
        _materialized_prices(spark, data_dir), holdout=HOLDOUT
    )
    return regression.predictions.select(*_SUBSET_PREDICTION_COLUMNS)


@_materialize_predictions()
def open_price_model_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """The opening-price model with a separate effect for each date and each volume."""
    prices = _materialized_prices(spark, data_dir)
    regression = models.fit_open_price_model(prices, design=OPEN_PRICE_CATEGORICAL)
    return regression.predictions.select(*_PREDICTION_COLUMNS)


@_materialize_predictions()
def open_from_range_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The open as explained by high, low and close alone, also rounded to cents."""
    regression = models.fit_open_from_range_model(_materialized_prices(spark, data_dir))
    return regression.predictions.select(*_PREDICTION_COLUMNS, "prediction_round")


@_materialize_predictions()
def open_price_model_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The opening-price model with slopes per sector, which also fit a newly listed ticker."""
    prices = _prices(spark, data_dir)
    companies = inputs.companies(spark, data_dir)
    bars = materialize(
        with_company_field(prices.drop("volume"), companies, "sector", "sector")
    )
    regression = models.fit_open_price_model(bars, design=OPEN_PRICE_BY_SECTOR)
    return regression.predictions.select(*_ID_COLUMNS, "sector", "label", "prediction")


def prediction_features_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all seven models, and give the scaled ones' features before and after scaling."""
    output = scratch_folder(spark, "models")
    with scratch_scope():
        prices = _materialized_prices(spark, data_dir)
        export_models(
            materialize(return_history(with_daily_return(prices))), prices, output
        )

    old = F.unwrap_udt("old_features")
    new = F.unwrap_udt("features")

    def scaled_value(position: Column) -> Column:
        place = F.array_position(new["indices"], position).cast("int") - 1
        return F.coalesce(F.get(new["values"], place), F.lit(0.0))

    def read_back(model: str) -> DataFrame:
        return files.read_parquet(spark, f"{output}/predictions/{model}").select(
            F.lit(model).alias("model"),
            *_PREDICTION_COLUMNS,
            old["size"].alias("feature_count"),
            old["indices"].alias("positions"),
            old["values"].alias("old_feature_values"),
            F.transform(old["indices"], scaled_value).alias("feature_values"),
        )

    return read_back("return_model_scaled").union(read_back("open_price_model_scaled"))


def open_price_ticker_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tickers that depart from the opening-price model's shared line, and by how much."""
    rows = drop_null_rows(_prices(spark, data_dir), OPEN_PRICE.columns)
    [(factor, effects)] = fit_effects(
        rows, OPEN_PRICE, models.OPEN_PRICE_NET
    ).effects.items()
    names = "intercept", *(f"{name}_slope" for name in factor.slopes)
    shifts = (
        F.col(factor.effect)[slot].alias(f"{n}_shift") for slot, n in enumerate(names)
    )
    return effects.table.select("ticker", *shifts)
