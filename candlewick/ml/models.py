"""Training and scoring for the daily return and opening-price regressions.

These models are explanatory and do not forecast. The opening-price models use the same day's high,
low and close, and the return model's ``min_daily_return`` equals its label. For predictions without
look-ahead, use ``by_year.walk_forward_forecast``.
"""

from dataclasses import dataclass, replace

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.ml import design as designs
from candlewick.ml import features, split
from candlewick.ml.design import Design
from candlewick.ml.effects import EffectsModel, fit_effects
from candlewick.ml.encoding import Encoding, as_mllib_vectors, scale_design
from candlewick.ml.evaluation import compute_regression_metrics, with_rounded_prediction
from candlewick.ml.solver import ElasticNet
from candlewick.operators.filters import drop_null_rows

# Regularisation strength, L1 ratio and iteration limit for each model family.
RETURN_NET = ElasticNet(penalty=0.3, l1_share=0.8, max_iter=10)
OPEN_PRICE_NET = ElasticNet(penalty=0.1, l1_share=0.1, max_iter=10)
OPEN_FROM_RANGE_NET = ElasticNet(penalty=0.1, l1_share=0.6, max_iter=6)

# Each date covers about 0.1% of the rows, so its effect needs a far weaker penalty to stay non-zero.
RETURN_CATEGORICAL_NET = ElasticNet(penalty=0.01, l1_share=0.8, max_iter=10)

ALL_ROWS = "all"

# Products of values up to this magnitude can be summed without overflow.
_MAX_SAFE_MAGNITUDE = 1e100

Model = LinearRegressionModel | EffectsModel


@dataclass(frozen=True)
class RegressionResult:
    """A fitted model and its input rows with ``subset``, ``label`` and ``prediction`` columns.

    If ``design`` is set, features are stored as separate columns instead of one vector. A scaled
    model's predictions also include the columns of the ``unscaled`` design.
    """

    model: Model
    predictions: DataFrame
    design: Design | None = None
    unscaled: Design | None = None

    @property
    def metrics(self) -> DataFrame:
        """The RMSE and R² of each subset: ``all``, or ``train`` and ``test``."""
        return compute_regression_metrics(self.predictions, "subset")

    def with_features(self, *columns: str) -> DataFrame:
        """Select ``columns`` from the predictions, plus the model's MLlib ``features`` vector.

        For a scaled model, the unscaled vector is included as ``old_features``.
        """
        df = self.predictions
        if self.design is not None:
            extra_designs = {"old_features": self.unscaled} if self.unscaled else {}
            df = Encoding.fit(df.filter(_is_training()), self.design).encode(
                df, **extra_designs
            )
        vector_cols = (
            name for name in ("old_features", "features") if name in df.columns
        )
        selected_df = df.select(*columns, *vector_cols)
        return selected_df if self.design is None else as_mllib_vectors(selected_df)


def _is_training() -> Column:
    return F.col("subset") != split.TEST


def fit_elastic_net(train_df: DataFrame, params: ElasticNet) -> LinearRegressionModel:
    """Fit MLlib's linear regression, with an intercept, to ``features`` and ``label``."""
    return LinearRegression(
        maxIter=params.max_iter,
        regParam=params.penalty,
        elasticNetParam=params.l1_share,
    ).fit(train_df)


def predict(model: Model, df: DataFrame, decimals: int | None = None) -> DataFrame:
    """Add ``prediction`` and, if ``decimals`` is given, ``prediction_round``."""
    predictions_df = model.transform(df)
    return (
        predictions_df
        if decimals is None
        else with_rounded_prediction(predictions_df, decimals)
    )


def fit_regression(
    bars_df: DataFrame,
    design: Design | str,
    params: ElasticNet,
    scale: bool = False,
    holdout: float | None = None,
) -> RegressionResult:
    """Fit a design or an R formula to the bars with no nulls in its columns, and score them.

    A formula uses MLlib and suits a few thousand categorical levels; a design supports any number.
    ``scale`` divides each feature by its standard deviation first. ``holdout`` is the fraction of
    bars reserved for testing; these are not used to fit the encoder, scaler or model. ``bars_df``
    is scanned more than once, so it should be a table or a cheap projection of one.
    """
    split_df = (
        split.with_subset(bars_df, 1 - holdout)
        if holdout
        else bars_df.withColumn("subset", F.lit(ALL_ROWS))
    )
    if isinstance(design, Design):
        return _fit_design(split_df, design, params, scale)
    features_df = features.formula_features(
        split_df, design, _is_training() if holdout else None
    )
    return _fit_vectors(features_df, params, scale)


def _compute_overflow_scales(train_df: DataFrame, design: Design) -> dict[str, float]:
    """Return a divisor for each column that could overflow when squared. Usually empty."""
    max_abs_exprs = (
        F.max(F.abs(F.col(name).cast("double"))) for name in design.quantities
    )
    magnitudes = zip(design.quantities, train_df.agg(*max_abs_exprs).first())
    return {
        name: max_abs / _MAX_SAFE_MAGNITUDE
        for name, max_abs in magnitudes
        if max_abs and max_abs > _MAX_SAFE_MAGNITUDE
    }


def _fit_design(
    bars_df: DataFrame, design: Design, params: ElasticNet, scale: bool
) -> RegressionResult:
    df = drop_null_rows(bars_df, design.columns).withColumn(
        "label", F.col(design.label)
    )

    # The fit is invariant to feature scale, and to label scale if the penalty is rescaled to match.
    overflow_scales = _compute_overflow_scales(df.filter(_is_training()), design)
    label_scale = overflow_scales.get(design.label, 1.0)
    df = df.withColumns(
        {
            f"shrunk_{name}": F.col(name) / divisor
            for name, divisor in overflow_scales.items()
        }
    )
    model_design = design.renamed({name: f"shrunk_{name}" for name in overflow_scales})
    if scale:
        df, model_design = scale_design(df, df.filter(_is_training()), model_design)
    params = replace(params, penalty=params.penalty / label_scale)
    model = fit_effects(df.filter(_is_training()), model_design, params)
    predictions_df = predict(model, df).withColumn(
        "prediction", F.col("prediction") * label_scale
    )
    return RegressionResult(
        model, predictions_df, *((model_design, design) if scale else (design,))
    )


def _fit_vectors(df: DataFrame, params: ElasticNet, scale: bool) -> RegressionResult:
    if scale:
        df = features.scale_features(df, _is_training())
    train_df = df.filter(_is_training())
    model = EffectsModel() if train_df.isEmpty() else fit_elastic_net(train_df, params)
    return RegressionResult(model, predict(model, df))


def fit_returns_model(
    history_df: DataFrame,
    scale: bool = False,
    holdout: float | None = None,
    design: Design | str = designs.DAILY_RETURN,
) -> RegressionResult:
    """Regress the daily return on the other history columns, with per-ticker slopes."""
    return fit_regression(history_df, design, RETURN_NET, scale, holdout)


def fit_return_attribution_model(returns_df: DataFrame) -> RegressionResult:
    """Decompose the daily return into date, ticker and volume-bucket effects.

    The date effect captures the market-wide move. Volumes are bucketed by their number of digits.
    """
    bucketed_df = returns_df.withColumn(
        "volume_digits", F.length(F.col("volume").cast("string"))
    )
    return fit_regression(
        bucketed_df, designs.DAILY_RETURN_CATEGORICAL, RETURN_CATEGORICAL_NET
    )


def fit_open_price_model(
    prices_df: DataFrame,
    scale: bool = False,
    holdout: float | None = None,
    design: Design | str = designs.OPEN_PRICE,
) -> RegressionResult:
    """Regress the open on the same day's high, low, close and volume, with per-ticker slopes."""
    return fit_regression(prices_df, design, OPEN_PRICE_NET, scale, holdout)


def fit_open_from_range_model(prices_df: DataFrame) -> RegressionResult:
    """Regress the open on high, low and close only, and round the predictions to cents."""
    result = fit_regression(prices_df, designs.OPEN_FROM_RANGE, OPEN_FROM_RANGE_NET)
    return replace(result, predictions=with_rounded_prediction(result.predictions))
