"""Queries for company descriptions, running volume statistics, trading frequency and related reports."""

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import lookup, volume
from candlewick.queries import inputs
from candlewick.schema import ACTIVITY_COLUMNS, HISTORY_INPUTS


def _returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.returns(spark, data_dir).select(*HISTORY_INPUTS, "daily_return")


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.trading_activity(
        volume.ranked_volume_stats(_returns(spark, data_dir))
    )


def _activity_with_mean_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.trading_activity(
        volume.ranked_return_and_volume_stats(_returns(spark, data_dir))
    )


def describe_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar with its company description, or a default for unknown tickers."""
    bars = inputs.prices(spark, data_dir).select("bar_id", "date", "ticker")
    return lookup.with_company_description(bars, inputs.companies(spark, data_dir))


def ranked_volume_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running volume statistics per ticker, ordered by volume descending."""
    bars = inputs.prices(spark, data_dir).select("bar_id", "ticker", "date", "volume")
    return volume.ranked_volume_stats(bars)


def trading_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar with its trading frequency and company description."""
    activity = _activity_with_mean_return(spark, data_dir)
    enriched = lookup.with_company_description(
        activity, inputs.companies(spark, data_dir)
    )
    return enriched.select(*ACTIVITY_COLUMNS)


def highest_average_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten bars by running mean volume."""
    candidates = volume.highest_volume_contenders(_returns(spark, data_dir))
    volume_stats = volume.ranked_return_and_volume_stats(candidates)
    return volume.highest_average_volume(
        volume_stats, inputs.companies(spark, data_dir)
    )


def most_traded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten bars by trading frequency."""
    candidates = volume.most_traded_contenders(_returns(spark, data_dir))
    activity = volume.trading_activity(
        volume.ranked_return_and_volume_stats(candidates)
    )
    return volume.most_traded(activity, inputs.companies(spark, data_dir))


def most_traded_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar with the highest trading frequency for each trading day."""
    return volume.most_traded_by_day(
        _activity(spark, data_dir), inputs.companies(spark, data_dir)
    )


def market_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total volume, mean volume and mean return per trading day."""
    return volume.market_volume_by_day(inputs.returns(spark, data_dir))


def market_volume_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and return statistics per month of the year."""
    return volume.market_volume_by_month(inputs.returns(spark, data_dir))


def volume_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and return statistics per quarter of the year and ticker."""
    return volume.volume_by_quarter(inputs.returns(spark, data_dir))


def activity_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trading-frequency statistics per quarter of the year and ticker."""
    return volume.activity_by_quarter(_activity(spark, data_dir))


def activity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trading-frequency statistics per year and ticker."""
    return volume.activity_by_year(_activity(spark, data_dir))


def profile_volume_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the running volume statistics and trading frequency."""
    return volume.profile_activity(_activity_with_mean_return(spark, data_dir))
