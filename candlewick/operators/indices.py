"""Price indices and event studies over split-adjusted returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.lookup import with_company_field
from candlewick.operators.quality import index_trading_days
from candlewick.operators.series import effective_splits
from candlewick.sources.scratch import materialize


def compute_sector_price_indices(
    adjusted_df: DataFrame, companies: DataFrame
) -> DataFrame:
    """Compute a daily base-100 index for each sector and for the whole market (null sector).

    ``adjusted_df`` comes from ``split_adjusted_returns``. Each return is weighted by the previous
    bar's turnover to avoid look-ahead bias. A stock with no such turnover is excluded that day.
    """
    date_desc_window = Window.partitionBy("ticker").orderBy(F.desc("date"))
    weight = F.lead(F.col("adjusted_close") * F.col("adjusted_volume")).over(
        date_desc_window
    )
    constituents = adjusted_df.withColumn("weight", weight).filter(
        "close_return IS NOT NULL AND weight > 0"
    )
    weighted_return = F.sum(F.col("weight") * F.col("close_return")) / F.sum("weight")
    growth = F.product(1 + F.col("index_return") / 100)
    return (
        with_company_field(constituents, companies, "sector", "sector", skewed=False)
        .withColumn("sector", F.explode(F.array("sector", F.lit(None))))
        .groupBy("sector", "date")
        .agg(F.count("*").alias("member_count"), weighted_return.alias("index_return"))
        .withColumn(
            "index_level",
            100 * growth.over(Window.partitionBy("sector").orderBy("date")),
        )
    )


def split_event_study(
    adjusted_df: DataFrame,
    split_notices: DataFrame,
    calendar: DataFrame,
    window_days: int = 10,
) -> DataFrame:
    """Compute the mean market-adjusted return per trading day within ``window_days`` of a split.

    Forward and reverse splits are aggregated separately. Splits on non-trading days and 1:1 splits
    are ignored, and an event counts only on days when its stock has a return.
    """
    returns = materialize(adjusted_df.select("ticker", "date", "close_return").dropna())
    # Both broadcast tables have one row per day.
    market_returns = F.broadcast(
        returns.groupBy("date").agg(F.avg("close_return").alias("market"))
    )
    trading_days = F.broadcast(index_trading_days(calendar))

    split_type = F.when(F.col("ratio") < 1, "forward").otherwise("reverse")
    event_days = (
        effective_splits(split_notices)
        .filter("ratio != 1")
        .join(trading_days, "date")
        .withColumn(
            "day_offset", F.explode(F.sequence(F.lit(-window_days), F.lit(window_days)))
        )
        .select(
            "ticker",
            split_type.alias("kind"),
            "day_offset",
            F.expr("day + day_offset AS day"),
        )
        .join(trading_days, "day")
    )
    avg_abnormal_return = F.avg(F.col("close_return") - F.col("market")).alias(
        "average_abnormal_return"
    )
    cumulative_window = Window.partitionBy("kind").orderBy("day_offset")
    return (
        event_days.join(returns, ["ticker", "date"])
        .join(market_returns, "date")
        .groupBy("kind", "day_offset")
        .agg(F.count("*").alias("event_count"), avg_abnormal_return)
        .withColumn(
            "cumulative_abnormal_return",
            F.sum("average_abnormal_return").over(cumulative_window),
        )
    )
