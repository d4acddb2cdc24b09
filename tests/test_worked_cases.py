"""Test each analytic on a few synthetic bars with hand-computed results."""

import math
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
import pytest

from candlewick import settings
from candlewick.ml import factors, peers
from candlewick.operators import indices, quality, series, trades, versions
from candlewick.operators.prices import parse_prices
from candlewick.plans import backtest
from candlewick.plans.price_master import run_price_master_job
from candlewick.queries import analytics, inputs, upkeep, upkeep_sql
from candlewick.sources import files
from tests.support import assert_matches_sql, assert_same_rows, column, table


def make_date(day: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 1 March 2021."""
    return date(2021, 2, 28) + timedelta(day)


def make_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2021, 2, 28, hour, tzinfo=timezone.utc) + timedelta(day)


def make_raw_row(ticker: str, day: int, close, open_=100) -> tuple:
    return str(make_date(day)), str(open_), "999", "1", str(close), "10", ticker


@pytest.fixture
def bars(spark):
    def make_bars(column_names: str, *rows: tuple):
        """Build a DataFrame from tuples of ticker, day number and the named columns' values."""
        keys = ["ticker", "date", *column_names.split()]
        records = [
            dict(zip(keys, (ticker, make_date(day), *rest)))
            for ticker, day, *rest in rows
        ]
        return spark.createDataFrame(pa.Table.from_pylist(records))

    return make_bars


@pytest.fixture
def companies(spark):
    return table(spark, "companies", [("A", "Anvils", "Tools"), ("B", None, "Tools")])


@pytest.fixture
def calendar(spark):
    return table(
        spark,
        "market_calendar",
        [(make_date(n), make_date(n).weekday() < 5) for n in range(1, 15)],
    )


def test_moving_averages_warm_up_and_keep_state_across_batches(spark, bars):
    closes = [
        ("A", 1, 10.0),
        ("A", 2, None),
        ("A", 3, 20.0),
        ("A", 9, 60.0),
        ("B", 1, 8.0),
    ]
    with settings.overridden(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}
    ):
        actual = series.moving_averages(bars("close", *closes), lengths=(2, 3), span=3)
        assert_same_rows(
            actual.drop("ticker", "date"),
            [
                (10.0, None, None, 10.0),
                (20.0, 15.0, None, 15.0),
                (60.0, 40.0, 30.0, 37.5),
            ]
            + [(8.0, None, None, 8.0)],
        )


def test_drawdown_uses_zero_as_initial_peak(bars):
    rows = [("A", 1, -3.0), ("A", 2, 1.0), ("B", 1, 5.0), ("B", 2, -7.0), ("B", 3, 9.0)]
    actual = series.max_drawdown(bars("daily_return", *rows))
    assert_same_rows(actual, [("A", 2, -2.0, 0.0, 3.0), ("B", 3, 7.0, 7.0, 7.0)])


def test_volume_spike_must_exceed_three_times_baseline(bars):
    def make_history(ticker, days, last_volume):
        return [
            (ticker, n, 4.0, 5.0, 100 if n < days else last_volume)
            for n in range(days + 1)
        ]

    rows = [
        *make_history("A", 20, 300),
        *make_history("B", 20, 301),
        *make_history("C", 19, 9000),
    ]
    actual = series.volume_spikes(bars("open close volume", *rows))
    assert_same_rows(actual, [("B", make_date(20), 301, 100.0, 3.01, 25.0)])


def test_monthly_bars_compound_daily_returns(bars):
    rows = [
        ("A", 31, 20.0, 21.0, 9.0, 10.0, 7, -50.0),
        ("A", 1, 8.0, 13.0, 7.0, 12.0, 5, 50.0),
    ]
    actual = series.monthly_bars(bars("open high low close volume daily_return", *rows))
    assert_same_rows(
        actual, [("A", make_date(1), 2, 8.0, 21.0, 7.0, 10.0, 12, 0.0, -25.0)]
    )


def test_volatility_requires_two_observations_per_year(bars):
    rows = [("A", 1, 1.0), ("A", 2, 3.0), ("A", 400, 9.0)]
    assert_same_rows(
        series.volatility_by_year(bars("daily_return", *rows)),
        [(2021, "A", 2, 2.0, math.sqrt(2 * 252)), (2022, "A", 1, 9.0, None)],
    )


def test_split_adjusts_only_earlier_bars_and_explains_price_jump(spark, bars):
    closes = [
        ("A", 1, 100.0, 10),
        ("A", 2, 50.0, 10),
        ("A", 3, 62.5, 10),
        ("A", 4, 25.0, 10),
    ]
    df = bars("close volume", *closes)
    splits = table(
        spark,
        "stock_splits",
        [(1, "A", make_date(2), 5, 1), (2, "A", make_date(2), 2, 1)],
    )
    assert_same_rows(
        series.split_adjusted_returns(df, splits).where("day(date) < 3").drop("ticker"),
        [(make_date(1), 0.5, 50.0, 20.0, None), (make_date(2), 1.0, 50.0, 10.0, 0.0)],
    )
    assert_same_rows(
        quality.find_unexplained_jumps(df, splits), [("A", make_date(4), 25.0, -60.0)]
    )


def test_gap_spans_weekend_and_ignores_weekend_bars(bars, calendar):
    df = bars("", ("A", 4), ("A", 6), ("A", 9), ("B", 5), ("B", 8))
    assert_same_rows(
        quality.find_missing_bar_gaps(df, calendar),
        [("A", make_date(5), make_date(8), 2)],
    )


def test_sources_are_compared_only_where_both_have_a_close(bars):
    primary = bars("close", ("A", 1, 100.0), ("A", 2, 100.0), ("A", 3, 0.0))
    secondary = bars(
        "close", ("A", 1, 100.05), ("A", 2, 98.0), ("A", 3, 5.0), ("A", 4, 5.0)
    )
    assert_same_rows(quality.compare_sources(primary, secondary), [("A", 4, 2, 1, 2.0)])


def test_value_at_risk_counts_tied_returns_and_requires_strict_breach(bars):
    daily_returns = [-9.0, -3.0, -3.0, 1.0, 2.0, 5.0, -3.0, -4.0]
    df = bars(
        "daily_return", *(("A", day, value) for day, value in enumerate(daily_returns))
    )
    actual = series.rolling_value_at_risk(df, lookback=6).orderBy("date").collect()
    assert [row[3:] for row in actual] == [(None,) * 3] * 6 + [
        (3, 5, False),
        (3, 3, True),
    ]


def test_index_is_weighted_by_previous_turnover(bars, companies):
    rows = [
        ("A", 1, 10.0, 3.0, None),
        ("A", 2, 11.0, 0.0, 10.0),
        ("A", 3, 22.0, 1.0, 100.0),
    ]
    rows += [
        ("Z", 1, 10.0, 1.0, None),
        ("Z", 2, 5.0, 9.0, -50.0),
        ("Z", 3, 6.0, 1.0, 20.0),
    ]
    adjusted = bars("adjusted_close adjusted_volume close_return", *rows)
    assert_same_rows(
        indices.compute_sector_price_indices(adjusted, companies),
        [(None, make_date(2), 2, -5.0, 95.0), (None, make_date(3), 1, 20.0, 114.0)]
        + [
            ("not value", make_date(2), 1, -50.0, 50.0),
            ("not value", make_date(3), 1, 20.0, 60.0),
        ]
        + [("Tools", make_date(2), 1, 10.0, 110.0)],
    )


def test_event_offsets_count_trading_days(spark, bars, calendar):
    adjusted = bars(
        "close_return", ("A", 5, 4.0), ("B", 5, 0.0), ("A", 8, 1.0), ("B", 8, 7.0)
    )
    splits = [
        (1, "A", make_date(8), 2, 1),
        (2, "B", make_date(6), 1, 2),
        (3, "B", make_date(5), 3, 3),
    ]
    actual = indices.split_event_study(
        adjusted, table(spark, "stock_splits", splits), calendar
    )
    assert_same_rows(
        actual, [("forward", -1, 1, 2.0, 2.0), ("forward", 0, 1, -3.0, -1.0)]
    )


def test_trade_joins_only_prior_closes_loaded_as_of_trade_time(spark):
    loads = [
        (1, 2, 20, make_timestamp(2, 18)),
        (2, 1, 99, make_timestamp(3, 9)),
        (3, 2, 25, make_timestamp(3, 12)),
    ]
    raw_bars = table(
        spark,
        "price_bars",
        [(i, *make_raw_row("A", day, close), ts) for i, day, close, ts in loads],
    )
    trade_times = make_timestamp(2, 20), make_timestamp(3, 10), make_timestamp(3, 12)
    raw_trades = table(
        spark, "trades", [(i, "A", ts, 30.0, 1, ts) for i, ts in enumerate(trade_times)]
    )
    actual = trades.compare_to_last_close(
        trades.clean_trades(raw_trades), parse_prices(raw_bars)
    )
    expected = [(0, None, None), (1, 1, 50.0), (2, 3, 20.0)]
    assert_same_rows(actual.select("trade_id", "bar_id", "deviation"), expected)


@pytest.mark.parametrize(
    "now, expected",
    [
        (make_timestamp(1, 23), [("A", 10.0, None)]),
        (make_timestamp(5), [("A", 11.0, None), ("B", 7.0, 2)]),
        (make_timestamp(9), [("A", 12.0, 1), ("B", 7.0, 2)]),
    ],
)
def test_bars_as_of_resolves_late_loads_and_corrections(spark, now, expected):
    loads = [
        (1, *make_raw_row("A", 1, 10), make_timestamp(1, 22)),
        (2, *make_raw_row("A", 1, 11), make_timestamp(5)),
    ]
    loads += [(3, *make_raw_row("A", 1, 13), make_timestamp(8))]
    corrections = [
        (1, "upsert", *make_raw_row("A", 1, 12), make_timestamp(7)),
        (2, "upsert", *make_raw_row("B", 1, 7), None),
    ]
    source_dfs = table(spark, "price_bars", loads), table(
        spark, "bar_corrections", corrections
    )
    actual = versions.bars_as_of(*source_dfs, now)
    assert_same_rows(actual.select("ticker", "close", "correction_id"), expected)


def test_bars_as_of_far_future_applies_all_corrections(spark, odd_market):
    actual = upkeep.bars_as_of(spark, odd_market, make_timestamp(9999))
    assert_matches_sql(actual, upkeep_sql.CORRECTED_BARS_SQL, odd_market)


def test_late_correction_changes_realized_returns_but_not_holdings(spark):
    closes = [("A", 1, 101), ("B", 1, 105), ("A", 32, 110)]
    loads = [
        (i, *make_raw_row(*bar), make_timestamp(bar[1], 22))
        for i, bar in enumerate(closes)
    ]
    corrections = [
        (n, "upsert", *make_raw_row("A", n, 150), make_timestamp(40)) for n in (1, 32)
    ]
    source_dfs = table(spark, "price_bars", loads), table(
        spark, "bar_corrections", corrections
    )
    actual = backtest.momentum_holdings(versions.all_versions(*source_dfs), min_days=1)
    assert_same_rows(
        actual, [(make_date(32), "A", 1, 1.0, 50.0), (make_date(32), "B", 3, 5.0, 0.0)]
    )


def test_backfill_requires_trusted_source_and_skips_deleted_bars(spark, tmp_path):
    loads = [
        (1, *make_raw_row("A", 1, 200), make_timestamp(2)),
        (2, *make_raw_row("B", 1, 200), make_timestamp(2)),
    ]
    file_bars = [("A", 1, 201), ("A", 2, 50), ("A", 3, 50), ("A", 4, 1000)]
    file_bars += [("B", 1, 202), ("B", 2, 50)]
    lines = [
        "date,open,high,low,close,volume,ticker",
        *(",".join(make_raw_row(*bar)) for bar in file_bars),
    ]
    actual = run_price_master_job(
        table(spark, "price_bars", loads),
        table(
            spark,
            "bar_corrections",
            [(1, "delete", *make_raw_row("A", 3, 0), make_timestamp(5))],
        ),
        table(
            spark, "price_files", [(1, "a.csv", make_timestamp(5), "\n".join(lines))]
        ),
        str(tmp_path),
    )
    assert_same_rows(
        actual.select("ticker", "date", "source", "status"),
        [("A", make_date(1), "feed", "ok"), ("A", make_date(2), "file", "ok")]
        + [("A", make_date(4), "file", "bad_range"), ("B", make_date(1), "feed", "ok")],
    )
    trust = files.read_parquet(spark, f"{tmp_path}/trust")
    assert_same_rows(trust, [("A", 1, 1, True), ("B", 1, 0, False)])
    assert files.read_prices(spark, f"{tmp_path}/prices").count() == 3
    assert files.read_parquet(spark, f"{tmp_path}/quarantine").count() == 1


def test_factors_match_leading_singular_vectors(spark, odd_market):
    returns = inputs.current_returns(spark, odd_market)
    wide = returns.toPandas().pivot(
        index="date", columns="ticker", values="daily_return"
    )
    wide = wide.loc[:, (wide.count() >= 20) & (wide.nunique() > 1)].dropna(how="all")
    matrix = ((wide - wide.mean()) / wide.std(ddof=0)).fillna(0).T.to_numpy()
    _, singular_values, singular_vectors = np.linalg.svd(matrix)

    actual = factors.extract_return_factors(returns)
    scores = actual.scores.toPandas()
    score_matrix = scores.pivot(
        index="factor", columns="date", values="score"
    ).to_numpy()
    np.testing.assert_allclose(
        abs(score_matrix @ singular_vectors[:3].T), np.eye(3), atol=1e-8
    )
    variance_ratios = scores.groupby("factor")["explained_share"].first()
    np.testing.assert_allclose(
        variance_ratios, singular_values[:3] ** 2 / (matrix**2).sum()
    )
    exposures = actual.exposures.toPandas().pivot(index="ticker", columns="factor")
    np.testing.assert_allclose(exposures, matrix @ score_matrix.T, atol=1e-8)


def test_perfectly_anticorrelated_stocks_have_one_factor(bars):
    rows = [
        (t, n, scale * n * n)
        for t, scale in (("A", 1.0), ("B", -2.0))
        for n in range(20)
    ]
    actual = factors.extract_return_factors(bars("daily_return", *rows)).scores
    assert_same_rows(actual.select("factor", "explained_share").distinct(), [(1, 1.0)])


def test_clusters_outperform_quantile_bins_and_match_nearest_centroids(
    spark, larger_market
):
    actual = analytics.ticker_clusters(spark, larger_market).toPandas()
    points = actual[list(peers.FEATURES)] / actual[list(peers.FEATURES)].std(ddof=0)

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    for feature in peers.FEATURES:
        assert compute_inertia(actual["cluster"]) <= compute_inertia(
            5 * (actual[feature].rank() - 1) // len(actual)
        )
    centroids = points.groupby(actual["cluster"]).mean()
    nearest = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (nearest + 1 == actual["cluster"]).mean() >= 0.95


def test_all_clusters_are_used_when_most_tickers_have_identical_features(spark):
    feature_exprs = (
        "if(id < 4, id * id, 0.1D) AS average_daily_return",
        "1D volatility",
        "2D log_turnover",
    )
    actual = peers.cluster_tickers(
        spark.range(40).selectExpr("string(id) AS ticker", *feature_exprs)
    )
    assert sorted(column(actual.groupBy("cluster").count(), "count")) == [
        1,
        1,
        1,
        1,
        36,
    ]


@pytest.mark.parametrize("query", [analytics.return_factors, analytics.ticker_clusters])
def test_empty_market_has_no_factors_or_clusters(spark, empty_market, query):
    assert query(spark, empty_market).collect() == []
