"""Regression tests for the physical plan properties that queries rely on to scale."""

import re

import pytest

from candlewick import settings
from candlewick.queries import analytics, returns, upkeep, volume
from tests.support import get_executed_plan


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (returns.daily_returns, 0),
        (returns.highest_returns, 0),
        (volume.describe_tickers, 0),
        (returns.return_history, 1),
        (returns.market_returns_by_day, 1),
        (volume.trading_activity, 1),
        (volume.activity_by_year, 1),
        (analytics.max_drawdown, 2),
        (analytics.volume_spikes, 2),
        (analytics.split_adjusted_returns, 3),
        (upkeep.missing_bar_gaps, 2),
    ],
)
def test_hash_shuffle_count(spark, sample_market, query, shuffles):
    plan = get_executed_plan(query(spark, sample_market))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_skewed_ticker_windows_are_partitioned_by_slice(spark, sample_market):
    with settings.overridden(spark, {settings.HOT_KEY_MIN_ROWS.key: 3}):
        plan = get_executed_plan(returns.return_history(spark, sample_market))
    assert len(re.findall(r"Window .*, \[ticker#\d+, _slice#\d+\], \[", plan)) == 2
    assert plan.count("BroadcastHashJoin") == 2
    assert not re.search("Python|SinglePartition|SortMergeJoin|_sort_key", plan)


def test_report_prunes_unused_columns(spark, sample_market):
    plan = get_executed_plan(returns.market_returns_by_day(spark, sample_market))
    assert "ReadSchema: struct<date:string,open:string,close:string>" in plan


@pytest.mark.parametrize(
    "query", [returns.filter_ticker, returns.lowest_cumulative_returns]
)
def test_ticker_filter_is_pushed_down(spark, sample_market, query):
    assert "StringContains(ticker,ZORVA)" in get_executed_plan(
        query(spark, sample_market)
    )


@pytest.mark.parametrize("query", [returns.lowest_return, returns.latest_history_rows])
def test_top_n_queries_avoid_global_sort(spark, sample_market, query):
    plan = get_executed_plan(query(spark, sample_market))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_filtered_column_is_parsed_once(spark, sample_market):
    plan = get_executed_plan(analytics.best_and_worst_by_day(spark, sample_market))
    assert len(re.findall(r"RLIKE\(date#", plan)) == 1


@pytest.mark.parametrize("query", [returns.daily_returns, returns.history_csv_export])
def test_parser_codegen_stays_under_jit_method_size_limit(spark, sample_market, query):
    """The JVM does not JIT-compile methods over 8,000 bytes, so they run several times slower."""
    stages = query(spark, sample_market)._jdf.queryExecution().debug().codegenToSeq()
    assert stages.head()._3().maxMethodCodeSize() < 8000
