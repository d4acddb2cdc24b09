"""Test returns, volumes and reports on seven synthetic bars with hand-computed results."""

import math
from datetime import date

import pytest

from candlewick.operators import returns
from candlewick.operators.filters import filter_ticker
from candlewick.operators.lookup import with_company_description
from candlewick.queries.returns import yearly_pivot_all_tickers
from tests.support import assert_same_rows, column, make_returns


@pytest.fixture(scope="module")
def bars(spark):
    return make_returns(
        spark,
        "2015-01-02,100,112,99,110,1000,AAPL",
        "2015-01-05,100,101,94,95,3003,AAPL",
        "2015-04-01,200,222,198,220,1000,AAPL",
        "2016-01-04,50,52,49,51,2000,AAPL",
        "2015-01-02,500,505,485,490,400,GOOG",
        "2015-01-05,400,421,399,420,101,GOOG",
        "2016-01-04,80,81,79,80,50,GOOGL",
    )


def test_history_ranks_by_return_and_accumulates_by_date(bars):
    metrics = (
        "average_daily_return",
        "max_daily_return",
        "min_daily_return",
        "cumulative_return",
    )
    assert_same_rows(
        returns.return_history(bars).select("bar_id", *metrics),
        [
            (1, 10.0, 10.0, 10.0, 10.0),
            (2, 4.25, 10.0, -5.0, 5.0),
            (3, 10.0, 10.0, 10.0, 15.0),
            (4, 22 / 3, 10.0, 2.0, 17.0),
            (5, 1.5, 5.0, -2.0, -2.0),
            (6, 5.0, 5.0, 5.0, 3.0),
            (7, 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_null_returns_and_dates_sort_last(spark):
    bars = make_returns(
        spark, "2021-01-04,0,1,1,1,1,A", "2021-01-05,2,2,1,1,1,A", ",2,2,1,1,1,B"
    )
    assert column(returns.lowest_returns(bars, 3), "bar_id") == [3, 2, 1]
    assert column(returns.highest_returns(bars), "bar_id") == [3, 2, 1]
    assert column(returns.latest_rows(bars), "date") == [
        date(2021, 1, 5),
        date(2021, 1, 4),
        None,
    ]
