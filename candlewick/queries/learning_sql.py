"""DuckDB SQL equivalents of the feature queries in ``learning``."""

from candlewick.queries.inputs_sql import WITH_HISTORY, WITH_RETURNS


def _encode_features_sql(
    table: str, label: str, numeric_columns: list[str], slope_columns: list[str]
) -> str:
    not_null_condition = " AND ".join(
        f"{name} IS NOT NULL" for name in [label, "ticker", *numeric_columns]
    )
    ticker_offset = len(numeric_columns)
    entries = ", ".join(
        [
            *(
                f"({index}, {name}::DOUBLE)"
                for index, name in enumerate(numeric_columns)
            ),
            f"({ticker_offset} + place, (place < k - 1)::DOUBLE)",
            *(
                f"({ticker_offset - 1} + {index} * k + place, {name})"
                for index, name in enumerate(slope_columns, start=1)
            ),
        ]
    )
    return f""",
complete AS (SELECT * FROM {table} WHERE {not_null_condition}),
tickers AS (
    SELECT ticker, row_number() OVER (ORDER BY count(*) DESC, ticker) - 1 AS place,
           count(*) OVER () AS k
    FROM complete GROUP BY ticker),
encoded AS (
    SELECT *, [entry FOR entry IN [{entries}] IF entry[2] != 0] AS entries
    FROM complete JOIN tickers USING (ticker))
SELECT bar_id, {label} AS label, ({ticker_offset - 1} + {len(slope_columns) + 1} * k)::INT AS feature_count,
       [entry[1]::INT FOR entry IN entries] AS positions,
       [entry[2] FOR entry IN entries] AS feature_values
FROM encoded"""


_RANGE_FEATURES = ["high", "low", "close"]
_RANKED_RETURN_FEATURES = [
    "average_daily_return",
    "max_daily_return",
    "min_daily_return",
]

PRICE_FORMULA_FEATURES_SQL = WITH_RETURNS + _encode_features_sql(
    "prices", "open", [*_RANGE_FEATURES, "volume"], _RANGE_FEATURES
)

RETURN_FORMULA_FEATURES_SQL = WITH_HISTORY + _encode_features_sql(
    "history",
    "daily_return",
    ["open", "close", *_RANKED_RETURN_FEATURES, "cumulative_return", "volume"],
    _RANKED_RETURN_FEATURES,
)

_SCALED_FEATURE_EXPRS = ", ".join(
    f"coalesce({name} / nullif(stddev_samp({name}) OVER (), 0), 0)"
    for name in _RANGE_FEATURES
)

SCALED_PRICE_FEATURES_SQL = f"""{WITH_RETURNS}
SELECT bar_id, open AS label, [high, low, close] AS old_features, [{_SCALED_FEATURE_EXPRS}] AS features
FROM prices WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL"""
