"""Small market datasets for tests. All tickers, companies and corrupted fields are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TIME = pa.timestamp("us", tz="UTC")
_FIELDS = dict.fromkeys(
    ["date", "open", "high", "low", "close", "volume", "ticker"], pa.string()
)

SCHEMAS = {
    "price_bars": {"bar_id": pa.int64(), **_FIELDS, "loaded_at": _TIME},
    "price_files": {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "delivered_at": _TIME,
        "csv_text": pa.string(),
    },
    "bar_corrections": {
        "correction_id": pa.int64(),
        "change_type": pa.string(),
        **_FIELDS,
        "issued_at": _TIME,
    },
    "companies": dict.fromkeys(["ticker", "description", "sector"], pa.string()),
    "trades": {
        "trade_id": pa.int64(),
        "ticker": pa.string(),
        "traded_at": _TIME,
        "price": pa.float64(),
        "shares": pa.int64(),
        "received_at": _TIME,
    },
    "stock_splits": {
        "split_id": pa.int64(),
        "ticker": pa.string(),
        "effective_date": pa.date32(),
        "new_shares": pa.int32(),
        "old_shares": pa.int32(),
    },
    "market_calendar": {"calendar_date": pa.date32(), "is_open": pa.bool_()},
}

NEW_YEAR = datetime(2022, 1, 1, tzinfo=timezone.utc)
INT64_MAX = 2**63 - 1

EDGE_CASE_TICKERS = [
    None,
    "",
    " ",
    " ZORVA",
    "zorva",
    'A,"b"',
    "A\\",
    "A\nB",
    "A\r\nB",
    "#A",
    "😀",
    "ﬁ",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "date",
    "2021-02-30",
    "01/04/2021",
    "2021",
    "2021-1-4T09",
    " 2021-12-28 ",
]
_EDGE_CASE_PRICES = [
    None,
    "",
    "n/a",
    "NaN",
    "Infinity",
    "12,50",
    "0",
    "-3.5",
    " 7.25 ",
    "1.5E1",
    "1f",
]
_EDGE_CASE_VOLUMES = [
    None,
    "",
    "1.2K",
    "12.7",
    "-5",
    "0",
    "1e3",
    "3000000000",
    str(INT64_MAX),
    "9" * 25,
]


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_market(folder: Path, **tables: list[tuple]) -> str:
    """Write every market table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build market tables with ties, duplicates, nulls and overflows.

    The data is skewed: a single fund's ticker accounts for a third of the bars.
    """
    rng = random.Random(7)
    days = [date(2020, 10, 1) + timedelta(n) for n in range(500)]
    calendar = [(day, day.weekday() in (0, 3)) for day in days]
    trading_days = [day for day, is_open in calendar if is_open]
    stocks = ["KELMQ", "NUVIQ", "ZORVA", "ZORVAL", *(f"S{n}.B" for n in range(8))]

    def maybe_corrupt(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.04 else value

    def random_timestamp():
        return NEW_YEAR + timedelta(hours=rng.choice([-9000, -721, -720, -719, -1, 0]))

    def random_bar(ticker, day):
        open_ = rng.randint(80, 120) / 4
        close = rng.randint(80, 120) / 4
        prices = open_, max(open_, close) + rng.random(), min(open_, close) - 0.5, close
        volume = rng.choice([100, 100, 100, 200, 333, 5000])
        return (
            maybe_corrupt(str(day), _EDGE_CASE_DATES),
            *(maybe_corrupt(f"{price:.2f}", _EDGE_CASE_PRICES) for price in prices),
            maybe_corrupt(str(volume), _EDGE_CASE_VOLUMES),
            maybe_corrupt(ticker, EDGE_CASE_TICKERS),
        )

    bars = [
        random_bar(t, day) for t in stocks for day in trading_days if rng.random() < 0.8
    ]
    bars += [random_bar("VEXQO", rng.choice(days)) for _ in range(600)]
    bars += [("2021-03-01", "24", "26", "23.5", "25.2", "700", "VEXQO")] * 300
    bars += [random_bar(None, rng.choice(days)) for _ in range(250)]
    bars += [
        (str(day), "5", "5", "5", "5", "0", t)
        for t in "FG"
        for day in trading_days[:30]
    ]
    bars += [("2021-06-03", "100", "102", "99", "101.005", str(INT64_MAX), "HUGE")] * 3
    bars += rng.sample(bars, 50)
    rng.shuffle(bars)

    change_types = ["upsert"] * 6 + ["delete", "delete", "UPSERT", None]
    corrections = [
        (
            n,
            rng.choice(change_types),
            *random_bar(rng.choice(stocks), rng.choice(trading_days[20:32])),
            issued_at,
        )
        for n, issued_at in enumerate(
            maybe_corrupt(random_timestamp(), [None]) for _ in range(300)
        )
    ]
    trades = [
        (
            n,
            maybe_corrupt(
                rng.choice(["VEXQO", "VEXQO", *stocks[:3]]), EDGE_CASE_TICKERS
            ),
            maybe_corrupt(
                random_timestamp() + timedelta(minutes=rng.randint(-2, 2)), [None]
            ),
            maybe_corrupt(
                rng.randint(1, 99) / 4, [None, 0.0, -1.0, float("nan"), float("inf")]
            ),
            maybe_corrupt(rng.randint(1, 500), [None, 0, -5, INT64_MAX]),
            random_timestamp(),
        )
        for n in range(600)
    ]
    shares = [1, 1, 2, 2, 3, 10, 0, None]
    splits = [
        (
            n,
            rng.choice([*stocks[:3], None]),
            day,
            rng.choice(shares),
            rng.choice(shares),
        )
        for n, day in enumerate(rng.choices([*trading_days[::30], days[2], None], k=60))
    ]

    def make_csv_text(columns, line_end):
        rows = [
            dict(zip(_FIELDS, random_bar(rng.choice(stocks), rng.choice(days[:30]))))
            for _ in range(80)
        ]
        quoted_rows = (
            [
                '"' + (row.get(c.strip().lower()) or "").replace('"', '""') + '"'
                for c in columns
            ]
            for row in rows
            if "\n" not in (row["ticker"] or "")
        )
        body = [
            ",".join(maybe_corrupt(row, [row[:2], [*row, "0"], [], ["End"]]))
            for row in quoted_rows
        ]
        return line_end.join([",".join(columns), *body, ",".join(columns)])

    csv_texts = [
        make_csv_text(list(_FIELDS), "\n"),
        "\ufeff\r\n"
        + make_csv_text([" Ticker ", "DATE", "close", "open"], "\r\n")
        + "\r\n",
        make_csv_text(
            ["remark", "ticker", "date", "open", "Open", "close", "volume"], "\n"
        ),
        "date,open\n",
        "",
        None,
    ]
    return {
        "price_bars": [
            (n, *bar, random_timestamp()) for n, bar in enumerate(bars, start=-5)
        ],
        "price_files": [
            (n, "prices.csv", random_timestamp(), t)
            for n, t in enumerate([*csv_texts, csv_texts[0]])
        ],
        "bar_corrections": corrections + rng.sample(corrections, 30),
        "companies": [
            ("KELMQ", 'Makes "gears",\nand cogs', "Industry"),
            ("NUVIQ", "", None),
            ("VEXQO", "Index fund", "Funds"),
            ("ZORVA", None, "Industry"),
            ("HUGE", "Café chain", ""),
            ("IDLE", "Never trades", "Funds"),
        ],
        "trades": trades + rng.sample(trades, 60),
        "stock_splits": splits,
        "market_calendar": calendar,
    }
