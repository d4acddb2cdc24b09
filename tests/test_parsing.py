"""Tests for strict parsing of strings into dates and numbers. Malformed values are synthetic."""

import math
import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from candlewick import settings
from candlewick.functions import parsing
from candlewick.functions.arithmetic import round_half_away, whole_mean, whole_sum
from tests.markets import INT64_MAX

INVALID_NUMBERS = [
    "",
    " ",
    "n/a",
    "NaN",
    "Infinity",
    "-inf",
    "12,50",
    "$4.10",
    "1.2K",
    "1f",
    "1d",
]
INVALID_NUMBERS += [
    "0x1p3",
    "1e",
    "e5",
    ".",
    "+",
    "1 2",
    "1\n",
    "\t1",
    "١٢",
    "1_000",
    "1e999",
    None,
]

PRICE_CASES = {
    "12.5": 12.5,
    " 7 ": 7.0,
    "-.5": -0.5,
    "+5.": 5.0,
    "4.729E-01": 0.4729,
    "1e-999": 0.0,
}
VOLUME_CASES = {
    "12.7": 12,
    "-12.7": -12,
    " 3000000000": 3_000_000_000,
    "1.5e3": 1500,
    ".9": 0,
    "0e999": 0,
    "9007199254740993.0": 2**53 + 1,
    "12." + "9" * 40: 12,
    "0." + "9" * 40: 0,
    f"{INT64_MAX}.9": INT64_MAX,
    str(-INT64_MAX - 1): -INT64_MAX - 1,
    str(INT64_MAX + 1): None,
    "1e24": None,
}
DATE_CASES = {
    **dict.fromkeys(
        [
            "2021-01-04",
            "2021-1-4",
            " 2021-01-04 ",
            "2021-01-04T23:00:00-09:00",
            "2021-1-04 any\nx",
        ],
        date(2021, 1, 4),
    ),
    **dict.fromkeys(
        ["2021-02-30", "01/04/2021", "2021", "2021-01", "21-01-04", "2021-01-04x"]
    ),
    **dict.fromkeys(
        ["+2021-01-04", "12021-01-04", "0000-01-01", "2021-001-04", "", None]
    ),
}


def parse_values(spark, parser, texts) -> list:
    df = spark.createDataFrame([(text,) for text in texts], "field STRING")
    return [row.field for row in df.select(parser("field")).collect()]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    "parser, cases",
    [
        (
            parsing.parse_price,
            {**PRICE_CASES, "9" * 400: None, **dict.fromkeys(INVALID_NUMBERS)},
        ),
        (parsing.parse_if_number, {**PRICE_CASES, **dict.fromkeys(INVALID_NUMBERS)}),
        (parsing.parse_statistic, {**PRICE_CASES, "-Infinity": -math.inf, "n/a": None}),
        (parsing.parse_volume, {**VOLUME_CASES, **dict.fromkeys(INVALID_NUMBERS)}),
        (parsing.parse_date, DATE_CASES),
        (parsing.parse_text, {" a ": " a ", " ": " ", "": None, None: None}),
    ],
)
def test_parses_known_inputs(spark, ansi, parser, cases):
    with settings.overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(zip(cases, parse_values(spark, parser, cases))) == cases


def test_parsers_match_python_on_random_inputs(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("0019.+-eE df", k=rng.randint(1, 7))) for _ in range(20_000)
    ]
    number_pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *")
    valid_texts = {
        text
        for text in texts
        if number_pattern.fullmatch(text) and math.isfinite(float(text))
    }
    prices = {text: float(text) for text in valid_texts}
    volumes = {
        text: int(Decimal(text)) for text in valid_texts if abs(float(text)) < INT64_MAX
    }

    assert parse_values(spark, parsing.parse_price, texts) == list(
        map(prices.get, texts)
    )
    assert parse_values(spark, parsing.parse_volume, texts) == list(
        map(volumes.get, texts)
    )


def test_rounding_uses_shortest_decimal_representation(spark):
    rng = random.Random(2)
    values = [n / 1000 for n in range(-3000, 3000)] + [1e12 + 0.005, -1e-9]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-3, 12) for _ in range(10_000)]
    df = spark.createDataFrame([(value,) for value in values], "x DOUBLE")
    rounded = [row[0] for row in df.select(round_half_away(F.col("x"), 2)).collect()]
    cent = Decimal("0.01")
    assert rounded == [
        float(Decimal(repr(v)).quantize(cent, ROUND_HALF_UP)) for v in values
    ]


@pytest.mark.parametrize(
    "values, total, mean",
    [
        ([INT64_MAX, INT64_MAX, -INT64_MAX], INT64_MAX, INT64_MAX // 3),
        ([INT64_MAX, INT64_MAX - 1], None, INT64_MAX - 1),
        ([-INT64_MAX - 1, None], -INT64_MAX - 1, -INT64_MAX - 1),
        ([-3, -4], -7, -3),
        ([None], None, None),
    ],
)
def test_bigint_sum_and_mean_are_exact(spark, values, total, mean):
    df = spark.createDataFrame([(value,) for value in values], "x BIGINT")
    assert tuple(df.agg(whole_sum("x"), whole_mean("x")).first()) == (total, mean)
