"""Regression design specifications: labels, numeric features and categorical factors."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

SQL_ONE = "1D"


def as_number(name: str) -> str:
    return f"double(`{name}`)"


@dataclass(frozen=True)
class Factor:
    """A categorical column. Each of its levels gets an indicator and its own ``slopes``.

    The indicator is 1 on the level's rows, unless ``indicator`` names a column with its value.
    """

    column: str
    slopes: tuple[str, ...] = ()
    indicator: str | None = None

    @property
    def effect(self) -> str:
        """The name of the column holding a level's fitted coefficients."""
        return f"{self.column}_effect"

    @property
    def part(self) -> str:
        """The name of the column holding this factor's contribution to the prediction."""
        return f"{self.column}_part"

    @property
    def terms(self) -> list[str]:
        """SQL expressions for the indicator and interaction terms of a row's level."""
        return [
            as_number(self.indicator) if self.indicator else SQL_ONE,
            *map(as_number, self.slopes),
        ]


@dataclass(frozen=True)
class Design:
    """A regression's label, numeric features with global slopes, and categorical factors.

    ``Design("y", ("x",), (Factor("k", ("x",)),))`` is the R formula ``y ~ x + k + k:x``.
    """

    label: str
    numbers: tuple[str, ...]
    factors: tuple[Factor, ...] = ()

    @property
    def variables(self) -> tuple[str, ...]:
        return (*self.numbers, self.label)

    @property
    def columns(self) -> tuple[str, ...]:
        factor_cols = (
            name for f in self.factors for name in (f.column, f.indicator, *f.slopes)
        )
        return tuple(dict.fromkeys((*self.variables, *filter(None, factor_cols))))

    @property
    def quantities(self) -> tuple[str, ...]:
        """The numeric columns: features, label and factor slope columns."""
        slope_cols = (name for factor in self.factors for name in factor.slopes)
        return tuple(dict.fromkeys((*self.variables, *slope_cols)))

    def renamed(self, mapping: Mapping[str, str]) -> "Design":
        """Return a copy with numeric columns renamed according to ``mapping``."""

        def rename_columns(columns: tuple[str, ...]) -> tuple[str, ...]:
            return tuple(mapping.get(name, name) for name in columns)

        factors = tuple(
            replace(factor, slopes=rename_columns(factor.slopes))
            for factor in self.factors
        )
        return Design(
            mapping.get(self.label, self.label), rename_columns(self.numbers), factors
        )


_PRICE_RANGE_COLUMNS = ("high", "low", "close")
_RETURN_STAT_COLUMNS = ("average_daily_return", "max_daily_return", "min_daily_return")

DAILY_RETURN = Design(
    "daily_return",
    ("open", "close", *_RETURN_STAT_COLUMNS, "cumulative_return", "volume"),
    (Factor("ticker", _RETURN_STAT_COLUMNS),),
)
DAILY_RETURN_CATEGORICAL = Design(
    "daily_return", (), (Factor("date"), Factor("ticker"), Factor("volume_digits"))
)
OPEN_PRICE = Design(
    "open", (*_PRICE_RANGE_COLUMNS, "volume"), (Factor("ticker", _PRICE_RANGE_COLUMNS),)
)
OPEN_PRICE_CATEGORICAL = Design(
    "open",
    _PRICE_RANGE_COLUMNS,
    (Factor("ticker", _PRICE_RANGE_COLUMNS), Factor("date"), Factor("volume")),
)
OPEN_PRICE_BY_SECTOR = Design(
    "open", _PRICE_RANGE_COLUMNS, (Factor("sector", _PRICE_RANGE_COLUMNS),)
)
OPEN_FROM_RANGE = Design("open", _PRICE_RANGE_COLUMNS)
