"""Data model: declared table schemas, the star-schema catalog and report filters."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
DISCOUNT = T.DecimalType(5, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Declared column types of the nine tables, in stored column order.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": _schema(
        ("DateKey", T.IntegerType()),
        ("Date", T.DateType()),
        ("Year", T.IntegerType()),
        ("Month", T.IntegerType()),
        ("MonthIdx", T.IntegerType()),
    ),
    "dim_geo": _schema(
        ("GeoID", T.IntegerType()),
        ("Region", T.StringType()),
        ("Country", T.StringType()),
        ("CountryCode", T.StringType()),
    ),
    "dim_channel": _schema(
        ("ChannelID", T.IntegerType()),
        ("ChannelName", T.StringType()),
        ("Type", T.StringType()),
    ),
    "dim_product": _schema(
        ("ProductID", T.LongType()),
        ("ProductName", T.StringType()),
        ("Category", T.StringType()),
        ("Subcategory", T.StringType()),
        ("BasePrice", MONEY),
        ("BaseCost", MONEY),
        ("Plan", T.StringType()),
    ),
    "dim_customer": _schema(
        ("CustomerID", T.LongType()),
        ("Region", T.StringType()),
        ("Country", T.StringType()),
        ("Segment", T.StringType()),
        ("UpdatedAt", T.TimestampNTZType()),
    ),
    "fact_subscriptions": _schema(
        ("SubscriptionID", T.LongType()),
        ("CustomerID", T.LongType()),
        ("ProductID", T.LongType()),
        ("StartDate", T.StringType()),
        ("EndDate", T.StringType()),
    ),
    "fact_sales": _schema(
        ("SalesLineID", T.LongType()),
        ("OrderID", T.LongType()),
        ("LineNo", T.IntegerType()),
        ("DateKey", T.IntegerType()),
        ("ProductID", T.LongType()),
        ("ChannelID", T.IntegerType()),
        ("CustomerID", T.LongType()),
        ("Qty", T.IntegerType()),
        ("UnitPrice", MONEY),
        ("Discount", DISCOUNT),
        ("Cost", MONEY),
        ("IsSubscription", T.IntegerType()),
        ("IngestedAt", T.TimestampNTZType()),
    ),
    "fact_web": _schema(
        ("DateKey", T.IntegerType()),
        ("ChannelID", T.IntegerType()),
        ("CampaignID", T.LongType()),
        ("Sessions", T.LongType()),
        ("Conversions", T.LongType()),
        ("Spend", MONEY),
        ("ReportedAt", T.TimestampNTZType()),
    ),
    "fact_budget": _schema(
        ("DateKey", T.IntegerType()),
        ("Category", T.StringType()),
        ("ChannelID", T.IntegerType()),
        ("BudgetRevenue", MONEY),
        ("BudgetMRR", MONEY),
    ),
}

# Load order of the star schema; a missing table is reported in this order.
TABLE_NAMES: tuple[str, ...] = (
    "dim_date",
    "dim_geo",
    "dim_channel",
    "dim_product",
    "dim_customer",
    "fact_subscriptions",
    "fact_sales",
    "fact_web",
    "fact_budget",
)


class StarSchema:
    """The nine tables of the dashboard, as lazy DataFrames with declared types.

    Tables are given directly as keyword arguments or read on first use by
    ``loader`` (a function from table name to DataFrame), so a report only
    reads the tables it needs.
    """

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **tables: DataFrame) -> None:
        unknown = set(tables) - set(TABLE_NAMES)
        if unknown:
            raise ValueError(f"not tables of the star schema: {sorted(unknown)}")
        self._loader = loader
        self._tables: dict[str, DataFrame] = dict(tables)
        # Pre-aggregated sales for one filter setting, shared by the reports (see operators.sales).
        self.sales_cube = None

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self._loader is None:
                raise KeyError(f"table {name} was not provided")
            self._tables[name] = self._loader(name)
        return self._tables[name]

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLE_NAMES}

    def replace(self, **tables: DataFrame) -> StarSchema:
        """A copy with some tables replaced (and no sales cube, as the sales may differ)."""
        merged = StarSchema(self._loader, **self._tables)
        merged._tables.update(tables)
        return merged

    def replace_cube(self, cube) -> StarSchema:
        """A copy carrying ``cube`` (a sales cube, or None) for its sales reports."""
        copy = StarSchema(self._loader, **self._tables)
        copy.sales_cube = cube
        return copy

    @property
    def dim_date(self) -> DataFrame:
        return self.table("dim_date")

    @property
    def dim_geo(self) -> DataFrame:
        return self.table("dim_geo")

    @property
    def dim_channel(self) -> DataFrame:
        return self.table("dim_channel")

    @property
    def dim_product(self) -> DataFrame:
        return self.table("dim_product")

    @property
    def dim_customer(self) -> DataFrame:
        return self.table("dim_customer")

    @property
    def fact_subscriptions(self) -> DataFrame:
        return self.table("fact_subscriptions")

    @property
    def fact_sales(self) -> DataFrame:
        return self.table("fact_sales")

    @property
    def fact_web(self) -> DataFrame:
        return self.table("fact_web")

    @property
    def fact_budget(self) -> DataFrame:
        return self.table("fact_budget")


def _as_date(value: _dt.date | str | None) -> _dt.date | None:
    if value is None or isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


@dataclass(frozen=True)
class Filters:
    """Report filter context.

    ``start``/``end`` bound the calendar Date, both inclusive; when unset the
    calendar's own first and last day apply, which only requires a known Date.
    An empty list restricts nothing; matching is exact (case and spaces count).
    ``extra_discount`` adds percentage points to every line's discount in the
    what-if repricing (0 means no repricing). Channel names apply to sales and
    web traffic; countries and segments apply to sales only.
    """

    start: _dt.date | None = None
    end: _dt.date | None = None
    channels: tuple[str, ...] = field(default_factory=tuple)
    countries: tuple[str, ...] = field(default_factory=tuple)
    segments: tuple[str, ...] = field(default_factory=tuple)
    extra_discount: Decimal = Decimal("0")

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", _as_date(self.start))
        object.__setattr__(self, "end", _as_date(self.end))
        object.__setattr__(self, "channels", tuple(self.channels))
        object.__setattr__(self, "countries", tuple(self.countries))
        object.__setattr__(self, "segments", tuple(self.segments))
        object.__setattr__(self, "extra_discount", Decimal(str(self.extra_discount)))
        if self.extra_discount < 0:
            raise ValueError("extra_discount must not be negative")

    @property
    def needs_customer(self) -> bool:
        return bool(self.countries or self.segments)


DEFAULT_FILTERS = Filters()
