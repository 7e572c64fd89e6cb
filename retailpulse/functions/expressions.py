"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation. Money stays decimal until a report casts its
final value to double: decimal sums are exact, so a total does not depend
on how the rows were partitioned.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Text dates accepted by parse_day_text: a day, optionally followed by one
# space and a time of day.
DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
DAY_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def total(c: ColumnOrName) -> Column:
    """Sum ignoring nulls that is 0, not null, over no rows or only nulls."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def zero_if_null(c: ColumnOrName) -> Column:
    """The value, or 0 where it is null (a group whose inputs were all null)."""
    return F.coalesce(_col(c), F.lit(0))


def as_double(c: ColumnOrName) -> Column:
    return _col(c).cast("double")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator / denominator as a double, null when the divisor is 0 or null.

    Both sides are cast to double first: dividing two wide decimals would keep
    only six fractional digits.
    """
    return F.try_divide(as_double(numerator), as_double(denominator))


def line_revenue(
    qty: ColumnOrName = "Qty",
    unit_price: ColumnOrName = "UnitPrice",
    discount: ColumnOrName = "Discount",
) -> Column:
    """Qty x UnitPrice x (1 - Discount), exact; null if any factor is null."""
    return _col(qty) * _col(unit_price) * (F.lit(1) - _col(discount))


def line_cost(qty: ColumnOrName = "Qty", cost: ColumnOrName = "Cost") -> Column:
    """Qty x the line's own unit cost, exact; null if either is null."""
    return _col(qty) * _col(cost)


def repriced_revenue(
    extra_discount: Decimal | float | str,
    qty: ColumnOrName = "Qty",
    unit_price: ColumnOrName = "UnitPrice",
    discount: ColumnOrName = "Discount",
) -> Column:
    """Line revenue with ``extra_discount`` points added to the discount.

    The price factor 1 - (Discount + extra) is floored at 0; a null factor
    stays null. An extra discount of 0 means no repricing at all, so the
    plain line revenue is returned, unfloored.
    """
    extra = Decimal(str(extra_discount))
    if extra == 0:
        return line_revenue(qty, unit_price, discount)
    factor = F.lit(1) - (_col(discount) + F.lit(extra))
    floored = F.when(factor < 0, F.lit(0)).otherwise(factor)
    return _col(qty) * _col(unit_price) * floored


def parse_day_text(c: ColumnOrName) -> Column:
    """Parse exported date text into a DATE, or null.

    Accepts ``yyyy-MM-dd`` naming a real day, optionally followed by one space
    and ``HH:mm:ss`` (the time is dropped). Anything else -- empty text,
    tokens such as ``N/A``, impossible days, extra spaces -- becomes null.
    """
    text = _col(c)
    return (
        F.when(text.rlike(DAY_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
        .when(
            text.rlike(DAY_TIME_PATTERN),
            F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))),
        )
        .otherwise(F.lit(None).cast("date"))
    )


def key_to_date(key: ColumnOrName) -> Column:
    """Read an integer ``yyyyMMdd`` key as a DATE; null for no real day."""
    k = _col(key)
    return F.when(
        k.between(10000101, 99991231), F.try_to_date(k.cast("string"), "yyyyMMdd")
    ).otherwise(F.lit(None).cast("date"))


def month_key(date: ColumnOrName) -> Column:
    """Integer ``yyyyMM01`` key of the first day of the date's month."""
    d = _col(date)
    return F.year(d) * 10000 + F.month(d) * 100 + 1


def month_start(date: ColumnOrName) -> Column:
    return F.trunc(_col(date), "month")


def month_end(date: ColumnOrName) -> Column:
    return F.last_day(_col(date))


def month_label(date: ColumnOrName) -> Column:
    """``yyyy-MM`` label of the date's month."""
    return F.date_format(_col(date), "yyyy-MM")
