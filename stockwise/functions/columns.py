"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal types for totals, so a sum does not depend on the order in
# which partitions are combined and equal plans compare equal.  A solver value
# times a price fits in 38 digits without rounding.
VALUE_DECIMAL = "decimal(23,9)"
PRICE_DECIMAL = "decimal(14,6)"
VOLUME_DECIMAL = "decimal(28,6)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round half to even at ``digits`` decimals on the scaled double.

    ``rint(x * 10^d) / 10^d`` rounds the way pandas does, which ``bround``
    (rounding the exact decimal value) does not for doubles such as 8.745.
    """
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def exact_sum(c: str | Column, decimal_type: str = VALUE_DECIMAL) -> Column:
    """Sum doubles as decimals, independent of summation order."""
    return F.sum(col(c).cast(decimal_type))


def exact_mean(c: str | Column, decimal_type: str = VALUE_DECIMAL) -> Column:
    """Mean of non-null doubles: the exact decimal total, as a double, over the count."""
    return F.try_divide(exact_sum(c, decimal_type).cast("double"), F.count(col(c)))


def _version_parts(version: str | Column) -> tuple[Column, Column, Column]:
    """(year, month, valid) of a yyyyMM version number."""
    v = col(version)
    month = (v % 100).cast("int")
    return (v / 100).cast("int"), month, v.between(100001, 999912) & month.between(1, 12)


def months_after_version(version: str | Column, date: str | Column) -> Column:
    """Whole months from the first day of a yyyyMM version's month to ``date``, toward zero.

    The calendar-month difference, one less in magnitude when ``date`` lies
    before the version's month and is not a first of month (the part-month
    counts toward zero).  NULL for an invalid version or a NULL date.  Plain
    integer arithmetic keeps the expression small: filters on the offset are
    pushed into the scan's stage and stay in generated code.
    """
    year, month, valid = _version_parts(version)
    d = col(date)
    months = (F.year(d) - year) * 12 + (F.month(d) - month)
    toward_zero = F.when((months < 0) & (F.dayofmonth(d) > 1), 1).otherwise(0)
    return F.when(valid, months + toward_zero)


def version_date(version: str | Column) -> Column:
    """A yyyyMM version number as the first day of its month (NULL if not a valid month)."""
    year, month, valid = _version_parts(version)
    return F.when(valid, F.make_date(year, month, F.lit(1)))


def product_label(product_id: str | Column, tokens: int | None = None) -> Column:
    """Readable label from an underscore-separated product id.

    Tokens from the third on are joined by single spaces; with ``tokens``
    only that many are kept.  Ids with fewer tokens give what exists.
    """
    parts = F.split(col(product_id), "_")
    length = F.lit(tokens) if tokens else F.greatest(F.size(parts) - 2, F.lit(0))
    return F.array_join(F.slice(parts, 3, length), " ")
