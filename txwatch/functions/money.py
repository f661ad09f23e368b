"""Exact sums and comparisons of amounts.

Amounts are doubles, in which most decimal fractions have no exact form, so
sums of them drift and depend on the order of the rows. Here they are added and
compared as decimals with ten places. Finite amounts of 10^18 and more don't fit
a decimal: a sum that holds one, and a comparison with one, is made in doubles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

MONEY = "decimal(28,10)"


def money(amount: Column) -> Column:
    """The amount as a decimal; NULL if it is too large for one."""
    return amount.try_cast(MONEY)


def total(amount: Column, over: WindowSpec | None = None) -> Column:
    """Sum of the amounts, exact and rounded to a double only once; 0 without any. Add `over` for a window's sum."""

    def added(value: Column) -> Column:
        return F.sum(value) if over is None else F.sum(value).over(over)

    too_large = F.coalesce(added((amount.isNotNull() & money(amount).isNull()).cast("int")), F.lit(0))
    exact = F.when(too_large == 0, added(money(amount)).cast("double"))
    return F.coalesce(exact, added(amount), F.lit(0.0))


def added(*amounts: Column) -> Column:
    """Sum of a few amounts of one row, exact and rounded to a double only once."""
    exact = reduce(Column.__add__, map(money, amounts)).cast("double")
    return F.coalesce(exact, reduce(Column.__add__, amounts))


def is_at_least(amount: Column, other: Column, times: float = 1) -> Column:
    """True if `amount` is `times` the other or more."""
    return F.coalesce(money(amount) >= money(other) * F.lit(times).cast("decimal(9,4)"), amount >= other * times)
