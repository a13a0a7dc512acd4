"""Exact arithmetic on areas (hectares, four decimal places) and money (two decimal places)."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_mod, when

AREA_TOTAL_TYPE = "decimal(28,4)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def area_sum(area: Column | str) -> Column:
    """Aggregate function: return the total area, or 0 if there are no non-null values."""
    return zero_if_null(F.sum(area)).cast(AREA_TOTAL_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Aggregate function: return the total amount, or 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def sum_money_columns(*columns: str) -> Column:
    """Sum money columns row-wise. The result is null if any column is null."""
    return reduce(operator.add, map(col, columns)).cast(MONEY_TOTAL_TYPE)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide decimals, rounding half away from zero. Return null if the denominator is zero or null.

    Spark already rounds high-precision decimal division to six places, so rounding the result again would
    turn 0.0049996 into 0.01. Subtracting the remainder first makes the division exact and avoids double rounding.
    """
    divisor = F.abs(denominator) * 2
    dividend = F.abs(numerator) * (2 * 10**scale) + F.abs(denominator)
    quotient = try_divide(dividend - try_mod(dividend, divisor), divisor)
    signed_scale_factor = when(
        (numerator < 0) == (denominator < 0), 10**scale
    ).otherwise(-(10**scale))
    return (quotient / signed_scale_factor).cast(f"decimal(28,{scale})")


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an uncapped percentage of ``total`` to two decimals, or null if ``total`` is zero or null."""
    return rounded_ratio(part * 100, total, 2)
