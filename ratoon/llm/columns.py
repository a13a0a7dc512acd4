"""Shared column expressions for the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    explode,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    transform,
    when,
)

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(column, lit(""))


def word_count(column: Column | str = "text") -> Column:
    return regexp_count(text_or_empty(column), lit(WORD)).cast("long")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Expressions in lambdas are otherwise recomputed per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def optimization_barrier(value: Column) -> Column:
    """Prevent the optimizer from inlining ``value`` downstream. Each projection can hold only one barrier.

    If inlined, the value would be recomputed by every filter on it, and Spark cannot pass nested lambdas to Python.
    """
    return explode(array(value))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with the associative function ``combine``.

    The stride doubles on each pass, which takes O(n log n) steps versus O(n^2) for appending to an accumulator.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return bind(
        values,
        lambda arr: aggregate(
            sequence(lit(0), length(F.bin(size(arr))) - 1), arr, scan_step
        ),
    )
