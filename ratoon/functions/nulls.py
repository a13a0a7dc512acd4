"""Null-check predicates."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col


def all_not_null(*columns: str) -> Column:
    """Return true if none of the columns is null. Unlike ``dropna``, this is pushed down to Parquet and databases."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))
