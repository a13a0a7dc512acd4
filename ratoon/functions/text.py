"""Report labels and filters, and strict parsers for string values."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    when,
)

# Wildcard filter value that matches all rows.
ANY_VALUE = "-1"

FilterValues = str | Collection[str] | None

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def map_code_to_label(
    code: Column, labels: Mapping[int, str] | Mapping[str, str]
) -> Column:
    """Return the label for a code, or null if the code is unmapped."""
    return coalesce(*(when(code == key, label) for key, label in labels.items()))


def format_code_and_name(code: Column | str, name: Column | str) -> Column:
    """Format as ``code - name``, treating nulls as empty strings and always including the separator."""
    return concat(coalesce(code, lit("")), lit(" - "), coalesce(name, lit("")))


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, or null if there are none."""
    return nullif(
        concat_ws(
            ",", *(when(condition, name) for name, condition in conditions.items())
        ),
        lit(""),
    )


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the first name whose condition is true, or null if there is none."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def matches_filter(value: Column, filter_values: FilterValues) -> Column:
    """Build an optional report filter. ``None`` or a filter containing ``'-1'`` matches all rows, including nulls."""
    allowed = [filter_values] if isinstance(filter_values, str) else filter_values
    return (
        lit(True)
        if allowed is None or ANY_VALUE in allowed
        else value.isin(list(allowed))
    )


def read_digits(text: Column) -> Column:
    """Parse a string of ASCII digits as a BIGINT; null for any other input."""
    return _cast_if_matching(text, "[0-9]+", "bigint")


def parse_date(text: Column) -> Column:
    """Parse a valid date in the exact format yyyy-MM-dd; null for any other input."""
    return _cast_if_matching(text, _DATE, "date")


def parse_timestamp(text: Column, *, millis: bool) -> Column:
    """Parse a valid timestamp in the exact format yyyy-MM-ddTHH:mm:ss, plus .SSS if ``millis``; null otherwise."""
    fraction = r"\.[0-9]{3}" if millis else ""
    return _cast_if_matching(text, f"{_DATE}T{_TIME}{fraction}", "timestamp_ntz")


def _cast_if_matching(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
