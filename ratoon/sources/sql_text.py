"""Safely embed identifiers, literals and subqueries in SQL strings."""

import re
from collections.abc import Mapping
from datetime import date, datetime
from decimal import Decimal
from typing import Any

# Matches comments and quoted text, where ":name" and ";" have no special meaning.
_COMMENT_OR_QUOTED = r"""--[^\n]*|/\*.*?\*/|'[^']*'|"[^"]*"|`[^`]*`"""
_PARAMETER_MARKER = re.compile(
    rf"{_COMMENT_OR_QUOTED}|(?<![:\w]):(?P<name>[A-Za-z_]\w*)", re.DOTALL
)
_TERMINATOR = re.compile(
    rf"(?P<kept>{_COMMENT_OR_QUOTED})|;(?=(?:\s|--[^\n]*+|/\*.*?\*/)*+\Z)", re.DOTALL
)


def quote_identifier(name: str, quote_char: str = "`") -> str:
    """Quote and escape an identifier so that no part of it is interpreted as SQL."""
    return quote_char + name.replace(quote_char, quote_char * 2) + quote_char


def as_subquery(sql: str) -> str:
    """Wrap a SQL statement as a subquery for a FROM clause, handling a trailing semicolon or comment."""
    statement = _TERMINATOR.sub(lambda match: match["kept"] or "", sql)
    return f"({statement}\n) q"


def bind(sql: str, parameters: Mapping[str, Any]) -> str:
    """Replace each ``:name`` marker with a literal, since Spark's JDBC reader does not support bind variables.

    A marker without a value raises ``ValueError``, as the database could treat it as NULL and silently match no rows.
    """

    def replace_marker(match: re.Match) -> str:
        name = match["name"]
        if name is None:
            return match[0]
        if parameters.get(name) is None:
            raise ValueError(f"the query needs a value for :{name}")
        return _jdbc_literal(parameters[name])

    return _PARAMETER_MARKER.sub(replace_marker, sql)


def _jdbc_literal(value: Any) -> str:
    match value:
        case str() if "\\" in value:
            raise ValueError(
                "a text parameter cannot hold a backslash, as databases disagree on its meaning"
            )
        case str():
            return quote_identifier(value, "'")
        case datetime():
            return f"{{ts '{value:%Y-%m-%d %H:%M:%S.%f}'}}"
        case date():
            return f"{{d '{value}'}}"
        case int() | float() | Decimal():
            return f"({value})"
    raise TypeError(f"cannot pass a {type(value).__name__} to the database")
