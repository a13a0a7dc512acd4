"""Fast path for extracting typed fields from flat JSON objects, which make up nearly all ingested rows.

In a flat object, a quoted name followed by a colon can only be a key, so a string search finds a field without
parsing the object. Results match those of ``json_values``, which handles all other rows.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    regexp_extract,
    substring_index,
    try_parse_json,
    when,
)
from pyspark.sql.types import BooleanType, DataType, FractionalType, IntegralType

from ratoon.functions.json_values import cast_variant, cast_string

# A subset of the JSON grammar: no nesting, exponents, very long numbers, escapes in keys or unusual whitespace.
_STRING = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"'
_NUMBER = r"-?+(?:0|[1-9]\d{0,18}+)(?:\.\d{1,18}+)?+"
_SCALAR = rf"(?:{_STRING}|{_NUMBER}|null|true|false)"
_MEMBER = rf'"\w[^"\\\x00-\x1f]*+": ?+{_SCALAR}'
_OBJECT = rf"\A\{{{_MEMBER}(?:, ?+{_MEMBER})*+\}}\z"


def is_flat_object(text: Column) -> Column:
    """Check whether ``extract_flat_token`` supports ``text``. False does not imply that it is invalid JSON."""
    return text.isNotNull() & text.rlike(_OBJECT)


def extract_flat_token(text: Column, key: str) -> Column:
    """Return the raw token of the last value for ``key`` in a flat object, or an empty string if it is missing."""
    # Keys in a flat object never start with a JSON separator or contain a quote.
    if key.startswith((",", ":")) or '"' in key:
        return lit("")
    return regexp_extract(
        substring_index(text, f'"{key}":', -1), rf"\A ?+({_SCALAR})", 1
    )


def cast_token(token: Column, data_type: DataType) -> Column:
    """Cast a token from ``extract_flat_token`` to ``data_type``, returning null on a type mismatch.

    ``token`` should already be projected as its own column.
    """
    match data_type:
        case IntegralType():
            return when(
                token.rlike(r"\A-?\d++(?:\.0++)?\z"),
                substring_index(token, ".", 1).try_cast(data_type),
            )
        case FractionalType() | BooleanType():
            return when(token != "", cast_variant(try_parse_json(token), data_type))
    unescaped = when(token.contains("\\"), try_parse_json(token).cast("string"))
    return when(
        token.startswith('"'),
        cast_string(unescaped.otherwise(btrim(token, lit('"'))), data_type),
    )
