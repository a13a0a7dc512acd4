"""Strict, typed parsing of externally produced JSON, executed entirely in the JVM.

Spark's plain ``from_json`` is both too lenient and too strict for landed data: it ignores trailing text
and reads the number 7 as a string, but rejects 7.0 for a BIGINT. Here values are first parsed as VARIANT,
which preserves their JSON type and precision, and are then cast individually.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    concat,
    create_map,
    explode,
    from_json,
    get,
    length,
    lit,
    ltrim,
    map_entries,
    map_from_entries,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    repeat,
    reverse,
    rtrim,
    schema_of_variant,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from ratoon.functions.text import parse_date, parse_timestamp

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Tokenizes any input into strings (with the trailing colon for keys), unquoted words and numbers, and the rest.
_TOKEN = r"""(?s)"(?:[^"\\]++|\\.)*+"?(?:\s*+:)?|[-+.\w]++|[^-+.\w"]++"""
_NUMBER = r"^(-?)(0|[1-9]\d*)(?:\.(\d+))?(?:[eE]([+-]?\d+))?\z"

# VARIANT rounds a number to a double if it has an exponent or exceeds the maximum decimal precision.
_DECIMAL_DIGITS = 38
_READ_AS_DOUBLE = rf"-?+\d(?:[\d.]*+[eE]|[\d.]{{{_DECIMAL_DIGITS}}})"

# Starting the pattern with a colon lets the regex scan most of an object with one comparison per character.
_VALUE_PREFIX = r":\s*+"

_END_SENTINEL = "_end_of_text"


def parse_json_strict(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as an object or array of ``data_type``; null unless the entire input is one such value.

    The text is parsed as the first of two array elements, which forces the parser to consume all of it. The second is
    a sentinel containing the text's hash, so the input cannot bypass the check by closing the array itself.
    """
    is_array = isinstance(data_type, ArrayType)
    opening, closing = (",[", "]]") if is_array else (f',{{"{_END_SENTINEL}":', "}]")
    if isinstance(data_type, StructType):
        data_type = StructType([*data_type, StructField(_END_SENTINEL, LongType())])

    def parse(text: Column) -> Column:
        def unwrap_if_valid(pair: Column) -> Column:
            sentinel = get(get(pair, 1), 0) if is_array else get(pair, 1)[_END_SENTINEL]
            return when(
                (size(pair) == 2) & (sentinel.try_cast("long") == xxhash64(text)),
                get(pair, 0),
            )

        wrapped = concat(
            lit("["), text, lit(opening), xxhash64(text).cast("string"), lit(closing)
        )
        return _bind_once(
            from_json(wrapped, ArrayType(data_type), STRICT_JSON_OPTIONS),
            unwrap_if_valid,
        )

    return _bind_once(text, parse)


def parse_fields(text: Column, names: Sequence[str]) -> Column:
    """Parse the named fields (case-sensitive) into a struct of VARIANTs; null unless ``text`` is a JSON object."""
    is_object = parse_json_strict(text, StructType()).isNotNull()

    # Spark treats a field with a syntax error as absent, so rows with missing fields are validated again.
    def validate(fields: Column) -> Column:
        is_complete = reduce(
            operator.and_, (fields[name].isNotNull() for name in names)
        )
        return when(is_complete | is_object, fields.dropFields(_END_SENTINEL))

    def select_fields(members: Column) -> Column:
        return when(
            members.isNotNull(), struct(*(members[name].alias(name) for name in names))
        )

    schema = StructType([StructField(name, VariantType()) for name in names])
    fast_path = _bind_once(parse_json_strict(text, schema), validate)
    needs_full_parse = text.rlike(rf"{_VALUE_PREFIX}(?:[{{\[]|{_READ_AS_DOUBLE})")
    return when(
        needs_full_parse,
        _bind_once(map_from_entries(parse_members(text)), select_fields),
    ).otherwise(fast_path)


def parse_members(text: Column) -> Column:
    """Parse a JSON object into an array of ``(key, value)`` entries; null for any other input.

    Duplicate keys keep their last value. For nested objects and arrays, only the type is reliable.
    """

    def parse_entries(json_text: Column) -> Column:
        return map_entries(
            parse_json_strict(json_text, MapType(StringType(), VariantType()))
        )

    def parse_with_fallback(normalized: Column) -> Column:
        def strip_key_index(entry: Column) -> Column:
            return entry.withField("key", regexp_replace(entry.key, r"^\d+ ", ""))

        return coalesce(
            parse_entries(normalized),
            transform(parse_entries(_add_key_indices(normalized)), strip_key_index),
        )

    def deduplicate_keys(entries: Column) -> Column:
        keys = entries.key
        deduplicated = F.filter(
            reverse(entries),
            lambda entry, i: array_position(reverse(keys), entry.key) == i + 1,
        )
        return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
            deduplicated
        )

    return _bind_once(
        _bind_once(_normalize_integers(text), parse_with_fallback), deduplicate_keys
    )


def parse_elements(text: Column) -> Column:
    """Return an array with the JSON text of each element; null unless ``text`` is a JSON array."""
    serialized = transform(
        parse_json_strict(text, ArrayType(VariantType())),
        lambda element: to_json(element),
    )

    # Parsing an element as STRING preserves duplicate keys, but strips the quotes from string values.
    def to_json_text(value: Column, raw_text: Column) -> Column:
        return when(json_type(value).isin("object", "array"), raw_text).otherwise(
            to_json(value)
        )

    values = parse_json_strict(_add_key_indices(text), ArrayType(VariantType()))
    return coalesce(
        serialized,
        zip_with(
            values, parse_json_strict(text, ArrayType(StringType())), to_json_text
        ),
    )


def optimizer_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so the optimizer cannot inline a costly parse into later filters."""
    return explode(array(value))


def json_type(value: Column) -> Column:
    """Return ``array``, ``boolean``, ``number``, ``object`` or ``string``; null for a null or missing value."""
    type_prefix = substring(schema_of_variant(value), 1, 3)
    type_names = {"ARR": "array", "BOO": "boolean", "OBJ": "object", "STR": "string"}
    type_names |= dict.fromkeys(("BIG", "DEC", "DOU"), "number")
    return create_map(*(lit(part) for pair in type_names.items() for part in pair))[
        type_prefix
    ]


def as_text(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_number(value: Column, data_type: DataType | str = "double") -> Column:
    return when(json_type(value) == "number", value.try_cast(data_type))


def as_integer(value: Column, data_type: DataType | str = "bigint") -> Column:
    """Cast a whole number (7, 7.0 or 7e0) to an integer; null for fractions, quoted numbers and overflow."""
    # VARIANT serializes exact numbers without trailing zeros, and rounded ones always with a decimal point.
    return regexp_substr(to_json(value), lit(r"\A-?\d+\z")).try_cast(data_type)


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a VARIANT to a landed column's ``data_type``; null on a type mismatch."""
    match data_type:
        case IntegralType():
            return as_integer(value, data_type)
        case FractionalType():
            return as_number(value, data_type)
        case BooleanType():
            return when(json_type(value) == "boolean", value.try_cast(data_type))
    return cast_string(as_text(value), data_type)


def cast_string(text: Column, data_type: DataType) -> Column:
    """Cast the content of a JSON string to a string, timestamp or date; null if it is invalid for that type."""
    match data_type:
        case StringType():
            return text
        case TimestampNTZType():
            return parse_timestamp(text, millis=True)
        case DateType():
            return parse_date(regexp_replace(text, r"T00:00:00\.000\z", ""))
    raise TypeError(f"cannot read a JSON value as {data_type.simpleString()}")


def canonicalize_scalar(value: Column) -> Column:
    """Serialize a string, number or boolean in canonical form, so that equal values produce equal text."""
    # A fraction with an exponent is stored as DOUBLE. Casting it to decimal serializes it in plain notation.
    as_double = value.try_cast("double")
    as_decimal = as_double.try_cast("decimal(38,18)")
    normalized = when(schema_of_variant(value) != "DOUBLE", value).when(
        as_decimal == as_double, as_decimal.cast("variant")
    )
    return to_json(normalized.otherwise(value))


def _normalize_integers(text: Column) -> Column:
    """Rewrite an object's whole numbers as exact integer literals where they would be parsed as doubles."""

    def expand_integer(token: Column) -> Column:
        sign, integer_part, fraction, exponent = (
            regexp_extract(token, _NUMBER, group) for group in range(1, 5)
        )
        digits = rtrim(concat(integer_part, fraction), lit("0"))
        power = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
        zero_count = power + length(integer_part) - length(digits)
        expanded = concat(
            sign, ltrim(digits, lit("0")), repeat(lit("0"), zero_count.cast("int"))
        )
        unchanged = when(
            ~token.rlike(_NUMBER) | ~token.rlike(f"^{_READ_AS_DOUBLE}"), token
        )
        return (
            unchanged.when(digits == "", "0")
            .when(zero_count.between(0, _DECIMAL_DIGITS), expanded)
            .otherwise(token)
        )

    return when(
        text.rlike(_VALUE_PREFIX + _READ_AS_DOUBLE),
        _rewrite_tokens(text, expand_integer),
    ).otherwise(text)


def _add_key_indices(text: Column) -> Column:
    """Prefix every key with a unique index. VARIANT rejects duplicate keys even though they are valid JSON."""

    def add_index(token: Column, index: Column) -> Column:
        is_key = token.startswith('"') & token.endswith(":")
        indexed_key = concat(
            lit('"'), index.cast("string"), lit(" "), substr(token, lit(2))
        )
        return when(is_key, indexed_key).otherwise(token)

    return _rewrite_tokens(text, add_index)


def _rewrite_tokens(text: Column, rewrite: Callable[..., Column]) -> Column:
    return array_join(transform(regexp_extract_all(text, lit(_TOKEN), 0), rewrite), "")


def _bind_once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``expression`` references it."""
    return transform(array(value), expression)[0]
