"""Row envelope that stores each source row as one JSON object, so source schemas can evolve without DDL."""

import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    map_values,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
    UserDefinedType,
    VariantType,
)

from ratoon.sources.sql_text import quote_identifier

JSON_FIELD = "json_field"

# Serialization format for landed JSON: explicit nulls, and ISO 8601 dates and times with millisecond precision.
JSON_FORMAT_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd'T00:00:00.000'",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "timeZone": "UTC",
}


def wrap(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Serialize each row into ``json_field``, preserving column order, and append ``extra_columns``."""
    require_unique_names(df)
    envelope = to_json(struct(*map(_json_safe, df.schema)), JSON_FORMAT_OPTIONS)
    return df.select(
        envelope.alias(JSON_FIELD),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def unwrap(landed_df: DataFrame, schema: StructType | str) -> DataFrame:
    """Replace ``json_field`` with the columns in ``schema``. This is the fast path for data written by ``wrap``.

    For snapshots from other writers, which may be malformed or loosely typed, see ``ratoon.lake.records``.
    """
    other_columns = [name for name in landed_df.columns if name != JSON_FIELD]
    return landed_df.select(
        from_json(JSON_FIELD, schema, JSON_FORMAT_OPTIONS).alias("_row"), *other_columns
    ).select("_row.*", *other_columns)


def count_null_fields() -> Column:
    """Count the null fields in ``json_field``, regardless of which writer produced it."""
    values = map_values(from_json(JSON_FIELD, "map<string, string>"))
    return size(F.filter(values, lambda value: value.isNull()))


def is_flat_schema(schema: StructType) -> bool:
    """Check whether ``wrap`` produces simple keys and no nesting, so the JSON can be searched without parsing."""
    nested_types = StructType | ArrayType | MapType | VariantType | UserDefinedType
    return all(
        re.fullmatch(r"\w+", field.name)
        and not isinstance(field.dataType, nested_types)
        for field in schema
    )


def count_flat_null_fields() -> Column:
    """Compute ``count_null_fields`` without parsing, for rows wrapped from a flat schema."""
    text = col(JSON_FIELD)
    # A string can falsely match a null field only at its start or at an escaped quote. Blank the strings in such rows.
    # The pattern uses a lookbehind because a regex that starts with a literal is much faster to search for.
    has_false_match = text.rlike(r'":null(?<=[:\\]":null)')
    masked_text = regexp_replace(text, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', '""')
    return regexp_count(
        when(has_false_match, masked_text).otherwise(text), lit('":null')
    )


def extract_flat_number(name: str, data_type: str) -> Column:
    """Extract the numeric column ``name`` from a row wrapped from a flat schema."""
    token = regexp_extract(JSON_FIELD, rf'"{name}":([-+.\dE]++)', 1)
    return nullif(token, lit("")).try_cast(data_type)


def require_unique_names(df: DataFrame) -> None:
    """Raise ``ValueError`` on duplicate column names (case-insensitive), which would collide as JSON keys."""
    duplicates = [
        name for name, count in Counter(map(str.lower, df.columns)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(f"duplicate column names: {', '.join(duplicates)}")


def _json_safe(field: StructField) -> Column:
    """Replace NaN and infinity with null, since JSON cannot represent them."""
    value = col(quote_identifier(field.name))
    if isinstance(field.dataType, FloatType | DoubleType):
        value = when(F.abs(value) < float("inf"), value)
    return value.alias(field.name)
