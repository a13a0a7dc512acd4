"""Canonical hashing of JSON objects, for equality checks that ignore formatting and need no schema."""

import json
from hashlib import blake2b
from typing import Any, NoReturn

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def object_digest(text: Column) -> Column:
    """Return a 128-bit hash that is identical for equal objects, or null unless ``text`` is exactly one JSON object.

    At any depth, key order, whitespace and escaping are ignored, a duplicate key takes its last value and a missing
    field equals null. Numbers compare by exact value and arrays in order. This uses a Python UDF because VARIANT rounds
    long numbers and rejects duplicate keys. JSON nested thousands of levels deep is treated as malformed.
    """

    @arrow_udf("binary")
    def compute_digests(json_strings: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(
            object_hook=_hash_object,
            parse_int=_normalize_number,
            parse_float=_normalize_number,
            parse_constant=_reject_constant,
        )
        return pa.array(
            [_digest_json(decoder, text) for text in json_strings.to_pylist()],
            pa.binary(),
        )

    return compute_digests(text)


def _digest_json(decoder: json.JSONDecoder, text: str | None) -> bytes | None:
    try:
        value = decoder.decode(text or "")
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, bytes) else None


def _hash_object(members: dict[str, Any]) -> bytes:
    non_null_members = sorted(
        (key, value) for key, value in members.items() if value is not None
    )
    return blake2b(ascii(non_null_members).encode(), digest_size=16).digest()


def _normalize_number(written: str) -> tuple[bool, str, int]:
    """Normalize a JSON number literal to (is negative, significant digits, base-10 exponent)."""
    mantissa, _, exponent = written.lower().partition("e")
    integer_part, _, fractional_part = mantissa.lstrip("-").partition(".")
    digits = (integer_part + fractional_part).rstrip("0")
    if not digits:
        return False, "0", 0
    return (
        written.startswith("-"),
        digits.lstrip("0"),
        int(exponent or 0) + len(integer_part) - len(digits),
    )


def _reject_constant(word: str) -> NoReturn:
    raise ValueError(f"{word} is not JSON")
