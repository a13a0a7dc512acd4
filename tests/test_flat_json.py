import json
import random

from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ratoon.functions.flat_json import is_flat_object
from ratoon.functions.json_values import cast_variant, parse_fields
from ratoon.lake.records import with_parsed_fields

SCHEMA = "id bigint, n int, s string, t timestamp_ntz, d date, x double, m decimal(18,2), b boolean, `,` string"

# Synthetic JSON fragments, both valid and malformed.
KEYS = [*"id n s t d x m b ID idx xid".split() * 4, ",", 'a\\"id', "\\u0069d"]
VALUES = (
    r"""
    0 -0 -0.0 7 7.0 7.50 -12 2147483648 9223372036854775807 9223372036854775808 0.000000000000000001 1.005 true false
    null "" "7" "null" "é😀" "a\"b" "\"id\":5" ":" "," "}" "\\" "é\n\/" "😀" "{\"id\":1}" "2024-02-30"
    "2024-01-05" "2024-01-05T00:00:00.000" "2024-01-05T10:11:12.345" "2024-01-05" "\ud800"
""".split() * 4
    + r"""07 7. 7e0 +7 NaN "\x" "\u12" 'a' {"id":3} [1] tru""".split()
    + ['"a\tb"']
)


def test_field_extraction_matches_full_json_parsing(spark):
    rng = random.Random(3)
    schema = StructType.fromDDL(SCHEMA)

    def generate_document():
        colon, comma = rng.choice([(":", ",")] * 4 + [(": ", ", "), (" :", " ,")])
        members = (
            f'"{rng.choice(KEYS)}"{colon}{rng.choice(VALUES)}'
            for _ in range(rng.randint(0, 7))
        )
        return (
            "{" + comma.join(members) + rng.choice(["}"] * 20 + ["", ",}", "}}", "}\n"])
        )

    documents = [None, "", *(generate_document() for _ in range(4000))]
    df = spark.createDataFrame(
        list(enumerate(documents)), "place int, json_field string"
    )
    members_df = df.select(
        "place", parse_fields(col("json_field"), schema.names).alias("members")
    )
    typed_columns = (
        cast_variant(col("members")[field.name], field.dataType) for field in schema
    )
    expected_df = members_df.select("place", *typed_columns, col("members").isNotNull())
    assert (
        with_parsed_fields(df, schema).drop("json_field").collect()
        == expected_df.collect()
    )
    assert 1000 < df.where(is_flat_object(col("json_field"))).count() < 3000


def test_wide_object_with_long_strings_is_flat(spark):
    wide_record = {f"key{n}": n for n in range(50_000)} | {
        "s": '"\n' * 100_000,
        "id": 4,
    }
    df = spark.createDataFrame([(json.dumps(wide_record),)], "json_field string")
    parsed_df = with_parsed_fields(df, StructType.fromDDL("id bigint, s string"))
    assert parsed_df.select("id", "s", is_flat_object(col("json_field"))).collect() == [
        (4, wide_record["s"], True)
    ]
