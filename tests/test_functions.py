import json
import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from ratoon.functions import amounts, dates, json_values, text


def evaluate_expression(spark, data_type, cases, expression):
    """Evaluate the expression on each key of ``cases`` and return a dict mapping inputs to results."""
    df = spark.createDataFrame(
        [(value,) for value in cases], f"value {data_type}"
    ).coalesce(1)
    return dict(
        zip(
            cases,
            (row[0] for row in df.select(expression(col("value"))).collect()),
            strict=True,
        )
    )


def field(json_col):
    return json_values.parse_fields(json_col, ["a"])["a"]


def test_percent_is_exact_and_rounds_half_away_from_zero(spark):
    rng = random.Random(1)
    pairs = [
        ("23", "160"),
        ("-23", "160"),
        ("23", "-160"),
        ("0", "-3"),
        ("4999.9999", "100000000"),
    ]
    pairs += [("99999999999999999999.9999", "0.0003")]
    pairs += [
        (f"{rng.randint(-10**7, 10**7)}e-4", f"{rng.randint(1, 10**6)}e-4")
        for _ in range(2000)
    ]
    df = spark.createDataFrame(
        [tuple(map(Decimal, pair)) for pair in pairs],
        "a decimal(28,4), b decimal(28,4)",
    )
    for numerator, denominator, actual in df.select(
        "a", "b", amounts.percent(col("a"), col("b"))
    ).collect():
        basis_points = Fraction(numerator) / Fraction(denominator) * 10_000
        assert Fraction(actual) * 100 == math.floor(
            abs(basis_points) + Fraction(1, 2)
        ) * (1 if basis_points > 0 else -1)


def test_percent_is_null_for_zero_or_null_denominator(spark):
    cases = {Decimal(0): None, None: None, Decimal(4): Decimal(150)}
    assert (
        evaluate_expression(
            spark,
            "decimal(18,4)",
            cases,
            lambda denominator: amounts.percent(lit(Decimal(6)), denominator),
        )
        == cases
    )


def test_local_day_rolls_over_at_1700_utc(spark):
    cases = {
        datetime(2023, 12, 31, 16, 59, 59, 999_999): date(2023, 12, 31),
        datetime(2023, 12, 31, 17): date(2024, 1, 1),
    }
    assert evaluate_expression(spark, "timestamp_ntz", cases, dates.local_day) == cases


def test_previous_period_crosses_year_boundary(spark):
    cases = {datetime(2024, 1, 1): "2023-12", datetime(2024, 3, 31, 23, 59): "2024-02"}
    assert (
        evaluate_expression(spark, "timestamp_ntz", cases, dates.previous_period)
        == cases
    )


def test_durations_ignore_session_timezone_dst(spark):
    midnight = lit("2023-03-12").cast("timestamp_ntz")
    cases = {datetime(2023, 3, 12, 2, 30): 9000, datetime(2023, 3, 12, 4): 14_400}
    assert (
        evaluate_expression(
            spark,
            "timestamp_ntz",
            cases,
            lambda end: dates.seconds_between(midnight, end),
        )
        == cases
    )


def test_period_start_is_null_for_malformed_periods(spark):
    cases = dict.fromkeys(
        [
            "2023-12 ",
            "2023-12\n",
            "2023/12",
            "2023-13",
            "2023-1",
            "2023-12-01",
            "",
            None,
        ]
    )
    cases["2023-12"] = date(2023, 12, 1)
    assert evaluate_expression(spark, "string", cases, dates.period_start) == cases


@pytest.mark.parametrize(
    ("choice", "passed"),
    [
        (None, 3),
        (["x", "-1"], 3),
        ("-1", 3),
        (["a"], 1),
        ("a", 1),
        (["a "], 0),
        ([], 0),
    ],
)
def test_optional_filter(spark, choice, passed):
    df = spark.sql("VALUES ('a'), ('A'), (NULL) AS t(value)")
    assert df.where(text.matches_filter(col("value"), choice)).count() == passed


def test_read_digits_requires_ascii_digits_within_bigint_range(spark):
    cases = {"007": 7, "0" * 30 + "1": 1} | dict.fromkeys(
        ["", "-1", "+1", "1.0", "1 ", "١", "9" * 19, "n/a"]
    )
    assert evaluate_expression(spark, "string", cases, text.read_digits) == cases


def test_parse_timestamp_requires_valid_datetime_in_exact_format(spark):
    invalid_timestamps = [
        "2023-02-30T01:00:00",
        "2023-03-12T24:00:00",
        "2023-03-12 02:30:00",
        "2023-03-12T02:30:00Z",
    ]
    cases = {"2023-03-12T02:30:00": datetime(2023, 3, 12, 2, 30)} | dict.fromkeys(
        invalid_timestamps
    )
    assert (
        evaluate_expression(
            spark,
            "string",
            cases,
            lambda value: text.parse_timestamp(value, millis=False),
        )
        == cases
    )


def test_parse_fields_requires_single_valid_json_object(spark):
    # The invalid documents are synthetic test data.
    invalid_docs = [
        "",
        "null",
        "7",
        "[]",
        '[{"a":1}]',
        '{"a":1',
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
    ]
    invalid_docs += [
        '{"a":1}]',
        '{"a":1},null',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":1,"b":tru}',
        None,
    ]
    invalid_docs += ['{"a":"cut\t}', '{"a":"\\q"}']
    invalid_docs += ['{"a":1},null] junk', '{"a":1},{"_end_of_text":0}]']
    cases = dict.fromkeys(invalid_docs, False) | dict.fromkeys(
        ["{}", ' {"a":1}\n', '{"a":{"b":1,"b":2}}'], True
    )
    assert (
        evaluate_expression(
            spark,
            "string",
            cases,
            lambda value: json_values.parse_fields(value, ["a"]).isNotNull(),
        )
        == cases
    )


def test_json_validation_matches_standard_library(spark):
    rng = random.Random(2)
    valid_docs = [
        '{"a":"x\\"y","b":1.0}',
        '{"b":[1,{"c":null}],"a":{"c":{"d":1,"d":2}}}',
    ]

    # Simulate corruption by replacing, inserting or deleting one character.
    def mutate(document):
        position = rng.randrange(len(document))
        return (
            document[:position]
            + rng.choice(["", *'"\\,:{}[]0.e-\t a'])
            + document[position + rng.randrange(2) :]
        )

    def is_json_object(document):
        try:
            return isinstance(json.loads(document), dict)
        except ValueError:
            return False

    cases = {
        document: is_json_object(document)
        for document in map(mutate, map(mutate, valid_docs * 2000))
    }
    assert (
        evaluate_expression(
            spark,
            "string",
            cases,
            lambda value: json_values.parse_fields(value, ["a"]).isNotNull(),
        )
        == cases
    )
    assert (
        evaluate_expression(
            spark,
            "string",
            cases,
            lambda value: json_values.parse_members(value).isNotNull(),
        )
        == cases
    )


def test_as_integer_uses_numeric_value_regardless_of_notation(spark):
    literals = {
        "7": 7,
        "7.0": 7,
        "700.00": 700,
        "7e2": 700,
        "-0.0": 0,
        "9007199254740993.0": 2**53 + 1,
    }
    literals |= {
        "9007199254740993e0": 2**53 + 1,
        "-1200E-2": -12,
        "0.05e2": 5,
        "0e9999999999": 0,
        "7." + "0" * 50: 7,
    }
    literals |= dict.fromkeys(
        ["1e-400", "1e400", "1.00000000000000000001e0", "7." + "0" * 50 + "1", "07e0"]
    )
    literals |= dict.fromkeys(
        ["7.5", '"7"', "true", "null", "[7]", '{"a":7.0}', str(2**63), "1e30"]
    )
    cases = {f'{{"a":{literal}}}': expected for literal, expected in literals.items()}
    cases |= {'{"A":7}': None, '{"a":1,"a":2}': 2}
    assert (
        evaluate_expression(
            spark, "string", cases, lambda value: json_values.as_integer(field(value))
        )
        == cases
    )


def test_as_text_unescapes_strings_and_does_not_coerce_other_types(spark):
    cases = {'{"a":""}': "", '{"a":7}': None, '{"a":["x"]}': None}
    cases['{"a":" \\u00e9\\/\\"\\ud83c\\udf3e"}'] = ' é/"🌾'
    assert (
        evaluate_expression(
            spark, "string", cases, lambda value: json_values.as_text(field(value))
        )
        == cases
    )


def test_canonicalize_scalar_distinguishes_types_and_normalizes_notation(spark):
    literals = {
        "100": "100",
        "100.0": "100",
        "1e2": "100",
        '"100"': '"100"',
        "2.50": "2.5",
        "25e-1": "2.5",
    }
    cases = {f'{{"a":{literal}}}': expected for literal, expected in literals.items()}
    assert (
        evaluate_expression(
            spark,
            "string",
            cases,
            lambda value: json_values.canonicalize_scalar(field(value)),
        )
        == cases
    )
