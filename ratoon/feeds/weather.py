"""Daily weather readings parsed from JSON arrays. Readings from later calls supersede earlier ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, posexplode_outer, when

from ratoon.feeds.exchanges import get_successful_calls
from ratoon.functions.json_values import (
    as_number,
    as_text,
    optimizer_barrier,
    parse_elements,
    parse_fields,
)
from ratoon.functions.text import first_matching_name, parse_date
from ratoon.lake.keyed import KeyedTable
from ratoon.operators.ranking import latest_per_key
from ratoon.workspace import materialize, generate_unique_name

FEED = "weather"

READINGS_SCHEMA = """
    station string, day date, rain_mm double, temp_c double, request_id bigint, fetched_at timestamp_ntz, place int
"""
QUARANTINE_SCHEMA = "request_id bigint, place int, text string, reason string"


class WeatherReadings:
    """A table of the latest reading per station and day, with a quarantine table for invalid records."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._readings = KeyedTable(
            spark, f"{base_path}/readings", READINGS_SCHEMA, _newest
        )
        self._quarantine = KeyedTable(
            spark,
            f"{base_path}/quarantine",
            QUARANTINE_SCHEMA,
            lambda df: df.distinct(),
        )

    def read(self) -> DataFrame:
        return self._readings.read().drop("fetched_at", "place")

    def quarantine(self) -> DataFrame:
        """Return invalid elements with their array index in ``place``, and malformed bodies with a null ``place``."""
        return self._quarantine.read()

    def load(self, exchanges: DataFrame) -> None:
        """Upsert the readings in ``exchanges``.

        Each reading is stored with its source metadata, so loads are idempotent and may overlap or arrive out of order.
        """
        batch_id = generate_unique_name("responses")
        elements = materialize(parse_readings(exchanges), "weather_elements")
        self._quarantine.merge(batch_id, elements.where(col("reason").isNotNull()))
        self._readings.merge(
            batch_id,
            _newest(elements.where(col("reason").isNull()).drop("text", "reason")),
        )


def parse_readings(exchanges: DataFrame) -> DataFrame:
    """Return one row per array element or malformed body. Invalid rows have a ``reason`` and their raw ``text``."""
    reading = col("reading")
    reason = first_matching_name(
        {
            "not_a_json_array": col("place").isNull(),
            "not_an_object": reading.isNull(),
            "no_station": col("station").isNull(),
            "no_real_day": col("day").isNull(),
        }
    )
    return (
        get_successful_calls(exchanges, FEED)
        .withColumn("elements", optimizer_barrier(parse_elements(col("body"))))
        .where(~array_size("elements").eqNullSafe(0))
        .select(
            "request_id",
            "fetched_at",
            when(col("elements").isNull(), col("body")).alias("unreadable_body"),
            posexplode_outer("elements").alias("place", "element"),
        )
        .withColumn(
            "reading",
            optimizer_barrier(
                parse_fields(col("element"), ["station", "day", "rain_mm", "temp_c"])
            ),
        )
        .withColumns(
            {
                "station": as_text(reading.station),
                "day": parse_date(as_text(reading.day)),
            }
        )
        .select(
            "station",
            "day",
            as_number(reading.rain_mm).alias("rain_mm"),
            as_number(reading.temp_c).alias("temp_c"),
            "request_id",
            "fetched_at",
            "place",
            when(reason.isNotNull(), coalesce("element", "unreadable_body")).alias(
                "text"
            ),
            reason.alias("reason"),
        )
    )


def _newest(readings: DataFrame) -> DataFrame:
    return latest_per_key(
        readings, ["station", "day"], ["fetched_at", "request_id", "place"]
    )
