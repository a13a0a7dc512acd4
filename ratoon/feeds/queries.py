"""Feed job entry points. They run on a data directory whose ``api_exchanges`` log is also replayed as the remote API.

Jobs that write data take an ``output`` directory, which defaults to a new one under the session's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ratoon.feeds import capture, exchanges, weighbridge
from ratoon.feeds.weather import WeatherReadings
from ratoon.sources.http import HttpClient, from_recording
from ratoon.sources.tables import ParquetFolder
from ratoon.workspace import generate_temp_path

REPLAY_CLIENT = HttpClient(from_recording, connections_per_task=1)

HARVEST_TYPE_ID = 6


def http_capture(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    client: HttpClient = REPLAY_CLIENT,
) -> DataFrame:
    """Send the JSON requests and store each body verbatim. Pass ``HttpClient()`` to call the real hosts."""
    requests = _read_exchanges(spark, data_dir).where(col("body_format") == "json")
    return capture.capture_raw_responses(
        requests, output or generate_temp_path(spark, "captured"), client
    ).drop("error")


def http_capture_xml(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    client: HttpClient = REPLAY_CLIENT,
) -> DataFrame:
    """Send the XML requests and store each body as JSON. Quarantined responses have a null ``json_field``."""
    requests = _read_exchanges(spark, data_dir).where(col("body_format") == "xml")
    clean, quarantine = capture.capture_xml(
        requests, output or generate_temp_path(spark, "captured"), client
    )
    return clean.unionByName(quarantine, allowMissingColumns=True).select(
        "request_id", "status_code", "json_field"
    )


def xml_to_json(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Convert every logged response body from XML to JSON."""
    return exchanges.convert_xml_bodies(_read_exchanges(spark, data_dir), strict=strict)


def xml_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the structure of the XML feeds."""
    return exchanges.profile_xml_paths(_read_exchanges(spark, data_dir))


def xml_ticket_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the latest version of each weighbridge ticket."""
    return weighbridge.write_tickets(
        _read_exchanges(spark, data_dir),
        output or generate_temp_path(spark, "weighbridge"),
    ).clean


def cane_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cane yield in tonnes per harvested hectare, by farm and month."""
    valid_tickets = weighbridge.parse_ticket_elements(
        _read_exchanges(spark, data_dir)
    ).where(col("reason").isNull())
    return weighbridge.compute_cane_yield(
        weighbridge.get_latest_tickets(valid_tickets),
        ParquetFolder(spark, data_dir),
        HARVEST_TYPE_ID,
    )


def json_readings_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the logged weather responses into the readings table and return its contents."""
    readings = WeatherReadings(spark, output or generate_temp_path(spark, "weather"))
    readings.load(_read_exchanges(spark, data_dir))
    return readings.read()


def capture_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed and unrecovered calls per feed and day."""
    return exchanges.summarize_capture_health(_read_exchanges(spark, data_dir))


def snapshot_date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily label, monthly label and pay period for each call's timestamp."""
    return exchanges.derive_date_labels(_read_exchanges(spark, data_dir))


def calls_per_daily_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected response count for each daily partition."""
    return _count_calls_by(spark, data_dir, "daily_label")


def calls_per_monthly_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected response count for each monthly partition."""
    return _count_calls_by(spark, data_dir, "monthly_label")


def calls_per_pay_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls by the pay period that was due at the time of the call."""
    return _count_calls_by(spark, data_dir, "pay_period")


def _count_calls_by(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    return (
        snapshot_date_labels(spark, data_dir)
        .groupBy(label_column)
        .agg(count("*").alias("calls"))
    )


def _read_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetFolder(spark, data_dir)["api_exchanges"]
