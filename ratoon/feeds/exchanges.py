"""Reports on the HTTP exchange log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, inline, lit

from ratoon.functions.dates import local_day, month_of, previous_period
from ratoon.functions.text import first_matching_name
from ratoon.functions.xml import xml_as_json, extract_xml_paths
from ratoon.operators.joins import join_groups


def deduplicate_calls(exchanges: DataFrame, *columns: str) -> DataFrame:
    """Select ``request_id`` and ``columns``, one row per call. Each task deduplicates locally before the shuffle."""
    return exchanges.select("request_id", *columns).dropDuplicates(["request_id"])


def get_successful_calls(exchanges: DataFrame, feed: str) -> DataFrame:
    """Return the fetch time and response body of each call to ``feed`` with status 200."""
    successful = exchanges.where((col("feed") == feed) & (col("status_code") == 200))
    return deduplicate_calls(successful, "fetched_at", "body")


def derive_date_labels(exchanges: DataFrame) -> DataFrame:
    """Derive date labels from each call's UTC timestamp. Only the daily label uses local time."""
    return deduplicate_calls(exchanges, "fetched_at").select(
        "request_id",
        local_day(col("fetched_at")).alias("daily_label"),
        month_of("fetched_at").alias("monthly_label"),
        previous_period("fetched_at").alias("pay_period"),
    )


def summarize_capture_health(exchanges: DataFrame) -> DataFrame:
    """Count calls, failures and unrecovered failures (those with no successful retry) per feed and local date."""
    failure_conditions = {
        "timeouts": col("status_code").isNull(),
        "errors": ~col("status_code").between(200, 299),
        "empty_bodies": coalesce("body", lit("")) == "",
    }
    request_keys = ["url", "method", "payload"]
    classified = exchanges.withColumn(
        "failure", first_matching_name(failure_conditions)
    )
    successful = classified.where(col("failure").isNull())
    failed = classified.where(col("failure").isNotNull())
    last_success = successful.groupBy(*request_keys).agg(
        F.max("fetched_at").alias("last_good")
    )
    enriched_failures = join_groups(
        deduplicate_calls(failed, "feed", "fetched_at", "failure", *request_keys),
        last_success,
        request_keys,
        "left",
    )
    is_recovered = coalesce(col("last_good") >= col("fetched_at"), lit(False))
    return (
        enriched_failures.unionByName(
            deduplicate_calls(successful, "feed", "fetched_at"),
            allowMissingColumns=True,
        )
        .groupBy("feed", local_day(col("fetched_at")).alias("extract_date"))
        .agg(
            count("*").alias("calls"),
            *(
                count_if(col("failure") == name).alias(name)
                for name in failure_conditions
            ),
            count_if(col("failure").isNotNull() & ~is_recovered).alias("unrecovered"),
        )
    )


def convert_xml_bodies(exchanges: DataFrame, *, strict: bool = False) -> DataFrame:
    """Convert each response body from XML to compact JSON. Malformed XML yields null, or raises if ``strict``."""
    json_body = xml_as_json(col("body"), strict=strict)
    return deduplicate_calls(exchanges, "body").select(
        "request_id", json_body.alias("json_field")
    )


def profile_xml_paths(exchanges: DataFrame) -> DataFrame:
    """Profile element and attribute paths per XML feed. Paths with ``max_per_parent`` > 1 can become JSON arrays."""
    return (
        deduplicate_calls(exchanges.where(col("body_format") == "xml"), "feed", "body")
        .select("feed", extract_xml_paths(col("body")).alias("paths"))
        .select("feed", inline("paths"))
        .groupBy("feed", "path")
        .agg(
            count("*").alias("documents"),
            F.sum("nodes").alias("occurrences"),
            F.max("per_parent").alias("max_per_parent"),
        )
    )
