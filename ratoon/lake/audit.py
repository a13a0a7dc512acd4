"""Data quality checks over ``(table_name, extract_date, json_field)`` rows from any number of landed tables.

Rows are aggregated per table and date before any window is applied, so window size is bounded by the date count.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    lag,
    lead,
    lit,
    octet_length,
    sha2,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from ratoon.functions.dates import explode_date_range
from ratoon.functions.json_values import (
    optimizer_barrier,
    json_type,
    parse_members,
    canonicalize_scalar,
)
from ratoon.functions.text import first_matching_name, concat_matching_names
from ratoon.lake.envelope import JSON_FIELD
from ratoon.lake.records import with_parsed_fields
from ratoon.operators.sketching import HLL_REGISTER_BITS, salted_group_by
from ratoon.workspace import materialize

SNAPSHOT_KEY = ["table_name", "extract_date"]
JSON_TYPES = ("array", "boolean", "number", "object", "string")


def compute_snapshot_sizes(landed_df: DataFrame) -> DataFrame:
    """Compute the row count and JSON size in bytes of each snapshot."""
    return landed_df.groupBy(*SNAPSHOT_KEY).agg(
        count("*").alias("row_count"),
        coalesce(F.sum(octet_length(JSON_FIELD)), lit(0)).alias("json_bytes"),
    )


def build_partition_calendar(
    landed_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Report, for each table and day in the range, whether a snapshot exists and how stale the latest one is."""
    dates_df = (
        landed_df.select(*SNAPSHOT_KEY)
        .distinct()
        .groupBy("table_name")
        .agg(collect_list("extract_date").alias("dates"))
    )
    last_available = array_max(
        F.filter("dates", lambda snapshot_date: snapshot_date <= col("day"))
    )
    return dates_df.withColumn("day", explode_date_range(start_date, end_date)).select(
        "table_name",
        "day",
        array_contains("dates", col("day")).alias("is_present"),
        last_available.alias("last_available"),
        datediff("day", last_available).alias("days_stale"),
    )


def audit_snapshots(landed_df: DataFrame) -> DataFrame:
    """Count malformed rows, exact duplicates and conflicting ids per snapshot, and flag row count drops over 50%."""
    has_id = col("id").isNotNull()
    # Compare payloads by SHA-256 to avoid shuffling the JSON itself.
    digest = when(has_id, unhex(sha2(JSON_FIELD, 256)))
    id_counts_df = (
        with_parsed_fields(landed_df, StructType.fromDDL("id bigint"))
        .groupBy(*SNAPSHOT_KEY, "id")
        .agg(count("*").alias("rows"), count_distinct(digest).alias("versions"))
    )
    return (
        id_counts_df.groupBy(*SNAPSHOT_KEY)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(has_id, 0).otherwise(col("rows"))).alias("bad_rows"),
            count("id").alias("distinct_ids"),
            F.sum(when(has_id, col("rows") - col("versions")).otherwise(0)).alias(
                "repeated_rows"
            ),
            count_if(col("versions") > 1).alias("conflicting_ids"),
        )
        .withColumn(
            "previous_rows",
            lag("row_count").over(
                Window.partitionBy("table_name").orderBy("extract_date")
            ),
        )
        .withColumn(
            "shrunk", coalesce(col("row_count") * 2 < col("previous_rows"), lit(False))
        )
    )


def detect_schema_drift(landed_df: DataFrame) -> DataFrame:
    """Classify each snapshot's top-level fields as first, added, dropped, retyped or same."""
    type_counts_df = (
        _explode_json_fields(landed_df)
        .groupBy(*SNAPSHOT_KEY, "field", "type")
        .agg(count("*").alias("rows"))
    )
    profile_df = materialize(
        type_counts_df.groupBy(*SNAPSHOT_KEY, "field").agg(
            F.sum("rows").alias("present_rows"),
            F.sum(when(col("type").isNull(), col("rows")).otherwise(0)).alias(
                "null_rows"
            ),
            concat_matching_names(
                {name: bool_or(col("type") == name) for name in JSON_TYPES}
            ).alias("json_types"),
        ),
        "field_profile",
    )
    table_window = Window.partitionBy("table_name").orderBy("extract_date")
    calendar_df = (
        profile_df.select(*SNAPSHOT_KEY)
        .distinct()
        .withColumn("is_first", lag("extract_date").over(table_window).isNull())
        .withColumn("next_date", lead("extract_date").over(table_window))
    )
    current_df = profile_df.where(col("field").isNotNull()).join(
        calendar_df, SNAPSHOT_KEY
    )
    previous_df = current_df.where(col("next_date").isNotNull()).select(
        "table_name",
        col("next_date").alias("extract_date"),
        "field",
        col("present_rows").alias("rows_before"),
        col("json_types").alias("types_before"),
    )
    change_type = first_matching_name(
        {
            "first": col("is_first"),
            "added": col("rows_before").isNull(),
            "dropped": col("present_rows").isNull(),
            "retyped": col("json_types") != col("types_before"),
            "same": lit(True),
        }
    )
    return (
        current_df.join(previous_df, [*SNAPSHOT_KEY, "field"], "full")
        .select(
            *SNAPSHOT_KEY,
            "field",
            "present_rows",
            "null_rows",
            "json_types",
            change_type.alias("change")
        )
        .fillna(0)
    )


def estimate_field_cardinality(landed_df: DataFrame) -> DataFrame:
    """Count the rows with a scalar value and estimate the distinct count for each table and top-level field."""
    is_scalar = col("type").isin("boolean", "number", "string")
    values_df = (
        _explode_json_fields(landed_df)
        .where(col("field").isNotNull())
        .withColumn("scalar", when(is_scalar, canonicalize_scalar(col("value"))))
    )
    return (
        salted_group_by(values_df, "table_name", "field")
        .agg(
            count("scalar").alias("rows"),
            hll_sketch_agg("scalar", HLL_REGISTER_BITS).alias("seen"),
        )
        .groupBy("table_name", "field")
        .agg(
            F.sum("rows").alias("filled_rows"),
            hll_sketch_estimate(hll_union_agg("seen")).alias("approx_values"),
        )
    )


def _explode_json_fields(landed_df: DataFrame) -> DataFrame:
    """Explode each JSON object into ``field``, ``value`` and ``type`` rows; ``{}`` yields a null field."""
    return (
        landed_df.select(
            *SNAPSHOT_KEY,
            optimizer_barrier(parse_members(col(JSON_FIELD))).alias("members")
        )
        .where(col("members").isNotNull())
        .select(*SNAPSHOT_KEY, inline_outer("members").alias("field", "value"))
        .withColumn("type", json_type(col("value")))
    )
