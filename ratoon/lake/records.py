"""Parse landed, possibly malformed JSON into typed records.

A row is a *record* if it is a JSON object whose ``id`` is a whole number. Other fields that are missing or have
the wrong type are read as null. These functions take the ``(extract_date, json_field)`` rows of one landed table.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when, xxhash64
from pyspark.sql.types import StructField, StructType

from ratoon.functions.flat_json import extract_flat_token, is_flat_object, cast_token
from ratoon.functions.json_values import cast_variant, optimizer_barrier, parse_fields
from ratoon.functions.text import first_matching_name
from ratoon.lake.envelope import JSON_FIELD
from ratoon.lake.quarantine import QuarantineSplit
from ratoon.operators.ranking import latest_per_key
from ratoon.operators.sizing import broadcast_if_small
from ratoon.workspace import materialize, save_result


def filter_snapshots_by_table(snapshots: DataFrame, table_name: str) -> DataFrame:
    """Select one table's rows from a batch or streaming DataFrame that holds several, keyed by ``table_name``."""
    return snapshots.where(col("table_name") == table_name).drop("table_name")


def list_snapshot_dates(snapshots: DataFrame) -> list[date]:
    """Return the sorted dates that have rows. Collecting is safe because there is at most one value per day."""
    return sorted(
        row.extract_date
        for row in snapshots.select("extract_date").distinct().collect()
    )


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return all rows of the latest date, valid or not. The date is resolved first to enable partition pruning."""
    return snapshots.where(
        col("extract_date") == lit(snapshots.agg(F.max("extract_date")).first()[0])
    )


def with_parsed_fields(snapshots: DataFrame, schema: StructType) -> DataFrame:
    """Add a typed column per field in ``schema`` and an ``is_object`` flag for rows that are JSON objects."""
    raw_json = col(JSON_FIELD)
    is_flat = col("_parsed").isNull()
    members = col("_parsed.members")
    tokens = {
        f"_token_{index}": extract_flat_token(raw_json, name)
        for index, name in enumerate(schema.names)
    }
    parse_expr = when(
        ~is_flat_object(raw_json),
        struct(parse_fields(raw_json, schema.names).alias("members")),
    )

    def cast_field(field: StructField, token_column: str) -> Column:
        flat_value = when(is_flat, cast_token(col(token_column), field.dataType))
        return flat_value.otherwise(cast_variant(members[field.name], field.dataType))

    new_columns = dict(zip(schema.names, map(cast_field, schema, tokens))) | {
        "is_object": is_flat | members.isNotNull()
    }
    parsed_df = snapshots.withColumns(tokens).withColumn(
        "_parsed", optimizer_barrier(parse_expr)
    )
    return parsed_df.withColumns(new_columns).drop("_parsed", *tokens)


def parse_unique_records(snapshots: DataFrame, schema: StructType) -> DataFrame:
    """Parse records with ``schema`` and deduplicate by date and ``id``, keeping the bytewise greatest JSON string.

    The JSON is parsed once and excluded from the shuffles. Only versions with conflicting typed values are joined
    back to their raw JSON, by hash.
    """
    key_columns = ["extract_date", "id"]
    text_hash = xxhash64(JSON_FIELD).alias("_text_hash")
    valid_records = with_parsed_fields(snapshots, schema).where(col("id").isNotNull())
    versions = materialize(
        valid_records.select("extract_date", *schema.names, text_hash),
        "record_versions",
    )
    value_hash = xxhash64(*schema.names, *(isnull(name) for name in schema.names))
    conflict_flags = versions.groupBy(*key_columns).agg(
        (F.min(value_hash) != F.max(value_hash)).alias("_differ")
    )
    conflict_keys = broadcast_if_small(
        materialize(
            conflict_flags.where("_differ").select(*key_columns), "record_conflicts"
        )
    )
    conflicts = broadcast_if_small(
        materialize(
            versions.join(conflict_keys, key_columns, "semi").distinct(),
            "rival_versions",
        )
    )
    conflicts_with_json = snapshots.select("extract_date", JSON_FIELD, text_hash).join(
        conflicts, ["extract_date", "_text_hash"]
    )
    resolved_df = latest_per_key(
        conflicts_with_json.drop("_text_hash"), key_columns, [JSON_FIELD]
    ).drop(JSON_FIELD)
    return (
        versions.join(conflict_keys, key_columns, "anti")
        .select("extract_date", *schema.names)
        .distinct()
        .unionByName(resolved_df)
    )


def write_latest_typed(
    snapshots: DataFrame, schema: StructType, output: str
) -> QuarantineSplit:
    """Write the latest snapshot as a typed table and quarantine its invalid rows with a rejection reason."""
    latest_snapshot = get_latest_snapshot(snapshots)
    typed_df = parse_unique_records(latest_snapshot, schema).select(
        "id", "extract_date", *(name for name in schema.names if name != "id")
    )
    reason = first_matching_name(
        {
            "empty": coalesce(JSON_FIELD, lit("")) == "",
            "not_a_json_object": ~col("is_object"),
            "no_whole_number_id": lit(True),
        }
    )
    rejected_df = (
        with_parsed_fields(latest_snapshot, StructType([schema["id"]]))
        .where(col("id").isNull())
        .select("extract_date", JSON_FIELD, reason.alias("reason"))
    )
    return QuarantineSplit(
        save_result(typed_df, output, "typed"),
        save_result(rejected_df, output, "quarantine"),
    )
