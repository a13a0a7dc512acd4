"""Change data capture (CDC) from full snapshots.

Every window is partitioned by id, and each id has at most one record per snapshot date.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    collect_list,
    get,
    inline,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from ratoon.functions.text import first_matching_name, concat_matching_names
from ratoon.lake.records import get_latest_snapshot, parse_unique_records
from ratoon.operators.runs import assign_run_ids


def build_change_feed(snapshots_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the ids ``inserted``, ``updated`` or ``deleted`` in each snapshot relative to the previous one.

    Only changes to the parsed values of fields in ``schema`` count as updates; JSON formatting is ignored.
    """
    id_window = Window.partitionBy("id").orderBy("extract_date")
    differences = {
        name: ~col(name).eqNullSafe(lag(name).over(id_window))
        for name in _get_tracked_fields(schema)
    }
    compared_df = _get_records_with_adjacent_dates(snapshots_df, schema).select(
        "id",
        "extract_date",
        "date_before",
        "date_after",
        lag("extract_date").over(id_window).alias("seen_before"),
        lead("extract_date").over(id_window).alias("seen_after"),
        concat_matching_names(differences).alias("changed_fields"),
    )
    in_previous_snapshot = col("seen_before") == col("date_before")
    is_inserted = ~col("seen_before").eqNullSafe(col("date_before"))
    is_deleted = ~col("seen_after").eqNullSafe(col("date_after"))

    def build_event(
        change_type: str, date_col: str, previous_date_col: str, changed_fields: Column
    ) -> Column:
        return struct(
            col(date_col).alias("extract_date"),
            "id",
            col(previous_date_col).alias("previous_date"),
            lit(change_type).alias("change"),
            changed_fields.cast("string").alias("changed_fields"),
        )

    changed_fields = col("changed_fields")
    events = array(
        when(
            is_inserted,
            build_event("inserted", "extract_date", "date_before", lit(None)),
        ),
        when(
            in_previous_snapshot & changed_fields.isNotNull(),
            build_event("updated", "extract_date", "date_before", changed_fields),
        ),
        when(
            is_deleted, build_event("deleted", "date_after", "extract_date", lit(None))
        ),
    )
    return compared_df.select(inline(array_compact(events)))


def history(snapshots_df: DataFrame, schema: StructType) -> DataFrame:
    """Build an SCD Type 2 history with one version per id and run of consecutive snapshots with equal values.

    ``valid_to`` is exclusive. A snapshot that omits the id closes its version; a day with no snapshot does not.
    """
    tracked_fields = _get_tracked_fields(schema)
    state = struct(*tracked_fields)
    runs_df = assign_run_ids(
        _get_records_with_adjacent_dates(snapshots_df, schema),
        ["id"],
        "extract_date",
        lambda previous: (previous("date_after") == col("extract_date"))
        & (previous(state) == state),
    )
    return (
        runs_df.groupBy("id", col("run").alias("version"), *tracked_fields)
        .agg(
            F.min("extract_date").alias("valid_from"),
            max_by("date_after", "extract_date").alias("valid_to"),
        )
        .select("id", "valid_from", "valid_to", "version", *tracked_fields)
    )


def detect_value_changes(records_df: DataFrame, field: str) -> DataFrame:
    """Return the records whose ``field`` differs from the id's previous record, regardless of gaps between them."""
    id_window = Window.partitionBy("id").orderBy("extract_date")
    old_col, new_col = f"old_{field}", f"new_{field}"
    return records_df.select(
        "id",
        "extract_date",
        lag("extract_date").over(id_window).alias("previous_date"),
        lag(field).over(id_window).alias(old_col),
        col(field).alias(new_col),
    ).where(col("previous_date").isNotNull() & ~col(old_col).eqNullSafe(col(new_col)))


def reconcile(
    snapshots_df: DataFrame, source_df: DataFrame, schema: StructType
) -> DataFrame:
    """Return the ids that differ between the latest snapshot and the source table, with the values from both."""
    tracked_fields = _get_tracked_fields(schema)

    def prefix_columns(df: DataFrame, side: str) -> DataFrame:
        values = (col(field).alias(f"{side}_{field}") for field in tracked_fields)
        return df.select("id", lit(True).alias(f"in_{side}"), *values)

    is_match = reduce(
        operator.and_,
        (
            col(f"lake_{name}").eqNullSafe(col(f"source_{name}"))
            for name in tracked_fields
        ),
    )
    finding = first_matching_name(
        {
            "only_in_lake": col("in_source").isNull(),
            "only_in_source": col("in_lake").isNull(),
            "differs": ~is_match,
        }
    )
    return (
        prefix_columns(
            parse_unique_records(get_latest_snapshot(snapshots_df), schema), "lake"
        )
        .join(prefix_columns(source_df, "source"), "id", "full")
        .select(
            "id",
            finding.alias("finding"),
            *(
                f"{side}_{name}"
                for name in tracked_fields
                for side in ("lake", "source")
            ),
        )
        .where(col("finding").isNotNull())
    )


def _get_tracked_fields(schema: StructType) -> list[str]:
    return [name for name in schema.names if name != "id"]


def _get_records_with_adjacent_dates(
    snapshots_df: DataFrame, schema: StructType
) -> DataFrame:
    """Return the records with the previous and next snapshot dates; null where no such snapshot exists."""
    dates_df = (
        snapshots_df.select("extract_date")
        .distinct()
        .agg(sort_array(collect_list("extract_date")).alias("all"))
    )
    calendar_df = dates_df.select(
        "all", posexplode("all").alias("place", "extract_date")
    ).select(
        "extract_date",
        get("all", col("place") - 1).alias("date_before"),
        get("all", col("place") + 1).alias("date_after"),
    )
    # The calendar has at most one row per day, so it is small enough to broadcast.
    return parse_unique_records(snapshots_df, schema).join(
        broadcast(calendar_df), "extract_date"
    )
