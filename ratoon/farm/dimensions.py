"""Dimensions for the farm reports: order headers, cell locations and the process hierarchy."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ratoon.functions.text import (
    FilterValues,
    format_code_and_name,
    matches_filter,
    map_code_to_label,
)
from ratoon.operators.hierarchy import with_ancestors
from ratoon.operators.sizing import broadcast_if_small
from ratoon.sources.layouts import SharedWork
from ratoon.sources.lookups import lookup, filter_by_kind
from ratoon.sources.tables import Tables

# Work order status labels by code.
STATUS_LABELS = {
    0: "Closed",
    1: "Open",
    2: "Pending",
    3: "Canceled",
    4: "Pending Approval",
    5: "Registration In Progress",
}
# The monitoring report labels only these statuses and capitalizes the last one differently.
MONITORING_STATUS_LABELS = {0: "Closed", 1: "Open", 5: "Registration in progress"}

ORDER_CLOSED = 0
ORDER_CANCELED = 3
UNFINISHED_ORDER_STATUSES = (1, 2, 4, 5)
ENTRY_CLOSED = 2

# The work order's foreign key column for each lookup kind.
ORDER_FOREIGN_KEYS = {
    "work_order_type": "type_work_order_id",
    "production_unit": "production_unit_id",
    "project": "project_id",
    "period": "period_id",
    "culture": "culture_id",
    "team": "team_id",
}

# The location hierarchy levels above a cell, nearest first.
LOCATION_LEVELS = ("paddock", "block", "farm", "region")


def orders(tables: Tables) -> DataFrame:
    return tables["work_orders"].withColumnRenamed("id", "work_order_id")


def entries(tables: Tables) -> DataFrame:
    return tables["work_order_entries"].withColumnRenamed("id", "entry_id")


def get_order_lookup(tables: Tables, kind: str) -> DataFrame:
    """Return a lookup with ``<kind>`` and ``<kind>_code`` columns, keyed by the order's foreign key."""
    return lookup(
        tables,
        kind,
        ORDER_FOREIGN_KEYS[kind],
        **{kind: "description", f"{kind}_code": "code"},
    )


def join_lookups(
    df: DataFrame, lookups: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to each table in ``lookups``, a mapping of join key to lookup table."""
    for join_key, lookup_df in lookups.items():
        df = df.join(lookup_df, join_key, how)
    return df


def enrich_orders(
    tables: Tables, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Add ``<kind>`` and ``<kind>_code`` for each lookup kind, dropping orders with no match in a required lookup."""
    enriched = orders(tables)
    for kind in (*required, *optional):
        lookup_df = get_order_lookup(tables, kind)
        enriched = enriched.join(
            lookup_df, ORDER_FOREIGN_KEYS[kind], "inner" if kind in required else "left"
        )
    return enriched


def get_reportable_orders(tables: Tables) -> DataFrame:
    """Return orders that have the type, unit, project and period required by all three reports, with lookup names."""
    if not isinstance(tables, SharedWork):
        return _covered_orders(tables)
    # Use a sort-merge join: the names compress so well on disk that Spark would underestimate the broadcast size.
    return tables.stored(_covered_orders).hint("merge")


def _covered_orders(tables: Tables) -> DataFrame:
    required = ("work_order_type", "production_unit", "project", "period")
    columns = (
        "work_order_id",
        "code",
        "status",
        "opening_date",
        "closing_date",
        *ORDER_FOREIGN_KEYS.values(),
    )
    return enrich_orders(tables, required, optional=["culture"]).select(
        *columns, *required, "project_code", "culture"
    )


def get_progress_headers(tables: Tables) -> DataFrame:
    """Return the order headers for the completion and progress reports, using those reports' column names."""
    return get_reportable_orders(tables).select(
        "work_order_id",
        col("code").alias("wo_code"),
        col("opening_date").alias("wo_open_date"),
        col("closing_date").alias("wo_close_date"),
        col("work_order_type").alias("wo_type"),
        map_code_to_label(col("status"), STATUS_LABELS).alias("wo_status"),
        col("production_unit").alias("company"),
        "project_code",
        "project",
        "period",
        "culture",
    )


def get_monitoring_lookups(
    tables: Tables,
    *,
    projects: FilterValues = None,
    periods: FilterValues = None,
    units: FilterValues = None,
) -> dict[str, DataFrame]:
    """Return the monitoring report's required lookups by join key. Unlike the other reports, it requires a team."""
    filters = {
        "work_order_type": lit(True),
        "production_unit": matches_filter(
            format_code_and_name("production_unit_code", "production_unit"), units
        ),
        "project": matches_filter(col("project"), projects),
        "period": matches_filter(col("period"), periods),
        "team": lit(True),
    }
    return {
        ORDER_FOREIGN_KEYS[kind]: get_order_lookup(tables, kind).where(cond)
        for kind, cond in filters.items()
    }


def select_monitoring_orders(tables: Tables) -> DataFrame:
    """Select every order with its foreign keys, and its code and status formatted for the monitoring report."""
    return orders(tables).select(
        "work_order_id",
        col("code").alias("work_order_code"),
        map_code_to_label(col("status"), MONITORING_STATUS_LABELS).alias("wo_status"),
        *ORDER_FOREIGN_KEYS.values(),
    )


def filter_monitoring_orders(
    tables: Tables, lookups: Mapping[str, DataFrame], *, filtered: bool
) -> DataFrame:
    """Semi join ``select_monitoring_orders`` to all ``lookups``. Set ``filtered`` if any lookup has been filtered."""
    if isinstance(tables, SharedWork) and not filtered:
        # This run has already validated every foreign key except the team.
        tables = {"work_orders": get_reportable_orders(tables)}
        lookups = {"team_id": lookups["team_id"]}
    return join_lookups(select_monitoring_orders(tables), lookups, "semi")


def get_monitoring_headers(tables: Tables) -> DataFrame:
    """Return the order headers for the monitoring report, with lookup names."""
    return join_lookups(
        select_monitoring_orders(tables), get_monitoring_lookups(tables)
    )


def get_farmed_cells(tables: Tables) -> DataFrame:
    return filter_by_kind(tables["locations"], "cell_agr").select(
        col("id").alias("cell_id"), "parent_id"
    )


def layers(tables: Tables) -> DataFrame:
    return filter_by_kind(tables["locations"], "layer").select(
        "id", "parent_id", "description"
    )


def get_cell_locations(tables: Tables, top_level: str, *, required: bool) -> DataFrame:
    """Return farmed cells with the id and name (e.g. ``farm_id``, ``farm``) of every level up to ``top_level``."""
    levels = LOCATION_LEVELS[: LOCATION_LEVELS.index(top_level) + 1]
    if not isinstance(tables, SharedWork):
        return _places(tables, levels, required)
    columns = (column for level in levels for column in (f"{level}_id", level))
    cell_locations = tables.stored(_places).select("cell_id", *columns)
    return (
        cell_locations.where(col(f"{top_level}_id").isNotNull())
        if required
        else cell_locations
    )


def _places(
    tables: Tables, levels: Sequence[str] = LOCATION_LEVELS, required: bool = False
) -> DataFrame:
    cell_locations = with_ancestors(
        get_farmed_cells(tables), layers(tables), levels, required=required
    )
    return cell_locations.withColumnsRenamed(
        {f"{level}_description": level for level in levels}
    )


def get_process_hierarchy(tables: Tables) -> DataFrame:
    """Return each process as an operation, with its parent group and grandparent subprocess where they exist."""
    processes = filter_by_kind(tables["lookups"], "process").select(
        "id", "parent_id", "code", "description"
    )
    hierarchy = with_ancestors(
        processes, processes, ("operation_group", "subprocess"), required=False
    )
    return broadcast_if_small(
        hierarchy.select(
            col("id").alias("process_id"),
            col("code").alias("operation_code"),
            col("description").alias("operation"),
            "operation_group_code",
            col("operation_group_description").alias("operation_group"),
            "subprocess_code",
            col("subprocess_description").alias("subprocess"),
        )
    )


def get_process_operations(tables: Tables) -> DataFrame:
    """Return each process that matches the operation lookup, with the operation's name instead of its own."""
    processes = filter_by_kind(tables["lookups"], "process").select(
        col("id").alias("process_id"), "operation_id"
    )
    operations = lookup(tables, "operation", "operation_id", operation="description")
    return broadcast_if_small(
        processes.join(operations, "operation_id").select("process_id", "operation")
    )
