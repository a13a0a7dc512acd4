"""Planned and realized area at each grain used by the reports."""

from collections import ChainMap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from ratoon.farm.dimensions import entries, orders
from ratoon.functions.amounts import area_sum, zero_if_null, percent
from ratoon.functions.nulls import all_not_null
from ratoon.operators.sizing import broadcast_if_small
from ratoon.sources.layouts import get_or_derive
from ratoon.sources.lookups import lookup
from ratoon.sources.tables import Tables

ORDER_CELL_KEY = ["work_order_id", "cell_id"]
ENTRY_CELL_KEY = ["entry_id", "cell_id"]


def select_plan_columns(tables: Tables) -> DataFrame:
    """Select the plan columns of ``work_order_view`` without deduplicating."""
    return tables["work_order_view"].select(
        col("id").alias("work_order_id"),
        col("id_cell_os").alias("cell_id"),
        col("area_cell_os").alias("planned_area"),
        col("id_operacao_os").alias("process_id"),
    )


def plan_rows(tables: Tables) -> DataFrame:
    """Return the distinct plan rows of ``work_order_view``, shared across the reports in a run."""
    return get_or_derive(tables, _build_plan_rows)


def _build_plan_rows(tables: Tables) -> DataFrame:
    return select_plan_columns(tables).distinct()


def get_plan_sizes(tables: Tables) -> DataFrame:
    """Return the number of distinct plan rows (``plan_size``) for each order in ``work_order_view``."""
    return get_or_derive(tables, _compute_plan_sizes)


def _compute_plan_sizes(tables: Tables) -> DataFrame:
    return plan_rows(tables).groupBy("work_order_id").agg(count("*").alias("plan_size"))


def filter_by_orders(tables: Tables, selected_orders: DataFrame) -> Tables:
    """Return the tables with orders, view rows and entries filtered by ``work_order_id`` in ``selected_orders``."""
    ids = broadcast_if_small(
        selected_orders.select(col("work_order_id").alias("chosen_id"))
    )
    keys = {
        "work_orders": "id",
        "work_order_view": "id",
        "work_order_entries": "work_order_id",
    }
    filtered = {
        name: tables[name].join(ids, col(key) == col("chosen_id"), "semi")
        for name, key in keys.items()
    }
    return ChainMap(filtered, tables)


def select_execution_columns(tables: Tables) -> DataFrame:
    """Select the execution columns of ``work_order_view`` without deduplicating."""
    return tables["work_order_view"].select(
        col("id").alias("work_order_id"),
        col("id_lanc").alias("entry_id"),
        col("id_cell_lanc").alias("cell_id"),
        col("id_operacao_lanc").alias("process_id"),
        col("area_cell_lanc").alias("entry_area"),
    )


def get_planned_cells(tables: Tables) -> DataFrame:
    """Return the distinct cells in each order's plan."""
    return (
        select_plan_columns(tables)
        .where(all_not_null("cell_id"))
        .select(*ORDER_CELL_KEY)
        .distinct()
    )


def get_planned_areas(tables: Tables) -> DataFrame:
    """Return each order's distinct planned cell and area pairs, including nulls. A cell may have several areas."""
    return plan_rows(tables).select(*ORDER_CELL_KEY, "planned_area").distinct()


def get_planned_operations(tables: Tables) -> DataFrame:
    """Return the distinct operations planned per order and cell."""
    return (
        plan_rows(tables)
        .where(all_not_null("cell_id", "process_id"))
        .select(*ORDER_CELL_KEY, "process_id")
        .distinct()
    )


def plan_lines(tables: Tables, *order_columns: str) -> DataFrame:
    """Return the maximum ``planned_area`` per existing order and planned cell, so areas can be summed safely."""
    cells = select_plan_columns(tables).where(col("cell_id").isNotNull())
    max_areas = cells.groupBy(*ORDER_CELL_KEY).agg(
        F.max("planned_area").alias("planned_area")
    )
    return max_areas.join(
        orders(tables).select("work_order_id", *order_columns), "work_order_id"
    )


def rename_line_keys(cell_entries: DataFrame) -> DataFrame:
    """Rename the key columns of ``cell_entries`` (batch or streaming) to this package's join keys."""
    return cell_entries.withColumnsRenamed(
        {"id": "line_id", "work_order_entry_id": "entry_id", "cell_agr_id": "cell_id"}
    )


def lines(tables: Tables) -> DataFrame:
    return rename_line_keys(tables["cell_entries"])


def get_entry_lines(tables: Tables, *order_columns: str) -> DataFrame:
    """Inner join lines to their entries, and also to their orders if ``order_columns`` are requested."""
    headers = entries(tables)
    if order_columns:
        headers = headers.join(
            orders(tables).select("work_order_id", *order_columns), "work_order_id"
        )
    return lines(tables).join(headers, "entry_id")


def sum_realized_area_by_order(tables: Tables) -> DataFrame:
    """Return the total ``realized_area`` per order and cell."""
    return (
        get_entry_lines(tables)
        .groupBy(*ORDER_CELL_KEY)
        .agg(area_sum("total_area").alias("realized_area"))
    )


def sum_realized_area_by_entry(tables: Tables) -> DataFrame:
    """Return the total ``realized_area`` per entry and cell."""
    return (
        lines(tables)
        .groupBy(*ENTRY_CELL_KEY)
        .agg(area_sum("total_area").alias("realized_area"))
    )


def worked_cells(tables: Tables) -> DataFrame:
    """Return one row per existing entry and worked cell, with the entry's columns and its ``realized_area``.

    Callers can count a cell's entries without a distinct count, and skewed entries are aggregated before the join.
    """
    return (
        sum_realized_area_by_entry(tables)
        .where(col("cell_id").isNotNull())
        .join(entries(tables), "entry_id")
    )


def with_realized_area(plan: DataFrame, tables: Tables) -> DataFrame:
    """Add the order's ``realized_area`` for each planned cell, defaulting to 0 where no work was recorded.

    Lines are aggregated before the join to the plan, so later fan-out cannot inflate the sum.
    """
    joined = plan.join(sum_realized_area_by_order(tables), ORDER_CELL_KEY, "left")
    return joined.withColumn("realized_area", zero_if_null("realized_area"))


def completion_percent() -> Column:
    """Return the realized area as a percentage of the planned area, aliased as ``comp``."""
    return percent(col("realized_area"), col("planned_area")).alias("comp")


def get_line_varieties(tables: Tables) -> DataFrame:
    """Inner join the varieties planted on each line to the variety lookup, without deduplicating."""
    plant_entries = tables["plant_entries"].withColumnRenamed(
        "work_order_cell_entry_id", "line_id"
    )
    return plant_entries.join(
        lookup(tables, "variety", "variety_id", variety="description"), "variety_id"
    )


def collect_planted_varieties(tables: Tables) -> DataFrame:
    """Concatenate the sorted, distinct variety names per entry and cell. The lookup's size bounds the list length."""
    names = expr("listagg(DISTINCT variety, ', ') WITHIN GROUP (ORDER BY variety)")
    return (
        get_line_varieties(tables)
        .join(lines(tables), "line_id")
        .groupBy(*ENTRY_CELL_KEY)
        .agg(names.alias("variety"))
    )
