"""The three work-order reports written by the daily job."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode_outer,
    lit,
    when,
)

from ratoon.farm import areas, dimensions
from ratoon.farm.areas import ENTRY_CELL_KEY, ORDER_CELL_KEY
from ratoon.functions.amounts import zero_if_null
from ratoon.functions.dates import day_of
from ratoon.functions.nulls import all_not_null
from ratoon.functions.text import FilterValues, format_code_and_name, matches_filter
from ratoon.operators.joins import PairDetails, join_groups, salted_join
from ratoon.operators.repeats import repeat_rows
from ratoon.sources.layouts import with_cache
from ratoon.sources.lookups import lookup
from ratoon.sources.tables import Tables
from ratoon.workspace import materialize

# Output columns of each report, in order.
COMPLETION_COLUMNS = """
    wo_code planned_area realized_area project period culture wo_open_date wo_close_date farm block paddock
    wo_type subprocess wo_status comp company
""".split()
PROGRESS_COLUMNS = """
    wo_code entry_code execution_date planned_area realized_area project period culture wo_open_date
    wo_close_date farm block paddock wo_type operation_code operation operation_group_code operation_group
    subprocess_code subprocess variety wo_status comp company
""".split()
MONITORING_COLUMNS = """
    work_order_id work_order_code wo_status work_order_type production_unit project period team entry_id
    entry_code entry_date operation region farm block paddock entry_area
""".split()

# The status filter value that selects orders whose status has no label.
UNLABELLED_STATUS = " "

# Completion report placeholder when no subprocess is planned: a label with an empty code and name.
NO_SUBPROCESS = " - "

CROP_KEY = ["cell_id", "project_id", "cell_area_id", "period_id", "culture_id"]
CELL_PROJECT_KEY = ["cell_id", "project_id"]
CELL_SEASON_KEY = [*CELL_PROJECT_KEY, "period_id", "culture_id"]


def work_order_completion(
    tables: Tables,
    *,
    companies: FilterValues = None,
    project_codes: FilterValues = None,
    periods: FilterValues = None,
    order_types: FilterValues = None,
    status: FilterValues = None,
) -> DataFrame:
    """Return completion per order, planned paddock and subprocess.

    Orders without a plan get one placeholder row, and unplanned work is excluded. Each subprocess row repeats
    the paddock's full areas, so areas are not additive across rows. No filters are applied by default.
    """
    headers = dimensions.get_progress_headers(tables).where(
        matches_filter(col("company"), companies)
        & matches_filter(col("project_code"), project_codes)
        & matches_filter(col("period"), periods)
        & matches_filter(col("wo_type"), order_types)
        & matches_filter(coalesce("wo_status", lit(UNLABELLED_STATUS)), status)
    )
    if any(
        values is not None
        for values in (companies, project_codes, periods, order_types, status)
    ):
        headers = materialize(headers, "chosen_orders")
        tables = areas.filter_by_orders(tables, headers)
    return (
        build_completion_lines(tables)
        .join(headers, "work_order_id")
        .join(
            dimensions.get_cell_locations(tables, "farm", required=False),
            "cell_id",
            "left",
        )
        .select(*COMPLETION_COLUMNS)
        .distinct()
    )


def build_completion_lines(tables: Tables) -> DataFrame:
    """Compute the completion report measures, with a placeholder row for each order missing from the view.

    The placeholders let headers be attached with an inner join. Spark can then split the skewed partition of an
    order with a very large plan, which it cannot do if the plan is on the nullable side of an outer join.
    """
    missing_orders = (
        dimensions.orders(tables)
        .select("work_order_id")
        .join(areas.get_plan_sizes(tables), "work_order_id", "anti")
    )
    return (
        areas.with_realized_area(get_planned_subprocesses(tables), tables)
        .withColumn("comp", areas.completion_percent())
        .unionByName(missing_orders, allowMissingColumns=True)
        .fillna({"realized_area": 0, "subprocess": NO_SUBPROCESS})
    )


def get_planned_subprocesses(tables: Tables) -> DataFrame:
    """Return each distinct planned area per order and cell, once per ``subprocess`` label of the cell's operations.

    Rows are deduplicated before the window, and the number of labels per cell is bounded by the lookup table.
    """
    has_operation = col("cell_id").isNotNull() & col("process_id").isNotNull()
    label = when(has_operation, format_code_and_name("subprocess_code", "subprocess"))
    return (
        areas.plan_rows(tables)
        .join(dimensions.get_process_hierarchy(tables), "process_id", "left")
        .select(*ORDER_CELL_KEY, "planned_area", label.alias("label"))
        .distinct()
        .withColumn(
            "labels", collect_set("label").over(Window.partitionBy(*ORDER_CELL_KEY))
        )
        .select(
            *ORDER_CELL_KEY, "planned_area", explode_outer("labels").alias("subprocess")
        )
        .distinct()
    )


def entry_progress(tables: Tables) -> DataFrame:
    """Return each entry's progress on every paddock and operation in its order's plan.

    Paddocks with no work in the entry show 0, and completion is per entry rather than cumulative. Planned cells
    missing a paddock, block or farm are excluded.
    """
    entries = dimensions.entries(tables).select(
        "entry_id", "work_order_id", col("code").alias("entry_code"), "execution_date"
    )
    # This report uses the headers once, so they are materialized only when the run shares them with other reports.
    headers = dimensions.get_progress_headers(tables)
    tables = with_cache(tables)
    # Keep each cell's operations in an array and explode it after the final shuffle. Join the wide header last.
    process_ids = collect_set("process_id").alias("process_ids")
    operations = (
        areas.get_planned_operations(tables).groupBy(*ORDER_CELL_KEY).agg(process_ids)
    )
    plan = (
        get_planned_paddocks(tables)
        .join(operations, ORDER_CELL_KEY, "left")
        .join(headers, "work_order_id")
    )
    plan_size_proxy = repeat_rows(areas.get_plan_sizes(tables), col("plan_size"))
    work_details = PairDetails(summarize_entry_work(tables), *ENTRY_CELL_KEY)
    return (
        salted_join(
            entries,
            plan,
            ["work_order_id"],
            partners_like=plan_size_proxy,
            details=work_details,
        )
        .withColumn("realized_area", zero_if_null("realized_area"))
        .withColumn("comp", areas.completion_percent())
        .withColumn("process_id", explode_outer("process_ids"))
        .join(dimensions.get_process_hierarchy(tables), "process_id", "left")
        .select(*PROGRESS_COLUMNS)
    )


def summarize_entry_work(tables: Tables) -> DataFrame:
    """Return ``realized_area`` and ``variety`` once per order, entry and cell, even if the entry is duplicated."""
    entry_orders = (
        dimensions.entries(tables).select("entry_id", "work_order_id").distinct()
    )
    entry_work = areas.sum_realized_area_by_entry(tables).join(
        areas.collect_planted_varieties(tables), ENTRY_CELL_KEY, "left"
    )
    return entry_work.join(entry_orders, "entry_id")


def build_progress_plan(tables: Tables) -> DataFrame:
    """Build the plan rows that the progress report repeats for each entry of an order."""
    planned_paddocks = get_planned_paddocks(tables).join(
        dimensions.get_progress_headers(tables), "work_order_id"
    )
    return planned_paddocks.join(
        areas.get_planned_operations(tables), ORDER_CELL_KEY, "left"
    )


def get_planned_paddocks(tables: Tables) -> DataFrame:
    """Return distinct planned areas per order and cell with paddock, block and farm, dropping cells missing any."""
    return areas.get_planned_areas(tables).join(
        dimensions.get_cell_locations(tables, "farm", required=True), "cell_id"
    )


def entry_monitoring(
    tables: Tables,
    *,
    order_type_id: int | None = None,
    closed_only: bool = False,
    first_crop_only: bool = False,
    projects: FilterValues = None,
    periods: FilterValues = None,
    units: FilterValues = None,
) -> DataFrame:
    """Enrich the flat view's execution rows with order type, team, operation and four location levels.

    A row is included only if its cell has an area in the order's project. For each such area, it appears once per
    crop record matching the order's period and culture, or once if there is none. ``first_crop_only`` keeps only
    the rows for newly planted or first-harvest crops. ``units`` use the format ``code - name``. No filters are
    applied by default.
    """
    lookups = dimensions.get_monitoring_lookups(
        tables, projects=projects, periods=periods, units=units
    )
    has_filters = any(values is not None for values in (projects, periods, units))
    orders = dimensions.filter_monitoring_orders(tables, lookups, filtered=has_filters)
    if order_type_id is not None:
        orders = orders.where(col("type_work_order_id") == order_type_id)
    area_locations = count_project_areas(tables).join(
        dimensions.get_cell_locations(tables, "region", required=True), "cell_id"
    )

    # Keep rows narrow for the sort-merge joins: track duplicates as counts and join the long lookup names last.
    # Consecutive joins use different keys, so AQE can split partitions skewed by a hot order, entry or cell.
    view = areas.select_execution_columns(tables)
    executions = (
        view.groupBy(*view.columns)
        .agg(count("*").alias("repeats"))
        .join(orders, "work_order_id")
    )
    if first_crop_only:
        executions = join_groups(
            executions, count_crops(get_first_crops(tables)), CELL_SEASON_KEY
        )
        fan_out = col("crops")
    else:
        # Each area already contributes one row, so only crop records beyond an area's first add rows.
        extra_crops = col("crops") - col("cropped_areas")
        multi_crop_counts = count_crops(tables["cell_area_cultures"]).where(
            extra_crops > 0
        )
        executions = join_groups(executions, multi_crop_counts, CELL_SEASON_KEY, "left")
        fan_out = col("areas") + zero_if_null(extra_crops)
    executions = executions.join(
        get_entry_closing_dates(tables, closed_only=closed_only), "entry_id"
    )
    with_locations = join_groups(
        executions.where(all_not_null(*CELL_PROJECT_KEY)),
        area_locations,
        CELL_PROJECT_KEY,
    )
    enriched = dimensions.join_lookups(
        with_locations,
        {**lookups, "process_id": dimensions.get_process_operations(tables)},
    )
    return repeat_rows(enriched, col("repeats") * fan_out).select(*MONITORING_COLUMNS)


def get_entry_closing_dates(tables: Tables, *, closed_only: bool = False) -> DataFrame:
    """Return each entry's code and closing date."""
    entries = dimensions.entries(tables)
    if closed_only:
        entries = entries.where(col("status") == dimensions.ENTRY_CLOSED)
    return entries.select(
        "entry_id",
        col("code").alias("entry_code"),
        day_of("closing_date").alias("entry_date"),
    )


def get_project_areas(tables: Tables) -> DataFrame:
    """Return the distinct areas per cell and project."""
    return (
        tables["cell_area_cultures"]
        .select("cell_id", "project_id", "cell_area_id")
        .distinct()
    )


def count_project_areas(tables: Tables) -> DataFrame:
    """Count the ``areas`` per cell and project."""
    project_areas = get_project_areas(tables).where(all_not_null(*CELL_PROJECT_KEY))
    return project_areas.groupBy(*CELL_PROJECT_KEY).agg(count("*").alias("areas"))


def count_crops(crops: DataFrame) -> DataFrame:
    """Count ``crops`` and distinct ``cropped_areas`` per cell, project, period and culture."""
    agg_exprs = count("*").alias("crops"), count_distinct("cell_area_id").alias(
        "cropped_areas"
    )
    return (
        crops.where(all_not_null(*CROP_KEY)).groupBy(*CELL_SEASON_KEY).agg(*agg_exprs)
    )


def get_first_crops(tables: Tables) -> DataFrame:
    """Return newly planted or first-harvest crop records, preserving duplicates."""
    stages = lookup(
        tables, "culture_stage", "culture_stage_id", harvest_number="harvest_number"
    )
    crops = tables["cell_area_cultures"].join(stages, "culture_stage_id", "left")
    return crops.where((col("plant") == 1) | (col("harvest_number") == 1)).select(
        *CROP_KEY
    )
