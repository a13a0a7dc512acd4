"""Data quality checks for field records that the reports silently drop, miss or double-count."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    lit,
    sha2,
    stack,
    struct,
    substring,
    to_json,
    when,
)

from ratoon.farm import areas, dimensions, reports
from ratoon.farm.areas import ENTRY_CELL_KEY, ORDER_CELL_KEY
from ratoon.functions.amounts import area_sum
from ratoon.functions.nulls import all_not_null
from ratoon.functions.text import first_matching_name, concat_matching_names
from ratoon.lake.quarantine import QuarantineSplit, write_with_quarantine
from ratoon.operators.joins import join_groups
from ratoon.sources.tables import Tables
from ratoon.workspace import materialize


class ForeignKey(NamedTuple):
    """A column that must reference an ID in ``target``, restricted to ``kind`` if that table holds several kinds."""

    table: str
    column: str
    target: str
    kind: str | None = None


# Foreign keys that the reports join on.
FOREIGN_KEYS = (
    *(
        ForeignKey("work_orders", column, "lookups", kind)
        for kind, column in dimensions.ORDER_FOREIGN_KEYS.items()
    ),
    ForeignKey("work_order_entries", "work_order_id", "work_orders"),
    ForeignKey("cell_entries", "work_order_entry_id", "work_order_entries"),
    ForeignKey("cell_entries", "cell_agr_id", "locations", "cell_agr"),
    ForeignKey("plant_entries", "work_order_cell_entry_id", "cell_entries"),
    ForeignKey("plant_entries", "variety_id", "lookups", "variety"),
    ForeignKey("work_order_view", "id", "work_orders"),
    ForeignKey("work_order_view", "id_lanc", "work_order_entries"),
    ForeignKey("work_order_view", "id_cell_os", "locations", "cell_agr"),
    ForeignKey("work_order_view", "id_cell_lanc", "locations", "cell_agr"),
    ForeignKey("work_order_view", "id_operacao_os", "lookups", "process"),
    ForeignKey("work_order_view", "id_operacao_lanc", "lookups", "process"),
)


def link_audit(tables: Tables) -> DataFrame:
    """Count null and dangling references for each key in ``FOREIGN_KEYS``.

    Each table is scanned once for both its foreign key values and its primary keys. These are matched in a single
    aggregation instead of a join, so hot keys are partially aggregated before the shuffle.
    """
    table_names = sorted(
        {table_name for fk in FOREIGN_KEYS for table_name in (fk.table, fk.target)}
    )
    is_dangling = col("value").isNotNull() & ~col("is_offered")
    fk_stats = (
        reduce(
            DataFrame.union,
            (_explode_key_values(tables, table_name) for table_name in table_names),
        )
        .groupBy("number", "value")
        .agg(
            count_if(~col("offers")).alias("rows"),
            bool_or("offers").alias("is_offered"),
        )
        .groupBy("number")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(col("value").isNull(), col("rows"))).alias("null_rows"),
            F.sum(when(is_dangling, col("rows"))).alias("dangling_rows"),
            count_if(is_dangling).alias("dangling_values"),
        )
    )
    fk_names = fk_stats.sparkSession.tvf.posexplode(
        lit([f"{fk.table}.{fk.column}" for fk in FOREIGN_KEYS])
    )
    return (
        fk_names.toDF("number", "link")
        .join(fk_stats, "number", "left")
        .drop("number")
        .fillna(0)
    )


def _explode_key_values(tables: Tables, table_name: str) -> DataFrame:
    """Unpivot a table's key columns into ``(number, value, offers)`` rows.

    ``number`` is the index in ``FOREIGN_KEYS``. ``offers`` is true for a primary key and false for a foreign key.
    Primary keys of the wrong kind are emitted as null.
    """
    stack_args = []
    for index, fk in enumerate(FOREIGN_KEYS):
        if fk.table == table_name:
            stack_args += [lit(index), col(fk.column), lit(False)]
        if fk.target == table_name:
            target_id = (
                when(col("kind") == fk.kind, col("id")) if fk.kind else col("id")
            )
            stack_args += [lit(index), target_id, lit(True)]
    return tables[table_name].select(
        stack(lit(len(stack_args) // 3), *stack_args).alias("number", "value", "offers")
    )


def monitoring_drop_reasons(tables: Tables) -> DataFrame:
    """Aggregate view row counts and area by the first failed monitoring report requirement, or ``kept`` if none."""
    orders = _flag_matching_keys(
        dimensions.orders(tables).withColumn("order", lit(True)),
        dimensions.get_monitoring_headers(tables).select("work_order_id"),
        "header",
    )
    cells = dimensions.get_cell_locations(tables, "region", required=False).select(
        "cell_id", lit(True).alias("cell"), col("region_id").alias("layers")
    )
    join_keys = ["cell_id", "project_id"]
    cell_areas = (
        tables["cell_area_cultures"]
        .where(all_not_null(*join_keys))
        .select(*join_keys)
        .distinct()
    )
    flagged_totals = (
        areas.select_execution_columns(tables)
        .groupBy("work_order_id", "entry_id", "cell_id", "process_id")
        .agg(count("*").alias("view_rows"), F.sum("entry_area").alias("area"))
        .transform(
            _flag_matching_keys,
            dimensions.get_process_operations(tables).select("process_id"),
            "operation",
        )
        .transform(
            _flag_matching_keys, dimensions.entries(tables).select("entry_id"), "entry"
        )
        .transform(join_groups, orders, ["work_order_id"], "left")
        .join(cells, "cell_id", "left")
        .transform(
            join_groups,
            cell_areas.withColumn("cell_area", lit(True)),
            join_keys,
            "left",
        )
    )
    requirements = (
        "order",
        "header",
        "entry",
        "operation",
        "cell",
        "layers",
        "cell_area",
    )
    reason = coalesce(
        first_matching_name({name: col(name).isNull() for name in requirements}),
        lit("kept"),
    )
    return flagged_totals.groupBy(reason.alias("reason"), "production_unit_id").agg(
        F.sum("view_rows").alias("view_rows"), area_sum("area").alias("area")
    )


def _flag_matching_keys(
    rows: DataFrame, unique_keys: DataFrame, name: str
) -> DataFrame:
    """Add a flag column ``name`` that is true if the row's key is in ``unique_keys`` and null otherwise."""
    return rows.join(
        unique_keys.withColumn(name, lit(True)), unique_keys.columns, "left"
    )


def compute_progress_fan_out(tables: Tables) -> DataFrame:
    """Compute each order's progress report row count and the ``summed_area`` that summing those rows would give.

    Both are derived from counts, so orders with excessive fan-out can be detected without generating the rows.
    """
    plan_counts = (
        reports.build_progress_plan(tables)
        .groupBy(*ORDER_CELL_KEY)
        .agg(count("*").cast("decimal(9,0)").alias("copies"))
    )
    entry_counts = (
        dimensions.entries(tables)
        .groupBy("work_order_id")
        .agg(count("*").alias("entries"))
    )
    return (
        areas.with_realized_area(plan_counts, tables)
        .groupBy("work_order_id")
        .agg(
            F.sum("copies").cast("bigint").alias("copies"),
            area_sum("realized_area").alias("realized_area"),
            area_sum(col("realized_area") * col("copies")).alias("summed_area"),
        )
        .join(entry_counts, "work_order_id")
        .withColumn("report_rows", col("entries") * col("copies"))
        .select(
            "work_order_id", "entries", "report_rows", "realized_area", "summed_area"
        )
    )


def view_staleness(tables: Tables) -> DataFrame:
    """Reconcile the flat view with its source lines and return the mismatches by entry and cell."""
    view_areas = (
        areas.select_execution_columns(tables)
        .where(all_not_null(*ENTRY_CELL_KEY))
        .groupBy(*ENTRY_CELL_KEY)
        .agg(F.max("entry_area").alias("view_area"), lit(True).alias("in_view"))
    )
    source_areas = (
        areas.lines(tables)
        .where(all_not_null(*ENTRY_CELL_KEY))
        .groupBy(*ENTRY_CELL_KEY)
        .agg(F.sum("total_area").alias("source_area"), lit(True).alias("in_source"))
    )
    mismatch_type = first_matching_name(
        {
            "missing_in_view": col("in_view").isNull(),
            "missing_in_source": col("in_source").isNull(),
            "area_differs": ~col("view_area").eqNullSafe(col("source_area")),
        }
    )
    return (
        view_areas.join(source_areas, ENTRY_CELL_KEY, "full")
        .select(
            *ENTRY_CELL_KEY, mismatch_type.alias("finding"), "view_area", "source_area"
        )
        .where(col("finding").isNotNull())
    )


def apply_entry_rules(tables: Tables) -> DataFrame:
    """Return all entries with a ``reasons`` column listing the failed validation rules, or null if valid."""
    entries = tables["work_order_entries"]
    orders = dimensions.orders(tables).select(
        "work_order_id", "opening_date", lit(True).alias("has_order")
    )
    is_invalid_area = col("total_area").isNull() | (col("total_area") < 0)
    line_checks = (
        areas.lines(tables)
        .groupBy(col("entry_id").alias("id"))
        .agg(bool_or(is_invalid_area).alias("has_bad_area"))
    )
    rules = {
        "no_order": col("has_order").isNull(),
        "no_execution_date": col("execution_date").isNull(),
        "before_opening": col("execution_date") < col("opening_date"),
        "closed_before_execution": col("closing_date") < col("execution_date"),
        "closed_without_date": (col("status") == dimensions.ENTRY_CLOSED)
        & col("closing_date").isNull(),
        "no_lines": col("has_bad_area").isNull(),
        "bad_area": col("has_bad_area"),
    }
    return (
        entries.join(orders, "work_order_id", "left")
        .join(line_checks, "id", "left")
        .select(*entries.columns, concat_matching_names(rules).alias("reasons"))
    )


def validate_entries(tables: Tables, output_dir: str) -> QuarantineSplit:
    """Write valid entries to a clean table and invalid entries, with failure reasons, to a quarantine table."""
    return write_with_quarantine(
        apply_entry_rules(tables), output_dir, "entries", reason="reasons"
    )


def duplicate_entries(tables: Tables) -> DataFrame:
    """Find duplicates of an earlier entry: same work order, execution time and lines, ignoring line order."""
    submission_key = ["work_order_id", "execution_date"]
    entries = (
        dimensions.entries(tables)
        .where(all_not_null(*submission_key))
        .select("entry_id", *submission_key)
    )
    duplicate_keys = (
        entries.groupBy(*submission_key).count().where(col("count") > 1).drop("count")
    )
    candidates = materialize(
        join_groups(
            areas.lines(tables),
            join_groups(entries, duplicate_keys, submission_key),
            ["entry_id"],
        )
        .groupBy("entry_id", *submission_key)
        .agg(
            count("*").alias("lines"),
            area_sum("total_area").alias("area"),
            _multiset_digest("cell_id", "total_area").alias("digest"),
        ),
        "suspect_entries",
    )
    dedup_key = [*submission_key, "lines", "area", "digest"]
    originals = candidates.groupBy(*dedup_key).agg(
        F.min("entry_id").alias("original_entry_id")
    )
    return (
        join_groups(candidates, originals, dedup_key)
        .where(col("entry_id") != col("original_entry_id"))
        .select("entry_id", "original_entry_id", "work_order_id", "lines", "area")
    )


def _multiset_digest(*columns: str) -> Column:
    """Aggregate rows into a 240-bit digest that is order-independent but sensitive to duplicates.

    Summing slices of each row's SHA-256 avoids having to collect all of an entry's lines in one task.
    """
    row_hash = sha2(to_json(struct(*columns)), 256)
    slices = (
        conv(substring(row_hash, start, 15), 16, 10).cast("decimal(28,0)")
        for start in (1, 16, 31, 46)
    )
    return concat_ws(":", *(F.sum(part) for part in slices))
