"""Approximate aggregations that use mergeable sketches to avoid the expensive shuffle of an exact result."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
)

from ratoon.farm import areas
from ratoon.functions.dates import month_of
from ratoon.functions.nulls import all_not_null
from ratoon.operators.sketching import HLL_REGISTER_BITS, salted_group_by
from ratoon.sources.tables import Tables

UNIT_COLUMN = "production_unit_id"
VIEW_KEYS = ("id", "id_cell_os", "id_cell_lanc", "id_operacao_lanc")


def build_monthly_cell_sketches(tables: Tables) -> DataFrame:
    """Return the line count and a HyperLogLog sketch of worked cells per production unit and month."""
    lines = areas.get_entry_lines(tables, UNIT_COLUMN).where(
        all_not_null("cell_id", "execution_date")
    )
    return (
        salted_group_by(lines, UNIT_COLUMN, month_of("execution_date").alias("month"))
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("cell_id", HLL_REGISTER_BITS).alias("cells"),
        )
        .groupBy(UNIT_COLUMN, "month")
        .agg(F.sum("lines").alias("lines"), hll_union_agg("cells").alias("cells"))
    )


def cells_worked(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cells per unit and month from sketches, with an all-months subtotal (null ``month``).

    ``sketches`` may contain multiple rows per month, for example from incremental loads.
    """
    return sketches.groupingSets(
        [[UNIT_COLUMN, "month"], [UNIT_COLUMN]], UNIT_COLUMN, "month"
    ).agg(
        F.sum("lines").alias("lines"),
        hll_sketch_estimate(hll_union_agg("cells")).alias("approx_cells"),
    )


def find_frequent_view_keys(tables: Tables, min_share: float = 0.01) -> DataFrame:
    """Find orders, cells and operations that appear in at least ``min_share`` of the flat view's rows, in one pass.

    Every value with that share is returned, and none with less than half of it. The frequent-items sketch has an
    error of at most 3.5 rows per ``max_items_tracked`` rows, well within the margin on either side of the threshold.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(40 / min_share)
    partial_sketches = salted_group_by(tables["work_order_view"]).agg(
        count("*").alias("rows"),
        *(
            expr(f"approx_top_k_accumulate({key}, {max_items_tracked})").alias(key)
            for key in VIEW_KEYS
        ),
    )
    frequent_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    )
    return (
        partial_sketches.unpivot("rows", list(VIEW_KEYS), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("rows").alias("rows"), frequent_items.alias("frequent"))
        .select(
            "rows", "column_name", inline("frequent").alias("key_value", "approx_rows")
        )
        .where(
            col("key_value").isNotNull()
            & (col("approx_rows") >= col("rows") * 0.75 * min_share)
        )
        .drop("rows")
    )
