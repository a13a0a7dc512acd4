"""Predict a work order's duration and shortfall risk from the features available when it opens.

Both models train on orders closed before a cutoff date and score orders opened on or after it, so their accuracy is
measured on an out-of-time holdout.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, log, log1p, month, when

from ratoon.farm import areas, dimensions
from ratoon.functions.amounts import area_sum
from ratoon.functions.dates import day_of, seconds_between
from ratoon.models.linear import predict_amount, predict_probability
from ratoon.sources.tables import Tables

SECONDS_PER_DAY = 86_400

DIMENSIONS = ("work_order_type", "production_unit", "team", "project")
OPENING_FEATURES = (*DIMENSIONS, "opening_month", "has_plan", "log_cells", "log_area")


def order_durations(tables: Tables, cutoff: date) -> DataFrame:
    """Return each order's predicted duration in days, along with the actual duration if it has closed."""
    days = (
        seconds_between(col("opening_date"), col("closing_date")).cast("double")
        / SECONDS_PER_DAY
    )
    dataset = _build_order_features(tables, areas.plan_lines(tables)).select(
        "work_order_id",
        "opening_date",
        "closing_date",
        *OPENING_FEATURES,
        when((col("status") == dimensions.ORDER_CLOSED) & (days >= 0), days).alias(
            "actual_days"
        ),
    )
    scored = predict_amount(
        dataset,
        OPENING_FEATURES,
        _label_if_closed_before(cutoff, "actual_days"),
        "predicted_days",
    )
    return scored.where(day_of("opening_date") >= cutoff).select(
        "work_order_id", "actual_days", "predicted_days"
    )


def order_shortfalls(tables: Tables, cutoff: date, percent_due: int = 90) -> DataFrame:
    """Return each order's probability of closing below ``percent_due`` percent of plan, with the outcome if known."""
    plan = areas.with_realized_area(areas.plan_lines(tables), tables)
    has_outcome = (col("status") == dimensions.ORDER_CLOSED) & (col("planned") > 0)
    dataset = _build_order_features(
        tables, plan, area_sum("realized_area").alias("realized")
    ).select(
        "work_order_id",
        "opening_date",
        "closing_date",
        *OPENING_FEATURES,
        when(has_outcome, col("realized") * 100 < col("planned") * percent_due).alias(
            "fell_short"
        ),
    )
    # Only orders with a plan have a label, so ``has_plan`` is constant in the training data.
    feature_cols = [name for name in OPENING_FEATURES if name != "has_plan"]
    scored = predict_probability(
        dataset, feature_cols, _label_if_closed_before(cutoff, "fell_short"), "risk"
    )
    return scored.where(day_of("opening_date") >= cutoff).select(
        "work_order_id", "fell_short", "risk"
    )


def _build_order_features(
    tables: Tables, plan_lines: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return every order with its ``OPENING_FEATURES``, ``planned`` area and ``extra_aggs`` over its plan lines."""
    plans = plan_lines.groupBy("work_order_id").agg(
        count("*").alias("cells"),
        area_sum("planned_area").alias("planned"),
        *extra_aggs,
    )
    has_plan = coalesce(col("planned") > 0, lit(False))
    features = {
        dim: col(dimensions.ORDER_FOREIGN_KEYS[dim]).cast("string")
        for dim in DIMENSIONS
    } | {
        "opening_month": month(day_of("opening_date")).cast("string"),
        "has_plan": has_plan.cast("double"),
        "log_cells": log("cells"),
        "log_area": when(has_plan, log1p("planned")),
    }
    return (
        dimensions.orders(tables)
        .join(plans, "work_order_id", "left")
        .withColumns(features)
    )


def _label_if_closed_before(cutoff: date, label_col: str) -> Column:
    return when(day_of("closing_date") < cutoff, col(label_col))
