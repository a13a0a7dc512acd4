"""Forecast the area that each production unit will work per day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    floor,
    greatest,
    lit,
    try_divide,
    weekday,
)

from ratoon.farm import areas
from ratoon.functions.amounts import AREA_TOTAL_TYPE, area_sum, zero_if_null
from ratoon.functions.dates import day_of, explode_date_range
from ratoon.functions.nulls import all_not_null
from ratoon.sources.tables import Tables
from ratoon.workspace import materialize

UNIT_KEY = "production_unit_id"

# Exponential decay factor: the weight of each week relative to the following one in a unit's weekly average.
WEEKLY_DECAY = 0.85

# The number of working days at which a unit's own weekday seasonality gets the same weight as the global one.
SEASONALITY_PRIOR_DAYS = 400


def daily_area_forecast(
    tables: Tables, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Return the forecast and actual daily area per unit for ``horizon_days`` from ``start_date``.

    The forecast is the unit's smoothed weekly area times the weekday's share of a week, fitted on earlier days only.
    Both are plain aggregates, so all units are fitted at once and no unit's history is collected into a single task.
    """
    daily = materialize(
        areas.get_entry_lines(tables, UNIT_KEY)
        .where(all_not_null(UNIT_KEY, "execution_date"))
        .groupBy(UNIT_KEY, day_of("execution_date").alias("day"))
        .agg(area_sum("total_area").alias("actual_area")),
        "daily_area",
    )
    history = daily.where(col("day") < start_date).select(
        UNIT_KEY,
        weekday("day").alias("weekday"),
        floor((datediff(lit(start_date), "day") - 1) / 7).alias("weeks_ago"),
        greatest(col("actual_area").cast("double"), lit(0.0)).alias("area"),
    )
    share = col("trust") * zero_if_null("own_share") + (
        1 - col("trust")
    ) * zero_if_null("common_share")
    return (
        _smoothed_weekly_area(history)
        .withColumn(
            "day",
            explode_date_range(start_date, start_date + timedelta(horizon_days - 1)),
        )
        .withColumn("weekday", weekday("day"))
        .join(
            _weekday_shares(history, UNIT_KEY, "own_share"),
            [UNIT_KEY, "weekday"],
            "left",
        )
        .join(
            _weekday_shares(history.withColumn("all", lit(0)), "all", "common_share"),
            "weekday",
            "left",
        )
        .join(daily, [UNIT_KEY, "day"], "left")
        .select(
            UNIT_KEY,
            "day",
            zero_if_null("actual_area").cast(AREA_TOTAL_TYPE).alias("actual_area"),
            (col("pace") * share).alias("forecast_area"),
        )
    )


def _smoothed_weekly_area(history: DataFrame) -> DataFrame:
    """Return each unit's exponentially weighted mean weekly area and the weight of its own seasonality (``trust``).

    The mean covers every week since the unit's first entry, including weeks with no activity.
    """
    total_weight = (1 - F.pow(WEEKLY_DECAY, F.max("weeks_ago") + 1)) / (
        1 - WEEKLY_DECAY
    )
    return history.groupBy(UNIT_KEY).agg(
        (
            F.sum(col("area") * F.pow(WEEKLY_DECAY, col("weeks_ago"))) / total_weight
        ).alias("pace"),
        (count("*") / (count("*") + SEASONALITY_PRIOR_DAYS)).alias("trust"),
    )


def _weekday_shares(history: DataFrame, group_col: str, output_col: str) -> DataFrame:
    group_total = F.sum("area").over(Window.partitionBy(group_col))
    by_weekday = history.groupBy(group_col, "weekday").agg(F.sum("area").alias("area"))
    return by_weekday.select(
        group_col, "weekday", try_divide("area", group_total).alias(output_col)
    )
