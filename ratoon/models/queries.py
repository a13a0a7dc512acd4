"""Entry points that run the models on a directory of Parquet tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ratoon.models import clusters, exits, forecast, orders
from ratoon.payroll.items import previous_period
from ratoon.run_dates import AS_OF
from ratoon.sources.tables import ParquetFolder

ORDERS_HELD_OUT_FROM = date(2023, 10, 1)
PAYROLL_HELD_OUT_FROM = "2023-09"


def order_duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = ORDERS_HELD_OUT_FROM
) -> DataFrame:
    """Return the predicted and actual days to close for orders opened on or after ``cutoff``."""
    return orders.order_durations(ParquetFolder(spark, data_dir), cutoff)


def order_shortfall_model(
    spark: SparkSession, data_dir: str, cutoff: date = ORDERS_HELD_OUT_FROM
) -> DataFrame:
    """Predict the risk of closing below 90% of plan for orders opened on or after ``cutoff``."""
    return orders.order_shortfalls(ParquetFolder(spark, data_dir), cutoff)


def employee_exit_model(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Predict each member's attrition risk for the holdout months up to the last complete payroll period."""
    return exits.predict_employee_exits(
        ParquetFolder(spark, data_dir), PAYROLL_HELD_OUT_FROM, previous_period(as_of)
    )


def daily_area_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backtest the four weeks before ``as_of``, returning the forecast and actual daily areas."""
    return forecast.daily_area_forecast(
        ParquetFolder(spark, data_dir), as_of - timedelta(weeks=4)
    )


def cell_work_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cells into four management groups."""
    return clusters.cell_work_clusters(ParquetFolder(spark, data_dir))
