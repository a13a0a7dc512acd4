"""Tests for model accuracy on holdout data, data leakage and degenerate input."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from ratoon.models import exits, forecast, orders, queries
from ratoon.models.linear import predict_amount
from ratoon.sources.tables import ParquetFolder
from tests.support import (
    TABLES,
    run_duckdb_query,
    make_records,
    get_sample_dir,
    write_tables,
)

HOLDOUT_CUTOFF = queries.ORDERS_HELD_OUT_FROM


def compute_roc_auc(predictions: pd.DataFrame, label_col: str) -> float:
    labeled = predictions.dropna(subset=label_col)
    is_positive = labeled[label_col].astype(bool)
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (
        labeled.risk.rank()[is_positive].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


def load_tables(spark, data_dir):
    source = ParquetFolder(spark, data_dir)
    return {name: source[name] for name in TABLES}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_duration_model_beats_median_baseline(spark, scale):
    ((median,),) = run_duckdb_query(
        get_sample_dir(scale),
        f"""SELECT median(epoch(closing_date - opening_date)) / 86400 FROM work_orders
        WHERE status = 0 AND closing_date >= opening_date AND closing_date < '{HOLDOUT_CUTOFF}'""",
    ).fetchall()
    closed = (
        queries.order_duration_model(spark, get_sample_dir(scale)).toPandas().dropna()
    )
    assert (closed.predicted_days - closed.actual_days).abs().mean() < 0.75 * (
        closed.actual_days - median
    ).abs().mean()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_shortfall_model_meets_holdout_auc_threshold(spark, scale):
    assert (
        compute_roc_auc(
            queries.order_shortfall_model(spark, get_sample_dir(scale)).toPandas(),
            "fell_short",
        )
        > 0.6
    )


def test_exit_model_meets_holdout_auc_threshold(spark):
    predictions = queries.employee_exit_model(spark, get_sample_dir("sf0.1")).toPandas()
    assert compute_roc_auc(predictions, "exited") > 0.68
    assert (predictions.exited.isna() == (predictions.periode == "2023-12")).all()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, scale):
    daily_areas = run_duckdb_query(
        get_sample_dir(scale),
        """SELECT (production_unit_id, execution_date::DATE), coalesce(sum(total_area), 0)
        FROM cell_entries JOIN work_order_entries e ON e.id = work_order_entry_id
        JOIN work_orders o ON o.id = work_order_id GROUP BY 1""",
    )
    actual = dict(daily_areas.fetchall())
    error = naive_error = 0
    for unit, day, area, predicted in queries.daily_area_forecast(
        spark, get_sample_dir(scale)
    ).collect():
        assert area == actual.get((unit, day), 0)
        error += abs(float(area) - predicted)
        naive_error += abs(
            area - actual.get((unit, date(2023, 12, 11 + day.weekday())), 0)
        )
    assert 0 < error < naive_error


def test_clusters_explain_profile_variance(spark):
    data_dir = get_sample_dir("sf0.01")
    planned = run_duckdb_query(
        data_dir,
        """SELECT DISTINCT o.id, id_cell_os, t.id AS type FROM work_order_view JOIN work_orders o USING (id)
        JOIN lookups t ON t.id = type_work_order_id AND kind = 'work_order_type' WHERE id_cell_os IS NOT NULL""",
    ).df()
    profiles = pd.crosstab(planned.id_cell_os, planned.type, normalize="index")
    cells = (
        queries.cell_work_clusters(spark, data_dir)
        .toPandas()
        .set_index("cell_id")
        .sort_index()
    )
    assert list(cells.index) == list(profiles.index) and set(cells.cluster) == {
        0,
        1,
        2,
        3,
    }
    residuals = profiles - profiles.groupby(cells.cluster).transform("mean")
    assert np.allclose(cells.distance, np.linalg.norm(residuals, axis=1), atol=1e-9)
    assert (cells.distance**2).sum() < 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_clustering_handles_fewer_profiles_than_clusters(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        lookups=make_records(
            "id kind", (1, "work_order_type"), (2, "work_order_type"), (3, "team")
        ),
        work_orders=make_records(
            "id type_work_order_id", (1, 1), (2, 1), (3, 2), (4, 3), (5, None)
        ),
        work_order_view=make_records(
            "id id_cell_os",
            (1, 7),
            (1, 7),
            (2, 7),
            (1, 8),
            (3, 9),
            (4, 9),
            (5, 6),
            (3, None),
        ),
    )
    cells = queries.cell_work_clusters(spark, data_dir).orderBy("cell_id").collect()
    assert [(cell.cell_id, cell.work_orders, cell.distance) for cell in cells] == [
        (7, 2, 0),
        (8, 1, 0),
        (9, 1, 0),
    ]
    assert cells[0].cluster == cells[1].cluster != cells[2].cluster


def test_forecast_follows_weekly_seasonality_and_is_non_negative(spark, tmp_path):
    mondays = [date(2023, 12, 11) - timedelta(weeks=weeks) for weeks in range(5)]
    entries = [(1, day, 8) for day in mondays] + [
        (2, mondays[0], -3),
        (3, date(2023, 12, 20), 5),
        (1, None, 99),
    ]
    data_dir = write_tables(
        tmp_path,
        work_orders=[{"id": unit, "production_unit_id": unit} for unit in (1, 2, 3)],
        work_order_entries=make_records(
            "id work_order_id execution_date",
            *((n, *row) for n, row in enumerate(entries)),
        ),
        cell_entries=make_records(
            "id work_order_entry_id total_area",
            *((n, n, row[2]) for n, row in enumerate(entries)),
        ),
    )
    forecasts = queries.daily_area_forecast(spark, data_dir).collect()
    assert len(forecasts) == 2 * 28
    for unit, day, _, predicted in forecasts:
        assert predicted == pytest.approx(8 if (unit, day.weekday()) == (1, 0) else 0)


def test_order_models_do_not_leak_holdout_outcomes(spark, untidy):
    tables = load_tables(spark, untidy)
    closed_before_cutoff = col("closing_date").cast("date") < HOLDOUT_CUTOFF
    masked_columns = {
        name: when(closed_before_cutoff, col(name))
        for name in ("status", "closing_date")
    }
    masked_tables = tables | {
        "work_orders": tables["work_orders"].withColumns(masked_columns)
    }
    for model, prediction_col in (
        (orders.order_durations, "predicted_days"),
        (orders.order_shortfalls, "risk"),
    ):
        unmasked, masked = (
            dict(
                model(t, HOLDOUT_CUTOFF)
                .select("work_order_id", prediction_col)
                .collect()
            )
            for t in (tables, masked_tables)
        )
        assert (
            unmasked
            and unmasked == pytest.approx(masked)
            and all(0 <= value < 1000 for value in unmasked.values())
        )


def test_exit_model_does_not_leak_future_months_or_termination_dates(spark, untidy):
    items_df = ParquetFolder(spark, untidy)["payroll_data_items"]
    masked_df = items_df.where("periode <= '2023-10'").withColumn(
        "addin_termination_date", lit(None).cast("date")
    )

    def predict_october_risks(df):
        risks_df = exits.predict_employee_exits(
            {"payroll_data_items": df}, "2023-09", "2023-12"
        )
        return dict(
            risks_df.where("periode = '2023-10'").select("member_id", "risk").collect()
        )

    unmasked = predict_october_risks(items_df)
    assert unmasked and unmasked == pytest.approx(predict_october_risks(masked_df))


def test_forecast_does_not_leak_future_entries(spark, untidy):
    tables = load_tables(spark, untidy)
    start_date = date(2023, 12, 18)
    history_df = tables["work_order_entries"].where(
        col("execution_date").cast("date") < start_date
    )
    unmasked, masked = (
        {
            row[:2]: row.forecast_area
            for row in forecast.daily_area_forecast(source, start_date).collect()
        }
        for source in (tables, tables | {"work_order_entries": history_df})
    )
    assert (
        unmasked and unmasked == pytest.approx(masked) and min(unmasked.values()) >= 0
    )


def test_model_predicts_zero_without_training_data(spark, untidy):
    tables = load_tables(spark, untidy)
    assert {
        row.predicted_days
        for row in orders.order_durations(tables, date(2000, 1, 1)).collect()
    } == {0.0}


def test_rare_categories_of_high_cardinality_feature_affect_predictions(spark):
    """Odd-numbered teams take ten times as long. The last two have half as many training samples as the others."""
    samples_df = spark.range(6002 * 6 + 6000 * 5).selectExpr(
        "id", "string(if(id < 36012, id % 6002, id % 6000)) AS team"
    )
    days = when(col("id") >= 6002, 2.0 + 18 * (col("team").cast("int") % 2))
    scored_df = predict_amount(samples_df, ["team"], days, "days").where(
        "id IN (6000, 6001)"
    )
    fast_team_days, slow_team_days = (row.days for row in sorted(scored_df.collect()))
    assert slow_team_days > 2 * fast_team_days
