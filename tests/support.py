"""Shared test helpers for the Spark session, sample data, small fixture tables and result comparisons."""

import math
import os
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ratoon.session import build_session

TABLES = """
    work_orders work_order_view work_order_entries cell_entries plant_entries locations cell_area_cultures lookups
    payroll_data_items bpjs_report_details lake_snapshots api_exchanges entry_changes report_snapshots
""".split()


def start_session(scratch_dir: Path) -> SparkSession:
    spark_conf = {
        # Retry a failed task once to mimic task retries on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={scratch_dir / 'derby.log'}",
        # Results must not depend on the session time zone, so use one that is far from UTC and observes DST.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    spark = build_session("ratoon-tests", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all source tables to ``data_dir``. Omitted tables are empty and omitted columns are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        write_rows(data_dir / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def write_rows(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Write rows to Parquet using a source table's schema. Decimal and temporal values may be numbers or strings."""
    schema = pq.read_schema(f"{get_sample_dir('sf0.001')}/{table}.parquet")
    assert all(set(row) <= set(schema.names) for row in rows)

    def build_column(field: pa.Field) -> pa.Array:
        values = [row.get(field.name) for row in rows]
        if pa.types.is_decimal(field.type) or pa.types.is_temporal(field.type):
            return pa.array(
                [None if value is None else str(value) for value in values], pa.string()
            ).cast(field.type)
        return pa.array(values, field.type)

    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table({field.name: build_column(field) for field in schema}), path
    )


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Convert row tuples to dicts keyed by column name. Rows may omit trailing columns."""
    return [dict(zip(columns.split(), row, strict=False)) for row in rows]


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def expected_rows(*rows: tuple) -> Counter:
    """Build a multiset of expected rows, converting floats to decimals via their string representation."""
    return Counter(
        tuple(
            Decimal(str(value)) if isinstance(value, float) else value for value in row
        )
        for row in rows
    )


def run_duckdb_query(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns, types and rows match DuckDB's, ignoring row order. Only doubles are compared approximately."""
    actual, expected = df.toArrow(), run_duckdb_query(data_dir, sql).to_arrow_table()
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in (*actual.drop_columns(float_columns).column_names, *float_columns)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if all(actual[name].equals(expected[name]) for name in actual.column_names):
        return
    for actual_row, expected_row in zip(
        actual.to_pylist(), expected.to_pylist(), strict=True
    ):
        for name in float_columns:
            if None not in (actual_row[name], expected_row[name]) and math.isclose(
                actual_row[name], expected_row[name]
            ):
                actual_row[name] = expected_row[name]
        assert actual_row == expected_row


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
