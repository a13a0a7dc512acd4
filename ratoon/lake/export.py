"""Run user-supplied SQL against the landed tables and export the result as untyped JSON records."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ratoon.lake.envelope import require_unique_names, wrap
from ratoon.lake.records import with_parsed_fields
from ratoon.sources.sql_text import quote_identifier
from ratoon.sources.tables import find_referenced_tables, run_sql_with_tables


def query_lake(
    spark: SparkSession,
    database: str,
    sql: str,
    parameters: Mapping[str, Any] | None = None,
    fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run Spark SQL, resolving unqualified table names in ``database``. Filters on ``extract_date`` prune partitions.

    ``fields`` adds typed columns alongside a table's ``json_field``, such as ``{"farm_layer": "id bigint, zone
    string"}``. Malformed rows and type mismatches produce nulls instead of failing the query.
    """
    # Bind the tables to this query only, since switching the session's database would affect other jobs.
    table_names = (
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {quote_identifier(database)}").collect()
        if row.namespace
    )
    tables = {
        name: spark.table(f"{quote_identifier(database)}.{quote_identifier(name)}")
        for name in find_referenced_tables(sql, table_names)
    }
    for name, schema in (fields or {}).items():
        if name.lower() in tables:
            tables[name.lower()] = with_parsed_fields(
                tables[name.lower()], StructType.fromDDL(schema)
            ).drop("is_object")
    return run_sql_with_tables(spark, sql, tables, parameters)


def cast_to_strings(df: DataFrame) -> DataFrame:
    """Cast every column to string, preserving nulls."""
    require_unique_names(df)
    return df.select(
        *(col(quote_identifier(name)).cast("string").alias(name) for name in df.columns)
    )


def export_records(df: DataFrame, output_path: str) -> DataFrame:
    """Write JSON Lines to ``output_path/records``, with every key present and every value a string or null.

    Returns the records read back from the written files.
    """
    records_df = cast_to_strings(df)
    wrap(records_df).write.mode("overwrite").text(f"{output_path}/records")
    return df.sparkSession.read.json(
        f"{output_path}/records", schema=records_df.schema, mode="FAILFAST"
    )
