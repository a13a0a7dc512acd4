"""Named source tables. Reports only look up tables by name, so a plain dict of DataFrames also works."""

import re
from collections.abc import Iterable, Mapping
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratoon.sources.sql_text import as_subquery, quote_identifier
from ratoon.storage import StoragePath


class Tables(Protocol):
    def __getitem__(self, name: str, /) -> DataFrame: ...


class Source(Tables, Protocol):
    """Tables that also support SQL queries, with ``:name`` markers bound from ``parameters``."""

    def query(
        self, sql: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame: ...

    def in_schema(self, schema: str) -> "Source": ...


class ParquetFolder:
    """A directory where table ``name`` is the file or subdirectory ``name.parquet`` and each schema is a subdirectory.

    When the tables combine exports from several databases, ``only`` specifies equality filters to select one:
    ``{"payroll_data_items": {"db_name": "mill"}}``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        only: Mapping[str, Mapping[str, Any]] | None = None,
    ):
        self._spark = spark
        self._path = str(path).rstrip("/")
        self._only = only or {}
        self._opened: dict[str, DataFrame] = {}

    def path_of(self, name: str) -> str:
        return f"{self._path}/{name}.parquet"

    def in_schema(self, schema: str) -> "ParquetFolder":
        return ParquetFolder(self._spark, f"{self._path}/{schema}", self._only)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            df = self._spark.read.parquet(self.path_of(name))
            for column, value in self._only.get(name, {}).items():
                df = df.where(col(column) == value)
            self._opened[name] = df
        return self._opened[name]

    def query(self, sql: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run a Spark SQL query against the tables in this directory."""
        names = [
            file.removesuffix(".parquet")
            for file in StoragePath(self._spark, self._path).glob("*.parquet")
        ]
        return run_sql_with_tables(
            self._spark,
            sql,
            {name: self[name] for name in find_referenced_tables(sql, names)},
            parameters,
        )


def find_referenced_tables(sql: str, table_names: Iterable[str]) -> list[str]:
    """Return the table names that appear as tokens in ``sql``, to avoid loading unreferenced tables."""
    tokens = set(re.findall(r"\w+", sql.lower()))
    return [name for name in table_names if name.lower() in tokens]


def run_sql_with_tables(
    spark: SparkSession,
    sql: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a query with ``tables`` exposed as CTEs. Unlike temporary views, the names are scoped to this query."""
    if not tables:
        return spark.sql(sql, dict(parameters or {}))
    placeholders = {f"table_{index}": name for index, name in enumerate(tables)}
    ctes = ", ".join(
        f"{quote_identifier(name)} AS (SELECT * FROM {{{key}}})"
        for key, name in placeholders.items()
    )
    subquery = as_subquery(sql).replace("{", "{{").replace("}", "}}")
    bindings = {key: tables[name].select("*") for key, name in placeholders.items()}
    return spark.sql(
        f"WITH {ctes} SELECT * FROM {subquery}", dict(parameters or {}), **bindings
    )
