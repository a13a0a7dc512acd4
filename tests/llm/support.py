"""Helpers for building small test corpora and checking results."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_sample_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "no break space\x85and\x1fcontrol\x00marks",
    "😀 𝒳 é İstanbul ΟΔΟΣ ǅ ß ﻿ 中文没有空格 עברית",
    "  leading and   trailing  \n\n",
]


def make_corpus(
    spark: SparkSession, texts: list, ids: list | None = None, **columns: list
) -> DataFrame:
    """Build a documents DataFrame from ``texts`` and extra string columns. IDs default to 0, 1, 2, and so on."""
    string_columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **columns}.items()
    }
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": doc_ids, **string_columns}))


def with_extra_columns(docs: DataFrame, names: str) -> DataFrame:
    """Add a literal column for each whitespace-separated name, using the name as its value."""
    return docs.withColumns({name: lit(name) for name in names.split()})


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdeéfghiklmnoprstu", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def collect_ordered_column(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, ordered by ``doc_id``."""
    return [
        value
        for _, value in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]


def read_sample_rows(
    table_name: str = "documents", scale_factor: str = "sf0.01"
) -> list[dict]:
    table = pq.read_table(f"{get_sample_dir(scale_factor)}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def assert_columns_match_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the columns returned by the DuckDB query have the same types and values in ``df``."""
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    expected = connection.sql(sql).to_arrow_table().sort_by("doc_id")
    actual = df.select(*expected.column_names).toArrow().sort_by("doc_id")
    assert actual.schema.types == expected.schema.types
    assert actual.to_pylist() == expected.to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
