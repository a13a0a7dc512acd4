import random

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ratoon.lake.snapshots import Lake
from ratoon.workspace import generate_unique_name
from tests.support import TABLES, get_sample_dir, start_session, write_tables

# The only constraints the source guarantees: these columns are never null, and these tables have unique IDs.
NON_NULL_COLUMNS = """
    id kind cell_area_id db_name table_name extract_date request_id feed body_format url method fetched_at
    position committed_at change_type entry_id
""".split()
TABLES_WITH_UNIQUE_IDS = "work_orders work_order_entries cell_entries locations lookups payroll_data_items entry_changes".split()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("session"))


@pytest.fixture(scope="session")
def untidy(tmp_path_factory) -> str:
    """Copy the smallest sample dataset, injecting nulls and duplicate rows wherever source constraints allow."""
    data_dir = tmp_path_factory.mktemp("untidy")
    rng = random.Random(7)
    for name in TABLES:
        table = pq.read_table(f"{get_sample_dir('sf0.001')}/{name}.parquet")
        for index, field in enumerate(table.schema):
            if field.name not in NON_NULL_COLUMNS:
                null_mask = pa.array(rng.random() < 0.02 for _ in range(len(table)))
                table = table.set_column(
                    index,
                    field,
                    pc.if_else(null_mask, pa.scalar(None, field.type), table[index]),
                )
        if name not in TABLES_WITH_UNIQUE_IDS:
            table = pa.concat_tables(
                [table, table.take(rng.choices(range(len(table)), k=len(table) // 10))]
            )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "the lake"), generate_unique_name("test"))
