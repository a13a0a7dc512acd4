"""A persisted realized area table, updated incrementally from newly closed entries."""

from datetime import date, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from ratoon.farm import areas
from ratoon.farm.areas import ORDER_CELL_KEY
from ratoon.farm.dimensions import ENTRY_CLOSED, entries
from ratoon.functions.amounts import area_sum
from ratoon.lake.keyed import KeyedTable
from ratoon.operators.joins import join_groups, filter_to_key_range
from ratoon.sources.tables import Tables

SCHEMA = "work_order_id bigint, cell_id bigint, realized_area decimal(28,4), entries bigint, last_closed timestamp_ntz"


class RealizedAreaTable:
    """Realized area, closed entry count and latest closing time per order and cell."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, SCHEMA, _combine)

    def read(self) -> DataFrame:
        return self._table.read()

    def loaded_ranges(self) -> list[tuple[date, date]]:
        return [
            tuple(map(date.fromisoformat, load_id.split("_")))
            for load_id in self._table.loads()
        ]

    def load(
        self, tables: Tables, start_date: date = date.min, end_date: date = date.max
    ) -> bool:
        """Merge entries closed from ``start_date`` through ``end_date``. Return False if the range is already loaded.

        Raises ``ValueError`` if the range partially overlaps an earlier load, as that would double-count entries.
        """
        for loaded_start, loaded_end in self.loaded_ranges():
            if (loaded_start, loaded_end) == (start_date, end_date):
                return False
            if loaded_start <= end_date and start_date <= loaded_end:
                raise ValueError(
                    f"{start_date} to {end_date} overlaps the load of {loaded_start} to {loaded_end}"
                )
        start_ts, end_ts = (
            lit(str(bound)).cast("timestamp_ntz")
            for bound in (start_date, f"{end_date} {time.max}")
        )
        closed_entries = entries(tables).where(
            (col("status") == ENTRY_CLOSED)
            & col("closing_date").between(start_ts, end_ts)
            & col("work_order_id").isNotNull()
        )
        lines = filter_to_key_range(
            areas.lines(tables), closed_entries, "entry_id"
        ).where(col("cell_id").isNotNull())
        changes = (
            join_groups(lines, closed_entries, ["entry_id"])
            .groupBy(*ORDER_CELL_KEY)
            .agg(
                area_sum("total_area").alias("realized_area"),
                count_distinct("entry_id").alias("entries"),
                F.max("closing_date").alias("last_closed"),
            )
        )
        return self._table.merge(f"{start_date}_{end_date}", changes)


def _combine(rows: DataFrame) -> DataFrame:
    """Merge partial aggregates by order and cell.

    Entry counts are additive because each entry closes once and so belongs to a single load.
    """
    return rows.groupBy(*ORDER_CELL_KEY).agg(
        area_sum("realized_area").alias("realized_area"),
        F.sum("entries").alias("entries"),
        F.max("last_closed").alias("last_closed"),
    )
