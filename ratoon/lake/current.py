"""A current-state table merged from full snapshots, with soft deletes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ratoon.lake.keyed import KeyedTable
from ratoon.lake.records import parse_unique_records, list_snapshot_dates
from ratoon.operators.ranking import latest_per_key


class CurrentTable:
    """Stores the latest ``fields`` of each id, along with ``first_seen``, ``last_seen`` and ``is_deleted``."""

    def __init__(self, spark: SparkSession, path: str, fields: StructType):
        self._fields = fields
        schema = (
            f"{fields.toDDL()}, first_seen date, last_seen date, is_deleted boolean"
        )
        self._table = KeyedTable(spark, path, schema, _combine)

    def read(self) -> DataFrame:
        return self._table.read()

    def last_merged(self) -> date | None:
        return max(
            (
                date.fromisoformat(load_id.rpartition("_")[2])
                for load_id in self._table.loads()
            ),
            default=None,
        )

    def merge(self, snapshots_df: DataFrame, start_date: date, end_date: date) -> bool:
        """Merge the snapshots from ``start_date`` to ``end_date`` inclusive. Merging a date is idempotent.

        A full snapshot affects every id, since omitted ids count as deleted, so the whole table is rewritten.
        """
        incoming_df = parse_unique_records(
            snapshots_df.where(col("extract_date").between(start_date, end_date)),
            self._fields,
        ).select(
            *self._fields.names,
            col("extract_date").alias("first_seen"),
            col("extract_date").alias("last_seen"),
        )
        latest_date = max(end_date, self.last_merged() or end_date)
        merged_df = _combine(incoming_df.unionByName(self.read().drop("is_deleted")))
        return self._table.replace(
            f"{start_date}_{end_date}",
            merged_df.withColumn("is_deleted", col("last_seen") < latest_date),
        )

    def catch_up(
        self, snapshots_df: DataFrame, in_bulk_before: date = date.min
    ) -> None:
        """Merge each date after the last merged one in order, batching those before ``in_bulk_before`` into one load."""
        watermark = self.last_merged()
        pending_dates = [
            day
            for day in list_snapshot_dates(snapshots_df)
            if watermark is None or day > watermark
        ]
        bulk_dates = [day for day in pending_dates if day < in_bulk_before]
        if bulk_dates:
            self.merge(snapshots_df, bulk_dates[0], bulk_dates[-1])
        for day in pending_dates[len(bulk_dates) :]:
            self.merge(snapshots_df, day, day)


def _combine(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["id"], ["last_seen"], first_seen=F.min("first_seen"))
