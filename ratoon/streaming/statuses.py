"""Emit an event whenever a new snapshot shows that a work order's status has changed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ratoon.lake.changes import detect_value_changes
from ratoon.lake.keyed import KeyedTable
from ratoon.lake.orders import build_order_schema
from ratoon.lake.records import parse_unique_records
from ratoon.operators.ranking import latest_per_key
from ratoon.streaming.job import StreamJob
from ratoon.workspace import materialize

STATUS_SCHEMA = "extract_date date, id bigint, status int"
EVENT_SCHEMA = (
    "id bigint, extract_date date, previous_date date, old_status int, new_status int"
)


class StatusChanges(StreamJob):
    """Detects work order status changes between snapshots.

    Extract dates must arrive complete and in ascending order. A record that is no newer than the latest one
    stored for its order is ignored.
    """

    def __init__(self, spark: SparkSession, output_dir: str, every: str | None = None):
        super().__init__(spark, output_dir, every)
        self._last_seen = KeyedTable(
            spark, f"{output_dir}/last_seen", STATUS_SCHEMA, _newest
        )
        self._events = KeyedTable(
            spark, f"{output_dir}/events", EVENT_SCHEMA, lambda df: df, max_patches=None
        )

    def start(self, order_snapshots: DataFrame) -> list[StreamingQuery]:
        return [self._each_batch(order_snapshots, self._emit)]

    def read(self) -> DataFrame:
        return self._events.read()

    def _emit(self, load_id: str, snapshots: DataFrame) -> None:
        incoming_df = materialize(
            parse_unique_records(snapshots, build_order_schema("status")),
            "arrived_statuses",
        )
        last_seen_df = self._last_seen.read().withColumn(
            "known_on", col("extract_date")
        )
        is_stale = col("extract_date") <= F.max("known_on").over(
            Window.partitionBy("id")
        )
        timeline_df = materialize(
            incoming_df.unionByName(last_seen_df, allowMissingColumns=True)
            .withColumn("is_stale", col("known_on").isNull() & is_stale)
            .where(~col("is_stale").eqNullSafe(True)),
            "status_timeline",
        )
        # Write the events first: once the stored statuses are updated, a replay could no longer derive them.
        self._events.merge(load_id, detect_value_changes(timeline_df, "status"))
        self._last_seen.replace(load_id, _newest(timeline_df))


def _newest(statuses: DataFrame) -> DataFrame:
    return latest_per_key(statuses, ["id"], ["extract_date"])
