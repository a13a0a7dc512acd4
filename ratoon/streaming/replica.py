"""Replicate a table into the lake from an initial snapshot and the source's change data capture (CDC) log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from ratoon.lake.keyed import KeyedTable
from ratoon.operators.ranking import latest_per_key
from ratoon.sources.consistent import CHANGE_TYPE, DELETED, POSITION
from ratoon.streaming.job import StreamJob

# The initial load ID includes the log position, so one journal entry commits both the snapshot and its position.
_EXTRACT_PREFIX = "extract_at_"


class Replica(StreamJob):
    """Maintains a table with the given ``schema``, keeping the change with the highest log position per ``key``.

    Changes may arrive out of order and more than once. A deleted key keeps a tombstone row, so that an older,
    late-arriving change cannot restore it.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        schema: str,
        key: Sequence[str],
        every: str | None = None,
    ):
        super().__init__(spark, output_dir, every)
        self._key = key
        storage_schema = f"{schema}, last_position bigint, is_deleted boolean"
        self._table = KeyedTable(
            spark, f"{output_dir}/replica", storage_schema, self._deciding
        )

    def position(self) -> int | None:
        """Return the log position of the initial snapshot, or ``None`` if it has not been loaded."""
        load_ids = self._table.loads()
        return int(load_ids[0].removeprefix(_EXTRACT_PREFIX)) if load_ids else None

    def begin(self, snapshot: DataFrame, position: int) -> None:
        """Load the initial snapshot as of ``position``. Changes at or before that position will be ignored."""
        if self.position() not in (None, position):
            raise ValueError(
                f"this replica already began at position {self.position()}"
            )
        initial_df = snapshot.withColumns(
            {"last_position": lit(None), "is_deleted": lit(False)}
        )
        self._table.replace(f"{_EXTRACT_PREFIX}{position}", initial_df)

    def start(self, changes: DataFrame) -> list[StreamingQuery]:
        """Start applying CDC records, each with ``change_position``, ``change_type`` and the row's after-image."""
        position = self.position()
        if position is None:
            raise ValueError("a replica needs its extract before it can follow changes")
        versions_df = changes.where(col(POSITION) > position).withColumns(
            {
                "last_position": col(POSITION),
                "is_deleted": col(CHANGE_TYPE).eqNullSafe(DELETED),
            }
        )
        return [self._each_batch(versions_df.drop(POSITION, CHANGE_TYPE), self._apply)]

    def read(self) -> DataFrame:
        """Return the current rows. ``last_position`` is null for rows unchanged since the initial snapshot."""
        return self._table.read().where(~col("is_deleted")).drop("is_deleted")

    def _apply(self, load_id: str, versions_df: DataFrame) -> None:
        self._table.merge(load_id, self._deciding(versions_df))

    def _deciding(self, versions_df: DataFrame) -> DataFrame:
        return latest_per_key(versions_df, self._key, ["last_position"])
