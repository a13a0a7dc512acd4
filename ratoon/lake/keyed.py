"""A Parquet table with exactly-once upserts that does not require a transactional table format."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ratoon.storage import Journal, StoragePath
from ratoon.workspace import generate_unique_name

CombineFunction = Callable[[DataFrame], DataFrame]

# The table is fully rewritten only once its patches reach this fraction of the base size.
MAX_PATCH_SHARE = 0.25


class KeyedTable:
    """A merge-on-read table. ``combine`` reduces stored and new rows to one per key, e.g. the sum or the latest row.

    Each load writes a new folder, then commits one journal entry that records the load and lists the live folders.
    Readers see the previous state until that entry exists, so an interrupted load is safe to retry.

    A load writes only its own keys, as a patch that is merged on read. A load that would exceed ``max_patches``
    compacts the earlier patches. Append-only tables do not need compaction and pass ``None``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: CombineFunction,
        *,
        max_patches: int | None = 16,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._combine = combine
        self._max_patches = max_patches
        self._journal = Journal(spark, f"{path}/_loads")

    def loads(self) -> list[str]:
        """Return the IDs of the applied loads, in commit order."""
        return self._journal.titles()

    def read(self) -> DataFrame:
        folders = self._live_folders()
        df = self._scan(folders)
        return self._conform(self._combine(df)) if len(folders) > 1 else df

    def merge(self, load_id: str, changes: DataFrame) -> bool:
        """Upsert ``changes`` into the table. Return False if ``load_id`` was already applied.

        ``changes`` must have one row per key.
        """
        if self._journal.has(load_id):
            return False
        folders = self._live_folders()
        retained_folders = self._untouched(folders)
        if folders_to_compact := folders[len(retained_folders) :]:
            changes = self._combine(
                self._conform(changes).union(self._scan(folders_to_compact))
            )
        self._commit(load_id, changes, beside=retained_folders)
        return True

    def replace(self, load_id: str, df: DataFrame) -> bool:
        """Overwrite the table with ``df``. Return False if ``load_id`` was already applied.

        ``df`` may be derived from ``read()``.
        """
        if self._journal.has(load_id):
            return False
        self._commit(load_id, df)
        return True

    def superseded_folders(self) -> list[str]:
        """Return the folders the latest commit does not reference. Purge them only while no load is running."""
        stored_folders = StoragePath(self._spark, self._path).glob("rows_*")
        return [
            f"{self._path}/{folder}"
            for folder in sorted(set(stored_folders) - set(self._live_folders()))
        ]

    def _untouched(self, folders: list[str]) -> list[str]:
        """Return the leading folders that the next load does not need to compact."""
        if self._max_patches is None or len(folders) <= self._max_patches:
            return folders
        base_size, *patch_sizes = map(self._size, folders)
        return folders[:1] if sum(patch_sizes) < base_size * MAX_PATCH_SHARE else []

    def _commit(
        self, load_id: str, df: DataFrame, beside: list[str] | None = None
    ) -> None:
        folder = generate_unique_name("rows")
        self._conform(df).write.parquet(f"{self._path}/{folder}", compression="snappy")
        self._journal.append(load_id, {"folders": [*(beside or []), folder]})

    def _live_folders(self) -> list[str]:
        return (self._journal.last() or {}).get("folders", [])

    def _size(self, folder: str) -> int:
        return StoragePath(self._spark, f"{self._path}/{folder}").size()

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self._conform(
                self._spark.range(0).withColumns(
                    dict.fromkeys(self._schema.names, lit(None))
                )
            )
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._path}/{folder}" for folder in folders)
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self._schema)
        )
