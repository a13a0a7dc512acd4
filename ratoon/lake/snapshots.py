"""Snapshot tables: Snappy Parquet files of ``json_field`` under ``extract_date=DATE``, known to the catalog."""

import json
from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, raise_error, when
from pyspark.sql.types import StructType

from ratoon.lake.envelope import JSON_FIELD, unwrap, wrap
from ratoon.sources.sql_text import quote_identifier
from ratoon.storage import StoragePath
from ratoon.workspace import generate_temp_path, generate_unique_name

EXTRACT_DATE = "extract_date"

# Metadata and marker files in a partition folder. Readers ignore them, and overwriting the partition removes them.
COLUMNS_METADATA_FILE = "_columns.json"
WITHDRAWN_MARKER = "_withdrawn"
COMPACTED_MARKER = "_compacted"


@dataclass(frozen=True)
class Lake:
    """The root folder for snapshots, on any Hadoop file system, and their catalog database."""

    spark: SparkSession
    root: str
    database: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Lake":
        """Return a new, empty lake in the session's shared folder."""
        return cls(
            spark, generate_temp_path(spark, "lake"), generate_unique_name("lake")
        )

    def table(self, system: str, group: str, name: str) -> "SnapshotTable":
        """Return the table ``group_name``, located at ``system/group/name``."""
        return SnapshotTable(
            self, f"{group}_{name}", f"{self.root}/{system}/{group}/{name}"
        )

    def stored_tables(self) -> list["SnapshotTable"]:
        """List the tables with snapshots in storage, whether or not they are registered in the catalog."""
        root = StoragePath(self.spark, self.root)
        folders = (
            folder
            for folder in root.glob("[^_.]*/[^_.]*/[^_.]*")
            if root.count(f"{folder}/{EXTRACT_DATE}=*")
        )
        return [self.table(*folder.split("/")) for folder in folders]

    def create_database(self) -> None:
        # Use a dedicated location, since dropping a database deletes its folder.
        location = _quote_sql_string(f"{StoragePath(self.spark, self.root)}/_catalog")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.database)} LOCATION {location}"
        )


class SnapshotTable:
    """An external table of snapshots. Dropping it keeps the files. It assumes one writer at a time."""

    def __init__(self, lake: Lake, name: str, location: str):
        self.name = name
        self.qualified_name = (
            f"{quote_identifier(lake.database)}.{quote_identifier(name)}"
        )
        self.location = StoragePath(lake.spark, location)
        self._lake = lake
        self.spark = lake.spark

    def read(self, extract_date: date | None = None) -> DataFrame:
        """Read the published rows for ``extract_date``, or for all dates if omitted."""
        df = self.spark.table(self.qualified_name)
        return (
            df if extract_date is None else df.where(col(EXTRACT_DATE) == extract_date)
        )

    def land(self, df: DataFrame, extract_date: date) -> int:
        """Write ``df``, with any schema, as the snapshot for ``extract_date`` and return the row count.

        Executors write to a staging folder that is swapped in once all have succeeded, and only then is the partition
        published. A failed run therefore leaves the previous snapshot intact.
        """
        observation = Observation()
        # Adding the date last, as a literal, lets Spark skip sorting by the partition column.
        envelopes = wrap(df).observe(observation, count("*").alias(str(extract_date)))
        dated_envelopes = envelopes.withColumn(EXTRACT_DATE, lit(extract_date))
        return self._swap_in(dated_envelopes, [extract_date], observation, df.schema)

    def replace(
        self,
        envelopes: DataFrame,
        dates: Collection[date],
        source_schema: StructType | None = None,
    ) -> int:
        """Like ``land``, but overwrite several partitions in one write from ``(json_field, extract_date)`` rows.

        Every row must belong to one of ``dates``. Pass ``source_schema`` so that ``source_rows`` can decode them.
        """
        partition_date = col(EXTRACT_DATE)
        unexpected_date_error = raise_error(
            f"rows for {self.name} lie outside the dates being replaced"
        )
        validated_date = (
            when(partition_date.isin(list(dates)), partition_date)
            .otherwise(unexpected_date_error)
            .alias(EXTRACT_DATE)
        )
        observation = Observation()
        count_exprs = (count_if(partition_date == day).alias(str(day)) for day in dates)
        return self._swap_in(
            envelopes.select(JSON_FIELD, validated_date).observe(
                observation, *count_exprs
            ),
            dates,
            observation,
            source_schema,
        )

    def source_rows(self, extract_date: date) -> DataFrame:
        """Return the rows passed to ``land`` for a date, decoded with their original schema."""
        self.register()
        if not self.has_date(extract_date):
            raise LookupError(f"{self.name} has no snapshot of {extract_date}")
        return unwrap(
            self.read(extract_date).select(JSON_FIELD),
            self.source_columns(extract_date),
        )

    def has_source_columns(self, extract_date: date) -> bool:
        return (self.folder_of(extract_date) / COLUMNS_METADATA_FILE).exists()

    def source_columns(self, extract_date: date) -> StructType:
        """Return the source schema stored for a date. Snapshots from other writers lack this metadata."""
        return StructType.fromJson(
            json.loads(
                (self.folder_of(extract_date) / COLUMNS_METADATA_FILE).read_text()
            )
        )

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.qualified_name)

    def register(self) -> bool:
        """Create the table if it is missing, with all partitions already in storage. Return True if it was created."""
        if self._is_registered():
            return False
        self._lake.create_database()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified_name} ({JSON_FIELD} STRING, {EXTRACT_DATE} DATE)"
            f" USING parquet OPTIONS (compression 'snappy') PARTITIONED BY ({EXTRACT_DATE})"
            f" LOCATION {_quote_sql_string(str(self.location))}"
        )
        self._publish_stored()
        return True

    def recover(self) -> None:
        """Register the table if needed and recover its partitions from storage."""
        if not self.register():
            self._publish_stored()

    def publish(self, dates: Collection[date]) -> None:
        """Add the partitions for ``dates`` to the catalog. Republishing an existing partition is safe."""
        existing_dates = set(self.dates())
        for day in existing_dates.intersection(dates):
            self._relocate(day)
        if new_dates := sorted(set(dates) - existing_dates):
            self.spark.sql(
                f"ALTER TABLE {self.qualified_name} ADD IF NOT EXISTS {' '.join(map(_format_partition_spec, new_dates))}"
            )
        self.spark.catalog.refreshTable(self.qualified_name)

    def dates(self) -> list[date]:
        """List the published partition dates using only catalog metadata."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.qualified_name}").collect()
        return sorted(_parse_partition_date(row.partition) for row in partitions)

    def has_date(self, extract_date: date) -> bool:
        return self.exists() and extract_date in self.dates()

    def folder_of(self, extract_date: date) -> StoragePath:
        return self.location / f"{EXTRACT_DATE}={extract_date}"

    def withdraw(self, extract_date: date) -> None:
        """Drop a partition from the catalog and mark it to stay dropped after recovery. Files remain until purged."""
        marker = self.folder_of(extract_date) / WITHDRAWN_MARKER
        if not marker.exists():
            marker.publish_text("")
        self.spark.sql(
            f"ALTER TABLE {self.qualified_name} DROP IF EXISTS {_format_partition_spec(extract_date)}"
        )

    def is_compacted(self, extract_date: date) -> bool:
        return (self.folder_of(extract_date) / COMPACTED_MARKER).exists()

    def switch_to_compacted(self, extract_date: date, subfolder: str) -> None:
        """Point a partition at its fully written compacted copy in ``subfolder`` of the partition folder."""
        (self.folder_of(extract_date) / COMPACTED_MARKER).publish_text(subfolder)
        self._relocate(extract_date)

    def _swap_in(
        self,
        envelopes: DataFrame,
        dates: Collection[date],
        observation: Observation,
        source_schema: StructType | None,
    ) -> int:
        is_registered = self._is_registered()
        envelopes.write.option("partitionOverwriteMode", "dynamic").parquet(
            str(self.location),
            mode="overwrite",
            partitionBy=EXTRACT_DATE,
            compression="snappy",
        )
        counts_by_date = observation.get
        # Dynamic overwrite only replaces partitions that have rows, so empty ones must be cleared explicitly.
        for day in (day for day in dates if counts_by_date[str(day)] == 0):
            empty_df = envelopes.select(JSON_FIELD).limit(0)
            empty_df.write.parquet(
                str(self.folder_of(day)), mode="overwrite", compression="snappy"
            )
        for day in dates if source_schema else []:
            (self.folder_of(day) / COLUMNS_METADATA_FILE).publish_text(
                source_schema.json()
            )
        if not is_registered:
            self.register()
        self.publish(dates)
        return sum(counts_by_date.values())

    def _relocate(self, extract_date: date) -> None:
        folder = self.folder_of(extract_date)
        if self.is_compacted(extract_date):
            folder = folder / (folder / COMPACTED_MARKER).read_text()
        self.spark.sql(
            f"ALTER TABLE {self.qualified_name} {_format_partition_spec(extract_date)} SET LOCATION {_quote_sql_string(str(folder))}"
        )

    def _publish_stored(self) -> None:
        if not self.location.exists():
            return
        self.spark.catalog.recoverPartitions(self.qualified_name)
        for marker in self.location.glob(f"{EXTRACT_DATE}=*/{COMPACTED_MARKER}"):
            self._relocate(_parse_partition_date(marker))
        for marker in self.location.glob(f"{EXTRACT_DATE}=*/{WITHDRAWN_MARKER}"):
            self.withdraw(_parse_partition_date(marker))

    def _is_registered(self) -> bool:
        """Return whether the table is in the catalog. Raise ValueError if it is registered at a different location."""
        if not self.exists():
            return False
        location = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.qualified_name} AS JSON").first()[
                0
            ]
        )["location"]
        if str(self.location) != str(StoragePath(self.spark, location)):
            raise ValueError(
                f"{self.qualified_name} already stands for {location}, not {self.location}"
            )
        return True


@dataclass(frozen=True)
class LandedTables:
    """Expose a group's snapshots for one date as source tables, so any report can be rerun as of that date."""

    lake: Lake
    system: str
    group: str
    extract_date: date
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def table(self, name: str) -> SnapshotTable:
        return self.lake.table(self.system, self.group, name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.table(name).source_rows(self.extract_date)
        return self._opened[name]


def _format_partition_spec(extract_date: date) -> str:
    return f"PARTITION ({EXTRACT_DATE} = '{extract_date:%Y-%m-%d}')"


def _parse_partition_date(partition_path: str) -> date:
    return date.fromisoformat(
        partition_path.partition("/")[0].removeprefix(f"{EXTRACT_DATE}=")
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
