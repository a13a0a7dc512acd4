"""Parse and validate a manifest: the JSON file that lists a job's connections and what to land from each.

All validation that does not need access to a source happens here, before anything is written.
"""

import json
import posixpath
import re
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ratoon.lake.snapshots import Lake, SnapshotTable
from ratoon.payroll.items import previous_period
from ratoon.plans.labels import Cadence, ProgressStore
from ratoon.plans.reports import configure_report
from ratoon.sources.jdbc import Database, Split
from ratoon.sources.layouts import Address, MappedTables, ReadOnce, SharedWork
from ratoon.sources.tables import ParquetFolder, Source, Tables
from ratoon.storage import StoragePath

ITEM_KINDS = ("table", "report", "sql_file")
ITEM_FIELDS = (*ITEM_KINDS, "options", "split", "schema")


class ManifestError(ValueError):
    pass


@dataclass(frozen=True)
class Item:
    """One table to land. ``extract`` returns its rows for a given run date."""

    target: SnapshotTable
    extract: Callable[[date], DataFrame] = field(repr=False)


@dataclass(frozen=True)
class Manifest:
    cadence: Cadence
    saved_label: ProgressStore
    items: tuple[Item, ...]
    items_at_once: int = 4

    def __post_init__(self) -> None:
        name_counts = Counter(item.target.name.lower() for item in self.items)
        if duplicates := [name for name, count in name_counts.items() if count > 1]:
            raise ManifestError(f"several items land in {', '.join(duplicates)}")


def read_manifest(
    spark: SparkSession, path: str, variables: Mapping[str, str] | None = None
) -> Manifest:
    """Load a manifest for a single run, during which each database table is read only once.

    ``${NAME}`` placeholders in string values are substituted from ``variables``, keeping passwords out of the file.
    """
    config = _substitute_variables(
        json.loads(StoragePath(spark, path).read_text()), variables or {}
    )
    _check_fields(
        config,
        "the manifest",
        ["system", "cadence", "lake", "connections"],
        ["items_at_once"],
    )
    _check_fields(config["lake"], "lake", ["root", "database"])
    lake = Lake(
        spark, config["lake"]["root"], _validate_identifier(config["lake"], "database")
    )
    system = _validate_identifier(config, "system")
    if config["cadence"] not in [cadence.value for cadence in Cadence]:
        raise ManifestError(f"unknown cadence {config['cadence']!r}")
    items = []
    for connection in config["connections"]:
        _check_fields(
            connection, "a connection", ["name", "source", "items"], ["inputs"]
        )
        source = _parse_source(
            spark, connection["source"], f"the source of {connection['name']}"
        )
        inputs = {
            name: _parse_input(spec, name)
            for name, spec in connection.get("inputs", {}).items()
        }
        tables = SharedWork(MappedTables(source, inputs))
        for item in connection["items"]:
            _check_fields(
                item, f"an item of {connection['name']}", ["group", "name"], ITEM_FIELDS
            )
            target = lake.table(
                system,
                _validate_identifier(item, "group"),
                _validate_identifier(item, "name"),
            )
            items.append(
                Item(
                    target,
                    _build_extractor(
                        spark, source, tables, item, posixpath.dirname(path)
                    ),
                )
            )
    progress_store = ProgressStore(
        spark, f"{lake.root}/{system}/_labels/{config['cadence']}"
    )
    max_concurrency = config.get("items_at_once", Manifest.items_at_once)
    return Manifest(
        Cadence(config["cadence"]), progress_store, tuple(items), max_concurrency
    )


def _parse_source(spark: SparkSession, config: Any, context: str) -> Source:
    if isinstance(config, dict) and "jdbc" in config:
        _check_fields(config, context, ["jdbc"], ["options", "schema", "splits"])
        splits = {
            table: _parse_split(split, table)
            for table, split in config.get("splits", {}).items()
        }
        database = Database(
            spark, config["jdbc"], config.get("options", {}), splits=splits
        )
        return ReadOnce(database, config.get("schema"))
    _check_fields(config, context, ["parquet"], ["only"])
    return ParquetFolder(spark, config["parquet"], config.get("only"))


def _parse_split(config: Any, name: str) -> Split:
    _check_fields(config, f"the split of {name}", ["columns", "parts"], ["bounds"])
    return Split(**config)


def _parse_input(config: Any, name: str) -> Address | dict[str, Address]:
    if isinstance(config, dict) and "kinds" in config:
        _check_fields(config, f"the input {name}", ["kinds"])
        return {
            kind: _parse_table_ref(spec, kind) for kind, spec in config["kinds"].items()
        }
    return _parse_table_ref(config, name)


def _parse_table_ref(config: Any, name: str) -> Address:
    _check_fields(config, f"the input {name}", ["table"], ["schema"])
    return Address(**config)


def _build_extractor(
    spark: SparkSession, source: Source, tables: Tables, item: dict, manifest_dir: str
) -> Callable[[date], DataFrame]:
    options = item.get("options", {})
    if "schema" in item and "table" not in item:
        raise ManifestError(
            f"item {item['name']} cannot have a schema, as it is not a table"
        )
    if "split" in item and not ("sql_file" in item and isinstance(source, ReadOnce)):
        raise ManifestError(
            f"item {item['name']} cannot have a split, as it is not a SQL file for a database"
        )
    match [kind for kind in ITEM_KINDS if item.get(kind)]:
        case ["table"]:
            return lambda today: Address(item["table"], item.get("schema")).read(source)
        case ["report"]:
            try:
                configure_report(item["report"], options, date.min)
            except ValueError as error:
                raise ManifestError(str(error)) from error
            return lambda today: configure_report(item["report"], options, today)(
                tables
            )
        case ["sql_file"]:
            sql = _read_sql(spark, item["sql_file"], manifest_dir)
            kwargs = (
                {"split": _parse_split(item["split"], item["name"])}
                if "split" in item
                else {}
            )
            return lambda today: source.query(
                sql,
                {"as_of": today, "period": previous_period(today), **options},
                **kwargs,
            )
    raise ManifestError(
        f"item {item['name']} needs exactly one of {', '.join(ITEM_KINDS)}"
    )


def _read_sql(spark: SparkSession, path: str, manifest_dir: str) -> str:
    file = StoragePath(
        spark, path if "://" in path else posixpath.join(manifest_dir, path)
    )
    if not file.exists():
        raise ManifestError(f"there is no SQL file {file}")
    return file.read_text()


def _check_fields(
    config: Any, context: str, required: Collection[str], optional: Collection[str] = ()
) -> None:
    if not isinstance(config, dict):
        raise ManifestError(f"{context} must be an object")
    if missing := [name for name in required if not config.get(name)]:
        raise ManifestError(f"{context} lacks {', '.join(missing)}")
    if unknown := sorted(set(config) - {*required, *optional}):
        raise ManifestError(f"{context} has unknown fields: {', '.join(unknown)}")


def _validate_identifier(config: dict, key: str) -> str:
    """Validate and return ``config[key]``, which is used as both a directory name and a catalog identifier."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_]*", str(config[key])):
        raise ManifestError(
            f"{key} {config[key]!r} may hold only letters, digits and inner underscores"
        )
    return str(config[key])


def _substitute_variables(value: Any, variables: Mapping[str, str]) -> Any:
    def resolve_variable(match: re.Match) -> str:
        if match[1] not in variables:
            raise ManifestError(f"the manifest needs the variable {match[1]}")
        return str(variables[match[1]])

    if isinstance(value, dict):
        return {
            key: _substitute_variables(member, variables)
            for key, member in value.items()
        }
    if isinstance(value, list):
        return [_substitute_variables(element, variables) for element in value]
    return (
        re.sub(r"\$\{(\w+)\}", resolve_variable, value)
        if isinstance(value, str)
        else value
    )
