"""Source adapters that map report inputs to physical tables and cache data to avoid repeated reads."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from threading import Lock
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ratoon.sources.tables import Source, Tables
from ratoon.workspace import materialize

Derivation = Callable[[Tables], DataFrame]


class Address(NamedTuple):
    """Reference to a source table. Uses the source's default schema if none is given."""

    table: str
    schema: str | None = None

    def read(self, source: Source) -> DataFrame:
        return (source if self.schema is None else source.in_schema(self.schema))[
            self.table
        ]


@dataclass(frozen=True)
class MappedTables:
    """Maps report input names to source tables. An unmapped input reads the table of the same name.

    For a source with one table per dimension, ``lookups`` and ``locations`` map each kind to a ``Address``. Those
    tables are unioned lazily, so a report that filters on one kind scans only that table.
    """

    source: Source
    inputs: Mapping[str, Address | Mapping[str, Address]]
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(self.inputs.get(name, Address(name)))
        return self._opened[name]

    def _open(self, spec: Address | Mapping[str, Address]) -> DataFrame:
        if isinstance(spec, Address):
            return spec.read(self.source)
        dfs = (
            table_ref.read(self.source).withColumn("kind", lit(kind))
            for kind, table_ref in spec.items()
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )


@dataclass(frozen=True)
class ReadOnce:
    """Wraps a live source, materializing each table to the shared directory on first access.

    All consumers see the same snapshot of a table, and it is read from the source once however many reports scan it.
    """

    source: Source
    schema: str | None = None
    _copies: dict[Address, DataFrame] = field(default_factory=dict, repr=False)
    _locks: dict[Address, Any] = field(default_factory=dict, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        table_ref = Address(name, self.schema)
        with self._locks.setdefault(table_ref, Lock()):
            if table_ref not in self._copies:
                self._copies[table_ref] = materialize(
                    table_ref.read(self.source), "source_table"
                )
        return self._copies[table_ref]

    def in_schema(self, schema: str) -> "ReadOnce":
        return ReadOnce(self.source, schema, self._copies, self._locks)

    def query(
        self, sql: str, parameters: Mapping[str, Any] | None = None, **options: Any
    ) -> DataFrame:
        return self.source.query(sql, parameters, **options)


@dataclass(frozen=True)
class SharedWork:
    """Input tables shared by the reports in a run. Common intermediate results are materialized on first use."""

    tables: Tables
    _stored: dict[Derivation, DataFrame] = field(
        default_factory=dict, init=False, repr=False
    )
    _locks: dict[Derivation, Any] = field(default_factory=dict, init=False, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def stored(self, derive: Derivation) -> DataFrame:
        with self._locks.setdefault(derive, Lock()):
            if derive not in self._stored:
                self._stored[derive] = materialize(
                    derive(self), derive.__name__.strip("_")
                )
        return self._stored[derive]


def with_cache(tables: Tables) -> SharedWork:
    return tables if isinstance(tables, SharedWork) else SharedWork(tables)


def get_or_derive(tables: Tables, derive: Derivation) -> DataFrame:
    """Return ``derive(tables)``, reusing the materialized result if ``tables`` is a ``SharedWork``."""
    return tables.stored(derive) if isinstance(tables, SharedWork) else derive(tables)
