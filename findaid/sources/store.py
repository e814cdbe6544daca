"""Parquet tables with atomic multi-table commits.

A transaction (`Change`) writes new directories (*loads*) and then publishes a small versioned manifest that lists the
loads of every table. Readers use the latest manifest, so an interrupted job leaves the previous state readable, and
the manifest's `notes` metadata tells a restarted job where to resume.

Upserts are merge-on-read, so their cost scales with the new rows rather than the table: each adds a load, and the
table's `fold` merges rows with the same key at read time. Small loads are periodically compacted into a larger one.

A store supports one writer at a time. Nothing is deleted here; `Store.unused_loads` lists what retention may remove.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from findaid.operators.lookups import get_lookup_write_options
from findaid.sources import files

logger = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

# This many loads at one level are compacted into one at the next, so a row is rewritten O(log loads) times.
LOADS_PER_LEVEL = 16


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Table:
    """A table definition. `fold` merges rows to one per key; applying it to subsets first must not alter the result."""

    name: str
    fold: Transform = _identity
    partition_by: tuple[str, ...] = ()
    lookup_keys: tuple[str, ...] = ()


class StagedLoad(NamedTuple):
    """A load that has been written but not yet committed to its table."""

    folder: str
    schema: StructType


class Store:
    """The tables under `root`, as of the latest commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = self._newest_version()
        manifest = (
            files.read_json(spark, self._manifest_path(self.version))
            if self.version
            else {}
        )
        self.notes: dict[str, Any] = manifest.get("notes", {})
        # Maps each table name to its schema and loads (directory name -> compaction level).
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})

    def __contains__(self, table: Table) -> bool:
        return table.name in self._tables

    def read(
        self,
        table: Table,
        key_filter: Transform = _identity,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, applying `key_filter` before merging. `like` supplies the schema if it doesn't exist yet."""
        if table not in self:
            if like is None:
                raise FileNotFoundError(
                    f"No table {table.name} has been stored under {self.root}."
                )
            return like.limit(0)
        entry = self._tables[table.name]
        df = key_filter(
            _scan(self, table, StructType.fromJson(entry["schema"]), entry["loads"])
        )
        return table.fold(df).select(*df.columns) if len(entry["loads"]) > 1 else df

    @contextmanager
    def change(self, **notes: Any) -> Iterator["Change"]:
        """Open a transaction that commits its writes and `notes` atomically if the block exits without an error."""
        transaction = Change(self, dict(self._tables), {**self.notes, **notes})
        yield transaction
        manifest = {"notes": transaction.notes, "tables": transaction.tables}
        files.publish_json(self.spark, self._manifest_path(self.version + 1), manifest)
        self.version, self.notes, self._tables = (
            self.version + 1,
            transaction.notes,
            transaction.tables,
        )
        logger.info("Published version %d of %s", self.version, self.root)

    def prepare(self, table: Table, rows: DataFrame, by: str) -> dict[str, StagedLoad]:
        """Stage one load per value of the column `by` in a single job, and return them keyed by that value as a string.

        Each load must have one row per key. A load is not visible until a transaction calls `adopt` on it and commits.
        """
        prefix = f"{uuid4().hex}-"
        table_dir = f"{self.root}/{table.name}"
        labeled_df = rows.withColumn(
            "load", F.concat(F.lit(prefix), F.col(by).cast("string"))
        ).drop(by)
        labeled_df.write.partitionBy("load", *table.partition_by).parquet(
            table_dir, mode="append"
        )
        load_dirs = [
            name
            for name in files.list_names(self.spark, table_dir)
            if name.startswith(f"load={prefix}")
        ]
        schema = labeled_df.drop("load").schema
        return {
            name.removeprefix(f"load={prefix}"): StagedLoad(name, schema)
            for name in load_dirs
        }

    def unused_loads(self) -> list[str]:
        """List orphaned directories of superseded or uncommitted loads. Delete only while nothing reads or writes."""
        active_loads = {
            (name, folder)
            for name, entry in self._tables.items()
            for folder in entry["loads"]
        }
        return [
            f"{self.root}/{name}/{folder}"
            for name in files.list_names(self.spark, self.root)
            for folder in files.list_names(self.spark, f"{self.root}/{name}")
            if folder.startswith("load=") and (name, folder) not in active_loads
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
        version, step = 0, 1
        while step:
            if files.exists(self.spark, self._manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


@dataclass
class Change:
    """The pending writes of a `Store.change` transaction. Different tables may be written from different threads."""

    store: Store
    tables: dict[str, dict[str, Any]]
    notes: dict[str, Any]

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows`, and return the written rows."""
        self.tables.pop(table.name, None)
        return self.append(table, rows)

    def merge(self, table: Table, rows: DataFrame) -> DataFrame:
        """Upsert `rows` using the table's `fold`, and return the rows of the new load."""
        return self.append(table, table.fold(rows))

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Upsert rows that are already unique per key, avoiding the shuffle in `merge`."""
        load = self._write(table, rows)
        self.adopt(table, load)
        return _scan(self.store, table, load.schema, [load.folder])

    def adopt(self, table: Table, load: StagedLoad, level: int = 0) -> None:
        """Add a staged load to the table, compacting its level if it is full."""
        levels = {
            **self.tables.get(table.name, {}).get("loads", {}),
            load.folder: level,
        }
        same_level_loads = [folder for folder in levels if levels[folder] == level]
        self.tables[table.name] = {"schema": load.schema.jsonValue(), "loads": levels}
        if len(same_level_loads) >= LOADS_PER_LEVEL:
            compacted_load = self._write(
                table,
                table.fold(_scan(self.store, table, load.schema, same_level_loads)),
            )
            for folder in same_level_loads:
                del levels[folder]
            self.adopt(table, compacted_load, level + 1)

    def _write(self, table: Table, rows: DataFrame) -> StagedLoad:
        folder = f"load={uuid4().hex}-v{self.store.version + 1}"
        writer = rows.write.options(
            **get_lookup_write_options(*table.lookup_keys) if table.lookup_keys else {}
        )
        writer.partitionBy(*table.partition_by).parquet(
            f"{self.store.root}/{table.name}/{folder}"
        )
        return StagedLoad(folder, rows.schema)


def _scan(
    store: Store, table: Table, schema: StructType, folders: Iterable[str]
) -> DataFrame:
    base_path = f"{store.root}/{table.name}"
    df = (
        store.spark.read.schema(schema)
        .option("basePath", base_path)
        .parquet(*(f"{base_path}/{name}" for name in folders))
    )
    return df.selectExpr(*(f"`{name}`" for name in schema.names))
