"""Versioned output tables with atomic commits.

Parquet has no ``MERGE``, and overwriting a directory deletes the old rows before the new ones exist. So
every write goes to a new directory, and a small release manifest lists the current directories::

    <root>/stored_counts/release=000000002-1f3a9c0e/part-....parquet
    <root>/_releases/000000002.json

Readers never see partial results, and a failed run leaves the last release intact. Nothing is ever
deleted; :meth:`TableSet.superseded` lists what can be cleaned up. Each root expects a single writer at
a time; if a concurrent writer commits first, publishing fails.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailclock.sources import files
from mailclock.sources.schemas import SchemaError, Source

# Number of directories merged in each compaction step.
FOLDERS_PER_MERGE = 8

# Tables with this column are partitioned by it, so a job can read or rewrite only the partitions it needs.
PART = "part"

_PARALLEL_WRITES = 4


@dataclasses.dataclass(frozen=True)
class _TableMetadata:
    """A table's column types, data directories (oldest first) with their write counts, and any upsert keys."""

    columns: Mapping[str, str]
    folders: Mapping[str, int]
    keys: Sequence[str] = ()

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())


def _release_file(root: str, number: int) -> str:
    return f"{root}/_releases/{number:09d}.json"


def _folder_prefix(number: int) -> str:
    return f"release={number:09d}-"


def _is_in_partitions(folder: str, partitions: Collection[str]) -> bool:
    return folder.rpartition(f"/{PART}=")[2] in partitions


def collect_partition_names(df: DataFrame) -> set[str]:
    """Collect the distinct values of the :data:`PART` partition column."""
    return {partition for (partition,) in df.select(PART).distinct().collect()}


def _scan(spark: SparkSession, home: str, table: _TableMetadata) -> DataFrame:
    if not table.folders:
        return spark.read.schema(table.schema).parquet()
    reader = spark.read.schema(f"{table.schema}, release string").option(
        "basePath", home
    )
    df = reader.parquet(*[f"{home}/{folder}" for folder in table.folders])
    if table.keys and len(table.folders) > 1:
        number = F.substring_index("release", "-", 1).cast("int")
        latest_values = [
            F.max_by(name, number).alias(name)
            for name in table.columns
            if name not in table.keys
        ]
        df = df.groupBy(*table.keys).agg(*latest_values)
    return df.select(*table.columns)


class DraftRelease:
    """The next release of a :class:`TableSet`. Its writes are not visible to readers until it is published."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        number: int,
        tables: Mapping[str, _TableMetadata],
    ):
        self._spark = spark
        self._root = root
        self._number = number
        self._tables = dict(tables)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df``, creating it if absent. Returns the written rows."""
        self._tables[name] = self._write(name, df, partition_by)
        return self._read(name, self._tables[name])

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """:meth:`replace` several tables concurrently, so that small writes do not leave executors idle."""
        with ThreadPoolExecutor(_PARALLEL_WRITES) as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self._spark)(self.replace), name, df
                )
                for name, df in tables.items()
            }
        return {name: future.result() for name, future in futures.items()}

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> DataFrame:
        """Append ``df`` to the table. Returns the written rows."""
        existing = self._folders_for(name, df)
        added = self._write(name, df, partition_by, rebalance)
        self._tables[name] = _TableMetadata(
            added.columns, {**existing, **added.folders}
        )
        return self._read(name, added)

    def replace_parts(
        self,
        name: str,
        df: DataFrame,
        partitions: Collection[str],
        rebalance: bool = True,
    ) -> DataFrame:
        """Overwrite the given partitions with ``df``, keeping the others. Returns the written rows."""
        (folder,) = self._write(name, df, rebalance=rebalance).folders
        entries = files.list_names(self._spark, f"{self._root}/{name}/{folder}")
        added = _TableMetadata(
            dict(df.dtypes),
            {f"{folder}/{entry}": 1 for entry in entries if entry.startswith(PART)},
        )
        retained = {
            folder: 1
            for folder in self._folders_for(name, df)
            if not _is_in_partitions(folder, partitions)
        }
        self._tables[name] = _TableMetadata(
            added.columns, {**retained, **added.folders}
        )
        return self._read(name, added)

    def upsert(
        self, name: str, changes: DataFrame, keys: Sequence[str], rebalance: bool = True
    ) -> DataFrame:
        """Upsert ``changes`` into the table, matching on ``keys``. Returns the written rows.

        Uses merge-on-read: only the changes are written, and reads select the latest row per key.
        ``rebalance`` is unnecessary if each task already holds rows for only a few table partitions.
        """
        written_df = self.append(name, changes, rebalance=rebalance)
        self._tables[name] = dataclasses.replace(self._tables[name], keys=list(keys))
        self.compact(name)
        return written_df

    def compact(self, name: str) -> None:
        """Compact an incrementally written table to limit its number of directories.

        Compaction is tiered: the newest directories are merged when their write counts are equal. A row
        is thus rewritten once each time the table grows :data:`FOLDERS_PER_MERGE`-fold, not on every merge.
        """
        while True:
            table = self._tables[name]
            folders = list(table.folders.items())
            older = dict(folders[:-FOLDERS_PER_MERGE])
            newest = dict(folders[-FOLDERS_PER_MERGE:])
            if len(newest) < FOLDERS_PER_MERGE or len(set(newest.values())) > 1:
                return
            (merged,) = self._write(
                name, self._read(name, dataclasses.replace(table, folders=newest))
            ).folders
            self._tables[name] = dataclasses.replace(
                table, folders={**older, merged: sum(newest.values())}
            )

    def adopt(self, name: str, staged_path: str, columns: Mapping[str, str]) -> None:
        """Replace the table by moving a staged directory into it. A missing directory gives an empty table."""
        folder = self._new_folder()
        if files.exists(self._spark, staged_path):
            files.move(self._spark, staged_path, f"{self._root}/{name}/{folder}")
        else:
            files.make_folder(self._spark, f"{self._root}/{name}/{folder}")
        self._tables[name] = _TableMetadata(columns, {folder: 1})

    def locations(self, name: str) -> list[str]:
        """Return the table's Parquet directories in this release, oldest first."""
        return [
            f"{self._root}/{name}/{folder}" for folder in self._tables[name].folders
        ]

    def publish(self) -> None:
        """Commit all writes atomically. Raises ``FileExistsError`` if another writer committed first."""
        manifest = json.dumps(
            {name: dataclasses.asdict(table) for name, table in self._tables.items()},
            indent=2,
        )
        files.create_text_file(
            self._spark, _release_file(self._root, self._number), manifest
        )

    def _new_folder(self) -> str:
        return _folder_prefix(self._number) + uuid4().hex[:8]

    def _read(self, name: str, table: _TableMetadata) -> DataFrame:
        return _scan(self._spark, f"{self._root}/{name}", table)

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> _TableMetadata:
        folder = self._new_folder()
        partition_by = [PART] if PART in df.columns else partition_by
        if partition_by and rebalance:
            # Without a rebalance, every task would write a file to every partition directory.
            df = df.hint("rebalance", *partition_by)
        df.write.partitionBy(*partition_by).parquet(f"{self._root}/{name}/{folder}")
        return _TableMetadata(dict(df.dtypes), {folder: 1})

    def _folders_for(self, name: str, df: DataFrame) -> Mapping[str, int]:
        table = self._tables.get(name)
        if table is None:
            return {}
        if table.columns != dict(df.dtypes):
            raise SchemaError(
                f"table {name} has the columns {table.columns}, not {dict(df.dtypes)}"
            )
        return table.folders


class TableSet:
    """The published tables under one root directory. Can be used as the ``Source`` of a downstream job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._number = 0
        self._tables: dict[str, _TableMetadata] = {}

    def has(self, name: str) -> bool:
        """Return whether the table has been published."""
        return name in self._current()

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. Later releases do not affect the returned DataFrame."""
        return _scan(self.spark, f"{self.root}/{name}", self._table(name))

    def read_unmerged(self, name: str) -> DataFrame:
        """Read an upserted table without a shuffle, including old row versions not yet removed by compaction."""
        return _scan(
            self.spark,
            f"{self.root}/{name}",
            dataclasses.replace(self._table(name), keys=()),
        )

    def read_parts(self, name: str, partitions: Collection[str]) -> DataFrame:
        """List and read only the given partitions of a table written by :meth:`DraftRelease.replace_parts`."""
        table = self._table(name)
        folders = {
            folder: 1
            for folder in table.folders
            if _is_in_partitions(folder, partitions)
        }
        return _scan(
            self.spark, f"{self.root}/{name}", _TableMetadata(table.columns, folders)
        )

    def locations(self, name: str) -> list[str]:
        """Return the table's Parquet directories, oldest first."""
        return [f"{self.root}/{name}/{folder}" for folder in self._table(name).folders]

    def superseded(self) -> list[str]:
        """List unreferenced directories of old or failed releases, safe to delete once no job reads an old release."""
        return [
            f"{self.root}/{name}/{folder}"
            for name, table in self._current().items()
            for folder in sorted(files.list_names(self.spark, f"{self.root}/{name}"))
            if _folder_prefix(0) < folder < _folder_prefix(self._number + 1)
            and not any(current.startswith(folder) for current in table.folders)
        ]

    @contextmanager
    def publishing(self) -> Iterator[DraftRelease]:
        """Yield a draft release and publish it if the block exits without an error.

        Read the tables to be updated inside the block to avoid losing another writer's updates.
        """
        tables = self._current()
        draft = DraftRelease(self.spark, self.root, self._number + 1, tables)
        yield draft
        draft.publish()

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table in a new release. Returns the written rows."""
        with self.publishing() as draft:
            return draft.replace(name, df)

    def create_if_absent(self, name: str, df: DataFrame) -> None:
        """Create a table from ``df`` if it does not exist."""
        if not self.has(name):
            self.replace(name, df)

    def truncate(self, name: str) -> None:
        """Remove all rows from a table, keeping its schema."""
        self.replace(name, self.read(name).filter(F.lit(False)))

    def _table(self, name: str) -> _TableMetadata:
        if not self.has(name):
            raise LookupError(f"no table {name} has been published under {self.root}")
        return self._tables[name]

    def _current(self) -> dict[str, _TableMetadata]:
        latest = self._number
        if latest == 0:
            names = files.list_names(self.spark, f"{self.root}/_releases")
            latest = max(
                (
                    int(name.removesuffix(".json"))
                    for name in names
                    if name.endswith(".json")
                ),
                default=0,
            )
        while files.exists(self.spark, _release_file(self.root, latest + 1)):
            latest += 1
        if latest != self._number:
            manifest = json.loads(
                files.read_text(self.spark, _release_file(self.root, latest))
            )
            self._number, self._tables = latest, {
                name: _TableMetadata(**table) for name, table in manifest.items()
            }
        return self._tables


class LayeredSource:
    """A source that reads published tables and falls back to an underlying source for the rest."""

    def __init__(self, published: TableSet, fallback: Source):
        self.spark = fallback.spark
        self._published = published
        self._underlying = fallback

    def read(self, name: str) -> DataFrame:
        """Read the published table if it exists, otherwise read from the fallback source."""
        return (
            self._published if self._published.has(name) else self._underlying
        ).read(name)


def publish_by_label(
    tables: Mapping[str, DataFrame],
    label: Column,
    targets: Mapping[str, TableSet],
    staging: str,
) -> None:
    """Split tables across several table sets, with one Spark write per table.

    Each row is routed to the target named by its ``label``. Every target's tables are replaced, even
    if it receives no rows. ``staging`` must be on the same file system as the targets.
    """
    run_dir = f"{staging}/{uuid4().hex}"
    for name, df in tables.items():
        df.withColumn("target", label).write.partitionBy("target").parquet(
            f"{run_dir}/{name}"
        )
    for target, table_set in targets.items():
        with table_set.publishing() as draft:
            for name, df in tables.items():
                draft.adopt(name, f"{run_dir}/{name}/target={target}", dict(df.dtypes))


def read_across_table_sets(table_sets: Sequence[TableSet], name: str) -> DataFrame:
    """Read a table split by :func:`publish_by_label` in a single scan. ``table_sets`` must not be empty."""
    first = table_sets[0]
    folders = [
        folder for table_set in table_sets for folder in table_set.locations(name)
    ]
    return first.spark.read.schema(first.read(name).schema).parquet(*folders)
