"""Parquet tables with atomic multi-table commits, so that an interrupted job can safely be rerun.

Every write goes to a new folder, and a commit is a small manifest file that lists each table's current folders::

    <store>/<table>/write=<commit>-<n>-<random>/...parquet
    <store>/_commits/<commit>.json

Nothing is overwritten or deleted. Folders written by a job that stopped before its commit are never read.
A store supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from datetime import date
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from steplens.operators.joins import join_null_safe
from steplens.sources.filesystem import Location, escape_glob_path

# A table's recent folders are compacted once it has this many, which bounds file listing and merge-on-read costs.
MAX_FOLDERS = 16


@dataclass(frozen=True)
class Table:
    """A table definition. Setting ``key`` enables upserts, and ``date_column`` partitions the table by date.

    An upserted row replaces the existing one, unless ``merge`` provides a SQL aggregate to combine the two for each
    non-key column. A job can then update counts and min/max values without reading the table.
    """

    name: str
    schema: str
    key: Sequence[str] = ()
    date_column: str | None = None
    merge: Sequence[str] = ()


class Store:
    """A snapshot of the tables under ``path`` at the latest commit, plus changes staged through this instance.

    When used as a context manager, it commits on exit unless the block raises an exception.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._root = Location(spark, path)
        self.commits = self._count_commits()
        manifest = (
            json.loads(self._commit_file(self.commits).read_text())
            if self.commits
            else {}
        )
        self.tables = {
            fields[0]: Table(*fields) for fields in manifest.get("tables", [])
        }
        self._folders: dict[str, list[str]] = manifest.get("folders", {})
        self.notes: dict[str, int | str] = manifest.get("notes", {})
        self._published = self._listing()
        self._writes = count()

    def __enter__(self) -> Store:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type is None:
            self.commit()

    def has(self, table: Table) -> bool:
        return table.name in self.tables

    def pin(self, name: str, value: str) -> None:
        """Record a setting that the stored data depends on, raising ``ValueError`` if it has changed."""
        if self.notes.setdefault(name, value) != value:
            raise ValueError(
                f"{self._root.path} was built with {self.notes[name]}; use a new store for {value}"
            )

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it has never been written."""
        return self._combine(table, self._folders.get(table.name, []))

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows, matching columns by name, and return them as written."""
        if len(self._folders.get(table.name, [])) >= MAX_FOLDERS:
            self._merge_recent(table)
        folder = self._write(table, df)
        self._folders.setdefault(table.name, []).append(folder)
        return self._scan(table, [folder]).drop("write")

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert by key, writing only the given rows, and return them as written. Expects one row per key."""
        if not table.key:
            raise ValueError(f"Table {table.name} has no key to upsert by")
        return self.append(table, df)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the entire table with ``df`` and return the rows as written."""
        self._folders[table.name] = [self._write(table, df)]
        return self.read(table)

    def replace_dates(
        self, table: Table, df: DataFrame, dates: Iterable[date | str]
    ) -> None:
        """Replace only the given date partitions with ``df``, clearing those for which it has no rows."""
        replaced_suffixes = tuple(f"/{table.date_column}={day}" for day in dates)
        current_partitions = self._date_folders(
            table, self._folders.get(table.name, [])
        )
        unchanged_partitions = [
            folder
            for folder in current_partitions
            if not folder.endswith(replaced_suffixes)
        ]
        self._folders[table.name] = unchanged_partitions + self._date_folders(
            table, [self._write(table, df)]
        )

    def compact(self, table: Table) -> None:
        """Rewrite the table as one folder of well-sized files."""
        self._merge_from(table, 0)

    def commit(self) -> None:
        """Atomically publish all staged changes and :attr:`notes`.

        Fails if another writer has committed in the meantime. Simultaneous commits are detected only on filesystems
        where a rename cannot overwrite, such as HDFS; elsewhere the caller must ensure there is a single writer.
        """
        manifest_json = self._listing()
        if manifest_json != self._published:
            self._commit_file(self.commits + 1).publish_text(manifest_json)
            self.commits, self._published = self.commits + 1, manifest_json

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders, which can be deleted once no job or reader is using them."""
        unused_paths = []
        for name, folders in self._folders.items():
            table_dir, active_folders = self._root / name, {
                folder.split("/")[0] for folder in folders
            }
            unused_paths += [
                f"{table_dir.path}/{entry}"
                for entry in table_dir.names()
                if entry not in active_folders
            ]
        return unused_paths

    def _listing(self) -> str:
        tables = [astuple(table) for table in self.tables.values()]
        return json.dumps(
            {"tables": tables, "folders": self._folders, "notes": self.notes}
        )

    def _commit_file(self, version: int) -> Location:
        return self._root / f"_commits/{version:010d}.json"

    def _count_commits(self) -> int:
        # Commit numbers are contiguous, so an exponential search finds the latest without listing the full history.
        upper = 1
        while self._commit_file(upper).exists():
            upper *= 2
        return bisect_left(
            range(1, upper),
            True,
            upper // 2,
            key=lambda n: not self._commit_file(n).exists(),
        )

    def _combine(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read consecutive write folders, merging upserted rows by key."""
        if not table.key or len(folders) < 2:
            return self._scan(table, folders).drop("write")
        if table.merge:
            merged_df = (
                self._scan(table, folders)
                .groupBy(*table.key)
                .agg(*map(F.expr, table.merge))
            )
            return merged_df.select(*StructType.fromDDL(table.schema).names)
        updates_df = self._scan(table, folders[1:])
        if len(folders) > 2:
            latest_first = Window.partitionBy(*table.key).orderBy(F.desc("write"))
            updates_df = updates_df.withColumn(
                "write", F.row_number().over(latest_first)
            ).filter("write = 1")
        unchanged_df = join_null_safe(
            self._scan(table, folders[:1]), updates_df, table.key, "left_anti"
        )
        return unchanged_df.drop("write").unionByName(updates_df.drop("write"))

    def _merge_recent(self, table: Table) -> None:
        """Compact the latest folders, including an older one only if it is no larger than all newer ones combined."""
        sizes = [
            (self._root / f"{table.name}/{folder}").size()[1]
            for folder in self._folders[table.name]
        ]
        first = len(sizes) - 2
        while first > 0 and sizes[first - 1] <= sum(sizes[first:]):
            first -= 1
        self._merge_from(table, first)

    def _merge_from(self, table: Table, first: int) -> None:
        folders = self._folders.get(table.name, [])
        merged_df = self._combine(table, folders[first:])
        compacted_folder = self._write(
            table, merged_df if table.date_column else merged_df.hint("rebalance")
        )
        self._folders[table.name] = [*folders[:first], compacted_folder]

    def _write(self, table: Table, df: DataFrame) -> str:
        folder = f"write={self.commits + 1:010d}-{next(self._writes):06d}-{uuid.uuid4().hex[:12]}"
        schema = StructType.fromDDL(table.schema)
        df = df.select(*schema.names).to(schema)
        if table.date_column:
            # Rebalancing avoids small files in each date partition and splits partitions too large for one task.
            writer = df.hint("rebalance", table.date_column).write.partitionBy(
                table.date_column
            )
        else:
            writer = df.write
        writer.parquet(f"{self._root.path}/{table.name}/{folder}")
        self.tables[table.name] = table
        return folder

    def _date_folders(self, table: Table, folders: Iterable[str]) -> list[str]:
        """Expand write folders into their date partition paths."""
        partition_paths = []
        for folder in folders:
            if "/" in folder:
                partition_paths.append(folder)
            else:
                names = (self._root / f"{table.name}/{folder}").names()
                partition_paths += [
                    f"{folder}/{name}"
                    for name in names
                    if name.startswith(f"{table.date_column}=")
                ]
        return partition_paths

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromDDL(f"{table.schema}, write string")
        if not folders:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(*null_cols).limit(0)
        base_path = f"{self._root.path}/{table.name}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(
            *(escape_glob_path(f"{base_path}/{folder}") for folder in folders)
        ).select(*schema.names)
