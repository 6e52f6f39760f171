"""A versioned Parquet table with atomic commits.

Spark cannot overwrite Parquet files that it is reading, and a failed overwrite loses data. Each commit is
therefore an ordinary Spark write to a new folder, followed by a small version manifest that lists the
table's current data folders. Readers use the latest version. Files are immutable, and each table supports
one writer at a time.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtally.sources.files import Folder, ManagedFolder

logger = logging.getLogger(__name__)


class LoadId(NamedTuple):
    """An idempotency key that lets a table skip a replayed write. Numbers must increase for each writer."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class _TableVersion:
    number: int
    schema: dict
    day_column: str | None = None
    folders: list[str] = field(default_factory=list)
    loads: dict[str, int] = field(default_factory=dict)
    view: str | None = None

    @property
    def writes(self) -> set[str]:
        return {folder.partition("/")[0] for folder in self.folders}

    def includes(self, load: LoadId | None) -> bool:
        return (
            load is not None
            and load.writer in self.loads
            and self.loads[load.writer] >= load.number
        )

    def folders_of(self, days: Collection[date] | None) -> set[str]:
        if days is None:
            return set(self.folders)
        if self.day_column is None:
            raise ValueError("the table is not partitioned by day")
        partition_names = {f"{self.day_column}={day}" for day in days}
        return {
            folder
            for folder in self.folders
            if folder.rpartition("/")[2] in partition_names
        }


class Table:
    """The table stored at ``location``, optionally partitioned by a date column.

    A table updated by streams stores changes as appends and declares a ``view``: a query over ``{rows}`` that
    merges them on read, such as a sum per key. The rows within a single append must already be merged.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._data = f"{self.location}/data"
        self._versions = Folder(spark, f"{self.location}/_versions")
        self._own_writes: dict[str, ManagedFolder] = {}

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str,
        schema: StructType,
        day_column: str | None = None,
        view: str | None = None,
    ) -> "Table":
        """Create an empty table if it does not exist. An existing table keeps its schema and rows."""
        table = cls(spark, location)
        if not table.exists():
            table._publish(_TableVersion(1, schema.jsonValue(), day_column, view=view))
        return table

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._has_version(1)

    @property
    def version(self) -> int:
        """The current version number. Uses binary search, as streams create too many manifests to list."""
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda number: not self._has_version(number),
        )

    @property
    def schema(self) -> StructType:
        """The declared schema."""
        return StructType.fromJson(self._current().schema)

    @property
    def day_column(self) -> str | None:
        """The date partition column, if any."""
        return self._current().day_column

    def is_new(self) -> bool:
        """Return whether the table has no data files, and so nothing to merge with."""
        return not self._current().folders

    def includes(self, load: LoadId | None) -> bool:
        """Return whether ``load`` has already been committed."""
        return self._current().includes(load)

    def last_load(self, writer: str) -> int | None:
        """Return the number of the last load committed by ``writer``, if any."""
        return self._current().loads.get(writer)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the partitions for ``days``. Later commits do not affect it."""
        current = self._current()
        return self._resolved(current, current.folders_of(days))

    def written_after(self, version: int) -> DataFrame:
        """Return the current rows written or rewritten after ``version``, without scanning older files."""
        current = self._current()
        previous_folders = self._read_version(version).folders if version else []
        return self._scan(current, set(current.folders).difference(previous_folders))

    def has_files_after(self, version: int) -> bool:
        """Return whether any current data file was written after ``version``. Reads metadata only."""
        return not self._current().writes <= self._read_version(version).writes

    def append(self, df: DataFrame, load: LoadId | None = None) -> None:
        """Append ``df``, filling missing columns with nulls."""
        self._change(self._current(), df, set(), load)

    def replace(
        self,
        df: DataFrame,
        days: Collection[date] | None = None,
        load: LoadId | None = None,
    ) -> None:
        """Replace all rows, or the partitions for ``days``, with ``df``, which may be derived from this table."""
        current = self._current()
        self._change(current, df, current.folders_of(days), load)

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Create or replace the whole table, including its schema, and return the stored rows."""
        self._change(
            _TableVersion(self.version, df.schema.jsonValue()), df, set(), None
        )
        return self.read()

    def compact(self, delete_own_writes: bool = False) -> None:
        """Compact the whole table into a few large files.

        ``delete_own_writes`` then deletes the folders this instance wrote earlier, which must have no active readers.
        """
        self.replace(self.read().hint("rebalance"))
        if delete_own_writes:
            for name in self._own_writes.keys() - self._current().writes:
                self._own_writes.pop(name).remove()

    def obsolete_folders(self) -> list[str]:
        """List data folders not in the current version. They are safe to delete once no job is using the table."""
        referenced = self._current().writes
        return [
            f"{self._data}/{name}"
            for name in Folder(self.spark, self._data).names()
            if name not in referenced
        ]

    def _change(
        self,
        base: _TableVersion,
        df: DataFrame,
        dropped_folders: set[str],
        load: LoadId | None,
    ) -> None:
        if base.includes(load):
            logger.info("%s already includes %s", self.location, load)
            return
        target = ManagedFolder(self.spark, self._data, f"_write=v{base.number + 1}")
        folders = [
            folder for folder in base.folders if folder not in dropped_folders
        ] + self._write(base, df, target)
        loads = {**base.loads, load.writer: load.number} if load else base.loads
        new_version = replace(
            base, number=base.number + 1, folders=folders, loads=loads
        )
        self._publish(new_version)
        logger.info("%s is now at version %d", self.location, new_version.number)
        self._own_writes[target.name] = target

    @staticmethod
    def _write(base: _TableVersion, df: DataFrame, target: ManagedFolder) -> list[str]:
        df = conform_to_schema(df, StructType.fromJson(base.schema))
        if base.day_column is None:
            df.write.parquet(target.location)
            return [target.name]
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        df.hint("rebalance", base.day_column).write.partitionBy(
            base.day_column
        ).parquet(target.location)
        return [
            f"{target.name}/{entry}"
            for entry in target.names()
            if entry.startswith(f"{base.day_column}=")
        ]

    def _resolved(self, version: _TableVersion, folders: Collection[str]) -> DataFrame:
        df = self._scan(version, folders)
        if version.view is None:
            return df
        merged_df = self.spark.sql(version.view, rows=df)
        return merged_df if len(version.writes) > 1 else df.select(*merged_df.columns)

    def _scan(self, version: _TableVersion, folders: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not folders:
            return conform_to_schema(self.spark.range(0).drop("id").limit(0), schema)
        reader = self.spark.read.schema(schema)
        paths = [f"{self._data}/{folder}" for folder in sorted(folders)]
        if version.day_column is None:
            return reader.parquet(*paths)
        return (
            reader.option("basePath", self._data).parquet(*paths).select(*schema.names)
        )

    def _has_version(self, number: int) -> bool:
        return self._versions.holds(f"{number}.json")

    def _current(self) -> _TableVersion:
        number = self.version
        if number == 0:
            raise FileNotFoundError(f"there is no table at {self.location}")
        return self._read_version(number)

    def _read_version(self, number: int) -> _TableVersion:
        return _TableVersion(**json.loads(self._versions.read_text(f"{number}.json")))

    def _publish(self, version: _TableVersion) -> None:
        self._versions.add_text(f"{version.number}.json", json.dumps(asdict(version)))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, matching names case-insensitively. Missing columns are null."""
    source_types = {column.name: column.dataType for column in df.schema}
    missing = _find_missing_columns(df, schema)
    casts = {
        column.name: (
            F.lit(None) if column.name in missing else F.col(column.name)
        ).cast(column.dataType)
        for column in schema
        if source_types.get(column.name) != column.dataType
    }
    if not casts and df.columns == schema.names:
        return df
    return df.withColumns(casts).select(*schema.names)


def conform_to_schema_strict(df: DataFrame, schema: StructType) -> DataFrame:
    """Like ``conform_to_schema``, but raise ``ValueError`` if any column is missing."""
    if missing := _find_missing_columns(df, schema):
        raise ValueError(f"the source lacks the columns {', '.join(missing)}")
    return conform_to_schema(df, schema)


def _find_missing_columns(df: DataFrame, schema: StructType) -> list[str]:
    source_columns = {name.lower() for name in df.columns}
    return [name for name in schema.names if name.lower() not in source_columns]
