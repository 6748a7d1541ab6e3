"""Publish a set of tables atomically, so that readers see all of a job's writes or none.

Tables are ordinary Spark output folders, and every write goes to a new one. A job commits by creating the
next numbered JSON manifest in ``_releases``, which lists the folders of each table. Nothing is
overwritten or deleted, so a job that fails partway through leaves the previous release intact.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from motormart.session import SKEW_JOIN_SETTINGS, settings
from motormart.storage.filesystem import FileSystem
from motormart.storage.parallel import run_in_parallel
from motormart.storage.scratch import materialize

# Standard CSV: a header row, quotes escaped by doubling, and field values preserved exactly.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # Defaults to NUL, which is then dropped when it precedes a quote. Use the noncharacter U+FFFF instead.
    "charToEscapeQuoteEscaping": "\uffff",
    "emptyValue": "",
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FORMATS = {
    "parquet": ("parquet", {}),
    "csv": ("csv", _CSV_OPTIONS),
    "latin1_csv": ("csv", {**_CSV_OPTIONS, "encoding": "ISO-8859-1"}),
}


class MissingTableError(LookupError):
    """Raised when the requested table does not exist in the store."""


@dataclass(frozen=True)
class WriteSpec:
    """A DataFrame to write in one of the ``FORMATS``, partitioned by the ``split_by`` columns."""

    rows: DataFrame
    file_format: str = "parquet"
    split_by: Sequence[str] = ()

    def save(self, folder: str) -> None:
        """Write the rows to a folder that does not exist yet."""
        spark_format, options = FORMATS[self.file_format]
        with settings(self.rows.sparkSession, SKEW_JOIN_SETTINGS):
            self.rows.write.save(
                folder, spark_format, partitionBy=list(self.split_by) or None, **options
            )


@dataclass(frozen=True)
class StoredTable:
    """Manifest entry for a table. ``folders`` is keyed by partition if the table was written with ``write_parts``."""

    schema: str
    folders: dict[str, str]
    file_format: str = "parquet"
    notes: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Release:
    """A published snapshot of a store; release 0 is the empty store."""

    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)


class Store:
    """Versioned tables under one root path. Supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = FileSystem(spark)
        self._release = Release()

    def current(self) -> Release:
        """Return the latest release, using exponential search because streaming jobs create many releases."""
        version, step = self._release.number, 1
        while step:
            if self.files.exists(self.release_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._release.number:
            manifest = json.loads(self.files.read_text(self.release_file(version)))
            tables = {
                name: StoredTable(**table) for name, table in manifest["tables"].items()
            }
            self._release = Release(version, tables, manifest["notes"])
        return self._release

    def release_file(self, version: int) -> str:
        """Return the path of a release's manifest."""
        return f"{self.root}/_releases/{version:010d}.json"

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest release. The DataFrame stays valid after later releases are published."""
        return self.read_all([name])[name]

    def read_all(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Read several tables from the same release."""
        return {name: self.scan(table) for name, table in self.require(names).items()}

    def require(self, names: Sequence[str]) -> dict[str, StoredTable]:
        """Return the tables' entries in the latest manifest. Raises ``MissingTableError`` if any is missing."""
        tables = self.current().tables
        if missing := [name for name in names if name not in tables]:
            raise MissingTableError(f"{self.root} has no table {', '.join(missing)}")
        return {name: tables[name] for name in names}

    def locations(self, table: StoredTable) -> list[str]:
        """Return a table's folders, resolving relative paths against the store root."""
        return [
            folder if ":/" in folder else posixpath.join(self.root, folder)
            for folder in table.folders.values()
        ]

    def scan(self, table: StoredTable) -> DataFrame:
        """Read a table with its recorded schema."""
        spark_format, options = FORMATS[table.file_format]
        return self.spark.read.schema(table.schema).load(
            self.locations(table), spark_format, **options
        )

    def draft(self) -> Draft:
        """Start a draft based on the current release."""
        return Draft(self)

    def publish(self, tables: Mapping[str, DataFrame | WriteSpec]) -> None:
        """Write tables and publish them in a single release, leaving other tables unchanged."""
        draft = self.draft()
        draft.write_all(tables)
        draft.publish()

    def publish_table(
        self, name: str, df: DataFrame, split_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish a single Parquet table and read it back."""
        self.publish({name: WriteSpec(df, split_by=split_by)})
        return self.read(name).selectExpr(*df.columns)


class Draft:
    """An uncommitted release. Staged writes can be read and validated but are not yet visible to other readers."""

    def __init__(self, store: Store):
        self.store = store
        self.base = store.current()
        self.tables = dict(self.base.tables)

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table including staged writes, optionally limited to the given partitions."""
        if name not in self.tables:
            raise MissingTableError(f"{self.store.root} has no table {name}")
        table = self.tables[name]
        if partitions is not None:
            table = replace(
                table,
                folders={
                    key: path
                    for key, path in table.folders.items()
                    if int(key) in partitions
                },
            )
        return self.store.scan(table)

    def parts(self, name: str) -> list[int]:
        """Return a table's sorted partition ids, or an empty list unless it was written with ``write_parts``."""
        return (
            sorted(map(int, self.tables[name].folders))
            if self.note(name, "in_parts")
            else []
        )

    def link(self, name: str, schema: str, location: str | None = None) -> None:
        """Register a table without writing data, either empty or backed by external Parquet files."""
        self.tables[name] = StoredTable(
            schema, {"0": self.store.files.absolute(location)} if location else {}
        )

    def write(self, name: str, data: DataFrame | WriteSpec) -> None:
        """Replace the entire table with ``data``. A plain DataFrame is written as Parquet."""
        spec = data if isinstance(data, WriteSpec) else WriteSpec(data)
        self.tables[name] = StoredTable(
            spec.rows.schema.toDDL(), {"0": self._save(name, spec)}, spec.file_format
        )

    def write_all(self, tables: Mapping[str, DataFrame | WriteSpec]) -> None:
        """Write several tables concurrently."""
        run_in_parallel(
            self.store.spark,
            (partial(self.write, name, data) for name, data in tables.items()),
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if needed. An empty append to an existing table is a no-op.

        Folders holding the same number of appends are compacted, so a million appends leave at most twenty to read.
        """
        if name not in self.tables:
            self.write(name, df)
        elif not (df := materialize(df)).isEmpty():
            table = self.tables[name]
            folders = dict(self.tables[name].folders)
            append_count = 1
            while str(append_count) in folders:
                df = self.store.scan(
                    replace(table, folders={"0": folders.pop(str(append_count))})
                ).unionByName(df)
                append_count *= 2
            self.tables[name] = replace(
                table,
                folders={**folders, str(append_count): self._save(name, WriteSpec(df))},
            )

    def write_parts(
        self,
        name: str,
        df: DataFrame,
        partition_col: Column,
        replaced_partitions: Collection[int] | None,
    ) -> None:
        """Write ``df`` partitioned by ``partition_col``, replacing ``replaced_partitions``, or the whole table if None.

        The rebalance hint keeps the file count per partition low while letting several tasks write a large partition.
        """
        folder = self._save(
            name,
            WriteSpec(
                df.withColumn("part", partition_col).hint("rebalance", "part"),
                split_by=["part"],
            ),
        )
        new_folders = {
            entry.removeprefix("part="): f"{folder}/{entry}"
            for entry in self.store.files.names(f"{self.store.root}/{folder}")
            if entry.startswith("part=")
        }
        existing_folders = (
            {} if replaced_partitions is None else self.tables[name].folders
        )
        retained_folders = {
            key: path
            for key, path in existing_folders.items()
            if int(key) not in replaced_partitions
        }
        self.tables[name] = StoredTable(
            df.schema.toDDL(),
            {**retained_folders, **new_folders},
            notes={"in_parts": 1},
        )

    def note(self, name: str, key: str) -> int | None:
        """Return a table metadata value, or None if the table or key is missing. Rewriting a table resets its metadata."""
        return self.tables[name].notes.get(key) if name in self.tables else None

    def annotate(self, name: str, **notes: int) -> None:
        """Set metadata values on the current version of a table."""
        self.tables[name] = replace(
            self.tables[name], notes={**self.tables[name].notes, **notes}
        )

    def publish(self, **notes: object) -> None:
        """Commit the draft as the next release. Raises ``FileExistsError`` if another writer committed first."""
        release = Release(
            self.base.number + 1, self.tables, {**self.base.notes, **notes}
        )
        self.store.files.create_text(
            self.store.release_file(release.number),
            json.dumps(asdict(release), indent=1),
        )

    def _save(self, name: str, spec: WriteSpec) -> str:
        folder = f"{name}/{self.base.number + 1:010d}-{uuid4().hex[:12]}"
        spec.save(f"{self.store.root}/{folder}")
        return folder
