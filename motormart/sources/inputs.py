"""Lazily read a run's input tables with their declared schemas."""

from __future__ import annotations

import posixpath
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from motormart.operators.frames import conform_to_schema
from motormart.schemas import INPUT_TABLES
from motormart.storage.filesystem import FileSystem
from motormart.storage.parallel import run_in_parallel

# Defaults for files with no ``obs_value`` column. Null would be mistaken for a blank value and erase stored values.
_MISSING_COLUMN_SENTINELS = {
    "series_observations": "'<no such column>'",
    "commodity_prices": "-1.234567E308D",
}


class MissingInputError(FileNotFoundError):
    """Raised when a required input table or column is missing."""


class Inputs:
    """Input tables stored under one folder, each as a Parquet file or directory named ``<name>.parquet``.

    DataFrames passed as keyword arguments override tables with data from other sources, such as a database
    extract or a folder of workbooks.
    """

    def __init__(self, spark: SparkSession, folder: str, **overrides: DataFrame):
        self.spark = spark
        self.folder = str(folder)
        self.given = frozenset(overrides)
        self._frames = {
            name: conform_to_schema(df, INPUT_TABLES[name])
            for name, df in overrides.items()
        }

    def replacing(self, **overrides: DataFrame) -> Inputs:
        """Return a copy of these inputs with the given tables overridden."""
        return Inputs(
            self.spark,
            self.folder,
            **{name: self[name] for name in self.given} | overrides,
        )

    def location(self, name: str) -> str:
        """Return the path of a table's Parquet file or directory."""
        return posixpath.join(self.folder, f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._read(self.spark.read, name, self.location(name))
        return self._frames[name]

    def missing(self, *names: str) -> list[str]:
        """Return the given table names that are neither overridden nor found in storage."""
        fs = FileSystem(self.spark)
        return [
            name
            for name in names
            if name not in self.given and not fs.exists(self.location(name))
        ]

    def require(self, *names: str) -> None:
        """Fail fast on missing inputs, reporting all missing tables or, if they all exist, a table's missing columns."""
        if missing_tables := self.missing(*names):
            raise MissingInputError(f"{self.folder} lacks {', '.join(missing_tables)}")

        def validate_columns(name: str) -> None:
            actual_columns = {
                column.lower()
                for column in self.spark.read.parquet(self.location(name)).columns
            }
            if missing_columns := [
                column
                for column in INPUT_TABLES[name].columns
                if column not in actual_columns
            ]:
                raise MissingInputError(
                    f"{self.location(name)} lacks the column {', '.join(missing_columns)}"
                )

        file_backed_tables = (
            name for name in names if name not in self.given and self[name].inputFiles()
        )
        run_in_parallel(
            self.spark, (partial(validate_columns, name) for name in file_backed_tables)
        )

    def optional(self, name: str) -> DataFrame:
        """Return the table, or an empty DataFrame with its schema if it is missing."""
        if self.missing(name):
            return self.spark.read.schema(INPUT_TABLES[name].ddl).parquet()
        return self[name]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's existing and newly arriving files as a streaming DataFrame."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source rejects a plain path to a single file; a glob works for both files and directories.
        return self._read(
            reader, name, posixpath.join(self.folder, f"{{{name}}}.parquet")
        )

    def _read(
        self, reader: DataFrameReader | DataStreamReader, name: str, path: str
    ) -> DataFrame:
        """Read a table. ``require`` checks only one file, so sentinels fail the job if another lacks ``obs_value``."""
        if name not in _MISSING_COLUMN_SENTINELS:
            return reader.schema(INPUT_TABLES[name].ddl).parquet(path)
        schema = StructType.fromDDL(INPUT_TABLES[name].ddl)
        schema["obs_value"].metadata = {
            "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[name]
        }
        error_expr = F.raise_error(
            f"a file of {self.location(name)} lacks the column obs_value"
        )
        validated_value = F.when(
            F.expr(f"obs_value = {_MISSING_COLUMN_SENTINELS[name]}"), error_expr
        ).otherwise(F.col("obs_value"))
        return (
            reader.schema(schema).parquet(path).withColumn("obs_value", validated_value)
        )
