"""Export the serving views for a dashboard that only supports Latin-1 text."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motormart.functions.text import latin1_only
from motormart.storage.filesystem import FileSystem
from motormart.storage.parallel import run_in_parallel
from motormart.storage.store import FORMATS, WriteSpec

_log = logging.getLogger(__name__)
_MARKER_FILE = "_export.json"


class ExportError(RuntimeError):
    """Raised when some views fail to export. ``failures`` maps each to its error; all other views were published."""

    def __init__(self, failures: Mapping[str, str]):
        super().__init__(f"export failed for {', '.join(sorted(failures))}")
        self.failures = dict(failures)


@dataclass(frozen=True)
class ExportStyle:
    """Export settings: a file format from ``FORMATS``, whether to cast columns to strings, and the null placeholder."""

    file_format: str = "parquet"
    as_text: bool = True
    null_text: str | None = None

    def render(self, view: DataFrame) -> WriteSpec:
        """Apply these options to a view and return its ``WriteSpec``."""
        df = as_latin1_text(view) if self.as_text else view
        return WriteSpec(
            df if self.null_text is None else df.fillna(self.null_text),
            self.file_format,
        )


TEXT_PARQUET = ExportStyle()
LATIN1_CSV = ExportStyle("latin1_csv")


def as_latin1_text(view: DataFrame) -> DataFrame:
    """Cast all columns to Latin-1-compatible strings. Booleans become ``True`` or ``False``; nulls are preserved."""

    def cast_to_string(name: str, dtype: str) -> Column:
        if dtype == "boolean":
            return F.expr(
                f"CASE WHEN {name} THEN 'True' WHEN NOT {name} THEN 'False' END"
            )
        return latin1_only(name) if dtype == "string" else F.expr(f"STRING({name})")

    return view.withColumns(
        {name: cast_to_string(name, dtype) for name, dtype in view.dtypes}
    )


class Exports:
    """The dashboard's export folder, where ``<root>/<view>`` contains only that view's current export.

    Each export is written under ``_staged`` and then renamed into place. The previous export is archived under
    ``_superseded``, so nothing is deleted. Folders without an export marker file are never replaced.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark)

    def path(self, view_name: str) -> str:
        """Return the fixed export path for a view."""
        return f"{self.root}/{view_name}"

    def read(self, view_name: str) -> DataFrame:
        """Read a view's current export with its recorded format and schema."""
        metadata = json.loads(
            self._files.read_text(f"{self.path(view_name)}/{_MARKER_FILE}")
        )
        spark_format, options = FORMATS[metadata["format"]]
        return self.spark.read.schema(metadata["schema"]).load(
            self.path(view_name), spark_format, **options
        )

    def replace(self, view_name: str, spec: WriteSpec) -> None:
        """Replace a view's export with the data in ``spec``, keeping the previous export on failure."""
        current_path = self.path(view_name)
        run_id = uuid4().hex
        staging_path, archive_path = (
            f"{self.root}/{subfolder}/{view_name}/{run_id}"
            for subfolder in ("_staged", "_superseded")
        )
        already_exists = self._files.exists(current_path)
        if already_exists and not self._files.exists(f"{current_path}/{_MARKER_FILE}"):
            raise FileExistsError(f"{current_path} is not an export")
        spec.save(staging_path)
        metadata = {"format": spec.file_format, "schema": spec.rows.schema.toDDL()}
        self._files.create_text(f"{staging_path}/{_MARKER_FILE}", json.dumps(metadata))
        if already_exists:
            self._files.move(current_path, archive_path)
        try:
            self._files.move(staging_path, current_path)
        finally:
            if already_exists and not self._files.exists(current_path):
                self._files.move(archive_path, current_path)


def export_views(
    views: Mapping[str, DataFrame],
    exports: Exports,
    options: ExportStyle = TEXT_PARQUET,
) -> None:
    """Export each view to its fixed path, replacing the previous export.

    A failed view keeps its previous export and does not block the others. Failures are logged and raised as a
    single ``ExportError`` after the remaining exports finish.
    """
    failures = {}

    def export_view(name: str) -> None:
        try:
            exports.replace(name, options.render(views[name]))
        except (PySparkException, Py4JJavaError, OSError) as error:
            _log.exception("export of %s failed", name)
            failures[name] = str(error)

    run_in_parallel(exports.spark, (partial(export_view, name) for name in views))
    if failures:
        raise ExportError(failures)
