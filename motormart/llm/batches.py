"""Helpers for running vectorised Python functions on Arrow batches of bounded size."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F

from motormart.storage.filesystem import FileSystem
from motormart.storage.scratch import new_scratch_folder

SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# A batch includes the row that exceeds this limit, so leave headroom for most batches to split into just two slices.
BATCH_BYTES = SLICE_BYTES * 7 // 4


def split_batches[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Batch],
) -> Iterator[Batch]:
    """Halve batches down to the slice limits or a single row, so working memory is independent of Spark's batch size."""
    for batch in batches:
        if len(batch) > SLICE_ROWS or (len(batch) > 1 and batch.nbytes > SLICE_BYTES):
            yield from split_batches(
                [batch.slice(0, len(batch) // 2), batch.slice(len(batch) // 2)]
            )
        elif len(batch):
            yield batch


def _release_memory() -> None:
    """Release freed memory to the OS; Arrow and the C allocator would otherwise hold it for the worker's lifetime."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _iter_with_memory_release[Batch](results: Iterable[Batch]) -> Iterator[Batch]:
    """Yield a task's results, then release memory so a reused worker does not stay at this task's peak usage."""
    yield from results
    _release_memory()


@lru_cache(1)
def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it was loaded from an archive and so was submitted with the job."""
    package_dir = Path(__file__).parents[1]
    if package_dir.is_dir():
        buffer = io.BytesIO()
        zip_path = f"{new_scratch_folder(spark, 'package')}.zip"
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        fs = FileSystem(spark)
        fs.create(zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(fs.absolute(zip_path))


def _configure_session(spark: SparkSession) -> None:
    """Ship the package and limit the Arrow batch size, unless the session already sets it.

    Each batch is held off-heap by the executor and again by the Python worker. Spark reads the setting lazily at
    execution time, so it must remain set.
    """
    _ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, passing it slices of bounded size."""
    _configure_session(df.sparkSession)
    return df.mapInArrow(
        lambda batches: _iter_with_memory_release(func(split_batches(batches))), schema
    )


def map_groups(
    groups: GroupedData | PandasCogroupedOps, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` with ``applyInArrow``. It receives whole groups, so the caller must keep them small."""
    _configure_session(SparkSession.active())
    return groups.applyInArrow(func, schema)


def map_column(
    column: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply a pure function to a column as an Arrow UDF, one slice at a time.

    The UDF is marked non-deterministic only to stop the optimizer from inlining it into each expression that uses it.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _iter_with_memory_release(map(func, split_batches(batches)))

    _configure_session(SparkSession.active())
    return F.arrow_udf(apply, return_type).asNondeterministic()(column)
