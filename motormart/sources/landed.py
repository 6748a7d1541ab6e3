"""Downloaded and manually delivered files, represented as rows with a binary payload."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import repeat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from motormart.operators.frames import conform_to_schema, estimate_size_bytes
from motormart.operators.numbering import number_rows
from motormart.schemas import INPUT_TABLES

# Error code for a failed download; null for successful downloads and manually delivered files.
TRANSFER_PROBLEM = (
    "CASE WHEN url IS NULL OR http_status = 200 THEN NULL WHEN http_status IS NULL THEN 'no_answer' "
    "ELSE 'http_error' END"
)

_ROWS_PER_BATCH = 10_000


def select_files_by_kind(
    landed_df: DataFrame, kind: str, bytes_per_task: int = 2 << 20
) -> DataFrame:
    """Select the landed files of one kind, repartitioning if needed to parse them in parallel.

    Parsing a payload costs far more than reading it, so the target is one partition per ``bytes_per_task``,
    capped at the default parallelism. A table that already has at least that many input files is not shuffled.
    """
    files_df = landed_df.where(F.col("file_kind") == kind)
    num_partitions = min(
        landed_df.sparkSession.sparkContext.defaultParallelism,
        estimate_size_bytes(files_df) // bytes_per_task,
    )
    return (
        files_df.repartition(num_partitions, "file_id")
        if num_partitions > len(files_df.inputFiles())
        else files_df
    )


def scan_folder(spark: SparkSession, root: str, name_glob: str = "*") -> DataFrame:
    """Read the files at ``<root>/<area>/<file_kind>/<subject>/<file_name>`` into the ``landed_files`` schema.

    ``file_id`` increases with modification time. The result is empty if ``name_glob`` matches nothing.
    """
    files_df = spark.read.load(
        root, "binaryFile", recursiveFileLookup=True, pathGlobFilter=name_glob
    )
    file_ids_df = number_rows(
        files_df.select("modificationTime", "path"),
        ["modificationTime", "path"],
        "file_id",
    )
    landed_df = files_df.join(file_ids_df.select("path", "file_id"), "path").selectExpr(
        "file_id",
        "split_part(path, '/', -4) AS area",
        "split_part(path, '/', -3) AS file_kind",
        "split_part(path, '/', -2) AS subject",
        "split_part(path, '/', -1) AS file_name",
        "NULL AS url",
        "NULL AS http_status",
        "modificationTime AS modified_at",
        "content AS payload",
    )
    return conform_to_schema(landed_df, INPUT_TABLES["landed_files"])


def parse_files(
    files_df: DataFrame,
    metadata_columns: Sequence[str],
    parse: Callable[[bytes], list[dict]],
    parsed_ddl: str,
    parse_errors: tuple[type[Exception], ...],
) -> DataFrame:
    """Parse each payload on the executors into rows matching ``parsed_ddl``, passing through ``metadata_columns``.

    If a file's download failed or ``parse`` raises one of ``parse_errors``, the file produces a single row
    with ``problem`` set and null parsed columns. ``problem`` is null on all other rows.
    """
    parsed_schema = StructType.fromDDL(f"{parsed_ddl}, problem string")
    arrow_schema = to_arrow_schema(parsed_schema)
    metadata_columns = list(metadata_columns)
    # Pickle the parser's module by value so that the package need not be installed on the executors.
    cloudpickle.register_pickle_by_value(
        sys.modules[getattr(parse, "func", parse).__module__]
    )

    def parse_payload(payload: bytes | None, problem: str | None) -> list[dict]:
        try:
            return [{"problem": problem}] if problem else parse(payload or b"")
        except parse_errors:
            return [{"problem": "malformed"}]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, file_indices = [], []
            for file_idx, (payload, problem) in enumerate(
                zip(batch["payload"], batch["problem"])
            ):
                rows.extend(parse_payload(payload.as_py(), problem.as_py()))
                file_indices.extend(repeat(file_idx, len(rows) - len(file_indices)))
                if len(rows) >= _ROWS_PER_BATCH or file_idx == len(batch) - 1:
                    metadata = batch.select(metadata_columns).take(
                        pa.array(file_indices, pa.int64())
                    )
                    parsed = pa.RecordBatch.from_pylist(rows, arrow_schema)
                    yield pa.RecordBatch.from_arrays(
                        metadata.columns + parsed.columns,
                        metadata_columns + arrow_schema.names,
                    )
                    rows, file_indices = [], []

    payloads_df = files_df.selectExpr(
        *metadata_columns,
        f"{TRANSFER_PROBLEM} AS problem",
        "IF(problem IS NULL, payload, NULL) AS payload",
    )
    return payloads_df.mapInArrow(
        parse_batches,
        StructType(
            payloads_df.schema.fields[: len(metadata_columns)] + parsed_schema.fields
        ),
    )
