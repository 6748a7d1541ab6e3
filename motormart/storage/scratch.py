"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from motormart.session import settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_WRITE_SETTINGS = {
    # Shuffle files are not needed after the write and would otherwise fill the disks until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="motormart-")


def new_scratch_folder(spark: SparkSession, prefix: str = "step") -> str:
    """The location of a new folder under the session's ``spark.checkpoint.dir``.

    Where that is unset, a single-process session gets a temporary folder and a cluster gets an error,
    because its executors could not see a folder of this machine. The session itself is not changed.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"{(checkpoint_dir or _get_local_temp_folder()).rstrip('/')}/motormart/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, avoiding recomputation and giving joins accurate size statistics."""
    folder = new_scratch_folder(rows.sparkSession)
    with settings(rows.sparkSession, _WRITE_SETTINGS):
        rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
