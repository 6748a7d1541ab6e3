from __future__ import annotations

import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

from motormart.llm import batches, skew
from tests.comparing import configured


def test_slices_respect_byte_limit_unless_single_row():
    texts = pa.array(["x" * 1000] * 10_000 + ["y" * 2 * batches.SLICE_BYTES, None])
    slices = list(batches.split_batches([texts, texts[:0]]))
    assert pa.concat_arrays(slices) == texts
    assert all(
        len(chunk) == 1 or 0 < chunk.nbytes <= batches.SLICE_BYTES for chunk in slices
    )


def test_arrow_batch_size_is_capped_unless_set_in_session(spark):
    def get_batch_sizes(texts):
        return pa.array([texts.get_total_buffer_size()] * len(texts))

    def get_max_batch_bytes():
        df = spark.range(0, 2000, 1, 1).selectExpr("rpad(id, 10000, 'x') AS text")
        return max(
            df.select(
                batches.map_column(F.col("text"), get_batch_sizes, "long")
            ).collect()
        )[0]

    assert get_max_batch_bytes() <= 2 * batches.SLICE_BYTES
    with configured(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64m"}):
        assert get_max_batch_bytes() >= 20_000_000


def test_finished_task_releases_freed_memory_to_os():
    def get_rss_mb():
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            >> 10
        )

    def run_task():
        blocks = [b"x" * 50_000 for _ in range(4000)]
        # Keep some blocks alive so the allocator cannot shrink the heap automatically.
        yield get_rss_mb(), blocks[::-100]

    ((peak_mb, _),) = batches._iter_with_memory_release(run_task())
    assert get_rss_mb() < peak_mb - 150


def test_package_is_shipped_to_executors_once(spark):
    for _ in range(3):
        assert spark.range(1).select(
            batches.map_column(F.col("id"), lambda ids: ids, "long")
        ).collect() == [(0,)]
    assert sum("/package-" in file for file in spark.sparkContext.listFiles) == 1


def test_skewed_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    counted_df = skew.with_group_aggregates(skewed_df, ["key"], "id", n=F.count("*"))
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        rows_per_partition = dict(
            counted_df.where("n = 10000")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert (
        sum(rows_per_partition.values()) == 10_000
        and max(rows_per_partition.values()) < 3000
    )
