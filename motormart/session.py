"""SparkSession setup with the configuration that the jobs are tuned for."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Split skewed join partitions even if that introduces an extra shuffle.
SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **SKEW_JOIN_SETTINGS,
    # A refresh generates more classes than the default codegen cache holds, and streams reuse them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_lock = threading.Lock()
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    app_name: str = "motormart", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master, memory and partition counts are left to the deployment."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply config values not explicitly set on the session. Reference-counted for concurrent threads."""
    with _lock:
        managed_keys = [
            key
            for key in values
            if _ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _ref_counts[spark, key] += 1
            spark.conf.set(key, values[key])
    try:
        yield
    finally:
        with _lock:
            for key in managed_keys:
                _ref_counts[spark, key] -= 1
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)
