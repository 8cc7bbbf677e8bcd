"""Spark session setup and helpers for jobs that share a session."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings improve performance and output readability. They do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# A default-sized history split holds about 25 million rows, too many to sort without spilling.
_BULK_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    # Uploads are a few kilobytes each, far below Spark's default open cost of 4 MB per file.
    "spark.sql.files.openCostInBytes": "32k",
    "spark.sql.parquet.compression.codec": "zstd",
}
_bulk_lock = Lock()
_bulk_ref_counts: Counter[SparkSession] = Counter()
_bulk_keys: dict[SparkSession, list[str]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; sizing is left to the cluster."""
    builder = SparkSession.builder.appName("comanda")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def bulk_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily use input splits small enough to sort in memory, and zstd-compressed output.

    Settings already set on the session are preserved. Contexts may nest and may overlap across
    threads; the last one to exit restores the original configuration.
    """
    with _bulk_lock:
        if not _bulk_ref_counts[spark]:
            _bulk_keys[spark] = [
                key for key in _BULK_DEFAULTS if spark.conf.get(key, None) is None
            ]
            for key in _bulk_keys[spark]:
                spark.conf.set(key, _BULK_DEFAULTS[key])
        _bulk_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _bulk_lock:
            _bulk_ref_counts[spark] -= 1
            if not _bulk_ref_counts[spark]:
                del _bulk_ref_counts[spark]
                for key in _bulk_keys.pop(spark):
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
