"""Spark session setup, library settings, and concurrency and retry helpers."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

log = logging.getLogger(__name__)

# Defaults for the `spark.tallyloom.<name>` session settings. They tune execution without changing
# the results of exact operators.
DEFAULT_SETTINGS = {
    "sliceRows": 100_000,
    "taskRows": 500_000,
    "cellRows": 512,
    "shardRows": 8_192,
    "tileRows": 32_768,
    "blockEntries": 100_000,
    "broadcastRows": 100_000,
    "broadcastBytes": 64 * 1024 * 1024,
    "solverBytes": 512 * 1024 * 1024,
    "bucketRows": 250_000,
    "concurrentJobs": 8,
}


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the library. ``master`` defaults to the launcher's setting."""
    builder = SparkSession.builder.appName("tallyloom").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """Read ``spark.tallyloom.<name>`` from the session."""
    return int(spark.conf.get(f"spark.tallyloom.{name}", str(DEFAULT_SETTINGS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(get_setting(spark, "concurrentJobs")) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_with_retries(
    action: Callable[[], T], retries: int = 3, pause_seconds: float = 2.0
) -> T:
    """Run an idempotent action, retrying on failures such as an unreachable source."""
    for remaining in range(retries, 0, -1):
        try:
            return action()
        except Exception:
            log.warning(
                "The step failed; %d more tries remain.", remaining, exc_info=True
            )
            time.sleep(pause_seconds)
    return action()
