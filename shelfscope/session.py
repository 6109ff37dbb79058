"""Helpers for creating Spark sessions and running independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Results never depend on these settings; any session can be passed to the jobs instead.
_SETTINGS = {
    "spark.app.name": "shelfscope",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the jobs; if `master` is unset, `spark-submit` provides it."""
    builder = SparkSession.builder.config(map=_SETTINGS | dict(settings or {}))
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a new session with the configuration of `spark`, overridden by `settings`."""
    session = spark.newSession()
    for key, value in (spark.conf.getAll | dict(settings)).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    A job's side outputs are usually too small to saturate a cluster individually. All actions
    finish before the first failure is raised, so no writes are in flight when this returns.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
