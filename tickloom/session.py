"""Helpers for creating a Spark session and reading or temporarily overriding its settings.

All jobs also run in an externally created session: results do not depend on its time zone or ANSI mode.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
TASKS_PER_CORE = 4

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": False,
    "spark.ui.showConsoleProgress": False,
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
    # Capturing the Python call site of every column expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": False,
}


def build_session(
    master: str | None = None, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Return a session that defaults to UTC. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("tickloom")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS_SETTING, core_count(spark))
    return spark


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override SQL settings inside a ``with`` block and restore the previous values on exit."""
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


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def core_count(spark: SparkSession) -> int:
    """Return the default parallelism, taken as the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def split_bytes(spark: SparkSession) -> int:
    """Return the configured maximum input split size in bytes."""
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)",
        spark.conf.get("spark.sql.files.maxPartitionBytes").lower(),
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def skewed_task_count(spark: SparkSession) -> int:
    """Return the task count for a few large groups. Using more tasks than cores mitigates partition collisions."""
    return max(shuffle_partitions(spark), TASKS_PER_CORE * core_count(spark))
