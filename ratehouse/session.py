"""Spark session helpers with defaults tuned for these jobs. The library also works with any other session."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state grows with the number of currency pairs, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A single load overflows the default codegen cache, which would force recompilation in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_values: dict[tuple[SparkSession, str], str] = {}
_override_lock = threading.Lock()


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session, applying `settings` on top of the defaults."""
    return (
        SparkSession.builder.appName("ratehouse")
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same SparkContext and SQL settings but its own temporary views."""
    new_session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            new_session.conf.set(name, value)
    return new_session


@contextmanager
def override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. Settings are session-wide, so the last thread to exit restores the original."""
    key = spark, name
    with _override_lock:
        if not _override_counts[key]:
            _original_values[key] = spark.conf.get(name)
            spark.conf.set(name, value)
        _override_counts[key] += 1
    try:
        yield
    finally:
        with _override_lock:
            _override_counts[key] -= 1
            if not _override_counts[key]:
                del _override_counts[key]
                spark.conf.set(name, _original_values.pop(key))
