"""Spark session setup, recommended settings and accessors for the size thresholds that jobs use."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.jobloom.broadcastBytes"
GROUP_ROWS_KEY = "spark.jobloom.groupRows"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# These settings affect only speed and memory use, never results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so very wide stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Iterative jobs and micro-batches repeat the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The streaming queries never evict keys, so keep their state on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The ICU case tables take seconds to load in each JVM; the built-in tables give the same mappings.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster configuration override the recommended settings."""
    overrides = {**(settings or {}), **({"spark.master": master} if master else {})}
    # The JVM must be running before settings from spark-submit and spark-defaults.conf can be read.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(list(overrides.items())))
    merged_settings = {
        **RECOMMENDED_SETTINGS,
        **dict(SparkConf().getAll()),
        **overrides,
    }
    return SparkSession.builder.config(map=merged_settings).getOrCreate()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override built-in Spark SQL settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured, since several copies of each batch are held off-heap."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(8 << 20))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 << 20)))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key for a single task; larger groups are split."""
    return int(spark.conf.get(GROUP_ROWS_KEY, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
