"""Spark session setup with defaults tuned for these jobs. The settings do not affect results."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split join partitions skewed by hot tables, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state is kept per job or table and is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let Spark clean up checkpoints from earlier iterations during long graph traversals.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Graph iterations and micro-batches reuse the same generated code; cache the compiled classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: dict | None = None
) -> SparkSession:
    """Build a session. ``overrides`` and ``spark-submit`` options override ``SETTINGS``."""
    user_conf = SparkConf().setAll(list((overrides or {}).items()))
    if master is not None:
        user_conf.setMaster(master)
    # Options from spark-submit and spark-defaults.conf are only visible once the JVM is attached.
    SparkContext._ensure_initialized(conf=user_conf)
    conf = SparkConf().setAll(list(user_conf.getAll()))
    for key, value in {"spark.app.name": "shelflife", **SETTINGS}.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
