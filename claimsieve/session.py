"""SparkSession builder with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark reports only average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The streams never drop late rows, so their state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The JVM does not JIT-compile larger methods, such as the parser for a very wide CSV record.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs run many short queries, so cache generated code and share it between them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "claimsieve", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`.

    The master, resources and `spark.checkpoint.dir` are left to `spark-submit` or the cluster.
    """
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.config(map=conf).appName(app_name).getOrCreate()
