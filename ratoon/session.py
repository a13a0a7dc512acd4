"""SparkSession setup for the CLI. Library functions accept any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied only when not already set by the cluster or the caller.
DEFAULT_SPARK_CONF = {
    # Landed JSON compresses about 10x, so even a file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Optimize skewed joins even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The streaming jobs accept arbitrarily late data, so state must be stored on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "ratoon", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master and resource settings come from ``spark-submit`` or ``extra_conf``."""
    # Capturing a Python call site for every column slows down plan construction for wide reports.
    conf = {
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **(extra_conf or {}),
    }
    spark = SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
    for key, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
