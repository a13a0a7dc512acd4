"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Whatever is put here outlives any executor, so a job that loses one reads it back instead of starting over.
"""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one if it is unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratoon-"))
    return sc.getCheckpointDir()


def generate_unique_name(prefix: str) -> str:
    """Generate a unique name that is valid as both a directory name and a catalog identifier."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/ratoon/{generate_unique_name(prefix)}"


def save_result(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a job's result as the Parquet table ``name`` in ``output_dir``, and read it back.

    A rerun overwrites only that table and leaves the rest of the directory unchanged.
    """
    return write_and_read(df, f"{output_dir}/{name}", mode="overwrite")


def write_and_read(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    df.write.parquet(path, mode=mode, compression="snappy")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to Parquet.

    Unlike a checkpoint, a written table gives the optimizer accurate size statistics, which keeps the plans of
    iterative jobs small and their join strategies appropriate.
    """
    return write_and_read(df, generate_temp_path(df.sparkSession, prefix))


def materialize_bucketed(df: DataFrame, prefix: str, key: str) -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so that grouping or joining on it needs no shuffle.

    Each task writes one file per bucket it has rows for, so this works best when each key comes from a single task.
    """
    spark = df.sparkSession
    name = generate_unique_name(prefix)
    num_buckets = min(
        int(spark.conf.get(f"spark.sql.{n}"))
        for n in ("shuffle.partitions", "sources.bucketing.maxBuckets")
    )
    df.write.bucketBy(num_buckets, key).saveAsTable(
        name, "parquet", path=generate_temp_path(spark, prefix), compression="zstd"
    )
    # Bucketing metadata requires a catalog table. Dropping it is safe: the DataFrame retains the bucket spec,
    # and the files of an external table are not deleted.
    bucketed_df = spark.table(name).select("*")
    spark.sql(f"DROP TABLE {name}")
    return bucketed_df


def materialize_with_metrics(
    df: DataFrame, prefix: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, prefix), observation.get
