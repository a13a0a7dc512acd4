"""Write valid and rejected rows to separate partitions."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when


class QuarantineSplit(NamedTuple):
    clean: DataFrame
    quarantine: DataFrame


def write_with_quarantine(
    df: DataFrame, folder: str, table_name: str, reason: str = "reason"
) -> QuarantineSplit:
    """Write a table in ``folder``, routing rows with a ``reason`` to ``verdict=quarantine`` and the rest to ``clean``.

    Both partitions are written in one pass and one commit, so every row lands in exactly one. A rerun overwrites both.
    """
    labeled_df = df.withColumn(
        "verdict", when(col(reason).isNull(), "clean").otherwise("quarantine")
    )
    labeled_df.write.option("partitionOverwriteMode", "static").parquet(
        f"{folder}/{table_name}",
        mode="overwrite",
        partitionBy="verdict",
        compression="snappy",
    )
    written_df = df.sparkSession.read.schema(labeled_df.schema).parquet(
        f"{folder}/{table_name}"
    )
    return QuarantineSplit(
        clean=written_df.where(col("verdict") == "clean").drop("verdict", reason),
        quarantine=written_df.where(col("verdict") == "quarantine").drop("verdict"),
    )
