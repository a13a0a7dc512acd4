"""Build sketches of large groups without merging all partial sketches in a single task."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import spark_partition_id

# 2 ** 14 HyperLogLog registers give a standard error of 0.8% in at most 16 kB.
HLL_REGISTER_BITS = 14

MERGE_SALT_BUCKETS = 256


def salted_group_by(df: DataFrame, *keys: Column | str) -> GroupedData:
    """Group by ``keys`` and a salt based on the partition id. The caller then merges the sketches by ``keys`` alone.

    Each task still builds one partial sketch per group, but these are first merged per salt bucket. A plain
    ``groupBy`` would send all of a group's partial sketches to a single task.
    """
    return df.withColumn("_lane", spark_partition_id() % MERGE_SALT_BUCKETS).groupBy(
        *keys, "_lane"
    )
