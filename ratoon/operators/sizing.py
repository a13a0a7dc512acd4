"""Size checks for broadcast joins. An input of unknown size is treated as too large to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MAX_BROADCAST_BYTES = 4 << 20


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``df`` if its input files total at most ``max_bytes``; otherwise return it unchanged.

    Intended for DataFrames with no more rows than their input files, such as a lookup table joined to its parents,
    whose size Spark overestimates as the product of the two sides.
    """
    return broadcast(df) if _input_bytes(df) <= max_bytes else df


def _input_bytes(df: DataFrame) -> int:
    """Sum the existing size statistics of the logical plan's leaf nodes, without listing or reading any files."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
