"""Expand rows by a count, so duplicates can pass through joins as a single row and be restored afterwards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, explode, least, lit, sequence, when


def repeat_rows(df: DataFrame, count: Column, at_once: int = 10_000) -> DataFrame:
    """Repeat each row ``count`` times, exploding in batches of ``at_once`` to avoid building a huge array."""
    batches = sequence(col("_times"), lit(1), lit(-at_once))
    copies = array_repeat(lit(True), least("_left", lit(at_once)).cast("int"))
    return (
        df.withColumn("_times", count)
        .withColumn("_left", explode(when(col("_times") > 0, batches)))
        .withColumn("_copy", explode(copies))
        .drop("_times", "_left", "_copy")
    )
