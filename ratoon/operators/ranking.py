"""Select the latest or top N rows per group without shuffling the whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, with ``aggs`` computed over all the key's rows.

    An aggregate replaces any column of the same name. With partial aggregation, each task shuffles one row per key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by, *aggs)]
    latest = F.max(struct(*order_by, *other_cols)).alias("_winner")
    grouped = df.groupBy(*keys).agg(
        latest, *(agg.alias(name) for name, agg in aggs.items())
    )
    return grouped.select(*keys, "_winner.*", *aggs).select(
        *dict.fromkeys([*df.columns, *aggs])
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``position``.

    Spark also applies a row number limit before the shuffle, so skewed groups are truncated on the map side.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= limit)
