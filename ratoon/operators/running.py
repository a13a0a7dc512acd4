"""Running totals over groups of any size, plus exact quantiles and stratified sampling based on cumulative counts."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    floor,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from ratoon.functions.amounts import zero_if_null
from ratoon.operators.joins import join_groups
from ratoon.workspace import materialize


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value_col`` within each group, including the current row.

    ``order_by`` must have no ties within a group. Rows are range partitioned evenly, so a skewed group spans
    many tasks. Each partition computes a local running sum and adds the total of the preceding partitions.
    """
    # Range boundaries are sampled, so materialize to ensure that both passes see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        ),
        "sorted_ranges",
    )
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.sum(value_col).alias("_subtotal"))
        .select(
            *keys, "_slice", F.sum("_subtotal").over(offset_window).alias("_carried")
        )
        .where(col("_carried").isNotNull())
    )
    local_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Safe to broadcast: only groups that cross a partition boundary have an offset, at most one row per partition.
    return (
        join_groups(partitioned, broadcast(offsets), [*keys, "_slice"], "left")
        .withColumn(
            output_col,
            zero_if_null("_carried")
            + zero_if_null(F.sum(value_col).over(local_window)),
        )
        .drop("_slice", "_carried")
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    *,
    band_width: int,
) -> DataFrame:
    """Return one row per group with, for each quantile q, the value at rank ceil(q * n) of its n non-null values.

    Rows are first counted per distinct value, and the counts are accumulated within bands of ``band_width``. For
    any one group, a task therefore sorts at most the distinct values of a band, or one row per band.
    """
    counts = (
        df.where(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
    )
    banded = counts.withColumn("_band", floor(col(value_col) / band_width))
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    with_offsets = join_groups(
        banded, _band_offsets(banded, keys, F.sum("_rows")), [*keys, "_band"]
    )
    return (
        with_offsets.withColumn("_position", col("_before") + cumulative_count)
        .groupBy(*keys)
        .agg(
            *(
                F.min(
                    when(col("_position") >= _ceil_group_fraction(q), col(value_col))
                ).alias(name)
                for name, q in quantiles.items()
            )
        )
    )


def stratified_sample(
    df: DataFrame,
    keys: Sequence[str],
    fraction: Fraction,
    *,
    identity: str,
    seed: int = 0,
    band_bits: int = 10,
) -> DataFrame:
    """Sample exactly ceil(fraction * n) of the n rows in each group, returning n in ``group_rows``.

    Rows are ordered by a seeded hash of their unique ``identity`` column, so the sample does not depend
    on row order or partitioning. Hash bands entirely beyond a group's sample size are pruned without
    sorting, and the remaining bands are ranked independently.
    """
    hashed = df.withColumn("_draw", xxhash64(identity, lit(seed)))
    banded = hashed.withColumn("_band", shiftright("_draw", 64 - band_bits))
    sample_size = _ceil_group_fraction(fraction)
    candidate_bands = _band_offsets(banded, keys, count("*")).where(
        col("_before") < sample_size
    )
    rank_in_band = row_number().over(
        Window.partitionBy(*keys, "_band").orderBy("_draw", identity)
    )
    return (
        join_groups(banded, candidate_bands, [*keys, "_band"])
        .withColumn("_position", col("_before") + rank_in_band)
        .where(col("_position") <= sample_size)
        .select(*df.columns, col("_group_rows").alias("group_rows"))
    )


def _band_offsets(
    banded: DataFrame, keys: Sequence[str], row_count: Column
) -> DataFrame:
    """For each group and ``_band``, count the rows in earlier bands (``_before``) and in total (``_group_rows``)."""
    window = Window.partitionBy(*keys)
    return (
        banded.groupBy(*keys, "_band")
        .agg(row_count.alias("_size"))
        .select(
            *keys,
            "_band",
            (F.sum("_size").over(window.orderBy("_band")) - col("_size")).alias(
                "_before"
            ),
            F.sum("_size").over(window).alias("_group_rows"),
        )
    )


def _ceil_group_fraction(fraction: Fraction) -> Column:
    """Compute ceil(fraction * ``_group_rows``) using integer arithmetic."""
    return expr(
        f"(_group_rows * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator}"
    )
