"""Find overlapping time intervals without a full self-join within each group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    struct,
)

from ratoon.functions.dates import seconds_between
from ratoon.operators.joins import salted_join
from ratoon.workspace import materialize_with_metrics

# The time bucket width grows by a factor of 2 ** GRID_STEP_BITS from one grid level to the next.
GRID_STEP_BITS = 3


def overlapping_pairs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find each unique pair of overlapping half-open intervals ``(id, start, end)`` with equal ``keys``.

    Returns the keys, ``first_id`` < ``second_id``, ``overlap_start`` and ``overlap_end``.

    Two intervals overlap exactly when the later one starts inside the earlier one. Each interval is indexed at the
    finest grid level whose buckets are at least as wide as it is, so it covers at most two buckets. Each start time
    is then joined to its bucket at every level. Only intervals close in time are compared: a hot key is spread
    across buckets, and an interval's indexing cost does not depend on its length. Skewed buckets are salted.
    """
    valid, metrics = materialize_with_metrics(
        df.where(col("start") < col("end")), "spans", grids=_grid_level_bitmask()
    )
    levels = [level for level in range(63) if (metrics["grids"] or 0) >> level & 1]
    df = valid.withColumn("span", struct("start", "id", "end"))
    bucketed_intervals = df.withColumn("grid", _grid_level()).select(
        *keys,
        "grid",
        explode(sequence(_time_bucket("start"), _time_bucket("end"))).alias("slot"),
        col("span").alias("earlier"),
    )
    bucketed_starts = df.withColumn(
        "grid", explode(lit(levels).cast("array<int>"))
    ).select(
        *keys, "grid", _time_bucket("start").alias("slot"), col("span").alias("later")
    )
    return (
        salted_join(bucketed_intervals, bucketed_starts, [*keys, "grid", "slot"])
        .where(
            (col("earlier") < col("later")) & (col("later.start") < col("earlier.end"))
        )
        .select(
            *keys,
            least("earlier.id", "later.id").alias("first_id"),
            greatest("earlier.id", "later.id").alias("second_id"),
            col("later.start").alias("overlap_start"),
            least("earlier.end", "later.end").alias("overlap_end"),
        )
    )


def _grid_level_bitmask() -> Column:
    """Aggregate the grid levels in use into a bitmask. There are at most 14 levels for any timestamps."""
    return bit_or(call_function("shiftleft", lit(1).cast("long"), _grid_level()))


def _grid_level() -> Column:
    """Return an interval's grid level, the base-2 logarithm of its bucket width in seconds."""
    duration = greatest(seconds_between(col("start"), col("end")), lit(1))
    return (ceil(log2(duration) / GRID_STEP_BITS) * GRID_STEP_BITS).cast("int")


def _time_bucket(timestamp_col: str) -> Column:
    epoch_seconds = floor(
        seconds_between(lit("1970-01-01").cast("timestamp_ntz"), col(timestamp_col))
    )
    return call_function("shiftright", epoch_seconds.cast("bigint"), col("grid"))
