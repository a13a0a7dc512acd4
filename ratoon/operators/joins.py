"""Joins that handle skewed keys.

Adaptive query execution (AQE) splits skewed partitions of an ordinary join automatically, but only when both sides
come directly from a shuffle, and it detects skew by input size alone. These operators cover the remaining cases.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    last,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ratoon.functions.nulls import all_not_null
from ratoon.operators.sizing import broadcast_if_small
from ratoon.workspace import materialize

# A salted join needs several blocks per task to balance the load.
BLOCKS_PER_TASK = 4


def join_groups(
    rows: DataFrame, summaries: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's summary using null-safe equality on ``keys``.

    This replaces a window over the group, which would put a hot key into a single task. A null-safe join
    reshuffles both sides, even directly after an aggregation, so AQE can split skewed partitions.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()),
    )
    return rows.join(summaries.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


class PairDetails(NamedTuple):
    """Extra columns for some output pairs of a salted join.

    ``rows`` contains the join keys, the left side's ``row_link`` column and the right side's ``partner_link`` column.
    """

    rows: DataFrame
    row_link: str
    partner_link: str


def salted_join(
    rows: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    partners_like: DataFrame | None = None,
    details: PairDetails | None = None,
    pairs_per_block: int = 20_000,
) -> DataFrame:
    """Inner join with salting, for many-to-many joins whose output per key can be huge even when the input is not.

    Both sides are counted per key. Where the product of the counts is large, each side is salted by a hash of its rows,
    and every combination of salts is joined as a block of up to ``pairs_per_block`` output rows. ``partners_like`` is
    an optional cheaper DataFrame with about as many rows per key as ``right``, to be counted instead of it.

    If ``details`` is given, the output pairs are left joined to it. Both sides are then salted by its link columns, and
    each detail row is routed to the block that produces its pair, so the pairs themselves are never shuffled.
    """

    def tag_keys(df: DataFrame, is_left: bool) -> DataFrame:
        return df.where(all_not_null(*keys)).select(
            *keys, lit(is_left).alias("_is_row")
        )

    # A fixed partition count stops AQE from coalescing blocks based on their small input size.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_count = count_if("_is_row").cast("double")
    right_count = count_if(~col("_is_row"))
    min_blocks = ceil(left_count * right_count / pairs_per_block)
    parallelism = least(
        lit(BLOCKS_PER_TASK * num_partitions), ceil(sqrt(left_count * right_count))
    )
    num_blocks = when(min_blocks > 1, greatest(min_blocks, parallelism))
    # Square blocks minimize row replication.
    left_salts = least(
        num_blocks, ceil(sqrt(try_divide(num_blocks * left_count, right_count)))
    )
    right_salts = ceil(try_divide(num_blocks, left_salts))
    stats = (
        tag_keys(rows, True)
        .union(tag_keys(right if partners_like is None else partners_like, False))
        .groupBy(*keys)
    )
    stats = stats.agg(
        left_salts.alias("_down"),
        right_salts.alias("_across"),
        (left_count * right_count).alias("_pairs"),
    )
    metrics = Observation()
    pairs_per_task = BLOCKS_PER_TASK * pairs_per_block
    if details is not None:
        # ``partners_like`` may greatly overestimate a key, so cap each key at what the configured partitions can hold.
        stats = stats.observe(
            metrics,
            F.sum(least("_pairs", lit(num_partitions * pairs_per_task))).alias("pairs"),
        )
    hot_keys = stats.where(col("_down") * col("_across") > 1).drop("_pairs")
    hot_keys = broadcast_if_small(materialize(hot_keys, "heavy_keys"))

    left_cols = rows.columns
    right_cols = right.columns
    if details is not None:
        left_cols = [details.row_link]
        right_cols = [details.partner_link]
        # The sort-merge join with the details sorts the pairs, so scale the partition count with the number of pairs.
        num_partitions = max(
            num_partitions, int(metrics.get.get("pairs") or 0) // pairs_per_task
        )
    join_keys = ["_block", *keys]
    col_types = {field.name: field.dataType for field in (*right.schema, *rows.schema)}

    def compute_salt(columns: Sequence[str], num_salts: Column) -> Column:
        """Hash the columns to a salt that is consistent across inputs. With no columns, explode to every salt."""
        if not columns:
            return explode(sequence(lit(0), num_salts - 1))
        return pmod(
            xxhash64(*(col(name).try_cast(col_types[name]) for name in columns)),
            num_salts,
        )

    def add_salt(
        df: DataFrame,
        left_salt_cols: Sequence[str] = (),
        right_salt_cols: Sequence[str] = (),
    ) -> DataFrame:
        block_id = (
            compute_salt(keys, lit(num_partitions))
            + col("_column") * col("_down")
            + col("_row")
        )
        return (
            df.join(hot_keys, list(keys), "left")
            .fillna(1, ["_down", "_across"])
            .withColumn("_row", compute_salt(left_salt_cols, col("_down")))
            .withColumn("_column", compute_salt(right_salt_cols, col("_across")))
            .select(*df.columns, block_id.cast("int").alias("_block"))
            # Unlike hash partitioning, this can be reused by any join whose keys include the block id.
            .repartitionById(num_partitions, "_block")
            .hint("merge")
        )

    pairs = add_salt(rows, left_salt_cols=left_cols).join(
        add_salt(right, right_salt_cols=right_cols), join_keys
    )
    if details is not None:
        pairs = pairs.join(
            add_salt(details.rows, left_cols, right_cols),
            [*join_keys, *left_cols, *right_cols],
            "left",
        )
    return pairs.drop("_block")


def join_as_of(
    rows: DataFrame, versions: DataFrame, key: str, *, day: str, valid_from: str
) -> DataFrame:
    """Left join each row to the latest version of its key with ``valid_from`` on or before ``day``.

    ``versions`` must have at most one row per key and date. Lookup dates are deduplicated before the window is
    applied, so each window partition is bounded by the number of dates, however many rows the key has.
    """
    version_cols = [name for name in versions.columns if name != key]
    lookup_dates = rows.where(all_not_null(key, day)).select(key, day).distinct()
    history = versions.select(
        key, col(valid_from).alias(day), struct(*version_cols).alias("_version")
    )
    window = (
        Window.partitionBy(key)
        .orderBy(day, col("_version").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched_versions = (
        history.unionByName(lookup_dates, allowMissingColumns=True)
        .withColumn("_newest", last("_version", ignorenulls=True).over(window))
        .where(col("_version").isNull() & col("_newest").isNotNull())
        .select(key, day, "_newest.*")
    )
    return rows.join(matched_versions, [key, day], "left")


def filter_to_key_range(
    history: DataFrame, batch: DataFrame, key: str, *, list_up_to: int = 0
) -> DataFrame:
    """Filter ``history`` to rows whose ``key`` lies between the minimum and maximum key in ``batch``.

    No row that would match a join on the key is dropped. Since ids increase over time, predicate pushdown skips most
    of the history, so the cost of an incremental load is proportional to the batch size.

    A single outlier key can prevent a row group from being skipped by a range filter. So if ``batch`` has at most
    ``list_up_to`` keys, an IN filter is added, which lets the scan skip row groups by dictionary filtering.
    """
    values = (
        [
            row[0]
            for row in batch.select(key).where(all_not_null(key)).take(list_up_to + 1)
        ]
        if list_up_to
        else []
    )
    if 0 < len(values) <= list_up_to:
        return history.where(
            col(key).between(min(values), max(values)) & col(key).isin(values)
        )
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    return history.where(col(key).between(lit(min_key), lit(max_key)))
