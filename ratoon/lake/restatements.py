"""Detect changes between report snapshots, whose rows have no primary key and may be duplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lag, lit, md5, unhex, when

from ratoon.functions.json_digest import object_digest
from ratoon.functions.text import first_matching_name
from ratoon.lake.envelope import JSON_FIELD
from ratoon.operators.joins import join_groups
from ratoon.operators.sizing import broadcast_if_small
from ratoon.workspace import materialize

COMPARISON_KEY = ["table_name", "extract_date", "previous_date"]
RAW_TEXT_KEY = ["table_name", "seen_on", "text_hash"]
COUNT_COLUMNS = ["previous_rows", "current_rows"]


def detect_restatements(snapshots: DataFrame) -> DataFrame:
    """Return each group of equal rows ``added``, ``removed`` or ``recounted`` since its table's previous snapshot.

    Rows are compared by ``object_digest``, ignoring any that are not JSON objects. Each group is represented by its
    bytewise smallest JSON string across both snapshots. Counting uses only digests; the raw JSON is joined back
    for the groups that changed.
    """
    text_hash = unhex(md5(JSON_FIELD)).alias("text_hash")
    raw_texts = snapshots.select(
        "table_name", col("extract_date").alias("seen_on"), text_hash, JSON_FIELD
    )
    digests = raw_texts.select(
        *RAW_TEXT_KEY, object_digest(col(JSON_FIELD)).alias("digest")
    )
    text_counts = materialize(
        digests.groupBy(*RAW_TEXT_KEY, "digest").count(), "report_spellings"
    )
    paired_df = text_counts.where(col("digest").isNotNull()).join(
        _pair_consecutive_snapshots(text_counts), ["table_name", "seen_on"]
    )

    def count_rows_on(date_column: str) -> Column:
        return F.sum(
            when(col("seen_on") == col(date_column), col("count")).otherwise(0)
        )

    group_key = [*COMPARISON_KEY, "digest"]
    previous_count, current_count = map(col, COUNT_COLUMNS)
    group_counts = paired_df.groupBy(*group_key).agg(
        count_rows_on("previous_date").alias("previous_rows"),
        count_rows_on("extract_date").alias("current_rows"),
    )
    changed_df = materialize(
        join_groups(
            paired_df, group_counts.where(previous_count != current_count), group_key
        ),
        "changed_spellings",
    )
    change_type = first_matching_name(
        {
            "added": previous_count == 0,
            "removed": current_count == 0,
            "recounted": lit(True),
        }
    )
    return (
        raw_texts.join(broadcast_if_small(changed_df), RAW_TEXT_KEY)
        .groupBy(*group_key, *COUNT_COLUMNS)
        .agg(F.min(JSON_FIELD).alias(JSON_FIELD))
        .select(
            *COMPARISON_KEY, JSON_FIELD, *COUNT_COLUMNS, change_type.alias("change")
        )
    )


def _pair_consecutive_snapshots(text_counts: DataFrame) -> DataFrame:
    """Pair each table's consecutive snapshot dates, returning two rows per pair, one with each date as ``seen_on``."""
    date_window = Window.partitionBy("table_name").orderBy("extract_date")
    pairs = (
        text_counts.select("table_name", col("seen_on").alias("extract_date"))
        .distinct()
        .withColumn("previous_date", lag("extract_date").over(date_window))
        .where(col("previous_date").isNotNull())
        .withColumn("seen_on", explode(array("previous_date", "extract_date")))
    )
    return broadcast_if_small(materialize(pairs, "snapshot_pairs"))
