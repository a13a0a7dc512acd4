"""Expire old snapshots and compact the retained ones.

No files are deleted. Expired partitions are dropped from the catalog and marked in storage, and compacted copies are
written alongside the original files, so an interrupted run loses no data. The result lists what can be purged.
"""

import math
from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from ratoon.lake.envelope import JSON_FIELD
from ratoon.lake.snapshots import SnapshotTable
from ratoon.parallel import run_in_parallel
from ratoon.workspace import generate_unique_name, write_and_read


class RetentionResult(NamedTuple):
    """Partition dates by outcome. ``expired`` folders and top-level part files in ``compacted`` ones can be purged."""

    kept: list[date]
    expired: list[date]
    compacted: list[date]


def select_retained_dates(dates: Collection[date], newest: int = 3) -> list[date]:
    """Return the ``newest`` most recent dates plus the last available date of each calendar month."""
    sorted_dates = sorted(dates)
    month_ends = {(day.year, day.month): day for day in sorted_dates}
    return sorted({*sorted_dates[::-1][:newest], *month_ends.values()})


def apply_retention(
    table: SnapshotTable, newest: int = 3, target_file_bytes: int = 256 << 20
) -> RetentionResult:
    """Compact the partitions chosen by ``select_retained_dates`` and expire the rest. This is idempotent."""
    table.recover()
    dates = table.dates()
    retained_dates = select_retained_dates(dates, newest)
    compaction_results = run_in_parallel(
        table.spark, lambda day: compact(table, day, target_file_bytes), retained_dates
    )
    expired_dates = sorted(set(dates) - set(retained_dates))
    for day in expired_dates:
        table.withdraw(day)
    return RetentionResult(
        retained_dates,
        expired_dates,
        [
            day
            for day, was_compacted in zip(
                retained_dates, compaction_results, strict=True
            )
            if was_compacted
        ],
    )


def compact(table: SnapshotTable, extract_date: date, target_file_bytes: int) -> bool:
    """Rewrite a partition into files of about ``target_file_bytes``.

    Return False if it is already compacted or the file count would not decrease.
    """
    original_df = table.spark.read.schema(f"{JSON_FIELD} string").parquet(
        str(table.folder_of(extract_date))
    )
    target_file_count = max(
        1, math.ceil(table.folder_of(extract_date).size() / target_file_bytes)
    )
    if (
        table.is_compacted(extract_date)
        or len(original_df.inputFiles()) <= target_file_count
    ):
        return False
    subfolder = generate_unique_name("_files")
    compacted_df = write_and_read(
        original_df.coalesce(target_file_count),
        str(table.folder_of(extract_date) / subfolder),
    )
    if compacted_df.count() != original_df.count():
        raise RuntimeError(
            f"the compacted copy of {table.name} on {extract_date} is incomplete"
        )
    table.switch_to_compacted(extract_date, subfolder)
    return True
