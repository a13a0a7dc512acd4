"""Run a manifest: land every item under one date label, then advance the label."""

import logging
from collections.abc import Mapping
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

from ratoon.lake.snapshots import SnapshotTable
from ratoon.parallel import run_in_parallel
from ratoon.plans.labels import JobProgress
from ratoon.plans.manifest import Item, Manifest, read_manifest

log = logging.getLogger(__name__)


class LandingResult(NamedTuple):
    """Result of a successful run. ``row_counts`` excludes tables already landed by an earlier, failed run."""

    extract_date: date
    next_label: date
    tables: list[SnapshotTable]
    row_counts: dict[str, int]


def land_manifest(
    spark: SparkSession,
    path: str,
    clock: datetime,
    extract_date: date | None = None,
    variables: Mapping[str, str] | None = None,
) -> LandingResult:
    """Read the manifest file at ``path`` and run it."""
    return run(spark, read_manifest(spark, path, variables), clock, extract_date)


def run(
    spark: SparkSession,
    manifest: Manifest,
    clock: datetime,
    extract_date: date | None = None,
) -> LandingResult:
    """Land all manifest items under ``extract_date``, defaulting to the saved label.

    A failed item does not block the others, but the run then raises an ``ExceptionGroup`` without advancing the
    label. A retry under the saved label lands only the remaining items with the same as-of date, while a run with
    an explicit date lands all items. On success, the label advances to the next one or the one at ``clock``,
    whichever is later, so the next run cannot overwrite this one. If the saved label is not yet due, the run
    reprocesses the latest due date. Rerunning an earlier date never changes the saved label. A monthly job always
    reports on the month of its label.
    """
    saved_progress = manifest.saved_label.load()
    progress = saved_progress if extract_date is None else JobProgress(extract_date)
    if progress is None:
        raise ValueError(
            "this job has no saved label yet, so its first run needs a date"
        )
    cadence = manifest.cadence
    if extract_date is None and progress.label > cadence.newest_due(clock):
        progress = JobProgress(cadence.newest_due(clock))
    progress = progress._replace(
        begun_on=progress.begun_on or cadence.as_of(progress.label, clock)
    )

    table_names = [item.target.name for item in manifest.items]
    results = run_in_parallel(
        spark,
        lambda item: _land_item(item, progress),
        manifest.items,
        manifest.items_at_once,
    )
    results_by_table = dict(zip(table_names, results, strict=True))
    if failures := {
        name: result
        for name, result in results_by_table.items()
        if isinstance(result, Exception)
    }:
        if saved_progress and saved_progress.label == progress.label:
            manifest.saved_label.save(
                progress._replace(
                    landed=frozenset(results_by_table.keys() - failures.keys())
                )
            )
        raise ExceptionGroup(
            f"could not land {', '.join(failures)}", list(failures.values())
        )

    advanced_progress = JobProgress(
        max(cadence.label_at(clock), cadence.label_after(progress.label))
    )
    next_progress = (
        saved_progress
        if saved_progress and saved_progress.label > progress.label
        else advanced_progress
    )
    manifest.saved_label.save(next_progress)
    row_counts = {
        name: row_count
        for name, row_count in results_by_table.items()
        if row_count is not None
    }
    return LandingResult(
        progress.label,
        next_progress.label,
        [item.target for item in manifest.items],
        row_counts,
    )


def _land_item(item: Item, progress: JobProgress) -> int | Exception | None:
    """Land one item and return its row count, the exception on failure, or ``None`` if it was already landed."""
    try:
        if item.target.name in progress.landed:
            item.target.recover()
            return None
        row_count = item.target.land(item.extract(progress.begun_on), progress.label)
    except Exception as error:
        error.add_note(f"while landing {item.target.name} under {progress.label}")
        return error
    log.info(
        "landed %d rows in %s under %s", row_count, item.target.name, progress.label
    )
    return row_count
