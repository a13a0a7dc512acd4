"""Date labels for landing jobs, and the job state persisted between runs."""

from datetime import UTC, date, datetime, timedelta
from enum import Enum
from typing import NamedTuple

from pyspark.sql import SparkSession

from ratoon.functions.dates import LOCAL_OFFSET
from ratoon.storage import Journal


class Cadence(Enum):
    DAILY = "daily"
    MONTHLY = "monthly"

    def label_at(self, clock: datetime) -> date:
        """Return the local date for a daily job, or the first day of the UTC month for a monthly job."""
        utc_time = to_utc(clock)
        return (
            (utc_time + LOCAL_OFFSET).date()
            if self is Cadence.DAILY
            else utc_time.date().replace(day=1)
        )

    def label_after(self, label: date) -> date:
        if self is Cadence.DAILY:
            return label + timedelta(days=1)
        return (label.replace(day=1) + timedelta(days=31)).replace(day=1)

    def newest_due(self, clock: datetime) -> date:
        """Return the latest label with data available at ``clock``: the current day or the last complete month."""
        label = self.label_at(clock)
        return (
            label
            if self is Cadence.DAILY
            else (label - timedelta(days=1)).replace(day=1)
        )

    def as_of(self, label: date, clock: datetime) -> date:
        """Return the as-of date for a run's reports. For a monthly job, it is always in the month after ``label``."""
        today = to_utc(clock).date()
        next_label = self.label_after(label)
        return (
            today
            if self is Cadence.DAILY or today.replace(day=1) == next_label
            else next_label
        )


def to_utc(timestamp: datetime) -> datetime:
    """Convert a timezone-aware datetime to UTC. A naive datetime is assumed to be UTC and returned unchanged."""
    return timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp


class JobProgress(NamedTuple):
    """Checkpoint holding the next run's label and, after a failed run, its as-of date and completed tables."""

    label: date
    begun_on: date | None = None
    landed: frozenset[str] = frozenset()


class ProgressStore:
    """Persists a job's ``JobProgress`` in storage alongside the data lake."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self._journal = Journal(spark, state_dir)

    def load(self) -> JobProgress | None:
        if not (entry := self._journal.last()):
            return None
        begun_on = entry["begun_on"] and date.fromisoformat(entry["begun_on"])
        return JobProgress(
            date.fromisoformat(entry["label"]), begun_on, frozenset(entry["landed"])
        )

    def save(self, progress: JobProgress) -> None:
        if progress != self.load():
            label, begun_on, landed = progress
            entry = {
                "label": str(label),
                "begun_on": begun_on and str(begun_on),
                "landed": sorted(landed),
            }
            self._journal.append(str(label), entry)
