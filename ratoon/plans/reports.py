"""Registry of the reports that a manifest can reference by name."""

import inspect
from collections.abc import Callable, Mapping
from datetime import date
from decimal import Decimal
from fractions import Fraction
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from ratoon.farm import output, places, progress, quality, reports, scheduling
from ratoon.payroll import audit, contributions, costs, report, workforce
from ratoon.sources.tables import Tables

REPORTS: dict[str, Callable[..., DataFrame]] = {
    report_fn.__name__: report_fn
    for report_fn in (
        reports.work_order_completion,
        reports.entry_progress,
        reports.entry_monitoring,
        progress.completion_rollup,
        progress.cumulative_progress,
        progress.top_overruns,
        progress.unplanned_work,
        output.executed_area_by_type,
        output.team_monthly_output,
        output.variety_area_share,
        output.cell_work_spells,
        scheduling.open_order_aging,
        scheduling.daily_open_orders,
        scheduling.order_cycle_time,
        scheduling.overlapping_orders,
        scheduling.linked_order_groups,
        places.location_ancestry,
        places.location_subtree_area,
        quality.link_audit,
        quality.monitoring_drop_reasons,
        quality.view_staleness,
        quality.duplicate_entries,
        report.monthly_payroll,
        report.payroll_of_periods,
        contributions.contribution_pivot,
        contributions.contribution_summary,
        costs.cost_rollup,
        costs.year_to_date,
        costs.pay_changes,
        costs.pay_quantiles,
        workforce.assignment_history,
        workforce.headcount_movement,
        audit.take_home_reconciliation,
        audit.contribution_gaps,
        audit.payslip_exceptions,
        audit.overtime_outliers,
        audit.audit_sample,
    )
}


def configure_report(
    name: str, options: Mapping[str, Any], today: date
) -> Callable[[Tables], DataFrame]:
    """Return the named report function with its JSON options parsed and bound.

    ``as_of`` defaults to ``today``. Unknown report or option names raise ``ValueError`` before the report runs.
    """
    if name not in REPORTS:
        raise ValueError(f"unknown report {name!r}")
    signature = inspect.signature(REPORTS[name])
    kwargs = (
        {"as_of": today.isoformat(), **options}
        if "as_of" in signature.parameters
        else dict(options)
    )
    try:
        signature.bind(None, **kwargs)
    except TypeError as error:
        raise ValueError(f"options of report {name}: {error}") from error
    parsers = {date: date.fromisoformat, Decimal: Decimal, Fraction: Fraction}
    for option, value in kwargs.items():
        if parse := parsers.get(signature.parameters[option].annotation):
            kwargs[option] = parse(str(value))
    return partial(REPORTS[name], **kwargs)
