"""Tests for payroll queries, using synthetic payslips with hand-calculated totals."""

import math
import random
from datetime import date

import pytest

from ratoon.payroll import queries
from ratoon.payroll.items import PREMIUM_COLUMNS, periods_between
from tests.support import expected_rows, make_records, collect_rows, write_tables

DEFAULT_PAYSLIP = dict.fromkeys(PREMIUM_COLUMNS, 10) | {
    "db_name": "mill",
    "periode": "2023-12",
    "addin_upah": 1000,
    "back_pay": 50,
    "monthly_incentive": 40,
    "addin_overtime": 30,
    "addin_total_allowance": 20,
    "addin_tunjangan_acting": 7,
    "addin_rupiah_mangkir": 5,
    "addin_pph21_deduction": 15,
    "addin_loan_deduction": 25,
    "overpayment": 10,
    "total_payable": 999,
}
DETAIL_COLUMNS = """
    bpjs_report_id payroll_data_item_id member_id bpjs_def corporate_contribution employee_contribution deleted_at
"""
REPORTS = make_records(
    "id kind periode", (1, "bpjs_report", "2023-12"), (2, "bpjs_report", "2024-01")
)


def make_payslip(item_id, **overrides):
    return (
        DEFAULT_PAYSLIP
        | {"id": item_id, "member_id": item_id, "employee_id": f"00{item_id}"}
        | overrides
    )


def test_contribution_is_null_only_if_all_details_match_scheme_and_have_null_amount(
    spark, tmp_path
):
    details = make_records(
        DETAIL_COLUMNS,
        (1, 1, 1, "KS", None, 4),
        (1, 2, 2, "KS", None, 4),
        (1, 2, 2, None, 8, 8),
    )
    data_dir = write_tables(tmp_path, lookups=REPORTS, bpjs_report_details=details)
    contributions = collect_rows(
        queries.contribution_pivot(spark, data_dir),
        "member_id",
        "ks_company",
        "ks_employee",
        "jp_company",
    )
    assert contributions == expected_rows((1, None, 4, 0), (2, 0, 4, 0))


def test_pay_change_compares_only_consecutive_months(spark, tmp_path):
    pay_by_period = {
        "2022-12": 100,
        "2023-01": "120.01",
        "2023-03": 500,
        "2023-04": 400,
        "2023-05": 0,
        "2023-06": 9,
    }
    items = [
        make_payslip(item_id, member_id=1, periode=period, total_payable=amount)
        for item_id, (period, amount) in enumerate(pay_by_period.items())
    ]
    changes_df = queries.pay_month_change(
        spark, write_tables(tmp_path, payroll_data_items=items)
    )
    assert collect_rows(changes_df, "periode", "change_percent") == expected_rows(
        ("2023-01", 20.01), ("2023-05", -100)
    )


def test_approx_quantiles_are_observed_amounts_within_one_percent_rank_error(
    spark, tmp_path
):
    rng = random.Random(3)
    cents_by_grade = {
        "G1": [rng.randrange(-1000, 10**9) for _ in range(30_000)],
        None: [10**18 - 1, 5, 5],
        "G2": [7],
    }
    payments = [
        (grade, f"{amount}e-2")
        for grade, amounts in cents_by_grade.items()
        for amount in amounts
    ] + [("G2", None)]
    items = make_records(
        "id addin_grade_name total_payable",
        *((item_id, *row) for item_id, row in enumerate(payments)),
    )
    result = queries.approx_pay_quantiles(
        spark, write_tables(tmp_path, payroll_data_items=items)
    ).collect()
    assert {row.grade: row["items"] for row in result} == {
        grade: len(amounts) for grade, amounts in cents_by_grade.items()
    }
    for row in result:
        sorted_cents = sorted(cents_by_grade[row.grade])
        for percentile in (10, 50, 90, 99):
            min_rank = max(1, (percentile - 1) * len(sorted_cents) // 100)
            max_rank = math.ceil((percentile + 1) * len(sorted_cents) / 100)
            assert row[f"p{percentile}"] * 100 in sorted_cents[min_rank - 1 : max_rank]


def test_audit_sample_selects_five_percent_per_stratum_rounded_up(spark, tmp_path):
    stratum_sizes = {
        ("2023-12", "Field"): 41,
        ("2023-12 ", "Field"): 40,
        (None, None): 1,
    }
    rows = [stratum for stratum, size in stratum_sizes.items() for _ in range(size)] + [
        ("2023-12", "Field", "2024-01-02")
    ] * 30
    items = make_records(
        "id periode addin_department_name deleted_at",
        *((n, *row) for n, row in enumerate(rows)),
    )
    sample = queries.payroll_audit_sample(
        spark, write_tables(tmp_path, payroll_data_items=items)
    ).collect()
    assert all(rows[row.item_id] == (row.periode, row.department) for row in sample)
    assert sorted(row.stratum_items for row in sample) == [1, 40, 40, 41, 41, 41]


def test_periods_between_crosses_year_boundary():
    assert periods_between("2022-11", "2023-02") == [
        "2022-11",
        "2022-12",
        "2023-01",
        "2023-02",
    ]


@pytest.mark.parametrize(
    ("first", "last"),
    [("2023-02", "2023-01"), ("2023-13", "2024-01"), ("2023-1", "2023-02")],
)
def test_periods_between_rejects_invalid_ranges(first, last):
    with pytest.raises(ValueError):
        periods_between(first, last)
