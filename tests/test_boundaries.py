"""Check report boundary conditions against hand-computed rows. Malformed values are synthetic."""

from datetime import date, datetime

import pytest

from ratoon.farm import queries as farm
from ratoon.feeds import queries as feeds
from ratoon.lake import queries as lake
from ratoon.payroll import queries as payroll
from tests.support import expected_rows, make_records, collect_rows, write_tables

MAY, JUNE = date(2023, 5, 1), date(2023, 6, 1)
D1, D2, D5 = (date(2024, 1, day) for day in (1, 2, 5))


@pytest.fixture(scope="module")
def fieldwork(tmp_path_factory) -> str:
    """Write the farm test tables.

    Cell 10 has all four location layers, cell 11 has none, and cell 12 is non-agricultural.
    Orders 1 and 2 have complete headers.
    """
    header = {
        "type_work_order_id": 1,
        "production_unit_id": 2,
        "project_id": 3,
        "period_id": 4,
    }
    orders = make_records(
        "id status team_id opening_date", (1, 1, 5, "2023-04-20"), (2, 0, 6)
    )
    return write_tables(
        tmp_path_factory.mktemp("fieldwork"),
        lookups=make_records(
            "id kind description operation_id",
            *[
                (1, "work_order_type", "Weeding"),
                (2, "production_unit"),
                (3, "project"),
                (4, "period"),
            ],
            *[
                (5, "team", "Red"),
                (6, "team", "Red"),
                (7, "operation", "Hoe"),
                (8, "process", "Hoeing", 7),
            ],
            *[(9, "process"), (20, "variety", "V1"), (21, "variety", "V2")],
        ),
        locations=make_records(
            "id kind parent_id",
            *[(1, "layer"), (2, "layer", 1), (3, "layer", 2), (4, "layer", 3)],
            *[
                (10, "cell_agr", 4),
                (11, "cell_agr"),
                (12, "cell", 4),
                (13, "cell_agr", 4),
            ],
        ),
        cell_area_cultures=make_records(
            "cell_area_id cell_id project_id", (1, 10, 3), (2, 13, 99)
        ),
        work_orders=[order | header for order in orders]
        + make_records(
            "id status opening_date team_id",
            (3, 2, "2023-12-16", 1),
            (4, 4, "2023-12-15"),
            (5, 5),
            (6, 3),
        ),
        work_order_entries=make_records(
            "id work_order_id execution_date closing_date",
            *[
                (1, 1, "2023-05-01 23:59:59", "2023-05-31 23:59:59"),
                (2, 1, "2023-05-08", "2023-06-01"),
            ],
            *[(3, 2, "2023-05-16"), (4, 1, "2024-01-16"), (5, 99)],
        ),
        cell_entries=make_records(
            "id work_order_entry_id cell_agr_id total_area",
            *[
                (1, 1, 10, 1),
                (2, 1, 10, 2),
                (3, 2, 10, 3),
                (4, 3, 10, 3),
                (5, 2, 12, None),
                (6, 98, 10, 9),
            ],
        ),
        plant_entries=make_records(
            "work_order_cell_entry_id variety_id",
            (1, 20),
            (3, 20),
            (3, 20),
            (3, 21),
            (2, 5),
        ),
        work_order_view=make_records(
            "id id_cell_os area_cell_os id_operacao_os id_lanc id_cell_lanc id_operacao_lanc area_cell_lanc",
            *[
                (1, 10, 8, 8, 1, 10, 8, 3),
                (1, 10, 8, 9, 1, 10, 8, 3),
                (1, 10, 7, None, 2, 10, 9, 3.0001),
            ],
            *[
                (1, 11, 0, None, 1, 11, 8, 1),
                (1, None, None, None, 2, 12, 8),
                (1, None, None, None, 1, 13, 8, 2),
            ],
            *[(2,), (3,), (97, 10, 5)],
        ),
    )


@pytest.fixture(scope="module")
def payslips(tmp_path_factory) -> str:
    """Write the payroll test tables.

    Member 1 changes department and is paid twice in December, member 2 skips a month, and member 3 leaves.
    """
    zero_columns = """
        back_pay addin_overtime addin_total_allowance addin_premi_traksi addin_premi_tetap addin_premi_teknis
        addin_premi_lainnya addin_premi_supervisi addin_premi_support monthly_incentive addin_rupiah_mangkir
        addin_pph21_deduction addin_loan_deduction overpayment
    """.split()
    items = make_records(
        "id member_id periode addin_department_name addin_upah total_payable addin_join_date addin_termination_date",
        (1, 1, "2023-11", "Field", 100, 98, "2023-11-30"),
        (2, 1, "2023-12", "Field", 10, 10.01),
        (3, 1, "2023-12", "Mill", 100, 99.99),
        (4, 1, "2024-01", "Mill", 100, 0),
        (5, 2, "2023-10", "Field", 50, -0.01, "2023-11-01"),
        (6, 2, "2023-12", "Field", 50, 50, None, "2023-11-30"),
        (7, 3, "2023-11", "Field", 70, 70, None, "2023-11-01"),
        (8, 3, "2023-13", "Field", 70, 70),
    )
    items = [dict.fromkeys(zero_columns, 0) | item for item in items]
    items[5]["monthly_incentive"] = 5
    return write_tables(
        tmp_path_factory.mktemp("payslips"),
        lookups=make_records(
            "id kind periode",
            (11, "bpjs_report", "2023-11"),
            (12, "bpjs_report", "2023-12"),
        ),
        payroll_data_items=items
        + make_records(
            "id member_id periode deleted_at", (9, 3, "2023-12", "2024-01-02")
        ),
        bpjs_report_details=make_records(
            "bpjs_report_id payroll_data_item_id member_id bpjs_def corporate_contribution employee_contribution",
            *[
                (11, 1, 1, "KS", 4, 2),
                (12, 2, 1, "JHT", 1, 0),
                (12, 3, 1, "JHT", 1, 0),
                (12, 4, 1, "JP", 3, None),
            ],
            *[
                (11, 6, 7, "JP", 1, 1),
                (11, 6, 7, "JP", 1, 1),
                (12, 9, 8, "JP", 1, 0),
                (None, 99, 1),
            ],
        ),
    )


@pytest.fixture(scope="module")
def landed(tmp_path_factory) -> str:
    """Write the lake test tables.

    They contain order snapshots with six, three and one rows, an entry snapshot,
    and API calls on either side of local midnight.
    """
    first_order = '{"id":1,"status":1,"production_unit_id":7}'
    orders = [
        (D1, first_order),
        (D1, first_order),
        (D1, '{"id":2,"status":1}'),
        (D1, '{"id":2,"status":2}'),
        (D1, '{"id":"3"}'),
    ]
    orders += [
        (D1, '{"id":4,"status":1},null] junk'),
        (D2, '{"id":2,"status":0}'),
        (D2, '{"id":5}'),
        (D2, None),
    ]
    entries = [
        '{"id":1,"work_order_id":1,"status":2.0}',
        '{"id":2,"work_order_id":1}',
        '{"id":4,"work_order_id":5}',
    ]
    entries += ['{"id":3,"work_order_id":1,"status":"2"}']
    return write_tables(
        tmp_path_factory.mktemp("landed"),
        work_orders=make_records("id status team_id", (1, None, 3), (2, 0)),
        lake_snapshots=make_records(
            "table_name extract_date json_field",
            *(("farm_work_order", *row) for row in [*orders, (D5, '{"id":1.0}')]),
            *(("farm_recent_entry", D1, payload) for payload in entries),
        ),
        api_exchanges=make_records(
            "request_id feed url method fetched_at status_code body",
            *[
                (1, "f", "a", "GET", "2024-01-01 16:59:59"),
                (1, "f", "a", "GET", "2024-01-01 16:59:59"),
            ],
            (2, "f", "a", "GET", "2024-01-01 16:59:59", 299, "x"),
            (3, "f", "a", "GET", "2024-01-01 17:00:00", 300, "x"),
            (4, "f", "a", "POST", "2024-01-01 10:00:00", 200, ""),
        ),
    )


EXPECTED_FARM_ROWS = {
    # A seven-day gap continues a work spell; an eight-day gap starts a new one.
    farm.cell_work_spells: expected_rows(
        (10, MAY, date(2023, 5, 8), 2, 6, None),
        (10, date(2023, 5, 16), date(2023, 5, 16), 1, 3, 8),
        (12, date(2023, 5, 8), date(2023, 5, 8), 1, 0, None),
    ),
    farm.completion_rollup: expected_rows(
        *[
            ("block", 1, 2, 3, 1, 8, 6, 75),
            ("farm", 1, 2, None, 1, 8, 6, 75),
            ("region", 1, None, None, 1, 8, 6, 75),
        ],
        *[
            (level, None, None, None, 1, 0, 0, None)
            for level in ("block", "farm", "region")
        ],
        ("total", None, None, None, 2, 8, 6, 75),
    ),
    farm.executed_area_by_type: expected_rows(
        ("Weeding", "Hoe", MAY, 1, 1, 6),
        ("Weeding", "Hoe", JUNE, 1, 1, 0),
        ("Weeding", None, JUNE, 1, 1, 3.0001),
    ),
    farm.monitoring_drop_reasons: expected_rows(
        *[
            ("kept", 2, 2, 6),
            ("operation", 2, 1, 3.0001),
            ("layers", 2, 1, 1),
            ("cell", 2, 1, 0),
        ],
        *[
            ("cell_area", 2, 1, 2),
            ("entry", 2, 1, 0),
            ("header", None, 1, 0),
            ("order", None, 1, 0),
        ],
    ),
    # Covers 30 and 31 idle days, and a future-dated entry.
    farm.open_order_aging: expected_rows(
        (1, 1, 2, 3, date(2023, 5, 8), 270, 252, True),
        (3, 2, None, 0, None, 30, 30, False),
        (4, 4, None, 0, None, 31, 31, True),
        (5, 5, None, 0, None, None, None, False),
    ),
    # The join fans out each of the three entries by two planned areas times two operations.
    farm.progress_fan_out: expected_rows((1, 3, 12, 6, 24)),
    farm.team_monthly_output: expected_rows(
        (5, MAY, "Red", 2, 2, 6, 3, 1),
        (6, MAY, "Red", 1, 1, 3, 3, 1),
        (5, D1, "Red", 1, 1, 0, 0, 1),
    ),
    farm.unplanned_work: expected_rows(
        (1, 12, 1, 0, datetime(2023, 5, 8), True),
        (2, 10, 1, 3, datetime(2023, 5, 16), False),
    ),
    farm.variety_area_share: expected_rows(
        (4, 20, "V1", 2, 2.5, 0.625), (4, 21, "V2", 1, 1.5, 0.375)
    ),
    farm.view_staleness: expected_rows(
        *[(2, 10, "area_differs", 3.0001, 3), (3, 10, "missing_in_view", None, 3)],
        *[(98, 10, "missing_in_view", None, 9), (1, 11, "missing_in_source", 1, None)],
        (1, 13, "missing_in_source", 2, None),
    ),
}

EXPECTED_PAYROLL_ROWS = {
    payroll.contribution_gaps: expected_rows(
        *[
            (4, 1, "2023-12", "wrong_period", 1, 3),
            (6, 7, "2023-11", "wrong_member", 2, 4),
        ],
        *[(9, 8, "2023-12", "deleted_item", 1, 1), (99, 1, None, "no_item", 1, 0)],
        *[
            (*item, "no_details", 0, 0)
            for item in [(5, 2, "2023-10"), (7, 3, "2023-11"), (8, 3, "2023-13")]
        ],
    ),
    payroll.employee_assignment_history: expected_rows(
        *[
            (member, month, month, 1, "Field", None, None)
            for member, month in [(1, "2023-11"), (3, "2023-11")]
        ],
        *[
            (2, month, month, 1, "Field", None, None)
            for month in ("2023-10", "2023-12")
        ],
        (1, "2023-12", "2024-01", 2, "Mill", None, None),
    ),
    payroll.headcount_movement: expected_rows(
        *[("2023-10", "Field", 1, 1, 0, 0, 0), ("2023-11", "Field", 2, 2, 0, 0, 1)],
        *[("2023-12", "Field", 1, 1, 0, 1, 1), ("2023-12", "Mill", 1, 0, 1, 0, 0)],
    ),
    payroll.payroll_year_to_date: expected_rows(
        *[
            (1, "2023-11", 1, 100, 0, 98, 100, 0, 98),
            (1, "2023-12", 2, 110, 0, 110, 210, 0, 208),
        ],
        *[
            (1, "2024-01", 1, 100, 0, 0, 100, 0, 0),
            (2, "2023-10", 1, 50, 0, -0.01, 50, 0, -0.01),
        ],
        *[
            (2, "2023-12", 1, 50, 0, 50, 100, 0, 49.99),
            (3, "2023-11", 1, 70, 0, 70, 70, 0, 70),
        ],
    ),
    payroll.payslip_exceptions: expected_rows(
        *[
            (2, "paid_twice", 1, "2023-12", 10.01),
            (3, "paid_twice", 1, "2023-12", 99.99),
        ],
        *[
            (5, "negative_pay", 2, "2023-10", -0.01),
            (5, "before_joining", 2, "2023-10", -0.01),
        ],
        *[
            (6, "after_termination", 2, "2023-12", 50),
            (8, "bad_period", 3, "2023-13", 70),
        ],
    ),
    payroll.take_home_reconciliation: expected_rows(
        *[
            (2, "2023-12", 1, 10, 0, 10.01, 0.01, "overpaid"),
            (3, "2023-12", 1, 100, 0, 99.99, -0.01, "underpaid"),
        ],
        *[
            (4, "2024-01", 1, None, None, 0, None, "unknown"),
            (5, "2023-10", 2, None, None, -0.01, None, "unknown"),
        ],
        *[
            (6, "2023-12", 2, None, None, 50, None, "unknown"),
            (7, "2023-11", 3, None, None, 70, None, "unknown"),
        ],
        (8, "2023-13", 3, None, None, 70, None, "unknown"),
    ),
}

EXPECTED_LAKE_ROWS = {
    feeds.capture_health: expected_rows(
        ("f", D1, 3, 1, 0, 1, 1), ("f", D2, 1, 0, 1, 0, 1)
    ),
    lake.lake_entry_backlog: expected_rows((D1, 7, 3, 2, 1), (D1, None, 1, 1, 1)),
    # The row count drops to exactly half of the previous snapshot's (not flagged), then to less than half (flagged).
    lake.lake_snapshot_audit: expected_rows(
        *[
            ("farm_work_order", D1, 6, 2, 2, 1, 1, None, False),
            ("farm_work_order", D2, 3, 1, 2, 0, 0, 6, False),
        ],
        *[
            ("farm_work_order", D5, 1, 0, 1, 0, 0, 3, True),
            ("farm_recent_entry", D1, 4, 0, 4, 0, 0, None, False),
        ],
    ),
    lake.lake_source_reconcile: expected_rows(
        (1, "differs", None, None, None, 3), (2, "only_in_source", None, 0, None, None)
    ),
    lake.lake_status_transitions: expected_rows((2, 0, 1, 1), (1, None, 1, 1)),
}


@pytest.mark.parametrize("query", EXPECTED_FARM_ROWS)
def test_farm_report(spark, fieldwork, query):
    assert collect_rows(query(spark, fieldwork)) == EXPECTED_FARM_ROWS[query]


@pytest.mark.parametrize("query", EXPECTED_PAYROLL_ROWS)
def test_payroll_report(spark, payslips, query):
    assert collect_rows(query(spark, payslips)) == EXPECTED_PAYROLL_ROWS[query]


@pytest.mark.parametrize("query", EXPECTED_LAKE_ROWS)
def test_lake_report(spark, landed, query):
    assert collect_rows(query(spark, landed)) == EXPECTED_LAKE_ROWS[query]


def test_link_audit_flags_foreign_keys_with_missing_or_wrong_kind_targets(
    spark, fieldwork
):
    audit_rows = farm.farm_link_audit(spark, fieldwork).collect()
    assert len(audit_rows) == 17
    assert {row.link: row[1:] for row in audit_rows if row.dangling_rows} == {
        "work_orders.team_id": (6, 3, 1, 1),
        "work_order_entries.work_order_id": (5, 0, 1, 1),
        "cell_entries.work_order_entry_id": (6, 0, 1, 1),
        "cell_entries.cell_agr_id": (6, 0, 1, 1),
        "plant_entries.variety_id": (5, 0, 1, 1),
        "work_order_view.id": (9, 0, 1, 1),
        "work_order_view.id_cell_lanc": (9, 3, 1, 1),
    }


def test_cost_rollup_counts_member_in_two_departments_once_per_period(spark, payslips):
    assert collect_rows(
        payroll.payroll_cost_rollup(spark, payslips).where("periode = '2023-12'")
    ) == expected_rows(
        *[
            (level, "2023-12", "Field", None, 2, 2, 60, 5, 0, 60.01)
            for level in ("afdeling", "department")
        ],
        *[
            (level, "2023-12", "Mill", None, 1, 1, 100, 0, 0, 99.99)
            for level in ("afdeling", "department")
        ],
        ("periode", "2023-12", None, None, 3, 2, 160, 5, 0, 160),
    )


def test_partition_calendar_counts_stale_days_since_last_snapshot(spark, landed):
    calendar_rows = sorted(
        lake.partition_calendar(spark, landed)
        .where("table_name = 'farm_work_order'")
        .collect()
    )
    assert [row.days_stale for row in calendar_rows] == [None] * 7 + [
        0,
        0,
        1,
        2,
        *range(10),
    ]
    assert [row.last_available for row in calendar_rows if row.is_present] == [
        D1,
        D2,
        D5,
    ]


def test_parses_json_edge_cases_exactly(spark, tmp_path):
    payloads = [
        '{"id":1,"extra":{"a":1,"a":2}}',
        '{"id":9007199254740993e0,"status":1e-400}',
        '{"id":2},null] junk',
    ]
    payloads += ['{"status":{"x":{"a":1,"a":2},"id":9},"id":3}']
    reading_template = '{"station":"%s","day":"2024-01-01"}'
    double_encoded = '"%s"' % (reading_template % "QUOTED").replace('"', '\\"')
    bodies = [
        f"[{reading_template % 'CUT'}],null]",
        f'[{double_encoded},{{"station":"A","day":"2024-01-01","station":"B"}}]',
    ]
    data_dir = write_tables(
        tmp_path,
        lake_snapshots=make_records(
            "table_name extract_date json_field",
            *(("farm_work_order", D1, payload) for payload in payloads),
        ),
        api_exchanges=make_records(
            "request_id body feed status_code fetched_at",
            *((*exchange, "weather", 200, D1) for exchange in enumerate(bodies)),
        ),
    )
    assert collect_rows(
        lake.lake_latest_typed(spark, data_dir), "id", "status"
    ) == expected_rows((1, None), (2**53 + 1, None), (3, None))
    assert collect_rows(
        lake.lake_schema_drift(spark, data_dir), "field", "present_rows"
    ) == expected_rows(("id", 3), ("extra", 1), ("status", 2))
    assert collect_rows(
        feeds.json_readings_upsert(spark, data_dir), "station"
    ) == expected_rows(("B",))
