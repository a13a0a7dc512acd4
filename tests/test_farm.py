"""Tests for the field-work reports, using a synthetic farm dataset small enough to verify by hand."""

from datetime import date, datetime

import pytest

from ratoon.farm import queries, reports
from ratoon.farm.quality import validate_entries
from ratoon.farm.refresh import RealizedAreaTable
from ratoon.sources.layouts import SharedWork
from ratoon.sources.tables import ParquetFolder
from tests.support import (
    expected_rows,
    run_duckdb_query,
    make_records,
    collect_rows,
    get_sample_dir,
    settings,
    write_tables,
)

WORK_ORDER_HEADER = {
    "type_work_order_id": 41,
    "production_unit_id": 42,
    "period_id": 44,
    "culture_id": 45,
    "team_id": 46,
}
ORDERS = make_records(
    "id code status project_id",
    (100, "W100", 1, 43),
    (101, "W101", 5, 43),
    (102, "W102", 9, 43),
    (103, "W103", 0, 44),
    (104, "W104", 2, 43),
)
FARM_TABLES = {
    "work_orders": [order | WORK_ORDER_HEADER for order in ORDERS],
    "work_order_view": make_records(
        "id id_cell_os area_cell_os id_operacao_os id_lanc id_cell_lanc id_operacao_lanc area_cell_lanc",
        (100, 10, 160, 3, 1000, 10, 3, 20),
        (100, 10, 160, 4, 1001, 10, 4, 3),
        (100, 11, 0, None, 1001, 11, 3, 5),
        (101, 12, 4, 3, 1002, 12, 3, 6),
        (103, 10, 1, 3),
        (104, 10, 8, 3, 1003, 10, 3, 2),
    ),
    "work_order_entries": make_records(
        "id work_order_id code status closing_date",
        (1000, 100, "E0", 2, "2023-11-30 23:59:59.5"),
        (1001, 100, "E1", 2, "2023-12-01"),
        (1002, 101, "E2", 1, "2023-12-02"),
        (1003, 104, "E3", 0),
    ),
    "cell_entries": make_records(
        "id work_order_entry_id cell_agr_id total_area",
        (1, 1000, 10, 12),
        (2, 1000, 10, 8),
        (3, 1001, 10, 3),
        (4, 1001, 11, 5),
        (5, 1002, 12, 6),
        (6, 1003, 10, 2),
    ),
    "plant_entries": make_records(
        "work_order_cell_entry_id variety_id", (1, 22), (1, 21), (2, 22), (3, 31)
    ),
    "locations": make_records(
        "id kind parent_id description",
        (1, "layer", None, "North"),
        (2, "layer", 1, "Farm A"),
        (3, "layer", 2, "Block 1"),
        (4, "layer", 3, "Pad1"),
        (5, "layer", 3, "Pad2"),
        (6, "layer", None, "Pad3"),
        (10, "cell_agr", 4),
        (11, "cell_agr", 5),
        (12, "cell_agr", 6),
    ),
    "cell_area_cultures": make_records(
        "cell_area_id cell_id project_id period_id culture_id culture_stage_id plant",
        (50, 10, 43, 44, 45, 51, 0),
        (50, 10, 43, 44, 45, 52, 0),
        (52, 12, 43),
    ),
    "lookups": make_records(
        "id kind description code parent_id operation_id harvest_number",
        (1, "process", "Planting", "SP"),
        (2, "process", "Manual", "GR", 1),
        (3, "process", "Furrow", "O1", 2, 31),
        (4, "process", "Cover", "O2", 2, 32),
        (21, "variety", "Alpha"),
        (22, "variety", "Beta"),
        (31, "operation", "Furrowing"),
        (32, "operation", "Covering"),
        (41, "work_order_type", "Sowing"),
        (42, "production_unit", "Delta"),
        (43, "project", "Seed", "P1"),
        (44, "period", "Season"),
        (45, "culture", "Cane"),
        (46, "team", "Crew"),
        (51, "culture_stage", None, None, None, None, 1),
        (52, "culture_stage", None, None, None, None, 2),
    ),
}


@pytest.fixture(scope="module")
def farm(spark, tmp_path_factory):
    return ParquetFolder(
        spark, write_tables(tmp_path_factory.mktemp("farm"), **FARM_TABLES)
    )


def test_work_order_completion(farm):
    columns = "wo_code planned_area realized_area farm paddock subprocess wo_status comp".split()
    assert collect_rows(reports.work_order_completion(farm), *columns) == expected_rows(
        ("W100", 160, 23, "Farm A", "Pad1", "SP - Planting", "Open", 14.38),
        ("W100", 0, 5, "Farm A", "Pad2", " - ", "Open", None),
        ("W101", 4, 6, None, "Pad3", "SP - Planting", "Registration In Progress", 150),
        ("W102", None, 0, None, None, " - ", None, None),
        ("W104", 8, 2, "Farm A", "Pad1", "SP - Planting", "Pending", 25),
    )


def test_completion_filter_matches_unknown_statuses_with_single_space(farm):
    filtered_df = reports.work_order_completion(
        farm, status=" ", project_codes=["P1"], companies=["-1"]
    )
    assert collect_rows(filtered_df, "wo_code") == expected_rows(("W102",))


def test_entry_progress(farm):
    columns = "wo_code entry_code paddock operation realized_area variety comp".split()
    assert collect_rows(reports.entry_progress(farm), *columns) == expected_rows(
        ("W100", "E0", "Pad1", "Furrow", 20, "Alpha, Beta", 12.5),
        ("W100", "E0", "Pad1", "Cover", 20, "Alpha, Beta", 12.5),
        ("W100", "E0", "Pad2", None, 0, None, None),
        ("W100", "E1", "Pad1", "Furrow", 3, None, 1.88),
        ("W100", "E1", "Pad1", "Cover", 3, None, 1.88),
        ("W100", "E1", "Pad2", None, 5, None, None),
        ("W104", "E3", "Pad1", "Furrow", 2, None, 25),
    )


@pytest.fixture(scope="module")
def odd_farm(spark, tmp_path_factory):
    """Return the farm tables with duplicate IDs and null foreign keys added."""
    extra_rows = {
        "work_orders": [
            *FARM_TABLES["work_orders"][2:],
            FARM_TABLES["work_orders"][0] | {"code": None, "team_id": None},
            WORK_ORDER_HEADER,
        ],
        "work_order_entries": make_records(
            "id work_order_id code",
            (1003, 104, "E3"),
            (1000, 104, None),
            (None, 104, "E4"),
            (1005, None, "E5"),
        ),
        "cell_entries": make_records(
            "id work_order_entry_id cell_agr_id total_area",
            (6, 1003, 10, 2),
            (7, None, 10, 9),
            (8, 1003, None, 9),
        ),
        "work_order_view": make_records(
            "id id_cell_os area_cell_os id_operacao_os",
            (104, None, 1, 3),
            (None, 10, 1, 3),
        ),
    }
    tables = {
        name: rows + extra_rows.get(name, []) for name, rows in FARM_TABLES.items()
    }
    return ParquetFolder(
        spark, write_tables(tmp_path_factory.mktemp("odd_farm"), **tables)
    )


def test_progress_with_duplicate_ids_and_null_foreign_keys(odd_farm):
    report_df = reports.entry_progress(odd_farm).where("wo_code = 'W104'")
    expected_per_order = [
        ("E3", 4, None, 50),
        ("E3", 4, None, 50),
        (None, 20, "Alpha, Beta", 250),
        ("E4", 0, None, 0),
    ]
    assert collect_rows(
        report_df, "entry_code", "realized_area", "variety", "comp"
    ) == expected_rows(*expected_per_order * 2)


def test_caching_preserves_reports_with_duplicate_ids_and_null_foreign_keys(odd_farm):
    cached_tables = SharedWork(odd_farm)
    for report in (reports.work_order_completion, reports.entry_monitoring):
        assert collect_rows(report(cached_tables)) == collect_rows(report(odd_farm))


EXPECTED_MONITORING_ROWS = [
    ("W100", "Open", "E0", "Furrowing", "North", "Pad1", 20),
    ("W100", "Open", "E1", "Covering", "North", "Pad1", 3),
    ("W104", None, "E3", "Furrowing", "North", "Pad1", 2),
]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, EXPECTED_MONITORING_ROWS * 2),
        ({"first_crop_only": True, "units": [" - Delta"]}, EXPECTED_MONITORING_ROWS),
        ({"closed_only": True, "order_type_id": 41}, EXPECTED_MONITORING_ROWS[:2] * 2),
    ],
)
def test_monitoring_returns_one_row_per_matching_crop(farm, options, expected):
    columns = "work_order_code wo_status entry_code operation region paddock entry_area".split()
    assert collect_rows(
        reports.entry_monitoring(farm, **options), *columns
    ) == expected_rows(*expected)


def test_monitoring_join_fans_out_duplicate_rows_per_cell_area_record(spark, tmp_path):
    crops = make_records(
        "cell_area_id cell_id project_id period_id culture_id plant",
        *[(50, 10, 43, 44, 45, 1)] * 3,
        (51, 10, 43, 44, 45, 0),
        (52, 10, 43, 44, None, 1),
        (52, 10, 43, 44, None, 1),
        (53, 10, None, 44, 45, 1),
    )
    orders = [
        ORDERS[0] | WORK_ORDER_HEADER,
        ORDERS[4] | WORK_ORDER_HEADER | {"culture_id": None},
    ]
    overrides = {
        "work_orders": orders,
        "work_order_view": FARM_TABLES["work_order_view"] * 2,
        "cell_area_cultures": crops,
    }
    tables = ParquetFolder(spark, write_tables(tmp_path, **FARM_TABLES | overrides))
    assert collect_rows(reports.entry_monitoring(tables), "entry_code") == {
        ("E0",): 10,
        ("E1",): 10,
        ("E3",): 6,
    }
    assert collect_rows(
        reports.entry_monitoring(tables, first_crop_only=True), "entry_code"
    ) == {("E0",): 6, ("E1",): 6}


def test_duplicate_entries_require_same_multiset_of_lines(spark, tmp_path):
    lines_by_entry = {
        1: [(10, 1), (11, 2), (None, None)],
        2: [(None, None), (11, 2), (10, 1)],
        3: [(10, 2), (11, 1), (None, None)],
        4: [(10, 0), (10, 0), (11, 0)],
        5: [(10, 0), (11, 0), (11, 0)],
    }
    lines = [
        (entry_id, *line)
        for entry_id, entry_lines in lines_by_entry.items()
        for line in entry_lines
    ]
    data_dir = write_tables(
        tmp_path,
        work_order_entries=[
            {"id": entry_id, "work_order_id": 7, "execution_date": "2023-05-01"}
            for entry_id in lines_by_entry
        ],
        cell_entries=make_records(
            "id work_order_entry_id cell_agr_id total_area",
            *((line_id, *line) for line_id, line in enumerate(lines)),
        ),
    )
    assert collect_rows(queries.duplicate_entries(spark, data_dir)) == expected_rows(
        (2, 1, 7, 3, 3)
    )


def test_validation_writes_each_entry_unchanged_to_clean_or_quarantine(
    spark, untidy, tmp_path
):
    tables = ParquetFolder(spark, untidy)
    (tmp_path / "notes.txt").write_text("not the job's")
    validate_entries(tables, str(tmp_path))
    clean_df, quarantine_df = validate_entries(tables, str(tmp_path))
    assert collect_rows(clean_df) + collect_rows(
        quarantine_df.drop("reasons")
    ) == collect_rows(tables["work_order_entries"])
    assert not clean_df.isEmpty() and not quarantine_df.isEmpty()
    assert (tmp_path / "notes.txt").exists()


def test_incremental_refresh_is_idempotent(spark, farm, tmp_path):
    november = (date.min, date(2023, 11, 30))
    december = (date(2023, 12, 1), date(2023, 12, 31))
    assert RealizedAreaTable(spark, str(tmp_path)).load(farm, *november)
    reopened_table = RealizedAreaTable(spark, str(tmp_path))
    assert collect_rows(
        reopened_table.read(), "cell_id", "realized_area"
    ) == expected_rows((10, 20))
    assert reopened_table.load(farm, *december) and not reopened_table.load(
        farm, *december
    )
    with pytest.raises(ValueError, match="overlaps"):
        reopened_table.load(farm, date(2023, 12, 31))
    assert reopened_table.loaded_ranges() == [november, december]
    closed_at = datetime(2023, 12, 1)
    assert collect_rows(reopened_table.read()) == expected_rows(
        (100, 10, 23, 2, closed_at), (100, 11, 5, 1, closed_at)
    )


@pytest.fixture(params=["untidy", "sf0.1"])
def folder(request, untidy):
    return untidy if request.param == "untidy" else get_sample_dir(request.param)


def test_approx_cells_worked_is_close_to_exact_count(spark, folder):
    exact_counts = run_duckdb_query(
        folder,
        """SELECT production_unit_id, date_trunc('month', execution_date)::DATE AS month, count(*),
            count(DISTINCT cell_agr_id)
        FROM cell_entries JOIN work_order_entries e ON e.id = work_order_entry_id
        JOIN work_orders o ON o.id = work_order_id
        WHERE cell_agr_id IS NOT NULL AND execution_date IS NOT NULL GROUP BY production_unit_id, ROLLUP (month)""",
    ).fetchall()
    approx_counts = {
        row[:3]: row[3] for row in queries.approx_cells_worked(spark, folder).collect()
    }
    assert approx_counts == pytest.approx(
        {row[:3]: row[3] for row in exact_counts}, rel=0.05, abs=2
    )


def test_heavy_keys_include_all_frequent_keys_and_exclude_rare_keys(spark, folder):
    ((total_rows,),) = run_duckdb_query(
        folder, "SELECT count(*) FROM work_order_view"
    ).fetchall()
    counts = run_duckdb_query(
        folder,
        """SELECT name, value, count(*)
        FROM (UNPIVOT work_order_view ON id, id_cell_os, id_cell_lanc, id_operacao_lanc) GROUP BY ALL""",
    ).fetchall()
    exact_freqs = {(name, value): count / total_rows for name, value, count in counts}
    approx_freqs = {
        row[:2]: row.approx_rows / total_rows
        for row in queries.approx_heavy_keys(spark, folder).collect()
    }
    assert {
        key for key, freq in exact_freqs.items() if freq >= 0.01
    } <= approx_freqs.keys()
    assert approx_freqs and all(
        exact_freqs[key] >= 0.005 and abs(freq - exact_freqs[key]) <= 0.005
        for key, freq in approx_freqs.items()
    )


@pytest.mark.parametrize("rows", [0, 3])
def test_heavy_keys_with_empty_view_and_all_null_columns(spark, tmp_path, rows):
    data_dir = write_tables(tmp_path, work_order_view=[{"id": 7}] * rows)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert queries.approx_heavy_keys(spark, data_dir).collect() == (
            [("id", 7, 3)] if rows else []
        )
