import json

import pytest

from ratoon.cli import main
from ratoon.plans.queries import MANIFESTS_DIR


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main(list(map(str, args)))
        return json.loads(capsys.readouterr().out)

    return run_command


def test_export_and_maintenance_read_landed_data_from_new_catalog(
    run, lake, untidy, tmp_path, monkeypatch
):
    for name, value in {
        "DATA_DIR": untidy,
        "LAKE_ROOT": lake.root,
        "LAKE_DATABASE": lake.database,
    }.items():
        monkeypatch.setenv(name, value)
    land_result = run(
        "land",
        MANIFESTS_DIR / "monthly_payroll.json",
        "--date",
        "2023-12-01",
        "--clock",
        "2024-01-15",
    )
    assert land_result["next_label"] == "2024-01-01"

    new_catalog_args = ("--lake", lake.root, "--database", f"{lake.database}_again")
    (tmp_path / "count.sql").write_text("SELECT COUNT(*) AS payslips FROM payroll_mill")
    run("export", tmp_path / "count.sql", *new_catalog_args, "--output", tmp_path)
    (part_file,) = tmp_path.glob("records/part-*")
    assert json.loads(part_file.read_text()) == {
        "payslips": str(land_result["rows"]["payroll_mill"])
    }
    assert run("recover", *new_catalog_args) == dict.fromkeys(
        land_result["rows"], ["2023-12-01"]
    )
    assert run("retain", *new_catalog_args, "--table", "people", "payroll", "mill")[
        "kept"
    ] == ["2023-12-01"]


def test_report_accepts_json_options(spark, run, untidy, tmp_path):
    options = json.dumps({"first_day": "2023-05-01", "last_day": "2023-05-02"})
    run(
        "report",
        "daily_open_orders",
        "--data",
        untidy,
        "--output",
        tmp_path / "out",
        "--options",
        options,
    )
    assert (
        spark.read.parquet(str(tmp_path / "out")).select("day").distinct().count() == 2
    )


def test_capture_replays_recorded_exchanges(run, untidy, tmp_path):
    counts = run(
        "capture",
        f"{untidy}/api_exchanges.parquet",
        "--recorded",
        "--xml",
        "--output",
        tmp_path,
    )
    assert counts["stored"] > 0 and counts["quarantined"] > 0
