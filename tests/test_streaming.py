"""Streaming tests: two input batches with a crash or restart in between must match a single batch run."""

from datetime import date
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ratoon.sources import schemas
from ratoon.storage import Journal
from ratoon.streaming import duckdb_sql, queries
from ratoon.streaming.job import read_file_stream
from ratoon.streaming.landing import EntryLanding, ResponseLanding
from tests.support import (
    TABLES,
    assert_matches_sql,
    expected_rows,
    run_duckdb_query,
    make_records,
    collect_rows,
    write_rows,
)


def write_stream_batch(
    source_dir: str, target_dir: Path, streamed_tables: list[str], batch_index: int
) -> str:
    """Write half of each streamed table to ``target_dir``, splitting snapshots by date and others by row parity."""
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name == "lake_snapshots":
            table = table.filter(
                (pc.field("extract_date") > date(2024, 1, 1)) == bool(batch_index)
            )
        elif name in streamed_tables:
            table = table.take(list(range(batch_index, len(table), 2)))
        elif batch_index:
            continue
        (target_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(table, target_dir / f"{name}.parquet" / f"{batch_index}.parquet")
    return str(target_dir)


@pytest.mark.parametrize(
    ("query", "streamed", "sql"),
    [
        (queries.stream_cell_completion, ["cell_entries"], duckdb_sql.CELL_COMPLETION),
        (
            queries.stream_daily_area,
            ["work_order_entries", "cell_entries"],
            duckdb_sql.DAILY_AREA,
        ),
        (queries.stream_status_changes, ["lake_snapshots"], duckdb_sql.STATUS_EVENTS),
        (
            queries.stream_contribution_totals,
            ["bpjs_report_details"],
            duckdb_sql.CONTRIBUTION_TOTALS,
        ),
    ],
    ids=["cell_completion", "daily_area", "status_changes", "contribution_totals"],
)
def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    spark, untidy, tmp_path, monkeypatch, query, streamed, sql
):
    original_append = Journal.append

    def append_then_fail(journal, entry_name, entry):
        original_append(journal, entry_name, entry)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Journal, "append", append_then_fail)
        query(
            spark,
            write_stream_batch(untidy, tmp_path / "data", streamed, 0),
            str(tmp_path / "job"),
        )
    recovered_df = query(
        spark,
        write_stream_batch(untidy, tmp_path / "data", streamed, 1),
        str(tmp_path / "job"),
    )
    assert_matches_sql(recovered_df, untidy, sql)


def test_entries_are_ingested_exactly_once_across_restarts(spark, untidy, tmp_path):
    for batch_index in (0, 1):
        data_dir = write_stream_batch(
            untidy, tmp_path / "data", ["work_order_entries"], batch_index
        )
        queries.stream_entry_landing(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        queries.stream_entry_landing(spark, data_dir, str(tmp_path)),
        untidy,
        duckdb_sql.LANDED_ENTRIES,
    )
    ((undated_count,),) = run_duckdb_query(
        untidy, "SELECT count(*) FROM work_order_entries WHERE closing_date IS NULL"
    ).fetchall()
    assert EntryLanding(spark, str(tmp_path)).undated().count() == undated_count > 0


def test_status_changes_span_snapshot_gaps_and_ignore_replayed_dates(spark, tmp_path):
    batches = [
        [(1, 7, 1), (1, 8, 1), (3, 8, 2)],
        [(1, 8, 5), (3, 8, 4), (5, 7, "null"), (5, 8, 2), (6, 8, 0)],
    ]
    for batch_index, batch in enumerate(batches):
        rows = make_records(
            "table_name extract_date json_field",
            *(
                (
                    "farm_work_order",
                    f"2024-01-0{day}",
                    f'{{"id":{order_id},"status":{status}}}',
                )
                for day, order_id, status in batch
            ),
        )
        write_rows(
            tmp_path / f"data/lake_snapshots.parquet/{batch_index}.parquet",
            "lake_snapshots",
            rows,
        )
        events_df = queries.stream_status_changes(
            spark, str(tmp_path / "data"), str(tmp_path / "job")
        )
    assert collect_rows(events_df) == expected_rows(
        (8, date(2024, 1, 3), date(2024, 1, 1), 1, 2),
        (7, date(2024, 1, 5), date(2024, 1, 1), 1, None),
        (8, date(2024, 1, 6), date(2024, 1, 5), 2, 0),
    )


def test_job_with_trigger_interval_keeps_processing_new_files(spark, tmp_path):
    (tmp_path / "data").mkdir()
    job = EntryLanding(spark, str(tmp_path / "job"), every="200 milliseconds")
    active_queries = job.start(
        read_file_stream(spark, str(tmp_path / "data"), schemas.WORK_ORDER_ENTRIES)
    )
    try:
        for file_num in (1, 2):
            write_rows(
                tmp_path / "next.parquet",
                "work_order_entries",
                [{"id": file_num, "closing_date": "2023-05-09"}],
            )
            (tmp_path / "next.parquet").rename(
                tmp_path / "data" / f"{file_num}.parquet"
            )
            for query in active_queries:
                query.processAllAvailable()
            assert job.landed().count() == file_num
    finally:
        for query in active_queries:
            query.stop()


def test_responses_are_deduplicated_within_and_across_batches(spark, tmp_path):
    # The malformed bodies are synthetic test data.
    first_batch = make_records(
        "request_id feed body_format fetched_at body",
        (1, "machines", "xml", "2023-01-01 17:00:00", "<a>1</a>"),
        (1, "machines", "xml", "2023-01-01 17:00:00", "<a>1</a>"),
        (2, "machines", "xml", "2023-01-02", "<a>"),
        (3, "weather", "json", "2023-01-02", ""),
    )
    second_batch = first_batch + make_records(
        "request_id feed body_format fetched_at", (4, "weather", "json", "2020-01-02")
    )
    for batch_index, batch in enumerate((first_batch, second_batch)):
        write_rows(tmp_path / "data" / f"{batch_index}.parquet", "api_exchanges", batch)
        job = ResponseLanding(spark, str(tmp_path / "job"))
        job.run(read_file_stream(spark, str(tmp_path / "data"), schemas.API_EXCHANGES))
    day = date(2023, 1, 2)
    assert collect_rows(job.landed()) == expected_rows(
        (1, '{"a":"1"}', "machines", day), (3, "", "weather", day)
    )
    assert collect_rows(
        job.quarantine(), "request_id", "body", "reason"
    ) == expected_rows((2, "<a>", "malformed_xml"), (4, None, "no_body"))
    assert collect_rows(job.counts()) == expected_rows(
        ("machines", day, 1, 1),
        ("weather", day, 1, 0),
        ("weather", date(2020, 1, 2), 0, 1),
    )
