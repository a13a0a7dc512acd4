"""Entry points for running the streaming jobs on a directory of Parquet tables.

Each processes the available files and returns its stored result. Calling it again with the same ``output``
resumes from the checkpoint; by default it starts from scratch under the session's checkpoint directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratoon.lake.envelope import unwrap
from ratoon.lake.orders import LANDED_ORDERS
from ratoon.lake.records import filter_snapshots_by_table
from ratoon.sources import schemas
from ratoon.sources.tables import ParquetFolder
from ratoon.streaming.contributions import ContributionTotals
from ratoon.streaming.fieldwork import CellCompletion, DailyArea
from ratoon.streaming.job import read_file_stream
from ratoon.streaming.landing import EntryLanding, ResponseLanding
from ratoon.streaming.replica import Replica
from ratoon.streaming.statuses import StatusChanges
from ratoon.workspace import generate_temp_path

# The entries replica is initialized from a snapshot as of the start of this day.
REPLICA_START_DATE = date(2024, 1, 1)


def stream_entry_landing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the entries partitioned by closing month, and return the parsed landing table."""
    tables = ParquetFolder(spark, data_dir)
    job = EntryLanding(spark, output or generate_temp_path(spark, "entry_landing"))
    job.run(
        read_file_stream(
            spark, tables.path_of("work_order_entries"), schemas.WORK_ORDER_ENTRIES
        )
    )
    return unwrap(
        job.landed(),
        "id bigint, work_order_id bigint, code string, status int, execution_date string",
    )


def stream_response_landing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the logged responses, and return the landed and quarantined counts per feed and day."""
    tables = ParquetFolder(spark, data_dir)
    job = ResponseLanding(
        spark, output or generate_temp_path(spark, "response_landing")
    )
    job.run(
        read_file_stream(spark, tables.path_of("api_exchanges"), schemas.API_EXCHANGES)
    )
    return job.counts()


def stream_cell_completion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the entry lines by planned cell, and return each cell's completion percentage."""
    tables = ParquetFolder(spark, data_dir)
    job = CellCompletion(spark, output or generate_temp_path(spark, "cell_completion"))
    job.run(
        read_file_stream(spark, tables.path_of("cell_entries"), schemas.CELL_ENTRIES),
        tables,
    )
    return job.read()


def stream_daily_area(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match the entries with their lines, and return the area worked per day."""
    tables = ParquetFolder(spark, data_dir)
    job = DailyArea(spark, output or generate_temp_path(spark, "daily_area"))
    job.run(
        read_file_stream(
            spark, tables.path_of("work_order_entries"), schemas.WORK_ORDER_ENTRIES
        ),
        read_file_stream(spark, tables.path_of("cell_entries"), schemas.CELL_ENTRIES),
    )
    return job.read()


def stream_status_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process the order snapshots, and return all emitted status change events."""
    tables = ParquetFolder(spark, data_dir)
    job = StatusChanges(spark, output or generate_temp_path(spark, "status_changes"))
    # A batch size limit could split one extract date across micro-batches.
    landed_df = read_file_stream(
        spark,
        tables.path_of("lake_snapshots"),
        schemas.LAKE_SNAPSHOTS,
        max_batch_bytes=None,
    )
    job.run(filter_snapshots_by_table(landed_df, LANDED_ORDERS))
    return job.read()


def stream_contribution_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the contribution details, and return the amounts owed per period and scheme."""
    tables = ParquetFolder(spark, data_dir)
    job = ContributionTotals(
        spark, output or generate_temp_path(spark, "contribution_totals")
    )
    job.run(
        read_file_stream(
            spark, tables.path_of("bpjs_report_details"), schemas.CONTRIBUTION_DETAILS
        ),
        tables,
    )
    return job.read()
