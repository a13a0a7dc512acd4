"""Preview the lake's ingestion and export formats as consumers will receive them."""

from pyspark.sql import DataFrame, SparkSession

from ratoon.lake.envelope import unwrap, wrap
from ratoon.lake.export import export_records
from ratoon.sources.tables import ParquetFolder
from ratoon.workspace import generate_temp_path, save_result


def wrap_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each work order entry to the JSON envelope that would be landed."""
    return wrap(ParquetFolder(spark, data_dir)["work_order_entries"])


def write_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the entry lines to Parquet as JSON envelopes, bypassing the catalog, then read and decode them."""
    lines = ParquetFolder(spark, data_dir)["cell_entries"]
    return unwrap(
        save_result(
            wrap(lines), output or generate_temp_path(spark, "envelopes"), "lines"
        ),
        lines.schema,
    )


def export_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the entry lines as JSON records with string values and read them back."""
    return export_records(
        ParquetFolder(spark, data_dir)["cell_entries"],
        output or generate_temp_path(spark, "export"),
    )
