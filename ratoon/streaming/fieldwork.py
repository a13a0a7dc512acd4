"""Incrementally update field work metrics from streams of entries and entry lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from ratoon.farm import areas, dimensions
from ratoon.farm.areas import ORDER_CELL_KEY
from ratoon.functions.amounts import area_sum
from ratoon.functions.dates import day_of, seconds_between
from ratoon.functions.nulls import all_not_null
from ratoon.lake.keyed import KeyedTable
from ratoon.operators.joins import filter_to_key_range
from ratoon.operators.ranking import latest_per_key
from ratoon.sources.tables import Tables
from ratoon.streaming.job import StreamJob
from ratoon.workspace import materialize

# An entry is late if it is closed more than this long after the work was done.
LATE_THRESHOLD_HOURS = 168


class CellCompletion(StreamJob):
    """Maintains the line count, realized area and completion percentage of each planned cell that has been worked."""

    SCHEMA = """
        work_order_id bigint, cell_id bigint, planned_area decimal(18,4), lines bigint,
        realized_area decimal(28,4), comp decimal(28,2)
    """

    def __init__(self, spark: SparkSession, output_dir: str, every: str | None = None):
        super().__init__(spark, output_dir, every)
        self._cells = KeyedTable(
            spark, f"{output_dir}/cells", self.SCHEMA, self._add_up
        )

    def start(self, cell_entries: DataFrame, tables: Tables) -> list[StreamingQuery]:
        """Start the query, reading entries and plans from ``tables``.

        The plan is aggregated once at startup rather than once per micro-batch.
        """
        plan_df = materialize(
            areas.plan_lines(tables).sortWithinPartitions("work_order_id"), "plan_lines"
        )
        order_lookup_df = dimensions.entries(tables).select("entry_id", "work_order_id")

        def upsert(load_id: str, lines_df: DataFrame) -> None:
            agg_exprs = count("*").alias("lines"), area_sum("total_area").alias("area")
            batch_df = materialize(
                lines_df.groupBy(*areas.ENTRY_CELL_KEY).agg(*agg_exprs), "batch_lines"
            )
            totals_df = materialize(
                batch_df.join(
                    filter_to_key_range(order_lookup_df, batch_df, "entry_id"),
                    "entry_id",
                )
                .groupBy(*ORDER_CELL_KEY)
                .agg(
                    F.sum("lines").alias("lines"),
                    area_sum("area").alias("realized_area"),
                ),
                "batch_cells",
            )
            joined_df = totals_df.join(
                filter_to_key_range(plan_df, totals_df, "work_order_id"), ORDER_CELL_KEY
            )
            self._cells.merge(
                load_id, joined_df.withColumn("comp", areas.completion_percent())
            )

        return [
            self._each_batch(
                areas.rename_line_keys(cell_entries).drop("line_id"), upsert
            )
        ]

    def read(self) -> DataFrame:
        return self._cells.read()

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy(*ORDER_CELL_KEY).agg(
            F.max("planned_area").alias("planned_area"),
            F.sum("lines").alias("lines"),
            area_sum("realized_area").alias("realized_area"),
        )
        return totals_df.withColumn("comp", areas.completion_percent())


class DailyArea(StreamJob):
    """Maintains the line count and area worked per day from a stream of entries and a stream of entry lines.

    Either side may arrive first, and the other may be arbitrarily late. A stream-stream join would keep every line
    in state indefinitely and send all lines of a hot entry to one task. Instead, both streams feed one aggregation
    by entry, which keeps a single state row per entry. The days affected by a batch are recomputed from those rows.
    """

    ENTRIES = (
        "day date, entry_id bigint, lines bigint, area decimal(28,4), is_late boolean"
    )
    DAYS = "day date, lines bigint, area decimal(28,4), late_area decimal(28,4)"

    def __init__(self, spark: SparkSession, output_dir: str, every: str | None = None):
        super().__init__(spark, output_dir, every)
        # Lines are append-only, so the version with the highest line count is the latest.
        self._entries = KeyedTable(
            spark,
            f"{output_dir}/entries",
            self.ENTRIES,
            lambda df: latest_per_key(df, ["day", "entry_id"], ["lines"]),
        )
        self._days = KeyedTable(
            spark,
            f"{output_dir}/days",
            self.DAYS,
            lambda df: latest_per_key(df, ["day"], ["lines"]),
        )

    def start(
        self, entries: DataFrame, cell_entries: DataFrame
    ) -> list[StreamingQuery]:
        delay_seconds = seconds_between(col("execution_date"), col("closing_date"))
        headers_df = entries.select(
            col("id").alias("entry_id"),
            day_of("execution_date").alias("day"),
            (delay_seconds > LATE_THRESHOLD_HOURS * 3600).alias("is_late"),
        )
        lines_df = (
            areas.rename_line_keys(cell_entries)
            .where(all_not_null("entry_id"))
            .drop("cell_id")
        )
        matched_df = (
            headers_df.unionByName(lines_df, allowMissingColumns=True)
            .groupBy("entry_id")
            .agg(
                F.max("day").alias("day"),
                F.max("is_late").alias("is_late"),
                count("line_id").alias("lines"),
                area_sum("total_area").alias("area"),
            )
            .where(col("day").isNotNull() & (col("lines") > 0))
        )
        return [self._each_batch(matched_df, self._total_touched_days, mode="update")]

    def read(self) -> DataFrame:
        return self._days.read()

    def _total_touched_days(self, load_id: str, changed_entries: DataFrame) -> None:
        self._entries.merge(load_id, changed_entries)
        # The distinct days are few enough to collect, and a literal list lets the scan skip the other days.
        affected_days = [
            row.day for row in changed_entries.select("day").distinct().collect()
        ]
        totals_df = (
            self._entries.read()
            .where(col("day").isin(affected_days))
            .groupBy("day")
            .agg(
                F.sum("lines").alias("lines"),
                area_sum("area").alias("area"),
                area_sum(when(col("is_late"), col("area"))).alias("late_area"),
            )
        )
        self._days.merge(load_id, totals_df)
