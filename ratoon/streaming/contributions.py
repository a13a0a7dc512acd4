"""Maintain running totals owed per period and insurance scheme from a stream of contribution details."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from ratoon.functions.amounts import money_sum
from ratoon.lake.keyed import KeyedTable
from ratoon.payroll.contributions import PAYER_AMOUNTS, filed_details
from ratoon.sources.tables import Tables
from ratoon.streaming.job import StreamJob

TOTALS_SCHEMA = "periode string, scheme string, details bigint, company_total decimal(28,2), employee_total decimal(28,2)"


class ContributionTotals(StreamJob):
    """Aggregates contributions by period and scheme in complete output mode.

    The state is only six rows per period, so rewriting all totals in every micro-batch is cheap.
    """

    def __init__(self, spark: SparkSession, job_dir: str, every: str | None = None):
        super().__init__(spark, job_dir, every)
        self._totals = KeyedTable(
            spark, f"{job_dir}/totals", TOTALS_SCHEMA, lambda df: df
        )

    def start(self, details_df: DataFrame, tables: Tables) -> list[StreamingQuery]:
        totals_df = (
            filed_details(details_df, tables)
            .groupBy("periode", "scheme")
            .agg(
                count("*").alias("details"),
                *(
                    money_sum(amount).alias(f"{payer}_total")
                    for payer, amount in PAYER_AMOUNTS.items()
                ),
            )
        )
        return [self._each_batch(totals_df, self._totals.replace, mode="complete")]

    def read(self) -> DataFrame:
        return self._totals.read()
