"""Streaming ingestion of entries and HTTP responses into landing tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, floor, when
from pyspark.sql.streaming import StreamingQuery

from ratoon.feeds.capture import rejection_reason
from ratoon.functions.dates import local_day, month_of
from ratoon.functions.xml import xml_as_json
from ratoon.lake.envelope import JSON_FIELD, wrap
from ratoon.streaming.job import StreamJob

RESPONSES_PER_FILE = 100_000


class EntryLanding(StreamJob):
    """Lands field entries as JSON, partitioned by closing month. Entries without one go to a separate table."""

    def start(self, entries: DataFrame) -> list[StreamingQuery]:
        envelopes_df = wrap(entries, extract_date=month_of("closing_date"))
        has_date = col("extract_date").isNotNull()
        return [
            self._append_files(envelopes_df.where(has_date), "landed", "extract_date"),
            self._append_files(
                envelopes_df.where(~has_date).select(JSON_FIELD), "undated"
            ),
        ]

    def landed(self) -> DataFrame:
        return self._read_files("landed", "json_field string, extract_date date")

    def undated(self) -> DataFrame:
        return self._read_files("undated", "json_field string")


class ResponseLanding(StreamJob):
    """Lands deduplicated responses by feed and local date, converting XML to JSON and quarantining invalid rows.

    The deduplication state holds only request IDs and never expires, so duplicates are dropped however late they
    arrive. Valid and quarantined rows go to one table in a single pass; quarantined rows have a ``reason`` and
    keep their raw ``body``.
    """

    def start(self, exchanges: DataFrame) -> list[StreamingQuery]:
        is_xml = col("body_format") == "xml"
        validated_df = (
            exchanges.withColumn("extract_date", local_day(col("fetched_at")))
            .select("request_id", "feed", "extract_date", "body_format", "body")
            .dropDuplicates(["request_id"])
            .withColumn(
                JSON_FIELD,
                when(is_xml, xml_as_json(when(is_xml, col("body")))).otherwise(
                    col("body")
                ),
            )
            .withColumn("reason", rejection_reason(col(JSON_FIELD).isNull()))
            .withColumn("body", when(col("reason").isNotNull(), col("body")))
            .drop("body_format")
        )
        # Repartition to avoid a small file from every task. ID ranges split large partitions across tasks.
        partition_cols = ("feed", "extract_date")
        id_range = floor(col("request_id") / RESPONSES_PER_FILE)
        return [
            self._append_files(
                validated_df.repartition(*partition_cols, id_range),
                "responses",
                *partition_cols,
            )
        ]

    def landed(self) -> DataFrame:
        return (
            self._judged()
            .where(col("reason").isNull())
            .select("request_id", JSON_FIELD, "feed", "extract_date")
        )

    def quarantine(self) -> DataFrame:
        rejected_df = self._judged().where(col("reason").isNotNull())
        return rejected_df.select(
            "request_id", "feed", "extract_date", "body", "reason"
        )

    def counts(self) -> DataFrame:
        """Count the landed and quarantined responses per feed and day."""
        grouped = self._judged().groupBy("feed", "extract_date")
        return grouped.agg(
            count_if(col("reason").isNull()).alias("landed"),
            count("reason").alias("quarantined"),
        )

    def _judged(self) -> DataFrame:
        schema = "request_id bigint, body string, json_field string, reason string, feed string, extract_date date"
        # Empty partition values are read back as null. The source feed is never null, so restore the empty string.
        return self._read_files("responses", schema).fillna({"feed": ""})
