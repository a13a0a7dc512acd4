"""Weighbridge tickets parsed from XML responses. A ticket may be resent with corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    posexplode_outer,
    when,
)

from ratoon.farm import areas, dimensions
from ratoon.feeds.capture import rejection_reason
from ratoon.feeds.exchanges import get_successful_calls
from ratoon.functions.amounts import area_sum, zero_if_null, rounded_ratio
from ratoon.functions.dates import month_of
from ratoon.functions.text import read_digits, parse_timestamp
from ratoon.functions.xml import extract_xml_records
from ratoon.lake.quarantine import QuarantineSplit, write_with_quarantine
from ratoon.operators.ranking import latest_per_key
from ratoon.sources.tables import Tables
from ratoon.workspace import save_result

FEED = "weighbridge"


def parse_ticket_elements(exchanges: DataFrame) -> DataFrame:
    """Return one row per ticket element (with string fields) or malformed body. Invalid rows have a ``reason``."""
    is_malformed = col("tickets").isNull()
    return (
        get_successful_calls(exchanges, FEED)
        .withColumn(
            "tickets",
            extract_xml_records(
                col("body"), "ticket", ["no"], ["cell", "weighed", "net"]
            ),
        )
        .where(~array_size("tickets").eqNullSafe(0))
        .select(
            "request_id",
            "fetched_at",
            rejection_reason(is_malformed).alias("reason"),
            when(is_malformed, col("body")).alias("body"),
            posexplode_outer("tickets").alias("place", "ticket"),
        )
        .withColumn(
            "reason",
            coalesce("reason", when(col("ticket.no").isNull(), "no_ticket_number")),
        )
    )


def get_latest_tickets(elements: DataFrame) -> DataFrame:
    """Cast the ticket fields and return the latest record per ticket number, with a count of its ``versions``."""
    typed_tickets = elements.select(
        col("ticket.no").alias("ticket_no"),
        read_digits(col("ticket.cell")).alias("cell_id"),
        parse_timestamp(col("ticket.weighed"), millis=False).alias("weighed_at"),
        read_digits(col("ticket.net")).alias("net_kg"),
        "request_id",
        "fetched_at",
        "place",
    )
    latest_tickets = latest_per_key(
        typed_tickets,
        ["ticket_no"],
        ["fetched_at", "request_id", "place"],
        versions=count("*"),
    )
    return latest_tickets.drop("fetched_at", "place")


def write_tickets(exchanges: DataFrame, output: str) -> QuarantineSplit:
    """Write the typed tickets table, and quarantine malformed bodies and tickets without a number."""
    valid_tickets, quarantine = write_with_quarantine(
        parse_ticket_elements(exchanges), output, "elements"
    )
    return QuarantineSplit(
        save_result(get_latest_tickets(valid_tickets), output, "tickets"), quarantine
    )


def compute_cane_yield(
    tickets: DataFrame, tables: Tables, harvest_type_id: int
) -> DataFrame:
    """Compute cane weight, area recorded on harvest orders, and tonnes per hectare, by farm and month.

    Tickets and entry lines with no location or date are kept under a null farm or month, so both totals reconcile.
    """
    ticket_weights = tickets.select(
        "cell_id", month_of("weighed_at").alias("month"), "ticket_no", "net_kg"
    )
    harvested_areas = (
        areas.get_entry_lines(tables, "type_work_order_id")
        .where(col("type_work_order_id") == harvest_type_id)
        .select("cell_id", month_of("execution_date").alias("month"), "total_area")
    )
    return (
        ticket_weights.unionByName(harvested_areas, allowMissingColumns=True)
        .groupBy("cell_id", "month")
        .agg(
            count("ticket_no").alias("tickets"),
            F.sum("net_kg").alias("kg"),
            F.sum("total_area").alias("area"),
        )
        .join(
            dimensions.get_cell_locations(tables, "farm", required=True),
            "cell_id",
            "left",
        )
        .groupBy("farm_id", "farm", "month")
        .agg(
            F.sum("tickets").alias("tickets"),
            (zero_if_null(F.sum("kg")).cast("decimal(20,0)") / 1000)
            .cast("decimal(28,3)")
            .alias("tonnes"),
            area_sum("area").alias("harvested_area"),
        )
        .withColumn(
            "tonnes_per_hectare", rounded_ratio(col("tonnes"), col("harvested_area"), 2)
        )
    )
