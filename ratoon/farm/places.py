"""Full-depth queries on the location hierarchy. The reports only traverse three or four ancestor levels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from ratoon.farm import areas, dimensions
from ratoon.functions.amounts import AREA_TOTAL_TYPE, zero_if_null
from ratoon.operators.trees import subtree_totals, find_roots
from ratoon.sources.tables import Tables


def location_ancestry(tables: Tables) -> DataFrame:
    """Classify each location's ancestor path as ``rooted``, ``dangling`` (invalid parent reference) or ``cyclic``."""
    locations = tables["locations"]
    roots = locations.where(col("parent_id").isNull()).select(
        col("id").alias("root_id")
    )
    state = (
        when(col("top_id").isNull(), "cyclic")
        .when(col("root_id").isNull(), "dangling")
        .otherwise("rooted")
    )
    return (
        find_roots(_get_valid_parent_links(locations, tables))
        .join(roots, col("top_id") == col("root_id"), "left")
        .select("id", state.alias("state"), "top_id", "depth")
    )


def location_subtree_area(tables: Tables) -> DataFrame:
    """Aggregate farmed cell count, worked cell count and worked area over each layer's subtree."""
    worked_areas = (
        areas.lines(tables)
        .groupBy("cell_id")
        .agg(zero_if_null(F.sum("total_area")).alias("area"))
    )
    child_totals = (
        dimensions.get_farmed_cells(tables)
        .join(worked_areas, "cell_id", "left")
        .groupBy(col("parent_id").alias("id"))
        .agg(
            count("*").alias("cells"),
            count("area").alias("worked_cells"),
            F.sum("area").alias("area"),
        )
    )
    measures = ["cells", "worked_cells", "area"]
    nodes = (
        _get_valid_parent_links(dimensions.layers(tables), tables)
        .join(child_totals, "id", "left")
        .fillna(0, measures)
    )
    return subtree_totals(nodes, measures).select(
        col("id").alias("layer_id"),
        "cells",
        "worked_cells",
        col("area").cast(AREA_TOTAL_TYPE),
    )


def _get_valid_parent_links(locations: DataFrame, tables: Tables) -> DataFrame:
    """Return ``(id, parent_id)`` pairs, with a null ``parent_id`` if the parent is not a layer."""
    parents = dimensions.layers(tables).select(col("id").alias("layer_id"))
    joined = locations.join(parents, col("parent_id") == col("layer_id"), "left")
    return joined.select("id", col("layer_id").alias("parent_id"))
