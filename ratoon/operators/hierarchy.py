"""Flatten a fixed number of levels of an ``(id, parent_id)`` table into columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def with_ancestors(
    nodes: DataFrame, parents: DataFrame, levels: Sequence[str], *, required: bool
) -> DataFrame:
    """Replace ``parent_id`` with the columns of the node's ancestors in ``parents``, nearest first.

    Ancestor columns are named ``<level>_<column>``. If an ancestor is missing, the node is dropped when
    ``required`` is true, and otherwise gets nulls for that level and above. Flatten the dimension before
    joining it to the fact table, so the facts are shuffled once instead of once per level.
    """
    parent_key = "parent_id"
    for level in levels:
        ancestors = parents.toDF(*(f"{level}_{name}" for name in parents.columns))
        join_condition = col(parent_key) == col(f"{level}_id")
        nodes = nodes.join(
            ancestors, join_condition, "inner" if required else "left"
        ).drop(parent_key)
        parent_key = f"{level}_parent_id"
    return nodes.drop(parent_key)
