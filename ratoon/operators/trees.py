"""Traverse ``(id, parent_id)`` hierarchies of any depth, including those with cycles.

Both operators use pointer jumping, which doubles the distance covered in each iteration, so they need
O(log depth) iterations and keep at most one row per node. ``parent_id`` must be null or reference an existing node.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, least, when

from ratoon.functions.amounts import zero_if_null
from ratoon.operators.joins import join_groups
from ratoon.workspace import materialize, materialize_with_metrics


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return the root (``top_id``) and the distance to it (``depth``) for each ``id``.

    Both are null for a node that is in a cycle or descends from one.
    """
    is_root = col("parent_id").isNull()
    paths = nodes.select(
        "id",
        coalesce("parent_id", "id").alias("at"),
        (~is_root).cast("bigint").alias("steps"),
        is_root.alias("ended"),
    )
    resolved, prev_active_count = paths.limit(0), None
    while True:
        paths, metrics = materialize_with_metrics(
            paths, "tree_walk", walking=count_if(~col("ended"))
        )
        all_paths = resolved.union(paths)
        # An acyclic path has a node at every depth, so if an iteration resolves nothing, the rest lead to cycles.
        if metrics["walking"] in (0, prev_active_count):
            break
        resolved = all_paths.where("ended")
        prev_active_count = metrics["walking"]
        paths = (
            paths.where(~col("ended"))
            .join(all_paths.toDF("at", "next_at", "next_steps", "next_ended"), "at")
            .select("id", "next_at", col("steps") + col("next_steps"), "next_ended")
            .toDF(*paths.columns)
        )
    return all_paths.select(
        "id",
        when(col("ended"), col("at")).alias("top_id"),
        when(col("ended"), col("steps")).cast("int").alias("depth"),
    )


def subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """For each ``id``, sum each non-null measure over the node and all its descendants, counting every node once."""
    nodes = materialize(nodes.select("id", "parent_id", *measures), "tree_nodes")
    converged = _propagate_until_converged(nodes, measures)
    # Sums propagated around a cycle count nodes more than once. All members of a cycle share the same correct
    # total: the sum over every node whose final pointer is in that cycle.
    cycles = converged.where("reached").select(
        col("id").alias("at"), col("least").alias("cycle")
    )
    cycle_totals = (
        nodes.join(converged.select("id", "at").join(cycles, "at"), "id")
        .groupBy("cycle")
        .agg(*(F.sum(name).alias(f"cycle_{name}") for name in measures))
    )
    cycle_members = cycles.withColumnRenamed("at", "id")
    return converged.join(
        join_groups(cycle_members, cycle_totals, ["cycle"]), "id", "left"
    ).select(
        "id",
        *(
            coalesce(f"cycle_{name}", name)
            .cast(nodes.schema[name].dataType)
            .alias(name)
            for name in measures
        ),
    )


def _propagate_until_converged(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Repeat pointer jumping until only cycle nodes are ``reached``, each with its cycle's minimum id in ``least``."""
    state = nodes.select(
        "id", col("parent_id").alias("at"), col("id").alias("least"), *measures
    )
    prev_reached_count = None
    while True:
        state, metrics = materialize_with_metrics(
            _pointer_jump_step(state, measures),
            "tree_totals",
            reached=count_if("reached"),
            relabelled=count_if(col("reached") & col("relabelled")),
        )
        if metrics["reached"] in (0, prev_reached_count) and not metrics["relabelled"]:
            return state
        prev_reached_count = metrics["reached"]


def _pointer_jump_step(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add each node's sums to the ancestor referenced by ``at``, then double the pointer's distance."""
    active = state.where(col("at").isNotNull())
    finished = state.where(col("at").isNull())
    incoming_sums = active.groupBy(col("at").alias("id")).agg(
        count("*").alias("senders"),
        *(F.sum(name).alias(f"pushed_{name}") for name in measures),
    )
    next_pointers = state.select("id", "at", "least").toDF(
        "at", "next_at", "next_least"
    )
    return (
        active.join(next_pointers, "at")
        .unionByName(finished, allowMissingColumns=True)
        .join(incoming_sums, "id", "left")
        .select(
            "id",
            col("next_at").alias("at"),
            least("least", "next_least").alias("least"),
            (col("next_least") < col("least")).alias("relabelled"),
            col("senders").isNotNull().alias("reached"),
            *(
                (col(name) + zero_if_null(f"pushed_{name}"))
                .cast(state.schema[name].dataType)
                .alias(name)
                for name in measures
            ),
        )
    )
