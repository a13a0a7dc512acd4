"""Mix sources to target weights, with a cap on epochs per source. Uses only built-in Spark functions.

Target sizes are computed by capped water-filling. Each source is repeated for its full epochs, and the remainder of
its target is sampled in seeded hash order. That order is reduced to one hash cutoff per source, so the document text
is never sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ratoon.llm.columns import word_count
from ratoon.operators.joins import join_groups
from ratoon.operators.running import running_total
from ratoon.operators.sizing import broadcast_if_small
from ratoon.workspace import materialize, materialize_with_metrics

# Each source's sizes are aggregated into 2 ** BAND_BITS hash bands, and only the band containing the cutoff is sorted.
BAND_BITS = 12

Weights = Mapping[str | None, float] | DataFrame


def cycled_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("one", lit(1))
    ranked = running_total(
        sources, [], [col("source").asc_nulls_last()], "one", "place"
    )
    weight = lit([float(weight) for weight in cycle])[
        ((col("place") - 1) % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Split ``budget`` by weight, adding a ``target`` column to rows of ``source_size`` and ``weight``.

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed by weight until
    no target exceeds its cap. If every source is capped, the remaining budget is unused. Each iteration collects three
    scalars to the driver.
    """
    capacity = col("source_size") * float(max_epochs)
    weight = col("weight")
    level, prev_capped_count = 0.0, None
    while True:
        is_capped = weight * level >= capacity
        aggs = [
            count_if(is_capped),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ]
        capped_count, capped_size, uncapped_weight = (
            sources.where(weight > 0).agg(*aggs).first()
        )
        if capped_count == prev_capped_count or uncapped_weight is None:
            return sources.withColumn("target", least(weight * level, capacity))
        level = max(level, (budget - capped_size) / uncapped_weight)
        prev_capped_count = capped_count


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float | None = None,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return one row per row of ``docs``, with the number of copies to include in the mix.

    The output columns are ``document`` (the input row as a struct, to avoid name collisions), its ``size`` (word count
    by default), its source's ``source_size`` and ``target``, and ``copies`` (at most ``max_epochs``). ``weights`` is a
    mapping from source to weight, or a DataFrame with ``source`` and ``weight`` columns. ``budget`` defaults to the
    total size of all documents.

    Each source's sample is within half a document of its target, and is independent of row order and partitioning.
    A null source is treated as a regular source. Sources with a missing or non-positive weight get no copies. A null
    size counts as 0. Rows with the same ``doc_id``, source and size are sampled together, as one larger document.
    """
    if max_epochs < 1 or max_epochs != int(max_epochs):
        raise ValueError("max_epochs must be a whole number of at least 1")
    size = coalesce(word_count() if size is None else size, lit(0)).cast("long")
    sized_docs = docs.select(
        struct("*").alias("document"), "source", size.alias("size")
    )
    hashed_docs = sized_docs.withColumn(
        "draw", shiftrightunsigned(xxhash64("document.doc_id", "size", lit(seed)), 1)
    )
    draws, metrics = materialize_with_metrics(
        hashed_docs.drop("document"), "mix_draws", size=F.sum("size")
    )

    source_sizes = draws.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(_with_weights(source_sizes, weights), "mix_sources")
    targets = allocate_budget(
        sources, (metrics["size"] or 0) if budget is None else budget, max_epochs
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    quotas = targets.withColumns(
        {"epochs": epochs, "rest": col("target") - epochs * col("source_size")}
    )
    plan = materialize(
        join_groups(quotas, _sampling_cutoffs(draws, quotas), ["source"], "left"),
        "mix_plan",
    )

    copies = col("epochs") + when(col("draw") < col("cutoff"), 1).otherwise(0)
    return join_groups(hashed_docs, broadcast_if_small(plan), ["source"]).select(
        "document", "size", "source_size", "target", copies.cast("int").alias("copies")
    )


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return the mixed corpus: each row of ``docs``, unchanged, repeated as many times as ``plan_mix`` specifies."""
    plan = plan_mix(docs, weights, **options)
    return plan.select("document", explode(array_repeat(lit(0), "copies"))).select(
        "document.*"
    )


def _with_weights(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    if not isinstance(weights, DataFrame):
        if not weights:
            raise ValueError("no source has a weight")
        rows = [
            struct(lit(name).alias("source"), lit(float(w)).alias("weight"))
            for name, w in weights.items()
        ]
        weights = source_sizes.sparkSession.range(1).select(inline(array(*rows)))
    source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    return join_groups(source_sizes, source_weights, ["source"], "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )


def _sampling_cutoffs(draws: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the hash ``cutoff`` for each source with a partial epoch.

    The cutoff is chosen so that the total size of the rows below it is as close as possible to ``rest``.
    """
    banded = draws.withColumn("band", shiftright("draw", 63 - BAND_BITS))
    band_sizes = banded.groupBy("source", "band").agg(F.sum("size").alias("size"))
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("band")
    ) - col("size")
    cutoff_bands = (
        join_groups(
            band_sizes.withColumn("earlier", preceding_size),
            broadcast_if_small(quotas),
            ["source"],
        )
        .withColumn("missing", col("rest") - col("earlier"))
        .where((col("missing") > 0) & (col("missing") <= col("size")))
        .select("source", "band", "missing")
    )
    midpoint = (
        F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
        - col("size") / 2
    )
    return (
        join_groups(banded, cutoff_bands, ["source", "band"])
        .groupBy("source", "missing", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("taken", midpoint <= col("missing"))
        .groupBy("source")
        .agg(
            coalesce(F.min(when(~col("taken"), col("draw"))), F.max("draw") + 1).alias(
                "cutoff"
            )
        )
    )
