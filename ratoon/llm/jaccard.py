"""Deduplicate a corpus with a Jaccard similarity self-join on word shingles, keeping one document per cluster.

Exact duplicates are collapsed first. Chosen-path search groups the distinct texts into connected components of
candidate matches, which are then verified by exact comparison of the full texts. Tasks return match counts and
spanning edges rather than all pairs, so the output stays linear in the size of a duplicate cluster.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from ratoon.llm.chosen_path import ChosenPathConfig, candidate_edges, component_roots
from ratoon.llm.columns import text_or_empty
from ratoon.llm.ragged import (
    Ragged,
    factorize,
    map_texts,
    run_starts,
    iter_sorted_groups,
)
from ratoon.operators.components import connected_components
from ratoon.operators.joins import join_groups
from ratoon.operators.sizing import broadcast_if_small
from ratoon.workspace import materialize, materialize_with_metrics

# Minimum text size assumed when sizing slices, which also bounds the number of pairs per task.
MIN_TEXT_BYTES = 4 << 10
_SHINGLES_PER_PRODUCT = 4096


def cluster_near_duplicates(
    docs_df: DataFrame, search: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for every row. Other columns are ignored.

    Two rows match if the Jaccard similarity of their shingle sets is at least the threshold. A cluster is a connected
    component of matching rows, ``class_id`` is its smallest id, and ``n_links`` counts a row's direct matches. There
    are no false positives, and each match is found with probability at least ``search.recall``.

    A text shorter than the shingle size is a single shingle, so all null and empty texts form one cluster. Duplicate
    rows match each other. A null id is passed through, and is used as ``class_id`` only if the cluster has no other id.
    """
    digests_df = docs_df.select("doc_id", _text_digest().alias("digest"))
    return digests_df.join(
        broadcast_if_small(_clusters_by_digest(docs_df, search)), "digest", "left"
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, search: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep exactly one row with the smallest id per ``cluster_near_duplicates`` cluster, preserving all columns."""
    digests_df = docs_df.select(
        struct("*").alias("document"), _text_digest().alias("digest")
    )
    clustered_df = digests_df.join(
        broadcast_if_small(_clusters_by_digest(docs_df, search)), "digest", "left"
    )
    singletons_df = clustered_df.where(col("class_size").isNull())
    representatives_df = clustered_df.where(
        col("leads") & col("document.doc_id").eqNullSafe(col("class_id"))
    )
    return singletons_df.union(representatives_df.dropDuplicates(["digest"])).select(
        "document.*"
    )


def _text_digest() -> Column:
    return unhex(left(sha2(text_or_empty(), 256), lit(32)))


def _clusters_by_digest(docs_df: DataFrame, search: ChosenPathConfig) -> DataFrame:
    """Return the cluster, match count and representative flag (``leads``) for each text ``digest`` with a match."""
    distinct_df = (
        docs_df.select(
            "doc_id",
            _text_digest().alias("digest"),
            search.sample_tokens("text").alias("sampled"),
            "text",
        )
        .groupBy(
            "digest", greatest(octet_length("text"), lit(MIN_TEXT_BYTES)).alias("bytes")
        )
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            first("sampled").alias("sampled"),
        )
        .select(
            monotonically_increasing_id().alias("node"),
            "digest",
            "first_id",
            "copies",
            "bytes",
            "sampled.*",
        )
    )
    texts_df = materialize(distinct_df, "distinct_texts")
    links_df = _verify_candidates(
        docs_df,
        texts_df,
        connected_components(candidate_edges(texts_df, search)),
        search,
    )

    n_links = coalesce("links", lit(0)) + col("copies") - 1
    matched_df = materialize(
        texts_df.join(links_df, "node", "left")
        .where(n_links > 0)
        .select(
            "digest",
            "first_id",
            "copies",
            n_links.alias("n_links"),
            coalesce("leader", "node").alias("leader"),
        ),
        "linked_texts",
    )
    representative = F.min(struct(col("first_id").isNull(), "first_id", "digest"))
    clusters_df = matched_df.groupBy("leader").agg(
        representative.alias("first"), F.sum("copies").alias("class_size")
    )
    is_representative = col("first.digest") == col("digest")
    return materialize(
        join_groups(matched_df, broadcast_if_small(clusters_df), ["leader"]).select(
            "digest",
            col("first.first_id").alias("class_id"),
            "class_size",
            "n_links",
            is_representative.alias("leads"),
        ),
        "text_classes",
    )


def _verify_candidates(
    docs_df: DataFrame,
    texts_df: DataFrame,
    components_df: DataFrame,
    search: ChosenPathConfig,
) -> DataFrame:
    """Return each candidate node's cluster root (``leader``) and match count (``links``), excluding identical texts."""
    pivots_df = components_df.select("component", "component").distinct()
    membership_df = broadcast_if_small(
        components_df.union(pivots_df).toDF("node", "pivot")
    )
    candidates_df = texts_df.select("node", "digest", "copies", "bytes").join(
        membership_df, "node"
    )
    sizes_df = candidates_df.groupBy("pivot").agg(
        (F.sum("bytes") > search.slice_bytes).alias("large")
    )
    candidates_df, metrics = materialize_with_metrics(
        join_groups(candidates_df, sizes_df, ["pivot"]),
        "neighbours",
        large=count_if("large"),
    )
    candidate_docs_df = docs_df.select(
        _text_digest().alias("digest"), text_or_empty().alias("text")
    ).join(broadcast_if_small(candidates_df), "digest")
    members_df = candidate_docs_df.dropDuplicates(["node"])

    single_slice_df = members_df.where(~col("large")).withColumns(
        dict.fromkeys(["slice", "other_slice"], lit(0))
    )
    links_df = _compare_slices(single_slice_df, search)
    return (
        links_df.unionByName(
            _verify_large_components(members_df.where("large"), search)
        )
        if metrics["large"]
        else links_df
    )


def _verify_large_components(
    members_df: DataFrame, search: ChosenPathConfig
) -> DataFrame:
    """Verify candidates in components that are too large for a single task.

    Jaccard distance satisfies the triangle inequality, so all texts within half the maximum distance of the pivot (the
    core) match each other without comparison. Only non-core texts are compared against all members, slice by slice.
    """
    members_df = materialize(members_df, "large_neighbourhoods")

    def compute_shingles(texts: list[bytes]) -> pa.Array:
        shingles = search.shingles(texts)
        return Ragged(shingles.values.view(np.int64), shingles.sizes).to_arrow()

    pivots_df = members_df.where(col("node") == col("pivot")).select(
        "pivot", col("text").alias("pivot_text")
    )
    text_shingles, pivot_shingles = (
        map_texts(text, compute_shingles, "array<long>")
        for text in ("text", "pivot_text")
    )
    core_threshold = (1 + _threshold_fraction(search)) / 2
    intersection_size, union_size = (
        size(set_op(text_shingles, pivot_shingles)).cast("long")
        for set_op in (array_intersect, array_union)
    )
    meets_core_threshold = (
        intersection_size * core_threshold.denominator
        >= union_size * core_threshold.numerator
    )
    with_pivot_df = join_groups(members_df, broadcast_if_small(pivots_df), ["pivot"])
    flagged_df = materialize(
        with_pivot_df.withColumn("in_core", meets_core_threshold).drop("pivot_text"),
        "neighbourhood_cores",
    )

    def sum_where(column: str, core: bool) -> Column:
        return F.sum(when(col("in_core") == core, col(column)).otherwise(0))

    stats_df = flagged_df.groupBy("pivot").agg(
        sum_where("copies", core=True).alias("core_copies"),
        ceil(sum_where("bytes", core=True) / search.slice_bytes).alias("core_slices"),
        ceil(sum_where("bytes", core=False) / search.slice_bytes).alias("outer_slices"),
    )
    # Core slices are numbered down from -1 and non-core slices up from 0.
    in_core = col("in_core")
    core_slices = col("core_slices")
    outer_slices = col("outer_slices")
    slice_id = when(in_core, -1 - pmod(xxhash64("node"), core_slices)).otherwise(
        pmod(xxhash64("node"), outer_slices)
    )
    sliced_df = join_groups(
        flagged_df, broadcast_if_small(stats_df), ["pivot"]
    ).withColumn("slice", slice_id)
    other_slice_id = explode(
        sequence(when(in_core, 0).otherwise(-core_slices), outer_slices - 1)
    )
    verified_links_df = _compare_slices(
        sliced_df.where(outer_slices > 0).withColumn("other_slice", other_slice_id),
        search,
    )
    core_links_df = sliced_df.where(in_core).select(
        "node", "pivot", col("core_copies") - col("copies")
    )

    partial_links_df = materialize(
        verified_links_df.union(core_links_df), "link_shares"
    )
    counts_df = partial_links_df.groupBy("node").agg(F.sum("links").alias("links"))
    clustered_df = counts_df.join(
        connected_components(partial_links_df.select("node", "leader")), "node", "left"
    )
    return clustered_df.select(
        "node", coalesce("component", "node").alias("leader"), "links"
    )


def _compare_slices(members_df: DataFrame, search: ChosenPathConfig) -> DataFrame:
    """Compare each ``slice`` of a component with its ``other_slice``, returning one row per member and slice pair."""
    slice_pair_keys = [
        "pivot",
        least("slice", "other_slice").alias("low"),
        greatest("slice", "other_slice").alias("high"),
    ]
    # Slice pairs are small but compute-heavy, so set an explicit partition count to prevent AQE coalescing.
    num_partitions = int(
        members_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        members_df.select(
            *slice_pair_keys, "slice", "node", "copies", col("text").cast("binary")
        )
        .repartition(num_partitions, "pivot", "low", "high")
        .sortWithinPartitions("pivot", "low", "high", "node")
        .mapInArrow(
            partial(_compare_batches, search), "node long, leader long, links long"
        )
    )


def _compare_batches(
    search: ChosenPathConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    threshold = _threshold_fraction(search)

    def compare_slice_pairs() -> Iterator[np.ndarray]:
        for (_, low, high), (*numeric_cols, texts) in iter_sorted_groups(batches, 3):
            slices, nodes, copies = np.array(numeric_cols)
            overlap = _intersection_sizes(search.shingles(texts))
            sizes = overlap.diagonal()
            adjacency = (
                overlap * threshold.denominator
                >= (sizes[:, None] + sizes - overlap) * threshold.numerator
            )
            group_ids = nodes if low == high else slices
            adjacency &= group_ids[:, None] != group_ids
            yield np.stack(
                [nodes, nodes[component_roots(adjacency)], adjacency @ copies]
            )

    results = compare_slice_pairs()
    while chunk := list(islice(results, 1000)):
        yield pa.record_batch(
            list(np.concatenate(chunk, axis=1)), names=["node", "leader", "links"]
        )


def _intersection_sizes(sets: Ragged) -> np.ndarray:
    """Compute pairwise intersection sizes using matrix products over the distinct values found in multiple sets."""
    num_sets = len(sets.sizes)
    value_set_keys = np.sort(
        factorize(sets.values)[1].astype(np.int64) * num_sets + sets.owners()
    )
    value_ids, set_ids = np.divmod(value_set_keys[run_starts(value_set_keys)], num_sets)
    is_shared = np.bincount(value_ids)[value_ids] > 1
    overlap = np.diag(np.bincount(set_ids[~is_shared], minlength=num_sets))
    block_ids, column_indices = np.divmod(
        np.cumsum(run_starts(value_ids[is_shared])) - 1, _SHINGLES_PER_PRODUCT
    )
    block_starts = np.flatnonzero(run_starts(block_ids))
    for rows, cols in zip(
        np.split(set_ids[is_shared], block_starts)[1:],
        np.split(column_indices, block_starts)[1:],
    ):
        incidence = np.zeros((num_sets, cols[-1] + 1), np.float32)
        incidence[rows, cols] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap


def _threshold_fraction(search: ChosenPathConfig) -> Fraction:
    """Return the threshold as an integer ratio, so that rounding cannot exclude a pair exactly at the threshold."""
    return Fraction(search.threshold).limit_denominator(1_000_000)
