"""Chosen-path search for similar sets (Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join").

Buckets are split recursively on a MinHash token sampled from each set. Two sets sample the same token with probability
equal to their Jaccard similarity, and each bucket is split 1 / threshold times on average. A pair at the threshold is
therefore expected to share one path at every depth, while less similar pairs are separated. Small buckets are compared
by brute force on their sketches. Independent runs are repeated until the target recall is reached.

Buckets that are too large for one task are split with DataFrame operations; the remaining recursion runs within tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    substring,
    transform,
    xxhash64,
)

from ratoon.llm.ragged import (
    Ragged,
    group_indices,
    hash_windows,
    hash_words,
    map_texts,
    hash_multipliers,
    iter_sorted_groups,
)
from ratoon.operators.joins import join_groups
from ratoon.workspace import materialize_with_metrics

# Number of MinHash tokens per sketch, each truncated to one byte.
SKETCH_TOKENS = 128
MAX_DEPTH = 12


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity, recall and task sizing settings for chosen-path search.

    ``recall`` applies to the worst case: a pair exactly at the threshold whose buckets are split to the maximum depth.
    The size limits only control how work is divided. Buckets of up to ``small_bucket`` sets are brute-forced, buckets
    of up to ``task_bucket`` sets are processed in one task, and exact comparison runs on slices of ``slice_bytes``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99
    small_bucket: int = 128
    task_bucket: int = 10_000
    slice_bytes: int = 4 << 20
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold must lie in (0, 1], recall in (0, 1), and a shingle needs a word"
            )

    def runs(self) -> int:
        """Return the number of runs needed to reach the target recall for a pair exactly at the threshold."""
        min_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        survival_prob = 1.0
        for _ in range(MAX_DEPTH):
            miss_prob = 1 - self.threshold * survival_prob
            survival_prob = 1 - miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * miss_prob
            )
        num_runs = 1
        while (1 - survival_prob) ** num_runs + self._sketch_loss() > 1 - self.recall:
            num_runs += 1
        return num_runs

    def min_agreement(self) -> int:
        """Return how many sketch tokens must match, chosen so that false negatives at the threshold are negligible."""
        p, n = self.threshold, SKETCH_TOKENS
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(prob <= self._sketch_loss() for prob in cdf)

    def shingles(self, texts: list[bytes]) -> Ragged:
        return hash_windows(hash_words(texts), self.shingle_words, whole_if_short=True)

    def sample_tokens(self, text: Column | str) -> Column:
        """Return a struct of the text's ``roots`` (the first-level bucket keys for all runs) and its ``sketch``."""
        return map_texts(
            text, self._sample_tokens, "struct<roots: array<long>, sketch: binary>"
        )

    def _sample_tokens(self, texts: list[bytes]) -> pa.StructArray:
        shingles = self.shingles(texts)
        starts = shingles.starts()
        low_bits = shingles.values.astype(np.uint32)
        multipliers = hash_multipliers(
            SKETCH_TOKENS + math.ceil(self.runs() / self.threshold), self.seed
        )
        minhashes = [
            np.minimum.reduceat(low_bits * m, starts)
            for m in multipliers[:SKETCH_TOKENS].astype(np.uint32)
        ]
        roots = np.stack(
            [
                np.minimum.reduceat(shingles.values * m, starts)
                for m in multipliers[SKETCH_TOKENS:]
            ],
            axis=1,
        )
        sketches = pa.array(
            [row.tobytes() for row in np.stack(minhashes, axis=1).astype(np.uint8)],
            pa.binary(),
        )
        roots_per_text = Ragged(
            roots.view(np.int64).ravel(), np.full(len(texts), roots.shape[1])
        )
        return pa.StructArray.from_arrays(
            [roots_per_text.to_arrow(), sketches], ["roots", "sketch"]
        )

    def _sketch_loss(self) -> float:
        return (1 - self.recall) / 1000


def candidate_edges(sets_df: DataFrame, search: ChosenPathConfig) -> DataFrame:
    """Return edges connecting potentially similar sets, given rows of ``node``, ``roots`` and ``sketch``.

    Each bucket emits a spanning forest of its candidates rather than all pairs, so it has fewer edges than members.
    """
    paths_df = sets_df.select("node", explode("roots").alias("path"))
    is_oversized = col("members") > search.task_bucket
    edge_dfs = []
    for depth in range(1, MAX_DEPTH + 1):
        sizes_df = paths_df.groupBy("path").agg(
            count("*").alias("members"), F.min("node").alias("leader")
        )
        collisions_df = join_groups(
            paths_df, sizes_df.where(col("members") > 1), ["path"]
        )
        sketches_df = collisions_df.join(sets_df.select("node", "sketch"), "node")
        buckets_df, metrics = materialize_with_metrics(
            sketches_df, "path_buckets", crowded=count_if(is_oversized)
        )
        task_buckets_df = (
            buckets_df.where(~is_oversized)
            .select("path", "node", "sketch")
            .repartition("path")
        )
        search_fn = partial(_search_buckets, search, depth)
        edge_dfs.append(
            task_buckets_df.sortWithinPartitions("path", "node").mapInArrow(
                search_fn, "node long, leader long"
            )
        )
        if not metrics["crowded"]:
            break
        paths_df = _split_buckets(buckets_df.where(is_oversized), search)
    else:
        edge_dfs.append(buckets_df.where(is_oversized).select("node", "leader"))
    return reduce(DataFrame.union, edge_dfs)


def component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _split_buckets(members_df: DataFrame, search: ChosenPathConfig) -> DataFrame:
    """Split buckets of any size by one level. The path hash determines which sketch tokens to split on."""
    uniform = shiftrightunsigned(xxhash64("path"), 11) / 2.0**53
    branches = sequence(lit(1), floor(uniform + 1 / search.threshold))
    branches_df = members_df.withColumn(
        "branch", explode(transform(branches, lambda n: xxhash64("path", n)))
    )
    token = substring("sketch", pmod("branch", lit(SKETCH_TOKENS)).cast("int") + 1, 1)
    return branches_df.select("node", xxhash64("branch", token).alias("path"))


def _search_buckets(
    search: ChosenPathConfig, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    min_agreement = search.min_agreement()

    def search_bucket(
        path: int, nodes: np.ndarray, sketches: np.ndarray, depth: int
    ) -> Iterator[np.ndarray]:
        if len(nodes) <= search.small_bucket:
            agreement = (sketches[:, None] == sketches).sum(axis=2, dtype=np.uint8)
            yield np.stack([nodes, nodes[component_roots(agreement >= min_agreement)]])
        elif depth == MAX_DEPTH:
            yield np.stack([nodes, np.full_like(nodes, nodes[0])])
        else:
            rng = np.random.default_rng(path % 2**64)
            for token_idx in rng.integers(
                SKETCH_TOKENS, size=int(rng.random() + 1 / search.threshold)
            ):
                for indices in group_indices(sketches[:, token_idx]).values():
                    if len(indices) > 1:
                        yield from search_bucket(
                            int(rng.integers(2**63)),
                            nodes[indices],
                            sketches[indices],
                            depth + 1,
                        )

    def iter_forests() -> Iterator[np.ndarray]:
        for (path,), (nodes, sketches) in iter_sorted_groups(batches, 1):
            sketch_matrix = np.frombuffer(b"".join(sketches), np.uint8).reshape(
                -1, SKETCH_TOKENS
            )
            yield from search_bucket(path, np.array(nodes), sketch_matrix, depth)

    forests = iter_forests()
    while chunk := list(islice(forests, 1000)):
        nodes, roots = np.concatenate(chunk, axis=1)
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "leader": roots[nodes != roots]}
        )
