"""Tokenize words by joining their substrings to the piece table and running Viterbi over the resulting lattice.

For a unigram model, a path's score is the sum of its log probabilities. BPE has no additive score, but can also be
solved as a best-path problem. Each piece is always produced by the same final merge of a head and a tail. It forms at
the end of a text if and only if the text before its tail ends in its head and no earlier merge has consumed that head.
``_merge_rules`` numbers the pieces so that this becomes a range check. Viterbi then needs only the last piece of each
best path, and choosing the longest valid edge gives exactly the same ids as the SentencePiece library.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    least,
    length,
    lit,
    reverse,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
    when,
)

from ratoon.llm.columns import optimization_barrier
from ratoon.llm.piece_model import PieceModel

# Every edge row includes its word, so the cost is quadratic in word length.
MAX_WORD_LENGTH = 64

# Candidate substrings are no longer than the longest piece with the same suffix of this many characters.
SUFFIX_LENGTH = 4


def segment_words(words_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add token ``ids`` to distinct rows containing a normalized ``word``.

    Words longer than ``MAX_WORD_LENGTH``, or with an unreachable lattice position, are dropped or get null ``ids``. No
    shuffle is needed if the input is already partitioned by a subset of its columns.
    """
    # Both lookup tables are bounded by the vocabulary size, so they are safe to broadcast.
    pieces_df, suffixes_df = (
        broadcast(words_df.sparkSession.createDataFrame(build(model)))
        for build in (_build_piece_table, _build_suffix_table)
    )
    group_keys = ["word", *words_df.drop("word").columns]
    word_length = length("word")
    end = col("end")
    size = col("size")
    max_piece_length = least(coalesce("longest", lit(SUFFIX_LENGTH - 1)), end)
    edges_df = (
        words_df.where(word_length.between(1, MAX_WORD_LENGTH))
        # Edges are later sorted by word and position, which is cheap if they are generated in that order.
        .sortWithinPartitions(*group_keys)
        .withColumn("end", explode(sequence(lit(1), word_length)))
        .withColumn("front", substring("word", lit(1), end))
        .join(
            suffixes_df,
            substring("front", -SUFFIX_LENGTH, SUFFIX_LENGTH) == col("ending"),
            "left",
        )
        .withColumn("size", explode(sequence(max_piece_length, lit(1))))
        .join(pieces_df, substr("front", end - size + 1) == col("piece"))
    )
    # Build the struct in a separate column so that it uses codegen instead of being interpreted in the aggregate.
    edge_structs_df = edges_df.withColumn(
        "edge",
        optimization_barrier(
            struct("end", (end - size).alias("start"), *pieces_df.drop("piece").columns)
        ),
    )
    lattices_df = edge_structs_df.groupBy(*group_keys).agg(
        sort_array(collect_list("edge")).alias("edges")
    )
    ids = _best_path(
        col("edges"), word_length, _relax_by_merge if model.is_bpe else _relax_by_sum
    )
    return lattices_df.select(*words_df.columns, ids.alias("ids"))


def _best_path(
    edges: Column, word_length: Column, relax: Callable[[Column, Column], Column]
) -> Column:
    """Return the token ids on the best path by recording the best incoming edge per position, then backtracking.

    Edges are sorted by end position, longest first, so ties go to the longest final piece.
    """

    def prepend_if_adjacent(path: Column, edge: Column) -> Column:
        return when(
            edge.end == get(path, 0).start, array_prepend(path, edge)
        ).otherwise(path)

    def backtrack(best: Column) -> Column:
        return when(
            F.size(best) == word_length,
            aggregate(reverse(best), F.slice(best, -1, 1), prepend_if_adjacent).id,
        )

    return aggregate(edges, F.slice(edges, 1, 0), relax, backtrack)


def _relax_by_sum(best: Column, edge: Column) -> Column:
    """Relax a unigram edge. Each edge in ``best`` stores the cumulative score of its path."""
    score = (
        when(edge.start == 0, 0.0).otherwise(get(best, edge.start - 1).score)
        + edge.score
    )
    is_better = (F.size(best) == edge.end - 1) | (score > get(best, edge.end - 1).score)
    return when(
        is_better,
        array_append(F.slice(best, 1, edge.end - 1), edge.withField("score", score)),
    ).otherwise(best)


def _relax_by_merge(best: Column, edge: Column) -> Column:
    """Keep the first valid BPE edge at each position, since it is the longest and is therefore merged last."""
    is_valid = (edge.tail == 0) | get(best, edge.end - edge.tail - 1).number.between(
        edge.low, edge.high
    )
    return when(
        (F.size(best) == edge.end - 1) & is_valid, array_append(best, edge)
    ).otherwise(best)


def _build_suffix_table(model: PieceModel) -> pa.Table:
    """Build a lookup table from each piece suffix to the length of the longest piece with that suffix."""
    long_pieces = sorted(
        (piece for piece in model.ids if len(piece) >= SUFFIX_LENGTH), key=len
    )
    max_lengths = {piece[-SUFFIX_LENGTH:]: len(piece) for piece in long_pieces}
    return pa.table(
        {
            "ending": pa.array(max_lengths.keys(), pa.string()),
            "longest": pa.array(max_lengths.values(), pa.int32()),
        }
    )


def _build_piece_table(model: PieceModel) -> pa.Table:
    if model.is_bpe:
        rules, types = _merge_rules(model), dict.fromkeys(
            ["number", "tail", "low", "high"], pa.int32()
        )
    else:
        rules, types = {
            piece: {"score": score} for piece, score in model.scores.items()
        }, {"score": pa.float64()}
    rows = [
        {"piece": piece, "id": model.ids[piece], **rule}
        for piece, rule in rules.items()
    ]
    return pa.Table.from_pylist(
        rows, pa.schema({"piece": pa.string(), "id": pa.int32(), **types})
    )


def _merge_rules(model: PieceModel) -> dict[str, dict[str, int]]:
    """Return each reachable BPE piece's preorder index, tail length and the index range allowed before its tail.

    Pieces form a forest with single characters as roots and each piece as a child of its tail. The forest is numbered
    in preorder, latest merge first, so a head is immediately followed by the pieces in which it stays unmerged longest.
    """
    split_points = {
        piece: split_idx
        for piece in model.ids
        if (split_idx := model.last_merge(piece)) is not None
    }
    children = defaultdict(list)
    for piece in sorted(split_points, key=model.scores.get):
        children[piece[split_points[piece] :]].append(piece)

    preorder, subtree_end = {}, {}

    def assign_preorder(piece: str) -> None:
        preorder[piece] = len(preorder)
        for child in children[piece]:
            assign_preorder(child)
        subtree_end[piece] = len(preorder) - 1

    assign_preorder("")
    rules = {}
    for piece, split_idx in split_points.items():
        head = piece[:split_idx]
        num_later_merges = bisect_left(
            children[head], model.scores[piece], key=model.scores.get
        )
        high = (
            subtree_end[children[head][num_later_merges - 1]]
            if num_later_merges
            else preorder[head]
        )
        rules[piece] = {
            "number": preorder[piece],
            "tail": len(piece) - split_idx,
            "low": preorder[head],
            "high": high,
        }
    return rules
