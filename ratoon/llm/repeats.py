"""Deduplicate passages across documents, using fixed-size blocks as anchors.

Each document is split into blocks of half a window. Every window contains at least one complete block, so any
duplicate of that window contains a block-sized rolling window equal to that block.

1. Index the blocks and probe the index with every rolling window. Both sides of a match become anchors.
2. Extend the anchors: look up each full window around an anchor among the windows around all other anchors. A window
   that also occurs under a smaller ``doc_id`` is a duplicate, and overlapping duplicates merge into maximal ranges.

Extending by lookup instead of pairwise comparison keeps the work linear when thousands of documents share a passage.
Both lookups are hash-partitioned into shards. Each chunk of documents resolves local matches first and emits each
hash once, so even a passage that occurs in a third of all documents does not cause shard skew.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    inline,
    lit,
    octet_length,
    pmod,
    when,
)

from ratoon.llm import ragged
from ratoon.llm.columns import text_or_empty
from ratoon.llm.ragged import (
    Ragged,
    chunks,
    window_coverage_mask,
    hash_windows,
    hash_words,
    concat_ranges,
    to_utf8_bytes,
)

# Target input text size per shard (roughly a million hashes), independent of corpus size.
SHARD_BYTES = 8 << 20

# Entries are shuffled as packed rows. Cap the destinations per task to keep those rows large; higher shard counts
# use additional shuffle stages.
FAN_OUT = 1024

# Entry roles within a shard: lookup only, lookup and index, or match already confirmed during pre-aggregation.
PROBE, INDEXED, SETTLED = range(3)

_ENTRY_DTYPE = np.dtype(
    [("shard", "<i4"), ("code", "<i8"), ("id", "<i8"), ("role", "u1")]
)
_PACKED_SCHEMA = "shard int, entries binary"
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_REMOVAL_SCHEMA = "struct<text: string, n_words: long, n_removed: long, removed: array<struct<start: long, end: long>>>"

Entries = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, the remaining ``text`` (original spacing preserved), the input word
    count ``n_words``, ``n_removed``, and ``removed``, the maximal duplicate ranges as ``start`` and ``end`` word
    offsets. Other columns are ignored.

    Windows are matched against the original input. Duplicates within a document, or between rows with the same id,
    are kept. Rows with a null id are excluded from matching, and null text is treated as empty. Windows match when
    they share a shard and a 64-bit hash, giving a false positive rate below one in a trillion.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    corpus_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = max(
        math.ceil(corpus_bytes / SHARD_BYTES),
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    anchors_df = _find_duplicate_hashes(
        texts_df, partial(_block_entries, window), num_shards, both_sides=True
    )
    # Both joins keep every text row so that they can reuse the same shuffle.
    anchored_df = texts_df.join(anchors_df, "doc_id", "left")
    anchored_df = anchored_df.withColumn(
        "text", when(col("codes").isNull(), "").otherwise(col("text"))
    )
    duplicates_df = _find_duplicate_hashes(
        anchored_df, partial(_window_entries, window), num_shards, both_sides=False
    )

    @arrow_udf(_REMOVAL_SCHEMA)
    def remove_duplicates(text: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_matched_windows(
                    window, to_utf8_bytes(text[chunk]), hashes[chunk]
                )
                for chunk in chunks(text)
            ]
        )

    return texts_df.join(duplicates_df, "doc_id", "left").select(
        "doc_id", inline(array(remove_duplicates("text", "codes")))
    )


def _find_duplicate_hashes(
    rows: DataFrame,
    build_entries: Callable[[pa.RecordBatch], Entries],
    num_shards: int,
    both_sides: bool,
) -> DataFrame:
    """Return, per ``doc_id``, the indexed hashes (``codes``) shared with a smaller id, or any other id if ``both_sides``."""
    span = 1
    while span * FAN_OUT < num_shards:
        span *= FAN_OUT

    def partition_entries(
        span: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            valid_rows = batch.filter(pc.is_valid(batch["doc_id"]))
            for chunk in chunks(valid_rows["text"]):
                entries = _preaggregate_entries(
                    valid_rows["doc_id"][chunk].to_numpy(),
                    build_entries(valid_rows[chunk]),
                    num_shards,
                    both_sides,
                )
                yield from _pack(entries, span).to_batches()

    # Sorting puts the smallest id first and keeps chunks deterministic across task retries.
    packed_df = rows.sortWithinPartitions("doc_id", "text").mapInArrow(
        partial(partition_entries, span), _PACKED_SCHEMA
    )
    while span > 1:
        salted_df = packed_df.withColumn(
            "shard", col("shard") + pmod(F.hash("entries"), lit(span))
        )
        span //= FAN_OUT
        packed_df = _apply_per_shard(
            salted_df, num_shards, partial(_pack, span=span), _PACKED_SCHEMA
        )
    matches_df = _apply_per_shard(
        packed_df,
        num_shards,
        partial(_find_shard_matches, both_sides=both_sides),
        "doc_id long, code long",
    )
    return matches_df.groupBy("doc_id").agg(collect_set("code").alias("codes"))


def _apply_per_shard(
    packed_df: DataFrame,
    num_shards: int,
    func: Callable[[np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    def unpack_and_apply(packed: pa.Table) -> pa.Table:
        return func(ragged.unpack(sorted(packed["entries"].to_pylist()), _ENTRY_DTYPE))

    return (
        packed_df.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(unpack_and_apply, schema)
    )


def _pack(entries: np.ndarray, span: int) -> pa.Table:
    """Pack entries into one row per ``span`` consecutive shards, keyed by the first shard in the range."""
    bucket_indices = ragged.group_indices(
        (entries["shard"] // span % FAN_OUT).astype(np.uint16)
    )
    buckets = [entries[indices] for indices in bucket_indices.values()]
    first_shards = pa.array(
        [bucket["shard"][0] // span * span for bucket in buckets], pa.int32()
    )
    return pa.table(
        {
            "shard": first_shards,
            "entries": pa.array(map(ragged.pack, buckets), pa.binary()),
        }
    )


def _block_width(window: int) -> int:
    return (window + 1) // 2


def _block_entries(window: int, rows: pa.RecordBatch) -> Entries:
    """Return the row index, lookup hash, shard hash and block-alignment flag of each block-sized rolling window.

    A 32-bit lookup hash is enough here, since a false positive anchor only costs an unnecessary extension.
    """
    rolling_hashes = hash_windows(
        hash_words(to_utf8_bytes(rows["text"])), _block_width(window)
    )
    is_block = rolling_hashes.places() % _block_width(window) == 0
    return (
        rolling_hashes.owners(),
        rolling_hashes.values >> np.uint64(32),
        rolling_hashes.values.astype(np.uint32),
        is_block,
    )


def _window_entries(window: int, rows: pa.RecordBatch) -> Entries:
    """Like ``_block_entries``, but for each full window containing one of its row's anchors. All are indexed."""
    words = hash_words(to_utf8_bytes(rows["text"]))
    slack = window - _block_width(window)
    rolling_hashes = hash_windows(words, _block_width(window))
    anchors = _matching_window_starts(
        words,
        Ragged(rolling_hashes.values >> np.uint64(32), rolling_hashes.sizes),
        rows["codes"],
    )
    window_hashes, shard_hashes = (
        hash_windows(words, window, seed=seed) for seed in (0, 1)
    )
    has_anchor = window_coverage_mask(anchors - slack, slack + 1, len(words.values))[
        concat_ranges(words.starts(), window_hashes.sizes)
    ]
    return (
        window_hashes.owners()[has_anchor],
        window_hashes.values[has_anchor],
        shard_hashes.values[has_anchor],
        has_anchor[has_anchor],
    )


def _matching_window_starts(
    words: Ragged, window_hashes: Ragged, target_hashes: pa.Array
) -> np.ndarray:
    """Return the start offsets, in the flattened words, of windows matching one of their row's target hashes."""
    window_keys, target_keys = (
        hashes.values.view(np.uint64)
        ^ np.repeat(
            ragged.splitmix64(np.arange(len(target_hashes), dtype=np.uint64)),
            hashes.sizes,
        )
        for hashes in (window_hashes, Ragged.from_arrow(target_hashes))
    )
    return concat_ranges(words.starts(), window_hashes.sizes)[
        pc.is_in(window_keys, pa.array(target_keys)).to_numpy(zero_copy_only=False)
    ]


def _preaggregate_entries(
    row_ids: np.ndarray, entries: Entries, num_shards: int, both_sides: bool
) -> np.ndarray:
    """Pre-aggregate a chunk for the shuffle: each distinct hash with its smallest id, plus chunk-local matches."""
    row_indices, hashes, shard_hashes, is_indexed = entries
    doc_ids = row_ids[row_indices]
    shard_ids = (shard_hashes % num_shards).astype(np.uint64)
    distinct_keys, key_indices = ragged.factorize(hashes ^ shard_ids << np.uint64(32))
    first_indices = np.flatnonzero(
        ragged.run_starts(np.maximum.accumulate(key_indices))
    )
    is_local_match = doc_ids > doc_ids[first_indices][key_indices]
    if both_sides:
        is_local_match = (
            np.bincount(key_indices[is_local_match], minlength=len(distinct_keys))[
                key_indices
            ]
            > 0
        )
    roles = np.where(
        np.bincount(key_indices[is_indexed], minlength=len(distinct_keys)) > 0,
        INDEXED,
        PROBE,
    )

    # Local matches need no further lookup, so partition them by document id to avoid skew from frequent hashes.
    passthrough_shards = (
        ragged.splitmix64(doc_ids[is_local_match].view(np.uint64)) % num_shards
    )
    output = np.empty(len(first_indices) + len(passthrough_shards), _ENTRY_DTYPE)
    output["shard"] = np.concatenate([shard_ids[first_indices], passthrough_shards])
    output["code"] = np.concatenate(
        [hashes[first_indices], hashes[is_local_match]]
    ).view(np.int64)
    output["id"] = np.concatenate([doc_ids[first_indices], doc_ids[is_local_match]])
    output["role"] = np.concatenate([roles, np.full(len(passthrough_shards), SETTLED)])
    return output


def _find_shard_matches(entries: np.ndarray, both_sides: bool) -> pa.Table:
    """Return the document id and hash of each match in one shard."""
    hashes, doc_ids, roles = (
        np.ascontiguousarray(entries[name]) for name in ("code", "id", "role")
    )
    index = pa.array(hashes[roles == INDEXED])
    positions = pc.index_in(hashes, index).fill_null(-1).to_numpy()
    candidates = np.flatnonzero((positions >= 0) & (roles != SETTLED))
    min_doc_ids = np.full(len(index), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, positions[candidates], doc_ids[candidates])
    is_match = doc_ids[candidates] > min_doc_ids[positions[candidates]]
    if both_sides:
        is_match = (
            np.bincount(positions[candidates][is_match], minlength=len(index))[
                positions[candidates]
            ]
            > 0
        )

    matches = np.concatenate([candidates[is_match], np.flatnonzero(roles == SETTLED)])
    return pa.table({"doc_id": doc_ids[matches], "code": hashes[matches]})


def _remove_matched_windows(
    window: int, texts: list[bytes], hashes: pa.Array
) -> pa.StructArray:
    words = hash_words(
        [
            text if has_match else b""
            for text, has_match in zip(texts, hashes.is_valid().to_pylist())
        ]
    )
    is_duplicate = window_coverage_mask(
        _matching_window_starts(words, hash_windows(words, window), hashes),
        window,
        len(words.values),
    )
    rows = []
    for text, removal_mask in zip(texts, np.split(is_duplicate, words.starts()[1:])):
        word_bounds = np.flatnonzero(np.diff(removal_mask, prepend=False, append=False))
        removed = [
            {"start": start, "end": end}
            for start, end in word_bounds.reshape(-1, 2).tolist()
        ]
        rows.append(
            (
                _remove_word_ranges(text, word_bounds) if removed else text,
                len(text.split()),
                int(removal_mask.sum()),
                removed,
            )
        )
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    fields = {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(span_type),
    }
    return pa.array(rows, pa.struct(fields))


def _remove_word_ranges(text: bytes, word_bounds: np.ndarray) -> bytes:
    """Remove word ranges and their trailing whitespace. ``word_bounds`` alternates start and exclusive end offsets."""
    in_word = ~_IS_SPACE[np.frombuffer(text, np.uint8)]
    word_starts = np.append(
        np.flatnonzero(in_word & ragged.run_starts(in_word)), len(text)
    )
    byte_bounds = [0, *word_starts[word_bounds], len(text)]
    return b"".join(
        text[start:end] for start, end in zip(byte_bounds[::2], byte_bounds[1::2])
    )
