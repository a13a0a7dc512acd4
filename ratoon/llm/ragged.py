"""Utilities for processing batches of texts as flat NumPy arrays inside a Spark task."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from ratoon.llm.columns import text_or_empty

# Approximate amount of text a task processes at a time, which keeps its arrays small regardless of Spark's batch size.
CHUNK_BYTES = 2 << 20


class Ragged(NamedTuple):
    """Variable-length sequences, stored as a flat array of values and the size of each sequence."""

    values: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def from_arrow(lists: pa.Array) -> "Ragged":
        """Convert an Arrow array of integer lists, treating null lists as empty and null elements as -1."""
        sizes = pc.list_value_length(lists).fill_null(0)
        return Ragged(
            pc.list_flatten(lists).fill_null(-1).to_numpy(),
            sizes.to_numpy().astype(np.int64),
        )

    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def places(self) -> np.ndarray:
        """Return the position of each value within its sequence."""
        return np.arange(len(self.values)) - np.repeat(self.starts(), self.sizes)

    def sums(self) -> np.ndarray:
        return np.diff(offsets(self.values)[offsets(self.sizes)])

    def where(self, mask: np.ndarray) -> "Ragged":
        return Ragged(self.values[mask], Ragged(mask, self.sizes).sums())

    def take(self, indices: np.ndarray) -> "Ragged":
        sizes = self.sizes[indices]
        return Ragged(self.values[concat_ranges(self.starts()[indices], sizes)], sizes)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(offsets(self.sizes), pa.int32()), self.values
        )


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``sizes``, with a leading zero."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def group_indices(keys: np.ndarray) -> dict[int, np.ndarray]:
    """Map each key to the indices where it occurs, in sorted key order."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(run_starts(keys[order]))
    return dict(zip(keys[order[starts]].tolist(), np.split(order, starts[1:])))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first appearance, and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 step, a bijection on 64-bit integers in which each output bit depends on all input bits."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate ``count`` odd 64-bit multipliers deterministically from ``seed``."""
    return np.array(
        [
            xxhash.xxh3_64_intdigest(f"{seed}:{index}".encode()) | 1
            for index in range(count)
        ],
        np.uint64,
    )


def hash_words(texts: list[bytes]) -> Ragged:
    """Compute a 64-bit hash of every word in each UTF-8 text."""
    hashes = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
        for text in texts
    ]
    return Ragged(
        np.concatenate([np.empty(0, np.uint64), *hashes]),
        np.fromiter(map(len, hashes), np.int64),
    )


def hash_windows(
    words: Ragged, width: int, *, seed: int = 0, whole_if_short: bool = False
) -> Ragged:
    """Compute a rolling 64-bit hash of every window of ``width`` consecutive words.

    A shorter sequence yields no windows, or a single window of all its words if ``whole_if_short`` is set.
    """
    base = int(hash_multipliers(1, seed)[0])
    count = len(words.values)
    prefix_sums = np.zeros(count + 1, np.uint64)
    np.cumsum(
        words.values * np.cumprod(np.full(count, base, np.uint64)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(count + 1, pow(base, -1, 1 << 64), np.uint64))

    sizes = np.maximum(words.sizes - width + 1, int(whole_if_short))
    starts = concat_ranges(words.starts(), sizes)
    ends = starts + np.repeat(np.minimum(words.sizes, width), sizes)
    return Ragged(
        splitmix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]),
        sizes,
    )


def window_coverage_mask(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Return a mask of size ``length`` marking the positions covered by any window ``[start, start + width)``."""
    start_counts, end_counts = (
        np.bincount(np.clip(pos, 0, length), minlength=length + 1)
        for pos in (starts, starts + width)
    )
    return np.cumsum(start_counts - end_counts)[:length] > 0


def pack(numbers: np.ndarray) -> bytes:
    """Compress an array into one binary value for a shuffle, grouping bytes by significance before compression."""
    byte_planes = (
        np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T
    )
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: Iterable[bytes], dtype: type | np.dtype) -> np.ndarray:
    """Decompress and concatenate arrays produced by ``pack``."""
    width = np.dtype(dtype).itemsize
    parts = [
        np.frombuffer(zstandard.decompress(part), np.uint8).reshape(width, -1).T
        for part in packed
    ]
    return (
        np.ascontiguousarray(np.concatenate([np.empty((0, width), np.uint8), *parts]))
        .view(dtype)
        .ravel()
    )


def chunk_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return one or more consecutive slices, each with a total size of at most ``limit`` excluding its first item."""
    split_points = np.flatnonzero(np.diff(offsets(sizes)[1:] // limit)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(sizes)])
    ]


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of about ``max_bytes`` each. ``texts`` must not contain nulls, and a longer text is never split."""
    return chunk_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def split_texts(
    texts: list[bytes], find_splits: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split UTF-8 texts, returning the parts and the number of parts per text.

    ``find_splits`` returns byte offsets into the concatenated texts.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = offsets(np.fromiter(map(len, texts), np.int64))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[bounds] = is_split[find_splits(data)] = True
    split_points = np.flatnonzero(is_split)
    parts = pa.LargeStringArray.from_buffers(
        len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
    )
    return parts, np.diff(np.searchsorted(split_points, bounds))


def dictionary_encode_words(
    texts: pa.Array, split: Callable[[list[bytes]], tuple[pa.Array, np.ndarray]]
) -> tuple[pa.Array, Ragged]:
    """Split texts into words with ``split``, returning the distinct words and each text as indices into them."""
    encoded_chunks, sizes = [], []
    for chunk in chunks(texts, CHUNK_BYTES // 2):
        words, words_per_text = split(to_utf8_bytes(texts[chunk]))
        encoded_chunks.append(words.dictionary_encode())
        sizes.append(words_per_text)
    encoded = pa.concat_arrays(encoded_chunks)
    return encoded.dictionary, Ragged(encoded.indices.to_numpy(), np.concatenate(sizes))


def map_texts(
    text: Column | str, compute: Callable[[list[bytes]], pa.Array], result_type: str
) -> Column:
    """Apply ``compute`` to chunks of UTF-8 texts in an Arrow UDF, treating null as empty."""

    @arrow_udf(result_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(to_utf8_bytes(texts[chunk])) for chunk in chunks(texts)]
        )

    return process_batch(text_or_empty(text))


def use_system_allocator() -> None:
    """Make Arrow use the system allocator in this worker, as NumPy does.

    With separate memory pools, the worker would retain the peak allocation of both.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object together with its class, so that executors do not need the package installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], n_key_columns: int
) -> Iterator[tuple[tuple, list[tuple]]]:
    """Yield the key and remaining columns of each group in a partition sorted by its first ``n_key_columns`` columns.

    Unlike ``applyInArrow``, this avoids a JVM round trip per group, which matters when most groups are tiny.
    """
    rows = chain.from_iterable(
        zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
    )
    for key, group_rows in groupby(rows, lambda row: row[:n_key_columns]):
        yield key, list(zip(*group_rows))[n_key_columns:]
