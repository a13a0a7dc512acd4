"""Count byte-level BPE tokens by merging many pre-tokens in step, as ragged arrays.

In each step every sequence applies its own lowest-ranked pair, wherever that occurs. A sequence without a pair leaves
the arrays, and its surviving symbols are its count. Token ids are never built, and nothing is shuffled.
"""

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from ratoon.llm.columns import text_or_empty
from ratoon.llm.ragged import (
    Ragged,
    broadcast_model,
    chunks,
    dictionary_encode_words,
    split_texts,
    offsets,
    to_utf8_bytes,
)

# Each distinct word is pre-tokenized and merged once per text chunk of this size.
VOCABULARY_BYTES = 16 << 20
MERGE_BYTES = 256 << 10
NO_MERGE = np.iinfo(np.int32).max

# Possible UTF-8 leading bytes of a whitespace or control character.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace the ``n_tokens`` column with each row's token count. Duplicate rows are preserved.

    ``tokenizer_file`` is a byte-level BPE model in the JSON format of the ``tokenizers`` library. Counts match that
    library with no inserted tokens, truncation or padding; a special token in the text counts as one. Null text has 0
    tokens. The file is read on the driver, and its tables, bounded by the vocabulary size, are broadcast.
    """
    counter_broadcast = broadcast_model(docs.sparkSession, TokenCounter(tokenizer_file))

    @arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts = [
                counter_broadcast.value.count(texts[chunk])
                for chunk in chunks(texts, VOCABULARY_BYTES)
            ]
            yield pa.array(np.concatenate(counts))

    return docs.withColumn("n_tokens", token_count(text_or_empty()))


class MergeTable:
    """The merge rules of a BPE model, stored as arrays indexed by rank."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in model["merges"]],
            dtype=np.int64,
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in model["merges"]], np.int32
        )
        alphabet = [
            chr(code_point)
            for code_point in range(
                1 + max(ord(token) for token in vocab if len(token) == 1)
            )
        ]
        self._inner = np.array([vocab.get(char, -1) for char in alphabet], np.int32)
        self._final = np.array(
            [vocab.get(char + suffix, -1) for char in alphabet], np.int32
        )

    def count(self, pre_tokens: list[str]) -> np.ndarray:
        """Return the number of symbols in each pre-token after all merges are applied."""
        sizes = np.fromiter(map(len, pre_tokens), np.int64)
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), np.uint32)
        last_indices = np.cumsum(sizes) - 1
        symbols = self._inner[code_points]
        symbols[last_indices] = self._final[code_points[last_indices]]
        # ranks[i] is the merge rank of the pair (symbols[i], symbols[i + 1]).
        ranks = self._rank(symbols, np.roll(symbols, -1))
        ranks[last_indices] = NO_MERGE

        counts = sizes.copy()
        active_indices = np.arange(len(sizes))
        while len(active_indices):
            starts = offsets(sizes)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            target_ranks = np.repeat(min_ranks, sizes)
            keep_mask = target_ranks != NO_MERGE
            merge_positions = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == target_ranks))
            )
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            keep_mask[merge_positions + 1], ranks[merge_positions] = False, -1

            is_active = min_ranks != NO_MERGE
            sizes = np.add.reduceat(keep_mask, starts, dtype=np.int64)[is_active]
            active_indices = active_indices[is_active]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            counts[active_indices] = sizes

            new_positions = np.flatnonzero(ranks < 0)
            stale_positions = np.concatenate([new_positions - 1, new_positions])
            ranks[stale_positions] = self._rank(
                symbols[stale_positions], symbols.take(stale_positions + 1, mode="clip")
            )
            ranks[np.cumsum(sizes) - 1] = NO_MERGE
        return counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(ranks < 0, NO_MERGE, ranks).astype(np.int32)


class TokenCounter:
    """Counts tokens by applying the tokenizer's normalizer, pre-tokenizer and BPE merges to each distinct word."""

    def __init__(self, tokenizer_file: str):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        config = json.loads(tokenizer.to_str())
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._require_supported(config)
        self._merges = MergeTable(config["model"])
        added_tokens = sorted(
            (token["content"].encode() for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = re.compile(b"|".join(map(re.escape, added_tokens)) or b"(?!)")

    def count(self, texts: pa.Array) -> np.ndarray:
        words, occurrences = dictionary_encode_words(texts, self._words)
        tokens_per_word = np.concatenate(
            [self._count_words(words[chunk]) for chunk in chunks(words, MERGE_BYTES)]
        )
        added_token_counts = [
            len(self._added.findall(text))
            for chunk in chunks(texts)
            for text in to_utf8_bytes(texts[chunk])
        ]
        return Ragged(
            tokens_per_word[occurrences.values], occurrences.sizes
        ).sums() + np.array(added_token_counts, np.int64)

    def _words(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return the words between special tokens, each with its leading space, and the word count per text."""
        segments = [self._added.split(text) for text in texts]
        words, words_per_segment = split_texts(
            list(chain.from_iterable(segments)), _spaces_before_words
        )
        return (
            words,
            Ragged(words_per_segment, np.fromiter(map(len, segments), np.int64)).sums(),
        )

    def _count_words(self, words: pa.Array) -> np.ndarray:
        pre_tokens = [
            self._pre_tokens(word) for word in words.to_numpy(zero_copy_only=False)
        ]
        counts = self._merges.count(list(chain.from_iterable(pre_tokens)))
        return Ragged(counts, np.fromiter(map(len, pre_tokens), np.int64)).sums()

    def _pre_tokens(self, text: str) -> list[str]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [
            pre_token for pre_token, _ in self._splitter.pre_tokenize_str(normalized)
        ]

    def _require_supported(self, config: dict) -> None:
        model = config["model"]
        if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
            config["pre_tokenizer"]
        ):
            raise ValueError("only byte-level BPE tokenizers are supported")
        added_token_options = [
            "single_word",
            "lstrip",
            "rstrip",
            *(["normalized"] if config["normalizer"] else []),
        ]
        unsupported = [
            name
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
            if model[name]
        ]
        unsupported += [
            name
            for name in added_token_options
            if any(token[name] for token in config["added_tokens"])
        ]
        if unsupported:
            raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")
        if self._pre_tokens("Two words,  1") != [
            *chain(*map(self._pre_tokens, ["Two", " words, ", " 1"]))
        ]:
            raise ValueError(
                "the tokenizer must start a new pre-token at the space before a word"
            )


def _spaces_before_words(data: np.ndarray) -> np.ndarray:
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    return spaces[~_MAY_START_SPACE[data[spaces + 1]]]


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of adjacent positions (as in ``aaaa``), starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]
