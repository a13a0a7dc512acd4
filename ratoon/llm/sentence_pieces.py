"""SentencePiece encoding and decoding of a corpus.

Words repeat, so the lattice is built for distinct words only, without creating a row per word occurrence:

1. Each block of documents is dictionary-encoded as a vocabulary and, per document, indices into that vocabulary
   (``slots``). The result is materialized and bucketed by block, so the documents are never shuffled.
2. The vocabularies of a group of blocks are hash-partitioned into shards by word, and ``lattice.segment_words``
   encodes each distinct word in a shard. A shard holds a word at most once per block, regardless of its frequency.
3. The token ids are cogrouped with their blocks and replace the vocabulary indices.

Block, group and shard sizes are independent of corpus size; only their number grows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    encode,
    explode,
    get,
    length,
    lit,
    make_valid_utf8,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from ratoon.llm import ragged
from ratoon.llm.columns import bind, optimization_barrier, text_or_empty
from ratoon.llm.lattice import segment_words
from ratoon.llm.piece_model import SPACE, PieceModel
from ratoon.llm.ragged import (
    Ragged,
    broadcast_model,
    chunks,
    dictionary_encode_words,
    group_indices,
    offsets,
    pack,
    unpack,
    to_utf8_bytes,
)
from ratoon.workspace import materialize_bucketed

BLOCK_BYTES = 16 << 20

# Each word is segmented once per group. A group covers a run of consecutive blocks from each of its partitions, 8 GB
# of text in total, which yields a few megabytes of words per shard.
PARTITIONS_PER_GROUP = 64
BLOCKS_PER_RUN = 8
SHARDS_PER_GROUP = 256

_BLOCK_COLUMNS = "block long, slots binary, shard long, words string"
_BEYOND_LATIN_1 = "\u0100"


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Replace ``text`` with ``token_ids``, overwriting any existing column of that name. Duplicate rows are preserved.

    The ids match the SentencePiece library's output for the full text, without BOS or EOS tokens; null or empty text
    yields no ids. The few words that the lattice cannot segment, because they are very long or out of vocabulary,
    fall back to that library.
    """
    spark = docs.sparkSession
    model_broadcast = broadcast_model(spark, model)
    input_df = docs.select(
        struct("*").withField("text", lit(True)).alias("document"),
        text_or_empty().alias("text"),
    )
    document_type = input_df.schema["document"].dataType.toNullable()

    block_schema = StructType.fromDDL(_BLOCK_COLUMNS).add("document", document_type)
    blocks_df = materialize_bucketed(
        input_df.mapInArrow(partial(_to_blocks, model_broadcast), block_schema),
        "word_blocks",
        "block",
    )

    requests_df = _partition_by_shard(blocks_df.where(col("shard").isNotNull()))
    words_df = requests_df.select(
        col("shard").alias("home"), explode(split("words", " ")).alias("word")
    ).distinct()
    encoded_words_df = (
        requests_df.groupBy("shard")
        .cogroup(segment_words(words_df, model).groupBy("home"))
        .applyInArrow(
            lambda requests, segmented: _encode_shard_words(
                model_broadcast.value, requests, segmented
            ),
            "block long, shard long, ids binary",
        )
    )

    output_schema = (
        StructType()
        .add("document", document_type)
        .add("token_ids", ArrayType(IntegerType()))
    )
    word_indices_df = blocks_df.where(col("shard").isNull()).select(
        "block", "document", "slots"
    )
    encoded_df = (
        word_indices_df.groupBy("block")
        .cogroup(encoded_words_df.groupBy("block"))
        .applyInArrow(_assemble_token_ids, output_schema)
    )
    output_row = col("document").withField("token_ids", col("token_ids"))
    return encoded_df.select(output_row.alias("row")).select("row.*").drop("text")


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into ``text``, overwriting any existing column of that name.

    Null or empty arrays decode to an empty string. BOS and EOS tokens are dropped, out-of-vocabulary ids decode to the
    unknown token, and byte tokens that are invalid UTF-8 decode to U+FFFD. This inverts ``encode_pieces`` up to the
    model's normalization, except that U+2581, the space marker, decodes to a space.
    """

    def join_pieces(surfaces: Column) -> Column:
        tokens = transform("token_ids", lambda token_id: get(surfaces, token_id))
        return array_join(tokens, "", null_replacement=model.surfaces[model.unknown_id])

    def strip_dummy_prefix(text: Column) -> Column:
        return when(
            text.startswith(SPACE) & model.adds_space, substr(text, lit(2))
        ).otherwise(text)

    joined_text = bind(
        split(lit(_BEYOND_LATIN_1.join(model.surfaces)), _BEYOND_LATIN_1), join_pieces
    )
    text_bytes = encode(
        replace(bind(joined_text, strip_dummy_prefix), lit(SPACE), lit(" ")),
        "ISO-8859-1",
    )
    return encoded.withColumn(
        "text",
        optimization_barrier(text_or_empty(make_valid_utf8(text_bytes.cast("string")))),
    )


def _partition_by_shard(vocabularies: DataFrame) -> DataFrame:
    """Repartition each block's ``words`` by ``shard``, with the source block id as ``asker``.

    Segmentation and token id lookup reuse this shuffle only if Spark plans the same scan for both. The block id is
    therefore packed into the same column as its words, so column pruning cannot drop it on the segmentation side.
    """
    # Words are much smaller than their lattice edges, which would spill if shards were coalesced by input size.
    num_partitions = max(
        SHARDS_PER_GROUP,
        int(vocabularies.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    requests_df = vocabularies.select(
        "shard", optimization_barrier(concat_ws(" ", "block", "words")).alias("request")
    )
    block_id = substring_index("request", " ", 1)
    words = substr("request", length(block_id) + 2)
    partitioned_df = requests_df.repartition(num_partitions, "shard")
    return partitioned_df.select(
        "shard", block_id.cast("long").alias("asker"), words.alias("words")
    )


def _to_blocks(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each block, yield one row of vocabulary indices per document and one row of words per shard."""
    ragged.use_system_allocator()
    partition_id = TaskContext.get().partitionId()
    blocks = (
        batch[chunk]
        for batch in batches
        for chunk in chunks(batch["text"], BLOCK_BYTES)
    )
    for block_index, rows in enumerate(blocks):
        block_id = block_index << 32 | partition_id
        words_by_shard, word_indices = _vocabulary_and_slots(model.value, rows["text"])
        group_id = (
            block_index // BLOCKS_PER_RUN
        ) << 32 | partition_id // PARTITIONS_PER_GROUP
        shard_ids = [group_id * SHARDS_PER_GROUP + shard for shard in words_by_shard]
        column_types = {
            "slots": pa.binary(),
            "shard": pa.int64(),
            "words": pa.string(),
            "document": rows["document"].type,
        }
        for num_rows, column_values in (
            (len(word_indices), {"slots": word_indices, "document": rows["document"]}),
            (
                len(words_by_shard),
                {"shard": shard_ids, "words": list(words_by_shard.values())},
            ),
        ):
            columns = {
                name: pa.array(column_values.get(name, [None] * num_rows), type_)
                for name, type_ in column_types.items()
            }
            yield pa.record_batch({"block": np.full(num_rows, block_id), **columns})


def _vocabulary_and_slots(
    model: PieceModel, texts: pa.Array
) -> tuple[dict[int, bytes], pa.Array]:
    """Return the space-joined distinct words per shard, and each text's indices into the concatenated word lists."""
    words, occurrences = dictionary_encode_words(texts, model.words)
    shard_ids = (
        np.fromiter(map(xxhash.xxh32_intdigest, to_utf8_bytes(words)), np.int64)
        % SHARDS_PER_GROUP
    )
    words_by_shard = {
        shard: b" ".join(to_utf8_bytes(words.take(indices)))
        for shard, indices in group_indices(shard_ids).items()
    }
    word_indices = np.argsort(np.argsort(shard_ids, kind="stable")).astype(np.int32)[
        occurrences.values
    ]
    byte_offsets = (offsets(occurrences.sizes) * word_indices.itemsize).astype(np.int32)
    return words_by_shard, pa.Array.from_buffers(
        pa.binary(),
        len(texts),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(word_indices)],
    )


def _encode_shard_words(
    model: PieceModel, requests: pa.Table, segmented: pa.Table
) -> pa.Table:
    """Return each block's concatenated token ids for one shard, with each word's last id bit-inverted to mark its end."""
    ragged.use_system_allocator()
    segmented = segmented.filter(pc.is_valid(segmented["ids"]))
    words = pc.split_pattern(requests["words"].combine_chunks(), " ")
    distinct_words = pc.unique(words.values)
    fallback_words = distinct_words.filter(
        pc.invert(pc.is_in(distinct_words, segmented["word"]))
    )
    lookup_words = pa.concat_arrays([*segmented["word"].chunks, fallback_words])
    fallback_ids = pa.array(
        [model.encode_word(word) for word in fallback_words.to_pylist()],
        segmented["ids"].type,
    )
    lookup_ids = Ragged.from_arrow(
        pa.concat_arrays([*segmented["ids"].chunks, fallback_ids])
    )

    ids = lookup_ids.take(pc.index_in(words.values, lookup_words).to_numpy())
    token_offsets = offsets(ids.sizes)
    ids.values[token_offsets[1:] - 1] ^= -1
    ids_per_block = np.split(ids.values, token_offsets[words.offsets.to_numpy()[1:-1]])
    return pa.table(
        {
            "block": requests["asker"],
            "shard": requests["shard"],
            "ids": [pack(token_ids) for token_ids in ids_per_block],
        }
    )


def _assemble_token_ids(documents: pa.Table, answers: pa.Table) -> pa.Table:
    ragged.use_system_allocator()
    marked_ids = unpack(answers.sort_by("shard")["ids"].to_pylist(), np.int32)
    ids = np.where(marked_ids < 0, ~marked_ids, marked_ids)
    vocabulary = Ragged(
        ids, np.diff(np.flatnonzero(marked_ids < 0), prepend=-1)
    ).to_arrow()
    token_ids = []
    for packed_indices in (
        array[chunk].to_pylist()
        for array in documents["slots"].chunks
        for chunk in chunks(array)
    ):
        word_tokens = vocabulary.take(np.frombuffer(b"".join(packed_indices), np.int32))
        word_offsets = offsets(np.fromiter(map(len, packed_indices), np.int64) // 4)
        token_ids.append(
            pa.ListArray.from_arrays(
                word_tokens.offsets.take(word_offsets), word_tokens.values
            )
        )
    return pa.table(
        {"document": documents["document"], "token_ids": pa.chunked_array(token_ids)}
    )
