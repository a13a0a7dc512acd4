import itertools
import random
import struct
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from ratoon.llm import queries, sentence_pieces
from ratoon.llm.lattice import segment_words
from ratoon.llm.piece_model import PieceModel
from ratoon.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_ordered_column,
    get_physical_plan,
    read_sample_rows,
    with_extra_columns,
)
from tests.support import get_executed_plan, get_sample_dir

UNIGRAM, BPE = 1, 2


def write_model_file(output_dir, scores, model_type):
    """Write a synthetic SentencePiece model (``<unk>`` followed by the scored pieces) and return its path."""

    def serialize_piece(piece, score, type_field):
        body = (
            b"\x0a"
            + bytes([len(piece.encode())])
            + piece.encode()
            + b"\x15"
            + struct.pack("<f", score)
            + type_field
        )
        return b"\x0a" + bytes([len(body)]) + body

    entries = [
        serialize_piece("<unk>", 0, b"\x18\x02"),
        *(
            serialize_piece(piece, score, b"\x18\x01")
            for piece, score in scores.items()
        ),
    ]
    model_path = output_dir / "made_up.model"
    model_path.write_bytes(b"".join(entries) + b"\x12\x02\x18" + bytes([model_type]))
    return str(model_path)


@pytest.fixture(scope="module")
def model():
    return PieceModel(queries.tokenizer_file(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=queries.tokenizer_file(queries.PIECE_MODEL)
    )


def test_lattice_segmentation_matches_bpe(spark, model):
    rng, pieces = random.Random(7), list(model.ids)
    words = {"".join(rng.choices(pieces, k=3))[:64] for _ in range(4000)}
    words |= {
        "".join(rng.choices(letters, k=rng.randint(1, 20)))
        for letters in ["ab", "ens", "=-", "▁a"] * 500
    }
    words |= {
        letter * n + suffix
        for letter in "▁a=.*"
        for n in range(1, 62)
        for suffix in ("", "the")
    }
    segmented = segment_words(
        make_corpus(spark, [None] * len(words), word=list(words)).select("word"), model
    )
    assert dict(segmented.collect()) == {
        word: model.encode_word(word) for word in words
    }


@pytest.mark.parametrize("merges_per_score", [1, 5, 1000])
def test_dense_merges_with_tied_scores(spark, tmp_path, merges_per_score):
    rng = random.Random(merges_per_score)
    scores = dict.fromkeys("abc", -1000)
    while len(scores) < 80:
        # As in BPE training, each new piece merges two pieces that are adjacent after applying the existing merges.
        partial_model = PieceModel(write_model_file(tmp_path, scores, BPE))
        piece = "".join(rng.choices(list(scores), k=2))
        if len(piece) <= 6 and len(partial_model.encode_word(piece)) == 2:
            scores.setdefault(piece, -(len(scores) // merges_per_score))
    dense_model = PieceModel(write_model_file(tmp_path, scores, BPE))
    words = {"".join(rng.choices("aabbc", k=rng.randint(1, 30))) for _ in range(3000)}
    segmented = segment_words(
        make_corpus(spark, [None] * len(words), word=list(words)).select("word"),
        dense_model,
    )
    assert dict(segmented.collect()) == {
        word: dense_model.encode_word(word) for word in words
    }


def test_encoding_matches_sentencepiece_and_round_trips(
    spark, model, library, monkeypatch
):
    monkeypatch.setattr(sentence_pieces, "BLOCK_BYTES", 4000)
    rng = random.Random(8)
    parts = "a the The ing 12 . ); <s> <unk> <0x41> é 😀 中 \U000e0041".split() + [
        " ",
        " ",
        " " * 15,
        "\n",
        "\r",
        "\t",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(500)
    ] + EDGE_CASE_TEXTS
    texts += ["a" * 100_000, " " * 1000, "many words " * 150_000]
    encoded = encode_pieces(make_corpus(spark, texts), model)
    rows = sorted(decode_pieces(encoded, model).collect())
    assert [row.token_ids for row in rows] == [
        library.encode(text or "") for text in texts
    ]
    assert [row.text for row in rows] == [text or "" for text in texts]


def test_unigram_model_selects_most_likely_segmentation(spark, tmp_path):
    rng = random.Random(9)
    pieces = [
        prefix + "".join(letters)
        for prefix in ("", "▁")
        for n in range(4)
        for letters in itertools.permutations("abc", n)
    ]
    model_path = write_model_file(
        tmp_path, {piece: -rng.uniform(1, 9) for piece in pieces if piece}, UNIGRAM
    )
    reference_tokenizer = SentencePieceProcessor(model_file=model_path)
    unigram_model = PieceModel(model_path)
    texts = ["".join(rng.choices("aabbcc x", k=20)) for _ in range(200)]
    token_ids = collect_ordered_column(
        encode_pieces(make_corpus(spark, texts), unigram_model), "token_ids"
    )
    assert not unigram_model.is_bpe
    # Compare as multisets because segmentations with the same pieces in a different order have equal scores.
    assert list(map(Counter, token_ids)) == list(
        map(Counter, reference_tokenizer.encode(texts))
    )
    assert reference_tokenizer.decode(token_ids) == reference_tokenizer.decode(
        reference_tokenizer.encode(texts)
    )


def test_decodes_arbitrary_token_ids(spark, model, library):
    rng = random.Random(10)
    id_sequences = [
        [1, *rng.choices(range(259, 32000), k=8), 0, 2] for _ in range(100)
    ] + [[], [1, 2], [35, 68], [258]]
    rows = list(enumerate([*id_sequences, None, [99_999, None]]))
    decoded = collect_ordered_column(
        decode_pieces(
            spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), model
        ),
        "text",
    )
    assert decoded == [*map(library.decode, id_sequences), "", library.decode([0, 0])]


def test_handles_nulls_duplicates_column_collisions_and_empty_input(
    spark, model, library
):
    docs = with_extra_columns(
        make_corpus(spark, ["hi", "hi", None], [1, 1, None]),
        "token_ids block document row words",
    )
    assert sorted(
        (tuple(row) for row in encode_pieces(docs, model).collect()), key=str
    ) == [
        (doc_id, library.encode(text), "block", "document", "row", "words")
        for doc_id, text in [(1, "hi")] * 2 + [(None, "")]
    ]
    assert (
        decode_pieces(encode_pieces(make_corpus(spark, []), model), model).count() == 0
    )


def test_sample_report_shuffles_only_vocabularies(spark, library):
    report = queries.piece_encodings(spark, get_sample_dir("sf0.01"))
    assert get_physical_plan(report).count("Exchange hashpartitioning") == 3
    expected_ids = library.encode([doc["text"] for doc in read_sample_rows()])
    assert [row[1:] for row in sorted(report.collect())] == [
        (ids, len(ids), True) for ids in expected_ids
    ]
    assert "ReusedExchange" in get_executed_plan(report)
