import random

import pytest
from tokenizers import Tokenizer, models

from ratoon.llm import queries
from ratoon.llm.pii import redact_pii
from ratoon.llm.token_counts import TokenCounter, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_ordered_column,
    get_physical_plan,
    read_sample_rows,
    with_extra_columns,
)
from tests.support import get_sample_dir


def get_reference_token_counts(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(tokenizer_name))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_match_reference_tokenizer(spark, name):
    rng = random.Random(6)
    parts = "a aa the The 's 'LL ' ing 12 . !! ... <|endoftext|> <|startoftext|> <|END Σ İ é ́ 😀 中 ﬁ".split()
    parts += [" ", " ", " ", "  ", "\n", "\t", " ", "　", "\x85", "\x1c", "\x00"]
    texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(2000)
    ] + EDGE_CASE_TEXTS
    texts += [
        "".join(chr(rng.randrange(0xD000)) for _ in range(50)) for _ in range(100)
    ]
    texts += [
        "a" * 100_001,
        "ab" * 50_000,
        "".join(rng.choices("etaoin", k=20_000)),
        "many words " * 50_000,
    ]
    docs_with_counts = count_tokens(
        make_corpus(spark, texts), queries.tokenizer_file(name)
    )
    assert collect_ordered_column(
        docs_with_counts, "n_tokens"
    ) == get_reference_token_counts(name, texts)


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    tokenizer_path = queries.tokenizer_file(queries.WORD_TOKENIZER)
    docs_with_counts = count_tokens(
        with_extra_columns(
            make_corpus(spark, ["a b", "a b", None], [1, 1, None]), "n_tokens"
        ),
        tokenizer_path,
    )
    assert [tuple(row) for row in docs_with_counts.collect()] == [
        (1, "a b", 2),
        (1, "a b", 2),
        (None, None, 0),
    ]
    assert count_tokens(make_corpus(spark, []), tokenizer_path).count() == 0


def test_counts_tokens_after_redaction_in_single_plan(spark):
    docs = spark.read.parquet(f"{get_sample_dir('sf0.001')}/documents.parquet")
    docs_with_counts = count_tokens(
        redact_pii(docs), queries.tokenizer_file(queries.WORD_TOKENIZER)
    )
    assert min(collect_ordered_column(docs_with_counts, "n_tokens")) > 0


def test_rejects_unsupported_tokenizer_type(tmp_path):
    Tokenizer(models.WordLevel({"a": 0}, unk_token="a")).save(
        str(tmp_path / "words.json")
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        TokenCounter(str(tmp_path / "words.json"))


def test_sample_report_matches_reference_tokenizer(spark):
    report = queries.token_counts(spark, get_sample_dir("sf0.01"))
    texts = [doc["text"] for doc in read_sample_rows()]
    counts = get_reference_token_counts(queries.WORD_TOKENIZER, texts)
    expected = [
        (len(text.encode()), count, count > 2048) for text, count in zip(texts, counts)
    ]
    assert [row[1:] for row in sorted(report.collect())] == expected
    assert "Exchange" not in get_physical_plan(report)
