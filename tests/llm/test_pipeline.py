"""The email address and texts in these tests are synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from ratoon.llm import queries
from ratoon.workspace import materialize
from tests.llm.support import make_corpus, random_words, with_extra_columns


def test_each_stage_transforms_edge_case_rows(spark):
    rng = random.Random(22)
    first_text, second_text, third_text = (
        " ".join(random_words(rng, 60_000)) for _ in range(3)
    )
    second_text = second_text.partition(" ")[2]
    rows = [
        (1, first_text, "a"),
        (1, first_text, "a"),
        (2, f"{first_text} and more", "a"),
        (3, f"{second_text} ann@example.org", "b"),
        (None, third_text, None),
        (5, None, None),
        (6, "", None),
        (7, "too short", "a"),
    ]
    ids, texts, sources = map(list, zip(*rows))
    docs = make_corpus(spark, texts, ids, lang=[None] * len(rows), source=sources)
    docs = docs.withColumn("n_chars", lit(None).cast("long"))
    docs = with_extra_columns(docs, "document digest kept spans copies size block")
    input_dtypes = docs.dtypes
    id_counts_per_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""), name)
        id_counts_per_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    # The three equally sized sources have sampling weights 1, 2 and 3; a target count of 0.5 documents is rounded up.
    assert id_counts_per_stage == [
        Counter(ids)
        for ids in [[1, 1, 2, 3, None]] + [[1, 3, None]] * 2 + [[1, 3, None, None]] * 2
    ]
    reference_tokenizer = SentencePieceProcessor(
        model_file=queries.tokenizer_file(queries.PIECE_MODEL)
    )
    expected_texts = {1: first_text, 3: f"{second_text} [EMAIL]", None: third_text}
    for row in docs.collect():
        assert (row.token_ids, row.n_chars) == (
            reference_tokenizer.encode(expected_texts[row.doc_id]),
            len(expected_texts[row.doc_id]),
        )


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_corpus(spark, [], source=[]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
