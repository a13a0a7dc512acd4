"""Detect credentials in text using known patterns and a randomness score.

Two character-level, first-order Markov chains are trained on labelled samples, one on random strings and one on
ordinary identifiers. A token's score is the log-likelihood ratio of the two. Training and scanning use only built-in
Spark functions, and scanning needs no shuffle.
"""

import string

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    base64,
    coalesce,
    col,
    concat_ws,
    create_map,
    explode,
    get,
    greatest,
    initcap,
    instr,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    sha2,
    shiftrightunsigned,
    split,
    substring,
    transform,
    translate,
    unhex,
    xxhash64,
)

from ratoon.llm.columns import bind, optimization_barrier, text_or_empty
from ratoon.llm.spans import Detector, find_spans, mask_spans

# A character's state is its 1-based index in this string. State 0 is the start of a token, or any other character.
ALPHABET = string.ascii_letters + string.digits + "+/_=-"
NUM_STATES = len(ALPHABET) + 1

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN_KINDS = ("assign", "access", "hex")

# Words that are common in source code identifiers, regardless of the corpus language.
PROGRAM_WORDS = """
    abstract account action adapter add address application array async attribute auth base block body buffer build
    builder button cache callback change check child class client close column command component config connection
    content context controller count create current data database default delete description display document
    download element empty engine error event exception execute export factory fetch field file filter find format
    function get global group handler header height helper http image index input instance interface item job json
    key label layout length library limit list listener load local manager map max message method model module name
    network next node number object option output package page parse path policy position private process project
    property provider public query queue read remove request resource response result row schema search security
    server service session set size source start state status storage stream string system table task template test
    text thread time type update user util validate value version view widget width window worker write zone
""".split()


class RandomnessModel:
    """Row-major table of ln P(transition | random) - ln P(transition | ordinary) for each state transition."""

    def __init__(self, log_ratios: np.ndarray):
        self.log_ratios = log_ratios
        self._table = lit(log_ratios)

    def score(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio. A positive score means it is more likely random than ordinary."""
        return aggregate(
            _transition_indices(token),
            lit(0.0),
            lambda acc, transition: acc + self._table[transition],
        )


def train_randomness_model(
    samples: DataFrame, smoothing: float = 1.0
) -> RandomnessModel:
    """Train both Markov chains on rows of ``token`` and ``is_random``, ignoring rows where either is null.

    Only transition counts, at most two per state pair, are collected to the driver. With no samples, all scores are zero.
    """
    transitions_df = samples.where(col("is_random").isNotNull()).select(
        "is_random", explode(_transition_indices(col("token")))
    )
    counts = np.full((2, NUM_STATES, NUM_STATES), float(smoothing))
    for is_random, transition, count in (
        transitions_df.groupBy(*transitions_df.columns).count().collect()
    ):
        counts[int(is_random), *divmod(transition, NUM_STATES)] += count
    ordinary_log_probs, random_log_probs = np.log(
        counts / counts.sum(axis=2, keepdims=True)
    )
    return RandomnessModel((random_log_probs - ordinary_log_probs).round(2).ravel())


def generate_training_samples(
    docs: DataFrame, max_documents: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate a balanced training set of identifiers and random strings, for use without labelled secrets.

    A few consecutive words are taken from each document in a seeded sample of at most ``max_documents``, so that long
    corpus words score as ordinary. Another ``max_documents`` phrases are sampled from ``PROGRAM_WORDS``. Each phrase
    is formatted in common naming styles, and its hash is encoded in common key formats.
    """
    sample_hash = xxhash64("doc_id", lit(seed))
    sample_fraction = min(1.0, 2 * max_documents / max(docs.count(), 1))
    passage = substring(
        text_or_empty(),
        pmod(sample_hash, greatest(length(text_or_empty()) - 80, lit(1))).cast("int")
        + 1,
        80,
    )
    corpus_phrases_df = (
        docs.where(shiftrightunsigned(sample_hash, 1) <= sample_fraction * 2.0**63)
        .select(
            sample_hash.alias("draw"),
            F.slice(regexp_extract_all(passage, lit("[A-Za-z]{3,}"), 0), 2, 4),
        )
        .toDF("draw", "words")
        .orderBy("draw", "words")
        .limit(max_documents)
    )
    vocabulary = split(lit(" ".join(PROGRAM_WORDS)), " ")
    word_indices = [
        pmod(F.hash("id", lit(seed), lit(position)), lit(len(PROGRAM_WORDS)))
        for position in range(3)
    ]
    program_phrases_df = docs.sparkSession.range(max_documents).select(
        xxhash64("id", lit(~seed)),
        array(*(vocabulary[index] for index in word_indices)),
    )
    phrase = F.lower(array_join("words", " "))
    tokens_by_label = create_map(
        lit(False),
        _identifier_variants(phrase, col("draw")),
        lit(True),
        _random_keys(col("draw")),
    )
    return (
        corpus_phrases_df.union(program_phrases_df)
        .select(explode(tokens_by_label).alias("is_random", "tokens"))
        .select(explode("tokens").alias("token"), "is_random")
    )


def secret_spans(
    text: Column | str,
    model: RandomnessModel,
    *,
    min_length: int = 20,
    min_score: float = 12,
) -> Column:
    """Return the secrets in a text as an array of ``kind``, ``start``, ``end`` and ``score``, ordered by start.

    Three known patterns are always reported: ``assign``, an entire assignment of six or more characters to a password,
    secret, token or API key; ``access``, a cloud access key id; and ``hex``, 24 or more hexadecimal digits. Any other
    token of at least ``min_length`` characters is reported as ``random`` if it scores at least ``min_score``.

    Null or empty text has no spans. Runtime is nearly linear in the length of the text.
    """

    def score_match(match: Column, *_: Column) -> Column:
        return model.score(match)

    def extract_assigned_value(match: Column) -> Column:
        return regexp_extract(match, ASSIGNMENT_PATTERN, 2)

    known_detectors = [
        Detector(
            "assign",
            ASSIGNMENT_PATTERN,
            score=lambda match, *_: score_match(extract_assigned_value(match)),
            confirm=lambda match: length(extract_assigned_value(match)) >= 6,
            needs="[:=]",
        ),
        Detector("access", "AKIA[A-Z0-9]{16,}", score_match),
        Detector("hex", "[0-9a-f]{24,}", score_match),
    ]
    token_pattern = f"(?<![{ALPHABET}])[{ALPHABET}]{{{min_length},}}"
    random_detector = Detector(
        "random",
        token_pattern,
        score_match,
        confirm=lambda match: score_match(match) >= min_score,
    )
    return find_spans(
        text_or_empty(text), known_detectors, [random_detector], min_score
    )


def find_secrets(
    docs: DataFrame, model: RandomnessModel, **options: float
) -> DataFrame:
    """Add or replace the ``spans`` column with the result of ``secret_spans``. Duplicate rows are preserved."""
    return docs.withColumn(
        "spans", optimization_barrier(secret_spans("text", model, **options))
    )


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, **options: float
) -> DataFrame:
    """Replace each secret in ``text`` with ``[KIND]``. Null text and all other columns are unchanged."""
    return docs.withColumn(
        "text",
        optimization_barrier(
            mask_spans(col("text"), secret_spans("text", model, **options))
        ),
    )


def _transition_indices(token: Column) -> Column:
    """Return the token's state transitions as indices into the flattened transition matrix."""

    def to_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * NUM_STATES + state,
        )

    characters = array_remove(split(token, ""), "")
    return bind(
        transform(characters, lambda character: instr(lit(ALPHABET), character)),
        to_transitions,
    )


def _identifier_variants(phrase: Column, sample_hash: Column) -> Column:
    """Format the phrase in Pascal, snake, constant and kebab case, and as a numbered path."""
    number = pmod(sample_hash, lit(1_000_000)).cast("string")
    return array(
        translate(initcap(phrase), " ", ""),
        translate(phrase, " ", "_"),
        translate(F.upper(phrase), " ", "_"),
        concat_ws("-", translate(phrase, " ", "-"), number),
        concat_ws("/", number, translate(phrase, " ", "/")),
    )


def _random_keys(sample_hash: Column) -> Column:
    """Generate pseudorandom keys in hex, standard and URL-safe Base64, and lowercase and uppercase alphanumerics."""
    digests = [sha2(concat_ws(":", sample_hash, lit(salt)), 256) for salt in range(5)]
    standard, url_safe, lower, upper = (
        rtrim(base64(unhex(digest)), lit("=")) for digest in digests[1:]
    )
    return array(
        substring(digests[0], 1, 32),
        standard,
        translate(url_safe, "+/", "-_"),
        translate(F.lower(lower), "+/", ""),
        translate(F.upper(upper), "+/", ""),
    )
