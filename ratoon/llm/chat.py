"""Parse raw transcripts into role-labelled turns and render them as canonical training text.

Transcripts are tagged line by line with a hidden Markov model (HMM). The hidden state is the speaker's role and
whether the line starts a turn. The observations are the speaker marker type and a few line features, assumed to be
conditionally independent given the state. Viterbi decoding finds the most likely state sequence, so the roles of named
speakers are inferred from context, and a line that only resembles a marker does not start a new turn. Only the
training counts are shuffled.
"""

import operator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    flatten,
    floor,
    forall,
    get,
    inline,
    instr,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    shiftright,
    split,
    struct,
    substr,
    substring,
    transform,
    trim,
    when,
    zip_with,
)

from ratoon.llm.columns import bind, optimization_barrier, prefix_scan, text_or_empty
from ratoon.llm.ragged import Ragged, chunk_slices

# Canonical roles and their common aliases in transcripts.
ROLE_ALIASES = {
    "system": ("system", "context", "developer"),
    "user": (
        "user",
        "human",
        "customer",
        "client",
        "question",
        "q",
        "prompt",
        "instruction",
    ),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "model",
        "agent",
        "answer",
        "a",
        "response",
    ),
    "tool": ("tool", "function", "observation"),
}
ROLES = tuple(ROLE_ALIASES)

# State 2r starts a turn with role r, and state 2r + 1 continues it.
NUM_STATES = 2 * len(ROLES)

# Marker types. Values below NO_MARKER are role indices, used for markers that match a role alias.
NO_MARKER, FIRST_NAME, SECOND_NAME, OTHER_NAME, STRAY_MARKER = range(
    len(ROLES), len(ROLES) + 5
)

# Cardinality of each feature: marker type, previous line type, length bucket, last character and first character.
FEATURE_SIZES = (STRAY_MARKER + 1, 3, 10, 4, 3)

_NAME = r"\p{L}[\p{L}\p{N}_.-]{0,23}+(?: [\p{Lu}\p{N}][\p{L}\p{N}]{0,23}+)?"
_TIMESTAMP_PREFIX = r"(?:\[[0-9:]{4,8}\] )?"
_MARKER_STYLES = (
    rf"#{{1,4}} {_NAME}(?::|$)",
    rf"{_NAME}:",
    rf"\*\*{_NAME}(?::\*\*|\*\*:)",
    rf"\[{_NAME}\]:?",
    rf"<{_NAME}>",
)
_MARKER = rf"^{_TIMESTAMP_PREFIX}(?:{'|'.join(_MARKER_STYLES)})(?: |$)"

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


@dataclass(frozen=True)
class TranscriptModel:
    """HMM transition and emission log probabilities. The last row of ``transitions`` is the initial distribution."""

    transitions: np.ndarray
    emissions: tuple[np.ndarray, ...]

    def likeliest_states(self, lines: Ragged) -> Ragged:
        """Run Viterbi decoding on the line features of a batch of transcripts. Ties go to the earlier role."""
        features = np.unravel_index(lines.values, FEATURE_SIZES)
        scores = sum(table[feature] for table, feature in zip(self.emissions, features))
        # Sort by descending length so that the transcripts still active at any line form a prefix.
        order = np.argsort(-lines.sizes, kind="stable")
        starts = lines.starts()[order]
        active_counts = np.searchsorted(
            -lines.sizes[order], -np.arange(lines.sizes.max(initial=1))
        )
        backpointers = np.zeros(scores.shape, np.int8)
        scores[starts[: active_counts[0]]] += self.transitions[-1]
        for step in range(1, len(active_counts)):
            indices = starts[: active_counts[step]] + step
            path_scores = scores[indices - 1, :, None] + self.transitions[:-1]
            backpointers[indices] = path_scores.argmax(axis=1)
            scores[indices] += path_scores.max(axis=1)
        states = scores.argmax(axis=1).astype(np.int32)
        for step in reversed(range(1, len(active_counts))):
            indices = starts[: active_counts[step]] + step
            states[indices - 1] = backpointers[indices, states[indices]]
        return Ragged(states, lines.sizes)


def train_transcript_model(
    labelled_df: DataFrame, passages_col: str = "passages"
) -> TranscriptModel:
    """Fit the HMM on all labelled transcripts. Only a few hundred aggregated counts are collected to the driver.

    ``passages_col`` names an array of ``role`` and ``text`` structs: the transcript split at the line break before each
    turn, markers included. Rows with no passages or with a role outside ``ROLES`` are ignored. Counts are smoothed with
    a small prior, so the model recognizes the standard role aliases even without training data.
    """

    def get_passage_states(passage: Column) -> Column:
        start_state = 2 * (array_position(lit(list(ROLES)), passage.role) - 1)
        return transform(
            _split_lines(passage.text),
            lambda _, i: (start_state + least(i, lit(1))).cast("int"),
        )

    is_valid = (F.size(passages_col) > 0) & forall(
        passages_col, lambda passage: passage.role.isin(*ROLES)
    )
    lines = flatten(transform(passages_col, lambda passage: _split_lines(passage.text)))
    states = flatten(transform(passages_col, get_passage_states))
    prev_states = F.slice(array_prepend(states, NUM_STATES), 1, F.size(states))
    observations = arrays_zip(
        states.alias("state"),
        prev_states.alias("previous"),
        bind(lines, _encode_line_features).alias("features"),
    )
    strides = np.cumprod((1, *FEATURE_SIZES[:0:-1]))[::-1].tolist()
    feature_values = [
        floor(col("features") / stride) % size
        for stride, size in zip(strides, FEATURE_SIZES)
    ]
    counts_df = (
        labelled_df.where(is_valid)
        .select(inline(observations))
        .select(
            "state",
            posexplode(array("previous", *feature_values)).alias("table", "value"),
        )
        .groupBy("table", "value", "state")
        .count()
    )
    tables = _prior_counts()
    for table_idx, value, state, count in counts_df.collect():
        tables[table_idx][value, state] += count
    with np.errstate(divide="ignore"):
        transitions = np.log(tables[0] / tables[0].sum(axis=1, keepdims=True))
    return TranscriptModel(
        transitions, tuple(np.log(table / table.sum(axis=0)) for table in tables[1:])
    )


def parse_transcripts(transcripts_df: DataFrame, model: TranscriptModel) -> DataFrame:
    """Add or replace a ``turns`` column parsed from ``text``, preserving all rows, including duplicates.

    Each turn has a ``role`` and a ``content`` stripped of its marker and surrounding whitespace. Line endings are
    normalized to LF. Null or blank text produces no turns.
    """

    @arrow_udf("array<int>")
    def viterbi(features: pa.Array) -> pa.Array:
        chunks = chunk_slices(features.value_lengths().to_numpy(), 100_000)
        return pa.concat_arrays(
            [
                model.likeliest_states(Ragged.from_arrow(features[chunk])).to_arrow()
                for chunk in chunks
            ]
        )

    lines = when(
        col("text").rlike(r"\S"), _split_lines(regexp_replace("text", r"^\s+", ""))
    ).otherwise(array())
    features_df = transcripts_df.withColumn(
        "turns", optimization_barrier(bind(lines, _encode_line_features))
    )
    turns = bind(
        viterbi("turns"), lambda states: bind(lines, partial(_extract_turns, states))
    )
    return features_df.withColumn("turns", optimization_barrier(turns))


def render_turns(turns: Column | str) -> Column:
    """Render turns as a struct of canonical ``text`` and the ``assistant_spans`` to train on.

    Each turn is rendered as ``<|im_start|>role``, a newline, the content, ``<|im_end|>`` and a newline. A span covers
    an assistant turn's content and end token. Special tokens in the content are escaped to prevent turn injection. A
    null turns array or null content is treated as empty, and a null role defaults to ``user``.
    """

    def render_turn(turn: Column) -> Column:
        content = regexp_replace(
            text_or_empty(turn.content), r"<\|(im_(?:start|end))\|>", "<| $1 |>"
        )
        role = coalesce(turn.role, lit("user"))
        return concat(lit(TURN_START), role, lit("\n"), content, lit(f"{TURN_END}\n"))

    def get_assistant_span(turn_text: Column, end: Column) -> Column:
        header = f"{TURN_START}assistant\n"
        span = struct(
            (end - length(turn_text) + len(header)).alias("start"),
            (end - 1).alias("end"),
        )
        return when(turn_text.startswith(header), span)

    def build_chat(turn_texts: Column) -> Column:
        end_offsets = prefix_scan(
            transform(turn_texts, lambda turn_text: length(turn_text)), operator.add
        )
        spans = F.filter(
            zip_with(turn_texts, end_offsets, get_assistant_span),
            lambda span: span.isNotNull(),
        )
        return struct(
            array_join(turn_texts, "").alias("text"), spans.alias("assistant_spans")
        )

    return bind(coalesce(transform(turns, render_turn), array()), build_chat)


def format_transcripts(transcripts_df: DataFrame, model: TranscriptModel) -> DataFrame:
    """Run ``parse_transcripts``, then add or replace a ``chat`` column with the result of ``render_turns``."""
    return parse_transcripts(transcripts_df, model).withColumn(
        "chat", optimization_barrier(render_turns("turns"))
    )


def _split_lines(text: Column) -> Column:
    return split(text_or_empty(text), r"\r?\n")


def _encode_line_features(lines: Column) -> Column:
    """Encode each line's features as a single mixed-radix integer with radices ``FEATURE_SIZES``.

    A marker is a ``STRAY_MARKER`` if it is inside a code fence or differs in style from the transcript's first marker.
    """

    def parse_line(line: Column, fence_count: Column) -> Column:
        def build_line_struct(marker: Column) -> Column:
            return struct(
                lower(regexp_extract(marker, _NAME, 0)).alias("speaker"),
                regexp_replace(marker, r"[\p{L}\p{N}_. -]+", "").alias("style"),
                (fence_count % 2 == 1).alias("fenced"),
                substr(line, length(marker) + 1).alias("body"),
            )

        return bind(regexp_extract(line, _MARKER, 0), build_line_struct)

    def encode_lines(parsed_lines: Column, style: Column, names: Column) -> Column:
        def encode_line(line: Column, i: Column) -> Column:
            marker = when(line.speaker == "", NO_MARKER).when(
                line.fenced | (line.style != style), STRAY_MARKER
            )
            for role_idx, aliases in enumerate(ROLE_ALIASES.values()):
                marker = marker.when(line.speaker.isin(*aliases), role_idx)
            for name_idx, marker_type in enumerate((FIRST_NAME, SECOND_NAME)):
                marker = marker.when(line.speaker == get(names, name_idx), marker_type)
            features = (
                marker.otherwise(OTHER_NAME),
                when(i == 0, 0).when(trim(lines[i - 1]) == "", 1).otherwise(2),
                least(length(F.bin(length(line.body) + 1)) - 1, lit(9)),
                instr(lit(".?:"), substring(concat(lit(" "), line.body), -1, 1)),
                when(line.body.rlike(r"^\p{Lu}"), 0)
                .when(line.body.rlike(r"^\p{L}"), 1)
                .otherwise(2),
            )
            encoded = lit(0)
            for feature, size in zip(features, FEATURE_SIZES):
                encoded = encoded * size + feature
            return encoded

        return transform(parsed_lines, encode_line)

    def encode_transcript(parsed_lines: Column) -> Column:
        marker_lines = F.filter(
            parsed_lines, lambda line: (line.speaker != "") & ~line.fenced
        )
        role_aliases = lit(
            [alias for aliases in ROLE_ALIASES.values() for alias in aliases]
        )

        def encode_with_style(style: Column) -> Column:
            speakers = F.filter(marker_lines, lambda line: line.style == style).speaker
            return bind(
                array_except(speakers, role_aliases),
                lambda names: encode_lines(parsed_lines, style, names),
            )

        return bind(get(marker_lines, 0).style, encode_with_style)

    fence_counts = prefix_scan(
        transform(lines, lambda line: line.startswith("```").cast("int")), operator.add
    )
    return bind(zip_with(lines, fence_counts, parse_line), encode_transcript)


def _extract_turns(states: Column, lines: Column) -> Column:
    def build_turns(start_indices: Column) -> Column:
        def build_turn(start: Column, turn_idx: Column) -> Column:
            end = coalesce(get(start_indices, turn_idx + 1), F.size(lines)) - 1
            first_line = regexp_replace(lines[start], _MARKER, "")
            turn_lines = transform(
                sequence(start, end),
                lambda i: when(i == start, first_line).otherwise(lines[i]),
            )
            content = btrim(array_join(turn_lines, "\n"), lit(" \t\r\n"))
            return struct(
                lit(list(ROLES))[shiftright(states[start], 1)].alias("role"),
                content.alias("content"),
            )

        return transform(start_indices, build_turn)

    turn_starts = transform(states, lambda state, i: when(state % 2 == 0, i))
    return bind(F.filter(turn_starts, lambda i: i.isNotNull()), build_turns)


def _prior_counts() -> list[np.ndarray]:
    """Return pseudocounts by state for transitions, then for each feature. The role cannot change within a turn."""
    system, user, assistant, tool = range(0, NUM_STATES, 2)
    transitions = np.zeros((NUM_STATES + 1, NUM_STATES))
    transitions[:, ::2] = 0.1
    transitions[-1, [system, user]] = 1, 3
    for start_state, reply_state in (
        (system, user),
        (user, assistant),
        (assistant, user),
        (tool, assistant),
    ):
        transitions[start_state : start_state + 2, [start_state + 1, reply_state]] = 5

    markers, *other_features = (np.ones((size, NUM_STATES)) for size in FEATURE_SIZES)
    markers *= 0.01
    markers[range(len(ROLES)), range(0, NUM_STATES, 2)] = 10
    markers[FIRST_NAME : OTHER_NAME + 1, [user, assistant]] = [
        [2, 0.2],
        [0.2, 2],
        [0.2, 0.2],
    ]
    markers[NO_MARKER:, 1::2] = np.array([[20], [0.2], [0.2], [1], [1]])
    return [transitions, markers, *other_features]
