"""Find, format and mask text spans using built-in Spark functions. All operations are row-local."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    exists,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from ratoon.llm.columns import bind, prefix_scan

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Detector:
    """Detector for one span kind: ``pattern`` finds leftmost non-overlapping candidates, and ``confirm`` validates each.

    ``score`` receives a match and the text separating it from the previous and next candidates. ``needs`` is a cheap
    prefilter pattern that must occur in every text with a match; other texts are skipped.
    """

    kind: str
    pattern: str
    score: Callable[[Column, Column, Column], Column]
    confirm: Callable[[Column], Column] = lambda match: lit(True)
    needs: str = ""


def find_spans(
    text: Column,
    exact_detectors: Sequence[Detector],
    heuristic_detectors: Sequence[Detector],
    min_score: float,
) -> Column:
    """Return the spans in a non-null text, sorted by start offset and then by detector order.

    Every confirmed match from ``exact_detectors`` is returned. Matches from ``heuristic_detectors`` must also score at
    least ``min_score`` and must not be contained in an earlier span.
    """
    candidates = concat(
        *(
            _detect(text, detector, order)
            for order, detector in enumerate([*exact_detectors, *heuristic_detectors])
        )
    )
    eligible = F.filter(
        candidates,
        lambda span: (span.order < len(exact_detectors)) | (span.score >= min_score),
    )

    def drop_contained_spans(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span.order < len(exact_detectors))
            | (span.end > _before(max_ends, i)),
        )

    selected = bind(
        sort_array(eligible),
        lambda spans: bind(
            _running_max_end(spans),
            lambda max_ends: drop_contained_spans(spans, max_ends),
        ),
    )
    return transform(
        selected, lambda span: struct(span.kind, span.start, span.end, span.score)
    ).cast(SPANS_SCHEMA)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[KIND]``. Overlapping spans are merged and use the first span's kind."""

    def apply_masks(row_spans: Column, max_ends: Column, utf32_bytes: Column) -> Column:
        # UTF-32 uses four bytes per code point, so slicing does not need to scan from the start of the text.
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_UTF32_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            label = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= _before(max_ends, i),
                concat(slice_text(_before(max_ends, i), span.start), label),
            )

        return concat(
            array_join(transform(row_spans, render_segment), ""),
            slice_text(element_at(max_ends, -1), length(text)),
        )

    def apply_masks_if_any(row_spans: Column) -> Column:
        utf32_text = encode(text, "UTF-32")
        result = bind(
            _running_max_end(row_spans),
            lambda max_ends: bind(
                utf32_text,
                lambda utf32_bytes: apply_masks(row_spans, max_ends, utf32_bytes),
            ),
        )
        return when(size(row_spans) > 0, result).otherwise(text)

    return bind(spans, apply_masks_if_any)


def filter_spans_by_kind(spans: Column | str, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def format_spans(spans: Column | str) -> Column:
    """Format the spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _detect(text: Column, detector: Detector, order: int) -> Column:
    """Return one detector's spans. Spark does not expose match offsets, so they are summed from match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            fields = struct(
                (end - length(matches[i])).alias("start"),
                lit(order).alias("order"),
                end.alias("end"),
                lit(detector.kind).alias("kind"),
                detector.score(matches[i], gaps[i], gaps[i + 1])
                .cast("double")
                .alias("score"),
            )
            return when(detector.confirm(matches[i]), fields)

        ends = prefix_scan(
            transform(matches, lambda match, i: length(gaps[i]) + length(match)),
            operator.add,
        )
        return F.filter(transform(ends, build_span), lambda span: span.isNotNull())

    def build_spans_if_any(matches: Column) -> Column:
        spans = bind(
            split(text, detector.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(exists(matches, lambda match: detector.confirm(match)), spans)

    candidates = regexp_extract_all(text, lit(detector.pattern), 0)
    if detector.needs:
        candidates = when(text.rlike(detector.needs), candidates)
    return coalesce(bind(candidates, build_spans_if_any), array())


def _running_max_end(spans: Column) -> Column:
    """Return the inclusive running maximum of the spans' end offsets."""
    return prefix_scan(transform(spans, lambda span: span.end), greatest)


def _before(max_ends: Column, index: Column) -> Column:
    return coalesce(get(max_ends, index - 1), lit(0))
