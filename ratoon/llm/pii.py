"""Detect and redact personally identifiable information (PII), using built-in Spark functions and no shuffle.

Regular expressions find candidate spans, checksums and range checks validate them, and context keywords adjust a
confidence score between 0 and 1. The patterns are possessive and never start inside a run of characters they match,
so a long run of letters or digits is scanned in linear time without growing the stack.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    substr,
    transform,
    when,
)

from ratoon.llm.columns import optimization_barrier, text_or_empty
from ratoon.llm.spans import Detector, find_spans, mask_spans

# Number of characters searched for context keywords (cues) around a match, and the score adjustment for a cue.
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
CUE_WEIGHT = 0.35

# Context keywords for each kind of PII, and keywords that suggest a number is not PII.
EMAIL_CUES = "e-?mail|mail|contact|write|correo|courriel"
IP_CUES = "ip|ipv6|address|host|client|login|adresse|dirección"
CARD_CUES = (
    "card|visa|mastercard|amex|credit|debit|payment|karte|kreditkarte|carte|tarjeta"
)
PHONE_CUES = "phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono"
BANK_CUES = "iban|bank|account|transfer|konto|compte|cuenta"
SSN_CUES = "ssn|social security|taxpayer"
IMPERSONAL_CUES = "order|invoice|serial|version|build|isbn|sku|part|tracking"


def passes_luhn(number: Column) -> Column:
    """Check whether the digits pass the Luhn checksum used by payment cards."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = reverse(regexp_extract_all(number, lit("[0-9]"), 0))
    return (
        aggregate(
            transform(reversed_digits, luhn_term), lit(0), lambda acc, term: acc + term
        )
        % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Check whether an IBAN passes the mod-97 checksum, in which A to Z map to 10 to 35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rearranged = concat(substr(account, lit(5)), left(account, lit(4)))
    return (
        aggregate(
            regexp_extract_all(rearranged, lit("[A-Z0-9]"), 0), lit(0), update_remainder
        )
        == 1
    )


def context_scorer(
    base_score: float, cues: str
) -> Callable[[Column, Column, Column], Column]:
    """Build a scorer that raises ``base_score`` for nearby ``cues`` and lowers it for nearby ``IMPERSONAL_CUES``."""

    def score(_: Column, before: Column, after: Column) -> Column:
        context = concat_ws(
            " ", right(before, lit(CONTEXT_BEFORE)), left(after, lit(CONTEXT_AFTER))
        )
        boost, penalty = (
            context.rlike(rf"(?iU)\b(?:{words})\b").cast("int")
            for words in (cues, IMPERSONAL_CUES)
        )
        return F.round(
            greatest(
                lit(0), least(lit(1), base_score + CUE_WEIGHT * (boost - penalty))
            ),
            2,
        )

    return score


def _has_digits(match: Column, min_digits: int, max_digits: int) -> Column:
    return length(regexp_replace(match, "[^0-9]+", "")).between(min_digits, max_digits)


def _is_card(match: Column) -> Column:
    return _has_digits(match, 14, 19) & passes_luhn(match)


def _is_phone(match: Column) -> Column:
    return _has_digits(match, 10, 15)


def _is_ipv4(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_ipv6(match: Column) -> Column:
    groups = regexp_count(match, lit("[^:]+"))
    double_colons = regexp_count(match, lit("(?=::)"))
    return when(double_colons == 0, groups == 8).otherwise(
        (double_colons == 1) & groups.between(3, 7)
    )


def _is_issued_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IBAN = (
    r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: [A-Z0-9]{1,3})?)\b"
)
_CARD_LAYOUTS = (
    r"\b[2-6][0-9]{3}(?:[0-9]{11,12}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})\b"
)
_IPV6 = r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"
_LOCAL_PHONE = r"(?<![\w+-])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[1-9](?:[ ./-]?[0-9]){7,10})\b"

HIGH_CONFIDENCE_DETECTORS = (
    Detector("email", _EMAIL, context_scorer(0.9, EMAIL_CUES), needs="@"),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        context_scorer(0.6, IP_CUES),
        _is_ipv4,
    ),
    Detector(
        "card", r"[0-9](?:[\x20-]?[0-9])++", context_scorer(0.7, CARD_CUES), _is_card
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        context_scorer(0.7, PHONE_CUES),
        _is_phone,
    ),
)
SCORED_DETECTORS = (
    Detector("iban", _IBAN, context_scorer(0.9, BANK_CUES), passes_mod_97),
    # Catches card numbers that the "card" detector rejects because its match includes adjacent digits.
    Detector("payment", _CARD_LAYOUTS, context_scorer(0.6, CARD_CUES), passes_luhn),
    Detector("ipv6", _IPV6, context_scorer(0.6, IP_CUES), _is_ipv6, needs=":"),
    Detector(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        context_scorer(0.5, SSN_CUES),
        _is_issued_ssn,
    ),
    Detector("local_phone", _LOCAL_PHONE, context_scorer(0.3, PHONE_CUES)),
)


def pii_spans(text: Column | str, min_score: float = 0.5) -> Column:
    """Return the PII spans in a text as an array of ``kind``, ``start``, ``end`` and ``score``, ordered by start.

    Matches from ``HIGH_CONFIDENCE_DETECTORS`` are included regardless of score, while those from ``SCORED_DETECTORS``
    must reach ``min_score``. A candidate that fails validation is dropped without retrying a shorter match. A null or
    empty text has no spans.
    """
    text = text_or_empty(text)
    return when(
        text.rlike("[0-9@]"),
        find_spans(text, HIGH_CONFIDENCE_DETECTORS, SCORED_DETECTORS, min_score),
    ).otherwise(array())


def find_pii(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add or replace a ``spans`` column with the result of ``pii_spans``. Duplicate rows are preserved."""
    return docs.withColumn("spans", optimization_barrier(pii_spans("text", min_score)))


def redact_pii(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Replace each PII span in ``text`` with ``[KIND]``. Null texts and all other columns are unchanged."""
    return docs.withColumn(
        "text",
        optimization_barrier(mask_spans(col("text"), pii_spans("text", min_score))),
    )
