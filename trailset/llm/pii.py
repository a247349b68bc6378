"""PII detection with built-in Spark functions: regex matching, checksum validation and context-based scoring.

Detection runs per row in a single scan, with no Python UDFs or shuffle. The patterns use possessive quantifiers and
match only at the start of a character run, which prevents catastrophic backtracking and stack overflows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    concat_ws,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from trailset.llm.frames import evaluate_once, sanitize_text

SPANS_TYPE = "array<struct<start bigint, rank int, end bigint, kind string, score double, certain boolean>>"
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT, DOUBT = 0.35, 0.3
# Keywords suggesting that a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "order|invoice|serial|version|isbn|sku|tracking|ticket|commit|checksum"
)


def extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _weighted_sum(
    digits: Column, term_fn: Callable[[Column, Column], Column]
) -> Column:
    """Sum ``term_fn(digit, index)`` over the digits, using zero-based indices."""
    terms = transform(
        split(digits, ""),
        lambda digit, index: term_fn(F.ascii(digit) - ord("0"), index),
    )
    return aggregate(terms, lit(0), lambda total, value: total + value)


def passes_luhn(match: Column, fewest: int = 14) -> Column:
    """Check that ``match`` has between ``fewest`` and 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    digits = reverse(extract_digits(match))
    return length(digits).between(fewest, 19) & (
        _weighted_sum(digits, luhn_term) % 10 == 0
    )


def passes_mod_97(match: Column) -> Column:
    """Validate an IBAN: move the first four characters to the end, map letters to 10-35 and check mod 97 is 1."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        digit = F.ascii(char) - ord("0")
        letter = F.ascii(char) - ord("A") + 10
        return (
            when(digit < 10, remainder * 10 + digit).otherwise(remainder * 100 + letter)
            % 97
        )

    rotated = regexp_replace(translate(match, " ", ""), "^(.{4})(.*)$", "$2$1")
    return length(rotated).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


def passes_routing_check(match: Column) -> Column:
    """Validate a US ABA routing number: its digits, weighted 3, 7, 1, must sum to a multiple of ten."""
    return (
        _weighted_sum(match, lambda digit, index: digit * lit([3, 7, 1])[index % 3])
        % 10
        == 0
    )


def has_octets(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def has_hextets(match: Column) -> Column:
    """Check for an IPv6 address: eight groups, or one ``::`` and at least three (fewer usually means source code)."""
    n_groups = regexp_count(match, lit("[^:]+"))
    groups_pattern = "[^:]+(?::[^:]+)*"
    is_full_form = match.rlike(f"^{groups_pattern}$") & (n_groups == 8)
    return is_full_form | (
        match.rlike(f"^(?:{groups_pattern})?::(?:{groups_pattern})?$")
        & n_groups.between(3, 7)
    )


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``pattern`` is a Java regex whose leftmost non-overlapping matches are the candidate spans, and ``confirms``
    validates them. The base ``score`` is raised by a nearby ``context`` keyword and lowered by a negative one.
    A ``certain`` kind is reported regardless of its score. Texts that do not match ``trigger`` are skipped.
    """

    kind: str
    pattern: str
    score: float
    context: str
    confirms: Callable[[Column], Column] = isnotnull
    certain: bool = False
    trigger: str = "[0-9]"


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.85,
        context="e-?mail|mail|contact|write",
        certain=True,
        trigger="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.6,
        context="ip|ipv4|address|host|server|client",
        confirms=has_octets,
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        score=0.65,
        context="card|credit|debit|visa|mastercard|amex",
        confirms=passes_luhn,
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.6,
        context="phone|telephone|tel|call|mobile|fax",
        confirms=lambda match: length(extract_digits(match)).between(10, 15),
        certain=True,
        trigger=r"\+",
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: (?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?)\b",
        score=0.85,
        context="iban|account|bank|transfer",
        confirms=passes_mod_97,
    ),
    # A card number adjacent to other digits, such as an expiry date, which the "card" recognizer misses.
    Recognizer(
        "pan",
        r"\b(?:(?<=[0-9][ -])[0-9]{4}(?:[ -]?[0-9]{4}){3}\b|[0-9]{4}(?:[ -]?[0-9]{4}){3}(?=[ -][0-9]))",
        score=0.4,
        context="card|credit|debit|visa|mastercard|expiry|expires|cvv|cvc",
        confirms=passes_luhn,
    ),
    Recognizer(
        "routing",
        r"\b[0-9]{9}\b",
        score=0.3,
        context="routing|aba|bank|wire",
        confirms=passes_routing_check,
    ),
    Recognizer(
        "ssn",
        r"\b(?<!-)[0-9]{3}-[0-9]{2}-[0-9]{4}\b(?!-)",
        score=0.4,
        context="ssn|social security|taxpayer",
        confirms=lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
    ),
    Recognizer(
        "secret",
        r"""[A-Za-z0-9_/+-](?<=[=:"' ].)[A-Za-z0-9_/+-]{19,}+""",
        score=0.3,
        context="token|secret|password|passwd|key|bearer",
        confirms=lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
    ),
    Recognizer(
        "ipv6",
        r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,8}+(?![0-9A-Za-z:])",
        score=0.6,
        context="ip|ipv6|address|host|server|client",
        confirms=has_hextets,
        trigger=":[0-9A-Fa-f]{0,4}:",
    ),
    # A North American number without its country code. Neither its area code nor its exchange starts with 0 or 1.
    Recognizer(
        "national_phone",
        r"[(0-9](?<![0-9A-Za-z.+-].|\+[0-9]{1,3} .)(?:(?<=\()[0-9]{3}\) ?|(?<!\()[0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}\b",
        score=0.4,
        context="phone|telephone|tel|call|mobile|fax",
        confirms=lambda match: extract_digits(match).rlike("^[2-9]..[2-9]"),
    ),
)


def find_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add ``pii_spans``: an array of ``(kind, start, end, score, certain)`` sorted by start, then recognizer order.

    Offsets are zero-based code points, and the end is exclusive. Spans of different kinds may overlap. A span that
    is not ``certain`` must reach ``min_score``. Null or empty text yields an empty array. Rows are processed
    independently, so duplicates are preserved. Other columns pass through; an existing ``pii_spans`` is overwritten.
    """

    def detect_spans(text: Column) -> Column:
        candidates = []
        for trigger in dict.fromkeys(recognizer.trigger for recognizer in recognizers):
            span_arrays = [
                _find_spans(text, r, rank)
                for rank, r in enumerate(recognizers)
                if r.trigger == trigger
            ]
            candidates.append(
                when(text.rlike(trigger), concat(*span_arrays)).otherwise(array())
            )
        spans = sort_array(
            F.filter(
                concat(*candidates),
                lambda span: span.certain | (span.score >= min_score),
            )
        )
        fields = ("kind", "start", "end", "score", "certain")
        return transform(
            spans, lambda span: struct(*(span[name].alias(name) for name in fields))
        )

    return docs.withColumn("pii_spans", evaluate_once(sanitize_text(), detect_spans))


def _find_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return the validated and scored spans for one recognizer.

    Spark returns regex matches without offsets. Splitting on the same pattern gives the gaps between matches, and
    the cumulative gap and match lengths give the offsets. Each context window is assembled from adjacent gaps and
    matches, which avoids rescanning the text for every match.
    """

    def build_span(match: Column, end: Column, before: Column, after: Column) -> Column:
        context = concat_ws(
            " ", right(before, lit(CONTEXT_BEFORE)), left(after, lit(CONTEXT_AFTER))
        )
        score = (
            recognizer.score
            + SUPPORT * _contains_keyword(context, recognizer.context)
            - DOUBT * _contains_keyword(context)
        )
        span = struct(
            end - length(match),
            lit(rank),
            end,
            lit(recognizer.kind),
            F.round(greatest(least(score, lit(1.0)), lit(0.0)), 6),
            lit(recognizer.certain),
        )
        return when(recognizer.confirms(match), span)

    def locate_matches(matches: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            matches,
            lambda match, index: (length(gaps[index]) + length(match)).cast("bigint"),
        )

        def get_left_segment(_: Column, index: Column) -> Column:
            return right(
                concat_ws("", get(matches, index - 1), gaps[index]), lit(CONTEXT_BEFORE)
            )

        def get_right_segment(_: Column, index: Column) -> Column:
            return left(
                concat_ws("", gaps[index + 1], get(matches, index + 1)),
                lit(CONTEXT_AFTER),
            )

        def build_spans(
            ends: Column, left_segments: Column, right_segments: Column
        ) -> Column:
            # A segment containing a match has at least one character, so N segments fill an N-character window.
            def build_span_with_context(match: Column, index: Column) -> Column:
                lookback = least(index + 1, lit(CONTEXT_BEFORE))
                before = F.slice(left_segments, index + 2 - lookback, lookback)
                after = F.slice(right_segments, index + 1, CONTEXT_AFTER)
                return build_span(
                    match, ends[index], array_join(before, ""), array_join(after, "")
                )

            return transform(matches, build_span_with_context)

        segments = transform(matches, get_left_segment).alias("leads"), transform(
            matches, get_right_segment
        ).alias("trails")
        span_inputs = struct(
            evaluate_once(segment_lengths, running_totals).alias("ends"), *segments
        )
        return evaluate_once(
            span_inputs,
            lambda inputs: build_spans(inputs.ends, inputs.leads, inputs.trails),
        )

    def matches_to_spans(matches: Column) -> Column:
        spans = evaluate_once(
            split(text, recognizer.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, array_compact(spans.cast(SPANS_TYPE))).otherwise(
            array()
        )

    return evaluate_once(
        regexp_extract_all(text, lit(recognizer.pattern), 0), matches_to_spans
    )


def _contains_keyword(text: Column, keywords: str = NEGATIVE_CONTEXT_WORDS) -> Column:
    return text.rlike(rf"(?i)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})").cast("int")


def running_totals(values: Column) -> Column:
    """Compute prefix sums of a non-empty array by recursive doubling, since appending would take quadratic time."""

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.pow(2.0, level).cast("int")
        return transform(
            totals,
            lambda total, index: total + coalesce(get(totals, index - stride), lit(0)),
        )

    return aggregate(
        sequence(lit(0), log2(size(values)).cast("int")),
        values.cast("array<bigint>"),
        scan_step,
    )
