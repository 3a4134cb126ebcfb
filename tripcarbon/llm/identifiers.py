"""Regex detectors for personally identifiable information (PII), limited to direct identifiers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tripcarbon.llm.columns import evaluate_once
from tripcarbon.llm.spans import find_spans


@dataclass(frozen=True)
class Detector:
    """A Java regex ``pattern`` for one entity type, with a validator for its matches.

    ``clue`` is a cheaper prefilter regex: texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    clue: str = ""
    is_valid: Callable[[Column], Column] = isnotnull

    def spans(self, text: Column) -> Column:
        return when(
            text.rlike(self.clue), find_spans(text, self.pattern, self.is_valid)
        ).otherwise(array())


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        scaled = digit.cast("int") * (index % 2 + 1)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    def has_valid_length_and_checksum(digits: Column) -> Column:
        checksum = aggregate(
            transform(split(reverse(digits), ""), compute_luhn_term),
            lit(0),
            lambda acc, x: acc + x,
        )
        return length(digits).between(12, 19) & (checksum % 10 == 0)

    return evaluate_once(_extract_digits(value), has_valid_length_and_checksum)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows, without changing the matches.
_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
PII_DETECTORS = (
    Detector(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Detector(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _is_ip_address
    ),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", _is_card_number),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+", _is_phone_number),
)


def find_entity_spans(
    text: Column, detectors: Sequence[Detector] = PII_DETECTORS
) -> Column:
    """Run each detector independently and return all spans, sorted by ``start`` and then by detector order."""

    def find_tagged_spans(rank: int, detector: Detector) -> Column:
        return transform(
            detector.spans(text),
            lambda span: tag_span(span, rank, detector.kind, span.value),
        )

    return sort_array(
        concat(
            *(
                find_tagged_spans(rank, detector)
                for rank, detector in enumerate(detectors)
            )
        )
    )


def tag_span(span: Column, rank: int, kind: str, value: Column) -> Column:
    """Build a span struct with ``kind`` and ``value``, with fields ordered to sort by start and then by ``rank``."""
    return struct(
        span["start"].alias("start"),
        lit(rank).alias("rank"),
        span["end"].alias("end"),
        lit(kind).alias("kind"),
        value.alias("value"),
    )
