"""Locating and replacing parts of a text with SQL functions, in time linear in its length.

A span is a struct with a ``start`` and an exclusive ``end``, counted in code points from 0.
"""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_repeat,
    concat,
    decode,
    element_at,
    encode,
    exists,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    repeat,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tripcarbon.llm.columns import evaluate_once

_FIXED_WIDTH_ENCODING = "UTF-32"
# A decoder swallows one leading mark, which must not be one that belongs to the text.
_BYTE_ORDER_MARK = codecs.BOM_UTF32_BE


def find_spans(
    text: Column, pattern: str, wanted: Callable[[Column], Column]
) -> Column:
    """The spans, with their ``value``, of those leftmost non-overlapping matches whose value is ``wanted``."""

    def spans_of(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _cumulative_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        spans = zip_with(
            matches,
            ends,
            lambda match, end: _make_span(end - length(match), end, match),
        )
        return when(
            exists(matches, wanted), F.filter(spans, lambda span: wanted(span.value))
        ).otherwise(array())

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), spans_of)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """The text with each of the sorted ``spans`` replaced. Spans that overlap are cut out together."""

    def rewritten(wide: Column) -> Column:
        # Cutting UTF-8 scans it from the start. At four bytes per code point, a cut is a plain copy.
        def piece(start: Column, end: Column) -> Column:
            return decode(
                concat(
                    lit(_BYTE_ORDER_MARK), wide.substr(4 * start + 1, 4 * (end - start))
                ),
                _FIXED_WIDTH_ENCODING,
            )

        def assemble(ends: Column) -> Column:
            # Text is free of spans only between the i-th smallest end and the next start, if that is later.
            parts = transform(
                spans,
                lambda span, i: concat(piece(ends[i], span.start), replacement(span)),
            )
            return concat(
                array_join(parts, ""), piece(element_at(ends, -1), length(text))
            )

        return evaluate_once(sort_array(array_append(spans["end"], 0)), assemble)

    return when(
        size(spans) > 0, evaluate_once(encode(text, _FIXED_WIDTH_ENCODING), rewritten)
    ).otherwise(text)


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with a space for each code point in any of the sorted ``spans``, so that all others keep their place."""

    def blanked(ends: Column) -> Column:
        apart = transform(
            spans,
            lambda span, i: _make_span(
                greatest(span.start, ends[i]), ends[i + 1], lit(" ")
            ),
        )
        return replace_spans(
            text, apart, lambda span: repeat(span.value, span.end - span.start)
        )

    return evaluate_once(sort_array(array_append(spans["end"], 0)), blanked)


def _make_span(start: Column, end: Column, value: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"), value.alias("value"))


def _cumulative_sums(lengths: Column) -> Column:
    """Lay positive lengths end to end and read off where each stops. A fold would copy its array at every step."""
    stops = flatten(
        transform(
            lengths, lambda n: array_append(array_repeat(lit(False), n - 1), True)
        )
    )
    return array_compact(transform(stops, lambda stop, i: when(stop, i + 1)))
