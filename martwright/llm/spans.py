"""Native expressions over arrays of spans: structs with ``start`` and an exclusive ``end``.

Positions count code points from 0. Every expression takes about linear time in the text and its
spans, so a long text with very many findings needs neither a shuffle nor Python.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    array_sort,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    format_string,
    get,
    greatest,
    length,
    lit,
    log2,
    sequence,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

# The decoder drops one leading mark, which must not be a character of the text.
_BYTE_ORDER_MARK = codecs.BOM_UTF32_BE


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even if ``body`` uses it for every array element."""
    return get(transform(array(value), lambda bound: body(bound)), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each integer, ``combine`` folded over it and those before it; 0 must be neutral.

    Each step combines the array with a copy shifted twice as far as in the step before.
    """

    def scan(values: Column) -> Column:
        size = F.size(values)

        def widen(sofar: Column, exponent: Column) -> Column:
            shift = F.pow(lit(2), exponent).cast("int")
            shifted = F.slice(concat(array_repeat(lit(0), shift), sofar), 1, size)
            return zip_with(sofar, shifted, combine)

        exponents = sequence(lit(0), log2(greatest(size - 1, lit(1))).cast("int"))
        return aggregate(exponents, values.cast("array<int>"), widen)

    return let(values, scan)


def _with_running_max_end(
    spans: Column, body: Callable[[Column, Column], Column]
) -> Column:
    """``body`` of the spans by start and of ``reach``, where ``reach[i]`` ends the first i spans."""

    def ordered(spans: Column) -> Column:
        ends = concat(array(lit(0)), spans["end"])
        reach = prefix_scan(ends, lambda left, right: greatest(left, right))
        return let(reach, lambda reach: body(spans, reach))

    def longest_first(left: Column, right: Column) -> Column:
        by_start = left["start"] - right["start"]
        return when(by_start != 0, by_start).otherwise(right["end"] - left["end"])

    return let(array_sort(spans, longest_first), ordered)


def count_covered_positions(spans: Column) -> Column:
    """The number of positions inside at least one span."""

    def total(spans: Column, reach: Column) -> Column:
        gains = transform(
            spans,
            lambda span, i: get(reach, i + 1) - greatest(span["start"], get(reach, i)),
        )
        return aggregate(gains, lit(0).cast("long"), lambda sofar, gain: sofar + gain)

    return _with_running_max_end(spans, total)


def replaced(text: Column, spans: Column, marker: Callable[[Column], Column]) -> Column:
    """The text with each run of overlapping spans replaced by ``marker`` of its first span."""

    def rewrite(spans: Column, reach: Column) -> Column:
        # Four bytes a character: a piece is found by arithmetic, not by scanning from the start.
        def from_fixed_width(wide: Column) -> Column:
            def piece(start: Column, end: Column) -> Column:
                cut = substr(wide, start * 4 + 1, (end - start) * 4)
                return decode(concat(lit(_BYTE_ORDER_MARK), cut), "UTF-32")

            def before(span: Column, i: Column) -> Column:
                kept = piece(get(reach, i), span["start"])
                return when(span["start"] >= get(reach, i), concat(kept, marker(span)))

            rest = piece(element_at(reach, -1), length(text))
            return concat_ws("", transform(spans, before), rest)

        return let(encode(text, "UTF-32"), from_fixed_width)

    return when(F.size(spans) > 0, _with_running_max_end(spans, rewrite)).otherwise(
        text
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """The text with its spans replaced by their ``kind`` in brackets, such as ``[EMAIL]``."""
    return replaced(
        text, spans, lambda span: format_string("[%s]", upper(span["kind"]))
    )


def listed(spans: Column) -> Column:
    """The spans in their order as ``kind:start:end``, with commas between."""
    parts = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(parts, ",")
