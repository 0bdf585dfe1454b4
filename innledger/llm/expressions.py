"""Column expressions for regex matches, offsets and substrings, near-linear in text length."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    floor,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

SLICE_BLOCK = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute the inclusive prefix scan of an array (a cumulative sum by default).

    The stride doubles on each pass, avoiding the quadratic copying cost of repeated appends.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def build_strides(array: Column) -> Column:
        exponents = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return transform(
            exponents, lambda exponent: F.pow(lit(2), exponent).cast("int")
        )

    return let(values, lambda array: aggregate(build_strides(array), array, scan_step))


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of a pattern, which must not match an empty string.

    Each match is a struct of its ``value``, its ``start`` and ``end`` offsets, and the text
    ``before`` and ``after`` it, up to the adjacent matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        offset_deltas = transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return transform(
            prefix_scan(offset_deltas),
            lambda end, i: struct(
                values[i].alias("value"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return let(gaps, lambda bound: build_matches(values, bound))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the substring from ``start`` to ``end`` for each span.

    Spark locates a code point by scanning from the start of the string, so the text is first
    split into blocks and each span reads only the blocks it needs.
    """

    def extract_span(blocks: Column, span: Column) -> Column:
        first_block = floor(span["start"] / SLICE_BLOCK)
        length = span["end"] - span["start"]
        span_blocks = F.slice(
            blocks,
            (first_block + 1).cast("int"),
            (length / SLICE_BLOCK + 2).cast("int"),
        )
        return substring(
            array_join(span_blocks, ""), span["start"] % SLICE_BLOCK + 1, length
        )

    return let(
        regexp_extract_all(text, lit(f"(?s).{{1,{SLICE_BLOCK}}}+"), 0),
        lambda blocks: transform(spans, lambda span: extract_span(blocks, span)),
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span of ``text`` with its ``replacement``.

    Spans must be sorted by ``start``. Overlapping spans are merged and use the first span's
    replacement.
    """

    def rewrite(sorted_spans: Column, max_ends: Column) -> Column:
        def build_gap_span(start: Column, i: Column) -> Column:
            end = coalesce(get(sorted_spans, i)["start"], F.length(text))
            return struct(start.alias("start"), greatest(start, end).alias("end"))

        def append_replacement(gap: Column, i: Column) -> Column:
            span = get(sorted_spans, i)
            return concat_ws(
                "", gap, when(span["start"] >= max_ends[i], span["replacement"])
            )

        gaps = extract_substrings(text, transform(max_ends, build_gap_span))
        return array_join(transform(gaps, append_replacement), "")

    def rewrite_if_any(sorted_spans: Column) -> Column:
        max_ends = array_prepend(prefix_scan(sorted_spans["end"], greatest), 0)
        rewritten = let(max_ends, lambda bound: rewrite(sorted_spans, bound))
        return when(size(sorted_spans) > 0, rewritten).otherwise(text)

    return let(spans, rewrite_if_any)


def text_or_empty(name: str = "text") -> Column:
    """Return the named text column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))
