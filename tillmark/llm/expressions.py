"""Array and text-span expressions that run entirely in the JVM."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    exists,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillmark.functions.columns import bind_once

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
REDACTED = "[REDACTED]"


def scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of an array; ``merge`` must be associative.

    Each pass doubles the offset (Hillis-Steele scan), so n elements take O(n log n) steps.
    Appending to an accumulator would copy it n times.
    """

    def merge_at_offset(acc: Column, offset: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i < offset, x).otherwise(merge(acc[i - offset], x)),
        )

    def run_passes(array: Column) -> Column:
        exponents = sequence(lit(0), log2(size(array) + 1).cast("int"))
        offsets = transform(
            exponents, lambda exponent: F.pow(lit(2), exponent).cast("int")
        )
        return aggregate(offsets, array, merge_at_offset)

    return bind_once(values, run_passes)


def find_match_spans(
    text: Column,
    pattern: str,
    kind: str,
    predicate: Callable[[Column], Column] = isnotnull,
) -> Column:
    """Return the spans of the leftmost, non-overlapping matches whose text satisfies ``predicate``.

    Offsets are zero-based code points and ends are exclusive. They are cumulative sums of the
    lengths of the matches and the gaps between them. ``pattern`` must not match the empty string.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)), add
        )
        return array_compact(zip_with(matches, ends, to_span_or_null))

    def to_span_or_null(match: Column, end: Column) -> Column:
        start = (end - length(match)).alias("start")
        return when(
            predicate(match), struct(lit(kind).alias("kind"), start, end.alias("end"))
        )

    return bind_once(
        regexp_extract_all(text, lit(pattern), 0),
        lambda matches: when(
            exists(matches, predicate), build_spans(matches)
        ).otherwise(F.array()),
    ).cast(SPANS_TYPE)


def redact_spans(text: Column, spans: Column, replacement: str = REDACTED) -> Column:
    """Replace each group of overlapping or adjacent spans with a single ``replacement``."""

    def build_redacted_text(sorted_spans: Column, characters: Column) -> Column:
        def extract_gap(end: Column, start: Column) -> Column:
            gap_characters = transform(
                sequence(end, start - 1), lambda i: get(characters, i)
            )
            return when(end < start, array_join(gap_characters, ""))

        # Extend the outer gaps one position past the text so they are included even when empty.
        ends = array_prepend(scan(sorted_spans["end"], greatest), -1)
        starts = array_append(sorted_spans["start"], size(characters) + 1)
        return array_join(zip_with(ends, starts, extract_gap), replacement)

    def redact_if_needed(sorted_spans: Column) -> Column:
        redacted = bind_once(
            split(text, ""),
            lambda characters: build_redacted_text(sorted_spans, characters),
        )
        return when(size(sorted_spans) > 0, redacted).otherwise(text)

    return bind_once(
        sort_array(transform(spans, lambda span: span.dropFields("kind"))),
        redact_if_needed,
    )


def hash_to_uniform(*keys: Column) -> Column:
    """Hash ``keys`` to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)
