"""Array and text scanning helpers that use only built-in column functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    call_function,
    concat,
    decode,
    encode,
    greatest,
    length,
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
    zip_with,
)

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it.

    Spark does not eliminate common subexpressions inside the lambdas of array functions.
    """
    return transform(array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array under an associative operation.

    Appending to an array copies it, so this uses an O(n log n) stride-doubling scan instead.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        levels = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(levels, items, scan_step)

    return let(values, scan)


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def find_all(text: Column, pattern: str) -> Column:
    """Find all leftmost non-overlapping matches. The pattern must not match the empty string.

    Each match is a struct of ``start`` and ``end`` code point offsets and the ``matched`` text.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        end_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(
            prefix_scan(end_deltas, lambda a, b: a + b),
            matches,
            lambda end, match: struct(
                (end - length(match)).alias("start"),
                end.alias("end"),
                match.alias("matched"),
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each group of overlapping spans with ``replacement``. Return null if there are none.

    Spans must be sorted by ``start``. The segments between them are sliced from UTF-32, whose fixed
    width allows random access without scanning from the start of the text.
    """

    def join_segments(utf32: Column, spans: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve any in the text.
            raw = substring(utf32, 4 * start + 1, 4 * (end - start))
            return when(
                start <= end, decode(concat(lit(_BYTE_ORDER_MARK), raw), "UTF-32")
            )

        starts = array_prepend(prefix_scan(spans["end"], greatest), 0)
        ends = array_append(spans["start"], length(text))
        return array_join(zip_with(starts, ends, slice_text), replacement)

    def replace(spans: Column) -> Column:
        return when(
            size(spans) > 0,
            let(encode(text, "UTF-32"), lambda x: join_segments(x, spans)),
        )

    return let(spans.cast("array<struct<start: int, end: int>>"), replace)
