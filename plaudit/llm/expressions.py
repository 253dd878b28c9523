"""Array and regex column expressions that scale near-linearly with text length."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once where Spark would recompute it for each array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, such as a running sum or maximum.

    Each pass doubles the range that an element covers, so n elements take O(log n) passes. Appending
    to an accumulator would copy it n times.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(elements: Column) -> Column:
        passes = F.sequence(
            F.lit(0), F.floor(F.log2(F.greatest(F.size(elements), F.lit(1))))
        )
        return F.aggregate(
            F.transform(passes, lambda n: F.pow(2, n).cast("int")), elements, scan_step
        )

    return evaluate_once(values, scan)


def find_match_spans(
    text: Column, pattern: Column, length: Callable[[Column], Column] = F.length
) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match is a struct with ``start`` and exclusive ``end`` offsets, as measured by ``length``, the matched
    ``value``, and the text ``before`` and ``after`` it up to the adjacent matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            F.transform(matches, lambda value, i: length(gaps[i]) + length(value)),
            operator.add,
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def build_spans_if_matched(matches: Column) -> Column:
        spans = evaluate_once(
            F.split(text, pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return evaluate_once(F.regexp_extract_all(text, pattern, 0), build_spans_if_matched)


def all_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and has no null, NaN or infinite elements."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )
