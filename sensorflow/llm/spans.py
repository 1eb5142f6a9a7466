"""Positions of regular-expression matches, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def running_sums(numbers: Column) -> Column:
    """For each element of a non-empty array of integers, the sum up to and with it.

    Each step adds the sum that ends twice as far back as in the step before,
    so no array grows element by element, which would copy it each time.
    """
    reaches = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers))).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(reaches, numbers, lambda sums, reach: F.transform(sums, lambda n, i: n + F.coalesce(F.get(sums, i - reach), F.lit(0))))


def match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Array of ``(start, end, value)`` for all matches, leftmost first and without overlap.

    Positions count code points of the whole match, ``end`` exclusive; ``value``
    is the given group.  They follow from the lengths of the matches and of
    what lies between them.  The pattern must not match the empty string.
    """
    def place(found: Column) -> Column:
        sizes = F.transform(found, lambda x: F.char_length(x))
        between = F.transform(F.split(text, pattern, -1), lambda x: F.char_length(x))
        ends = running_sums(F.zip_with(sizes, F.slice(between, 1, F.size(found)), lambda size, gap: F.coalesce(size + gap, F.lit(0))))
        values = found if not group else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        return F.transform(F.arrays_zip(ends.alias("end"), sizes.alias("size"), values.alias("value")), lambda m: F.struct(
            (m["end"] - m["size"]).alias("start"), m["end"].alias("end"), m["value"].alias("value")))

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) == 0, none).otherwise(place(found)))
