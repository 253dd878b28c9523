"""Removing runs of lines that already stand earlier in the corpus, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.expressions import evaluate_once
from plaudit.llm.frames import pack_with_row_key, stored, unpack_row_struct

TRIM_CHARACTERS = " \t\r\f\v"


def dedup_lines(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", window: int = 3
) -> DataFrame:
    """Keep only the first occurrence of every ``window`` consecutive lines, in order of id and position.

    Returns every row with its text rewritten, the number of lines it had, ``n_lines``, how many went,
    ``n_removed``, and ``removed``, the stretches (``start``, exclusive ``end``) that they formed.

    Lines end at line feeds and are compared without the white space around them, by a 128-bit hash.
    Blank lines are in no window and go only from inside a removed one. A text with fewer than ``window``
    other lines is unchanged; a null text stays null and has no lines. Null ids come last. Rows equal in
    every column are one document and get the same result.

    Only hashes and positions are shuffled to find the repeats, and a window's first occurrence is found
    by partial aggregation, so boilerplate that every document shares overloads no task.
    """
    if window < 1:
        raise ValueError("a window needs at least one line")
    rows = pack_with_row_key(docs, id_column)
    original = F.col("row")[text]
    lines = F.split(original, "\n")

    occurrences = stored(
        rows.select("key", F.inline(_hash_line_windows(lines, window))), "line-windows"
    )
    place = F.struct("key", "start")
    counted = occurrences.groupBy("high", "low").agg(
        F.min(place).alias("first"), F.count("*").alias("times")
    )
    repeated = stored(counted.filter("times > 1").drop("times"), "repeated-windows")
    later = occurrences.join(repeated, ["high", "low"]).filter(place != F.col("first"))
    covered = later.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("windows")
    )
    removals = stored(
        covered.select(
            "key",
            evaluate_once(F.col("windows"), _merge_overlapping_windows).alias(
                "removed"
            ),
        ),
        "removed-lines",
    )

    removed = F.coalesce("removed", F.array())
    rewritten = F.when(F.col("removed").isNull(), original).otherwise(
        evaluate_once(lines, lambda own: _remove_line_ranges(own, removed))
    )
    # The removals grow with the corpus, so they are never broadcast. A hash join spares the texts a sort.
    return unpack_row_struct(
        rows.join(removals.hint("shuffle_hash"), "key", "left"),
        **{text: rewritten},
        n_lines=F.coalesce(F.array_size(lines), F.lit(0)),
        n_removed=F.aggregate(
            removed,
            F.lit(0),
            lambda total, stretch: total + stretch.end - stretch.start,
        ),
        removed=removed,
    )


def _hash_line_windows(lines: Column, window: int) -> Column:
    """Each window's hash, as ``high`` and ``low``, and the lines from ``start`` to ``end`` that it covers."""

    def hashed(line: Column, number: Column) -> Column:
        halves = F.xxhash64(F.lit(1), line).alias("high"), F.xxhash64(
            F.lit(2), line
        ).alias("low")
        return F.when(line != "", F.struct(number.alias("number"), *halves))

    def starting_at(filled: Column, i: Column) -> Column:
        members = [filled[i + offset] for offset in range(window)]
        return F.struct(
            *(
                F.xxhash64(*(member[half] for member in members)).alias(half)
                for half in ("high", "low")
            ),
            members[0].number.alias("start"),
            (members[-1].number + 1).alias("end"),
        )

    def slide(filled: Column) -> Column:
        firsts = F.slice(filled, 1, F.greatest(F.size(filled) - window + 1, F.lit(0)))
        return F.transform(firsts, lambda _, i: starting_at(filled, i))

    trimmed = F.transform(lines, lambda line: F.btrim(line, F.lit(TRIM_CHARACTERS)))
    return evaluate_once(
        F.filter(F.transform(trimmed, hashed), lambda line: line.isNotNull()), slide
    )


def _merge_overlapping_windows(windows: Column) -> Column:
    """Sorted windows, whose ends ascend with their starts, joined wherever they overlap or touch."""
    opening = F.filter(
        windows,
        lambda own, i: F.coalesce(own.start > F.get(windows, i - 1).end, F.lit(True)),
    )
    closing = F.filter(
        windows,
        lambda own, i: F.coalesce(own.end < F.get(windows, i + 1).start, F.lit(True)),
    )
    return F.zip_with(
        opening,
        closing,
        lambda first, last: F.struct(first.start.alias("start"), last.end.alias("end")),
    )


def _remove_line_ranges(lines: Column, removed: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), removed.end)
    ends = F.concat(removed.start, F.array(F.size(lines)))
    kept = F.zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return F.array_join(F.flatten(kept), "\n")
