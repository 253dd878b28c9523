"""Scanning texts for licence statements with ordered signature rules, using built-in functions only."""

import json
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.expressions import evaluate_once, find_match_spans, prefix_scan
from plaudit.llm.frames import column, unpack_row_struct
from plaudit.llm.license_rules import RULES, Evidence, LicenseRule

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame, text: str = "text", rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Add what each text says about its licence.

    * ``n_words``: the runs of ASCII letters and digits and of any characters beyond ASCII.
    * ``detections``: every match of every rule, as ``start`` and exclusive ``end`` in words, ``priority``,
      the ``rule``'s place in ``rules``, and ``label``.
    * ``licenses``: the detections that stand. One that lies within another gives way, so the Lesser GPL is
      not also the GPL; of equal ones, the higher priority and then the earlier rule stands. Of those that
      still overlap, one of lower priority gives way.
    * ``license_score``: from 0, for no detection, to 1, for the strongest kind of evidence.

    A rule's pattern runs only on texts that hold its keyword, so most texts meet no pattern at all.
    Null and empty texts have no words. Each row is judged alone and whole, and nothing is shuffled.
    """
    lowered = F.translate(
        F.coalesce(column(text), F.lit("")), ascii_uppercase, ascii_lowercase
    )

    def scanned(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            _match_rules(words, rules).alias("detections"),
        )

    # As a generator's output, the scan is computed once however many expressions use it later.
    scan = F.transform(
        F.array(F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)), scanned
    )
    rows = docs.select(F.struct("*").alias("row"), F.inline(scan))
    rows = rows.withColumn(
        "licenses",
        _resolve_overlaps_by_priority(_drop_nested_detections(F.col("detections"))),
    )
    strongest = F.coalesce(F.array_max(F.col("licenses").priority), F.lit(0))
    return unpack_row_struct(
        rows,
        **{name: F.col(name) for name in ("n_words", "detections", "licenses")},
        license_score=strongest / int(max(Evidence)),
    )


def _match_rules(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """The matches of the rules whose keyword is among ``words``: leftmost, then longest, then strongest first."""
    # In the text that patterns see, a space precedes each word and follows the last, so spaces count words.
    entries = [
        rule._asdict() | {"number": number, "pattern": f" (?:{rule.pattern})(?= )"}
        for number, rule in enumerate(rules)
    ]
    table = F.from_json(
        F.lit(json.dumps(entries)),
        "array<struct<number:int,label:string,keyword:string,pattern:string,priority:int>>",
    )

    def spaces(piece: Column) -> Column:
        return F.octet_length(piece) - F.octet_length(F.replace(piece, F.lit(" ")))

    def of_rule(spaced: Column, rule: Column) -> Column:
        return F.transform(
            find_match_spans(spaced, rule.pattern, spaces),
            lambda match: F.struct(
                match.start.alias("start"),
                match.end.alias("end"),
                rule.priority.alias("priority"),
                rule.number.alias("rule"),
                rule.label.alias("label"),
            ),
        )

    def of_gated_rules(present: Column) -> Column:
        gated = F.filter(table, lambda rule: F.array_contains(present, rule.keyword))
        found = evaluate_once(
            F.concat_ws(" ", F.lit(""), words, F.lit("")),
            lambda spaced: F.flatten(
                F.transform(gated, lambda rule: of_rule(spaced, rule))
            ),
        )
        return F.when(F.size(present) > 0, found).otherwise(F.array())

    found = evaluate_once(
        F.array_intersect(words, F.lit(sorted({rule.keyword for rule in rules}))),
        of_gated_rules,
    )
    ranked = F.transform(
        found,
        lambda one: F.struct(
            one.start, -one.end, -one.priority, one.alias("detection")
        ),
    )
    return F.sort_array(ranked).detection


def _drop_nested_detections(detections: Column) -> Column:
    """The sorted detections that reach further than all before them, and so lie within no other."""
    return evaluate_once(
        prefix_scan(detections.end, F.greatest),
        lambda reach: F.filter(
            detections,
            lambda own, i: own.end > F.coalesce(F.get(reach, i - 1), F.lit(0)),
        ),
    )


def _resolve_overlaps_by_priority(detections: Column) -> Column:
    """Let the sorted detections of each priority in turn, highest first, remove the weaker ones they overlap."""

    def yield_to(standing: Column, priority: Column) -> Column:
        def edges(name: str) -> Column:
            return F.transform(
                standing, lambda one: F.when(one.priority == priority, one[name])
            )

        neighbours = F.arrays_zip(
            standing.alias("own"),
            prefix_scan(edges("end"), F.greatest).alias("earlier_end"),
            F.reverse(prefix_scan(F.reverse(edges("start")), F.least)).alias(
                "later_start"
            ),
        )

        def stands(one: Column) -> Column:
            overlapped = F.coalesce(
                (one.earlier_end > one.own.start) | (one.later_start < one.own.end),
                F.lit(False),
            )
            return (one.own.priority >= priority) | ~overlapped

        return F.filter(neighbours, stands).own

    return F.aggregate(
        F.lit(sorted(map(int, Evidence), reverse=True)[:-1]), detections, yield_to
    )
