"""Data quality checks that report which dump lines fail validation and why."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.approval import percentage
from plaudit.functions.fields import (
    FIELDS,
    TYPE_PATTERNS,
    first_invalid_field_position,
    try_cast_sql,
)
from plaudit.operators.csv_records import parse_csv_records
from plaudit.operators.parsing import (
    select_valid_records,
    convert,
    matches_profile,
    parse_lines,
    split_fields,
)
from plaudit.schema import (
    DUMP_FIELDS,
    FULL,
    REVIEW_COLUMNS,
    SLIM_PROFILE,
    TEXT_PROFILE,
    Profile,
)

FIELD_STATES = ("missing", "empty", "unfit", "valid")


def rejected_lines(lines: DataFrame, profile: Profile = FULL) -> DataFrame:
    """Return the lines that ``parse_lines`` drops, each with its first missing or malformed field."""
    # Use a generator so the position is evaluated once instead of being recomputed for the filter.
    validated = split_fields(lines).selectExpr(
        "*", f"explode(array({first_invalid_field_position(profile)})) AS _fault"
    )
    bad_value = F.get(FIELDS, "_fault")
    return validated.filter("_fault IS NOT NULL").select(
        *lines.columns,
        F.size(FIELDS).alias("field_count"),
        F.get(F.lit(list(REVIEW_COLUMNS)), "_fault").alias("bad_field"),
        F.when(bad_value.isNull(), "missing").otherwise("unfit").alias("reason"),
        bad_value.alias("bad_value"),
    )


def field_report(lines: DataFrame, group_column: str = "dump_no") -> DataFrame:
    """Count missing, empty, malformed (``unfit``) and valid values per group and field."""
    field_count = len(DUMP_FIELDS)
    padded_fields_sql = (
        f"slice(concat({FIELDS}, array_repeat(NULL, {field_count})), 1, {field_count})"
    )
    is_malformed_sql = " OR ".join(
        f"field_position IN ({', '.join(str(f.position) for f in DUMP_FIELDS if f.sql_type == sql_type)})"
        f" AND {try_cast_sql('text', sql_type)} IS NULL"
        for sql_type in TYPE_PATTERNS
    )
    text = F.col("text")
    state = (
        F.when(text.isNull(), "missing")
        .when(text == "", "empty")
        .when(F.expr(is_malformed_sql), "unfit")
        .otherwise("valid")
    )
    counts = (
        split_fields(lines)
        .selectExpr(
            group_column, f"posexplode({padded_fields_sql}) AS (field_position, text)"
        )
        .withColumn("state", state)
        .groupBy(group_column, "field_position")
        .agg(
            *(
                F.expr(f"count_if(state = '{name}') AS {name}_count")
                for name in FIELD_STATES
            )
        )
    )
    field_name = F.get(F.lit(list(REVIEW_COLUMNS)), "field_position").alias(
        "field_name"
    )
    return counts.select(
        group_column, "field_position", field_name, *counts.columns[2:]
    )


def profile_overlap(
    lines: DataFrame, profiles: Sequence[Profile] = (FULL, SLIM_PROFILE, TEXT_PROFILE)
) -> DataFrame:
    """Count the lines in each file that pass each combination of validation profiles."""
    profile_checks = [
        matches_profile(profile).alias(f"{profile.name}_ok") for profile in profiles
    ]
    check_results = convert(split_fields(lines), FULL, keep=["file_name"]).select(
        "file_name", *profile_checks
    )
    return check_results.groupBy(check_results.columns).agg(
        F.count("*").alias("line_count")
    )


def comma_split_bias(lines: DataFrame) -> DataFrame:
    """Compare per-app review counts and approval between naive comma splitting and quote-aware CSV parsing."""
    line_reviews = parse_lines(lines, FULL).withColumn("reading", F.lit("line"))
    csv_reviews = select_valid_records(parse_csv_records(lines), FULL).withColumn(
        "reading", F.lit("csv")
    )
    parser_filters = {name: F.col("reading") == name for name in ("line", "csv")}
    counts = [
        F.count_if(condition).alias(f"{name}_reviews")
        for name, condition in parser_filters.items()
    ]
    percentages = [
        percentage(
            F.count_if(condition & F.col("recommended")), F.count_if(condition)
        ).alias(f"{name}_percentage")
        for name, condition in parser_filters.items()
    ]
    return (
        line_reviews.unionByName(csv_reviews)
        .groupBy("app_id")
        .agg(*counts, *percentages)
        .withColumn(
            "percentage_gap", F.col("line_percentage") - F.col("csv_percentage")
        )
    )
