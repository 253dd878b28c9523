import math

import pytest

from plaudit.operators.parsing import (
    convert,
    drop_rows_with_nulls,
    parse_lines,
    split_fields,
)
from plaudit.operators.validation import rejected_lines
from plaudit.schema import FULL, SLIM_PROFILE, TEXT_PROFILE, Profile
from tests.helpers import HEADER, assert_rows, make_df, line, make_reviews


def make_truncated_line(field_count):
    return ",".join(line().split(",")[:field_count])


# Synthetic malformed and edge-case lines, each paired with the profiles that accept it.
CASES = {
    "clean": (line(), "full slim text"),
    "header": (HEADER, ""),
    "blank": ("", ""),
    "comma in review": (line(review='"Good, cheap"'), ""),
    "comma in name": (line(app_name='"Orbit, Inc"'), ""),
    "quoted": (line(review='"Great"'), "full slim text"),
    "empty review": (line(review=""), "full slim text"),
    "bad key": (line(row_index="n/a"), "text"),
    "bad comment count": (line(comment_count="many"), "full"),
    "flag yes": (line(recommended="yes"), "full slim text"),
    "flag 2": (line(recommended="2"), ""),
    "overflow": (line(votes_funny=4294967295), "slim text"),
    "empty last field": (line(author_last_played=""), "slim text"),
    "20 fields": (make_truncated_line(20), "slim text"),
    "19 fields": (make_truncated_line(19), ""),
    "24 fields": (line() + ",extra", "full slim text"),
    "not a number": (line(author_playtime_forever="NaN"), "full slim text"),
    "fraction": (line(votes_helpful="1.5"), ""),
    "time beyond 32 bits": (line(timestamp_created=2147483648), "full slim text"),
}


@pytest.fixture
def lines(spark):
    return make_df(
        spark,
        [(name, text) for name, (text, _) in CASES.items()],
        "name string, line_text string",
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "profile", [FULL, SLIM_PROFILE, TEXT_PROFILE], ids=lambda profile: profile.name
)
def test_each_line_is_either_accepted_or_rejected(lines, configure, profile, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid_cases = {
        name for name, (_, profiles) in CASES.items() if profile.name in profiles
    }
    assert {
        row.name for row in parse_lines(lines, profile, keep=["name"]).collect()
    } == valid_cases
    assert {
        row.name for row in rejected_lines(lines, profile).collect()
    } == CASES.keys() - valid_cases


def test_rejection_reports_first_invalid_field(lines):
    reasons = {row.name: row[2:] for row in rejected_lines(lines).collect()}
    assert reasons["blank"] == (1, "row_index", "unfit", "")
    assert reasons["comma in review"] == (24, "timestamp_created", "unfit", ' cheap"')
    assert reasons["20 fields"] == (
        20,
        "author_playtime_last_two_weeks",
        "missing",
        None,
    )


@pytest.mark.parametrize(
    ("column", "values"),
    [
        (
            "votes_helpful",
            {
                "010": 10,
                "+10": 10,
                " -3\t": -3,
                "2147483647": 2**31 - 1,
                "2147483648": None,
            },
        ),
        (
            "votes_helpful",
            {
                "1e3": None,
                "1.": None,
                "": None,
                "0x10": None,
                "٣": None,
                "7\x0b": None,
                "7 ": None,
            },
        ),
        (
            "app_id",
            {
                "9223372036854775807": 2**63 - 1,
                "9223372036854775808": None,
                "0" * 30 + "1": 1,
            },
        ),
        (
            "recommended",
            {
                "TRUE": True,
                " t ": True,
                "Y": True,
                "1": True,
                "No": False,
                "0": False,
                "01": None,
            },
        ),
        (
            "weighted_vote_score",
            {
                "1.": 1.0,
                ".5": 0.5,
                "-1E3": -1000.0,
                "Infinity": math.inf,
                "-Infinity": -math.inf,
            },
        ),
        (
            "weighted_vote_score",
            {
                "1d": None,
                "inf": None,
                "nan": None,
                "0x1p3": None,
                ".": None,
                "1e": None,
            },
        ),
    ],
)
def test_casts_valid_literals_and_rejects_invalid_ones(spark, column, values):
    lines = make_df(
        spark,
        [(raw, line(**{column: raw})) for raw in values],
        "raw string, line_text string",
    )
    typed_df = convert(split_fields(lines), FULL, keep=["raw"])
    assert dict(typed_df.select("raw", column).collect()) == values
    valid_df = parse_lines(lines, FULL, keep=["raw"]).select("raw", column)
    assert_rows(
        valid_df, [(raw, value) for raw, value in values.items() if value is not None]
    )


def test_lenient_last_field_must_be_present(spark):
    profile = Profile.of(
        "comments", ["app_id", "comment_count"], lenient=["comment_count"]
    )
    lines = make_df(
        spark,
        [(make_truncated_line(12),), (line(comment_count="many"),)],
        "line_text string",
    )
    assert_rows(parse_lines(lines, profile), [(10, None)])


def test_profile_rejects_unknown_fields():
    with pytest.raises(ValueError, match="stars"):
        Profile.of("typo", ["app_id", "stars"])


def test_each_line_is_split_once(spark, tmp_path):
    (tmp_path / "dump.txt").write_text(line())
    parsed_df = parse_lines(spark.read.text(str(tmp_path)).toDF("line_text"), FULL)
    assert (
        parsed_df._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    )


def test_drop_rows_with_nulls_preserves_empty_strings_and_nan(spark):
    reviews = make_reviews(
        spark,
        [{"review": ""}, {"author_playtime_forever": math.nan}, {"votes_funny": None}],
    )
    assert_rows(drop_rows_with_nulls(reviews).select("row_index"), [(0,), (1,)])
