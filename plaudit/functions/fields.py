"""SQL expressions that cast and validate the raw fields of a dump record.

The fields are read from an ``array<string>`` column named ``fields``. Results are the same whether
ANSI mode is on or off.
"""

from plaudit.schema import Field, Profile

FIELDS = "fields"

# Accepted formats for each type. Spark's casts alone would also accept values such as "1d" and "inf".
TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "boolean": r"(?i:true|t|yes|y|1|false|f|no|n|0)",
    "double": r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|-?Infinity",
}


def raw_value(field: Field) -> str:
    """Build SQL that returns the field's raw string, or null if the record has too few fields."""
    return f"get({FIELDS}, {field.position})"


def try_cast_sql(expr: str, sql_type: str) -> str:
    """Build SQL that casts ``expr`` to ``sql_type``, yielding null for malformed or out-of-range values."""
    if sql_type == "string":
        return expr
    return rf"CASE WHEN {expr} RLIKE r'\A{_padded_type_pattern(sql_type)}\z' THEN try_cast({expr} AS {sql_type}) END"


def typed_value(field: Field) -> str:
    """Build SQL that casts the field to its declared type, yielding null if it is missing or invalid."""
    return try_cast_sql(raw_value(field), field.sql_type)


def first_invalid_field_position(profile: Profile) -> str:
    """Build SQL that returns the position of the first field that violates ``profile``, or null if all are valid."""
    when_clauses = " ".join(
        f"WHEN {raw_value(f) if f.name in profile.lenient else typed_value(f)} IS NULL THEN {f.position}"
        for f in profile.fields
    )
    return f"CASE {when_clauses} END"


def line_pattern(profile: Profile) -> str:
    """Build a regex for comma-separated lines that have all the profile's fields and well-formed strict fields."""
    field_patterns = {
        field.position: _padded_type_pattern(field.sql_type)
        for field in profile.strict_fields
        if field.sql_type != "string"
    }
    positions = range(profile.fields[-1].position + 1)
    return (
        r"\A"
        + ",".join(field_patterns.get(position, "[^,]*+") for position in positions)
        + r"(?:,|\z)"
    )


def _padded_type_pattern(sql_type: str) -> str:
    return rf"[ \t]*+(?:{TYPE_PATTERNS[sql_type]})[ \t]*+"
