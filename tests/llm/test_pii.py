"""All addresses and numbers in this module are synthetic or published test values."""

import random
import re

from plaudit.llm.pii import find_pii
from tests.llm.helpers import (
    assert_extra_columns_preserved,
    assert_runs_no_python,
    generate_text,
    make_df_with_extra_columns,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        13 <= len(digits) <= 19
        and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def test_linear_time_patterns_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [*"a@.._-+ (0)17é😀\n", "a@b.c", "10.0.", "255.256", "0009.1.2.3"]
    fragments += ["4111 1111 1111 1111", "+49 30 123", "4567"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    seen_kinds = set()
    for row in find_pii(
        make_df_with_extra_columns(spark, list(enumerate(texts)))
    ).collect():
        expected = [
            (kind, *match.span(), match[0])
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, row.text)
            if is_valid(match[0])
        ]
        assert [
            span[:4] for span in row.pii if span.kind in REFERENCE_RULES
        ] == expected
        seen_kinds.update(kind for kind, *_ in expected)
    assert seen_kinds == REFERENCE_RULES.keys()


def test_validates_checksums_and_scores_by_context(spark):
    expected = {
        None: [],
        "": [],
        generate_text(0): [],
        "x 4111-1111-1111-1111 y": [("card", 0.7)],
        "My Visa is 4111111111111111": [("card", 1.0)],
        "4111111111111111 is the order": [("card", 0.55)],
        "card 4111111111111112": [],
        "GB82 WEST 1234 5698 7654 32 NOW": [("iban", 0.85)],
        "GB82 WEST 1234 5698 7654 33": [],
        "routing 011000015": [("us_routing", 0.6)],
        "number 011000015": [],
        "routing 011000016": [],
        "SSN 123-45-6789, not 000-45-6789": [("us_ssn", 0.8)],
        "12345678Z but not 12345678A": [("es_dni", 0.55)],
        "Call (202) 555-0143": [("local_phone", 0.65)],
        "Call +1 (202) 555-0143": [("phone", 1.0)],
        "at 2001:db8::1, 1999:12:30": [("ipv6", 0.6)],
    }
    pii_df = find_pii(
        make_df_with_extra_columns(spark, [(None, text) for text in expected] * 2)
    )
    rows = pii_df.collect()
    assert len(rows) == 2 * len(expected)
    assert {
        row.text: [(span.kind, span.score) for span in row.pii] for row in rows
    } == expected
    assert_extra_columns_preserved(rows)
    assert_runs_no_python(pii_df)


def test_long_repetitive_inputs_do_not_hang_or_overflow(spark):
    texts = [
        "x" * 500_000 + " @",
        "1 " * 200_000,
        "9" * 200_000 + ".1",
        "a@b" + ".c" * 100_000,
        "é a@b.c" * 20_000,
    ]
    rows = find_pii(make_df_with_extra_columns(spark, list(enumerate(texts)))).collect()
    assert {row.doc_id: [span.end for span in row.pii] for row in rows if row.pii} == {
        3: [200_003],
        4: list(range(7, 140_001, 7)),
    }
