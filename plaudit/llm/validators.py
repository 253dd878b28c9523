"""Checksum and range validators that filter out false-positive identifier matches."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from plaudit.llm.expressions import evaluate_once

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL",
    29: "BR|EG|QA|UA",
    30: "JO|KW|MU",
    31: "MT",
}
IBAN_PATTERN = "|".join(
    f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)

# Check letters for a Spanish identity number (DNI), indexed by the number modulo 23.
SPANISH_CHECK_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def payment_card(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return evaluate_once(
        F.reverse(_extract_digits(value)),
        lambda digits: F.length(digits).between(13, 19)
        & (_checksum(digits, luhn_term) % 10 == 0),
    )


def iban(value: Column) -> Column:
    """Check that the IBAN is 1 modulo 97, with country and check digits moved last and letters read as 10 to 35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def routing_number(value: Column) -> Column:
    """Check the ABA checksum: the digits, with repeating weights 3, 7, 1, must sum to a multiple of ten."""
    return (
        _checksum(value, lambda digit, index: digit * F.lit([3, 7, 1])[index % 3]) % 10
        == 0
    )


def spanish_id(value: Column) -> Column:
    """Check that the last character is the correct check letter for the eight digits."""
    return F.right(value, F.lit(1)) == F.substring(
        F.lit(SPANISH_CHECK_LETTERS), _extract_digits(value).cast("int") % 23 + 1, 1
    )


def social_security_number(value: Column) -> Column:
    """Check that no part is all zeros and that the area number can be issued."""
    return ~value.rlike("^(?:000|666|9)|-00-|-0000$")


def international_phone(value: Column) -> Column:
    """Check that the value has 9 to 15 digits."""
    return F.length(_extract_digits(value)).between(9, 15)


def ipv4(value: Column) -> Column:
    """Check that every octet is at most 255."""
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def ipv6(value: Column) -> Column:
    """Check that the address has eight groups or is compressed with a single ``::``."""
    double_colons = F.regexp_count(value, F.lit(":(?=:)"))
    return (double_colons == 1) | (
        (double_colons == 0) & (F.regexp_count(value, F.lit(":")) == 7)
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _checksum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    terms = F.transform(
        F.split(digits, ""), lambda digit, index: term_fn(digit.cast("int"), index)
    )
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
