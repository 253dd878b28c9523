"""Finding personal data with built-in functions only: patterns propose, checksums confirm, context scores."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm import validators
from plaudit.llm.expressions import find_match_spans
from plaudit.llm.frames import column

# Scores are whole percentages until they are reported, so that the threshold is compared exactly.
CONTEXT_BOOST = 30
CONTEXT_PENALTY = 15
CONTEXT_CHARACTERS = 48
NEGATIVE_CONTEXT_PATTERN = "dummy|example|fake|invoice|isbn|order|placeholder|sample|serial|sku|test|tracking|version"


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    ``pattern`` is tried only on texts in which the cheaper pattern ``hint`` occurs. A match that ``valid``
    accepts scores ``score`` percent, more if one of the ``context`` words is near and less if a doubting one is.
    """

    kind: str
    hint: str
    pattern: str
    score: int
    context: str
    valid: Callable[[Column], Column] = lambda value: F.lit(True)


# Quantifiers are possessive and matches start only where a run of their characters starts, or where the
# previous match ended. Long runs therefore take linear time and cannot overflow the matcher's stack.
RECOGNIZERS = (
    Recognizer(
        "email",
        hint="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=85,
        context="contact|correo|courriel|e-?mail|mail|mailto|write",
    ),
    Recognizer(
        "ip",
        hint=r"\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        score=65,
        context="address|client|host|ip|ipv4|login|server",
        valid=validators.ipv4,
    ),
    Recognizer(
        "card",
        hint="[0-9](?:[ -]?[0-9]){12}",
        pattern="[0-9](?:[ -]?[0-9])++",
        score=70,
        context="amex|card|carte|credit|debit|kreditkarte|mastercard|payment|tarjeta|visa",
        valid=validators.payment_card,
    ),
    Recognizer(
        "phone",
        hint=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        score=70,
        context="call|cell|fax|mobile|phone|tel|telefon|telephone|teléfono|téléphone",
        valid=validators.international_phone,
    ),
    Recognizer(
        "iban",
        hint="[A-Z][0-9]{2}",
        pattern=rf"\b(?:{validators.IBAN_PATTERN})\b",
        score=85,
        context="account|bank|compte|cuenta|iban|konto|transfer",
        valid=validators.iban,
    ),
    Recognizer(
        "ipv6",
        hint=":[0-9A-Fa-f]{0,4}:",
        pattern=r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}(?![\w:])",
        score=60,
        context="address|client|host|ip|ipv6|login|server",
        valid=validators.ipv6,
    ),
    Recognizer(
        "es_dni",
        hint="[0-9]{8}",
        pattern=r"\b[0-9]{8}-?[A-Z]\b",
        score=55,
        context="dni|documento|identidad|nif",
        valid=validators.spanish_id,
    ),
    Recognizer(
        "us_ssn",
        hint="-[0-9]{2}-",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=50,
        context="social security|ssn|taxpayer",
        valid=validators.social_security_number,
    ),
    Recognizer(
        "us_routing",
        hint="[0-9]{9}",
        pattern=r"\b[0-9]{9}\b",
        score=30,
        context="aba|routing|rtn",
        valid=validators.routing_number,
    ),
    Recognizer(
        "local_phone",
        hint="[0-9]{3}[ .-][0-9]{4}",
        pattern=r"(?<![\w+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        score=35,
        context="call|cell|fax|mobile|phone|tel|telephone",
    ),
)


def find_pii(
    docs: DataFrame,
    text: str = "text",
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add ``pii``, the confirmed spans that score at least ``min_score``, by recognizer and then position.

    A span has ``kind``, ``start`` and exclusive ``end`` in code points, ``value`` and ``score``. Spans of one
    kind never overlap, and a match that fails its check is dropped without trying a part of it. At the default
    threshold no context can remove an email, ip, card, phone or iban, while routing and local phone numbers
    need a supporting word.

    Null and empty texts have no spans. Each row is judged alone and whole, and nothing is shuffled.
    """
    found = F.concat(
        *(_find_scored_spans(column(text), recognizer) for recognizer in recognizers)
    )
    return docs.withColumn("pii", F.filter(found, lambda span: span.score >= min_score))


def _find_scored_spans(text: Column, recognizer: Recognizer) -> Column:
    def scored(match: Column) -> Column:
        reach = F.lit(CONTEXT_CHARACTERS)
        nearby = F.concat_ws(
            " ", F.right(match.before, reach), F.left(match.after, reach)
        )

        def mentions(words: str) -> Column:
            return nearby.rlike(rf"(?iU)\b(?:{words})\b").cast("int")

        percent = (
            recognizer.score
            + CONTEXT_BOOST * mentions(recognizer.context)
            - CONTEXT_PENALTY * mentions(NEGATIVE_CONTEXT_PATTERN)
        )
        return F.struct(
            F.lit(recognizer.kind).alias("kind"),
            *(match[field].alias(field) for field in ("start", "end", "value")),
            (F.greatest(F.least(percent, F.lit(100)), F.lit(0)) / 100).alias("score"),
        )

    confirmed = F.filter(
        find_match_spans(text, F.lit(recognizer.pattern)),
        lambda match: recognizer.valid(match.value),
    )
    return F.when(
        text.rlike(recognizer.hint), F.transform(confirmed, scored)
    ).otherwise(F.array())
