"""The review schema and the column profiles that jobs use to read raw dumps."""

from collections.abc import Iterable
from dataclasses import dataclass

REVIEW_TYPES = {
    "row_index": "bigint",
    "app_id": "bigint",
    "app_name": "string",
    "review_id": "bigint",
    "lang": "string",
    "review": "string",
    "timestamp_created": "bigint",
    "timestamp_updated": "bigint",
    "recommended": "boolean",
    "votes_helpful": "int",
    "votes_funny": "int",
    "weighted_vote_score": "double",
    "comment_count": "int",
    "store_purchase": "boolean",
    "received_for_free": "boolean",
    "written_during_early_access": "boolean",
    "author_id": "bigint",
    "author_num_games_owned": "int",
    "author_num_reviews": "int",
    "author_playtime_forever": "double",
    "author_playtime_last_two_weeks": "double",
    "author_playtime_at_review": "double",
    "author_last_played": "double",
}
REVIEW_COLUMNS = tuple(REVIEW_TYPES)
REVIEW_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in REVIEW_TYPES.items()
)
REVIEW_UPDATE_SCHEMA = f"update_id bigint, batch_no int, {REVIEW_SCHEMA}"

KEY_COLUMN = "row_index"

# Review content and engagement columns, which a later dump may update.
CORE_COLUMNS = (
    "app_id",
    "app_name",
    "review_id",
    "review",
    "recommended",
    "votes_helpful",
    "comment_count",
    "store_purchase",
    "author_playtime_forever",
)

# How the author acquired the app.
SEGMENT_COLUMNS = ("store_purchase", "received_for_free", "written_during_early_access")


@dataclass(frozen=True)
class Field:
    """The position, name and type of a field in a comma-separated dump record."""

    position: int
    name: str
    sql_type: str


# Dumps do not guarantee numeric author IDs, so author_id is read as a string.
DUMP_FIELDS = tuple(
    Field(position, name, sql_type)
    for position, (name, sql_type) in enumerate(
        (REVIEW_TYPES | {"author_id": "string"}).items()
    )
)


@dataclass(frozen=True)
class Profile:
    """The fields that a job reads from a dump.

    A record is valid if each field parses as its declared type. A ``lenient`` field only has to be
    present, and is null if it fails to parse.
    """

    name: str
    fields: tuple[Field, ...]
    lenient: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, name: str, columns: Iterable[str], lenient: Iterable[str] = ()
    ) -> "Profile":
        """Build a profile from the named dump fields, ordered by their position in the record."""
        requested = set(columns)
        if unknown := requested - set(REVIEW_COLUMNS):
            raise ValueError(f"not fields of the review record: {sorted(unknown)}")
        return cls(
            name, tuple(f for f in DUMP_FIELDS if f.name in requested), tuple(lenient)
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def strict_fields(self) -> list[Field]:
        return [field for field in self.fields if field.name not in self.lenient]


FULL = Profile.of("full", REVIEW_COLUMNS, lenient=["comment_count"])
# The schema used by the reports, with a numeric author ID.
TYPED_PROFILE = Profile(
    "typed",
    tuple(
        Field(position, *field) for position, field in enumerate(REVIEW_TYPES.items())
    ),
)
SLIM_PROFILE = Profile.of("slim", [KEY_COLUMN, "lang", *CORE_COLUMNS])
TEXT_PROFILE = Profile.of("text", ["lang", *CORE_COLUMNS])
CORE_PROFILE = Profile.of("core", CORE_COLUMNS)
