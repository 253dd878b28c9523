"""Write web pages to WARC 1.1 archives with payload deduplication."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.expressions import evaluate_once
from plaudit.llm.frames import column
from plaudit.operators.lookup import Lookup

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Extension headers that store the source table's page IDs.
PAGE_ID_HEADER = "WARC-Page-ID"
REFERS_TO_PAGE_ID_HEADER = "WARC-Refers-To-Page-ID"


def write_warc(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    min_revisit_bytes: int = 0,
    captured: datetime | None = None,
    records_per_file: int = 100_000,
) -> None:
    """Write one record per row to uncompressed WARC files in the directory ``path``, which must not exist.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is written
    as a ``response``, and the rest as ``revisit`` records that reference it and keep only their HTTP headers.

    The payload may be a string (written as UTF-8) or binary; null is treated as empty. Null URLs default to
    ``about:blank``, and line breaks in URLs are percent-encoded. A page with a null ID is always a response and is
    never referenced. Duplicate rows produce identical records. Files are committed only if the whole job succeeds.
    """
    body = F.coalesce(column(payload_column).cast("binary"), F.lit(b""))
    uri = F.regexp_replace(
        F.regexp_replace(
            F.coalesce(column(url_column), F.lit("about:blank")), "\r", "%0D"
        ),
        "\n",
        "%0A",
    )
    records = pages.select(
        F.struct(column(id_column).alias("id"), uri.alias("uri")).alias("page"),
        body.alias("body"),
        payload_digest(body).alias("digest"),
        # SHA-1 collisions can be crafted, so duplicates must also match on a second hash.
        F.xxhash64(body).alias("check"),
    )
    page, original = F.col("page"), F.col("original")
    originals = (
        records.filter(page.id.isNotNull() & (F.length("body") >= min_revisit_bytes))
        .groupBy("digest", "check")
        .agg(F.min(page).alias("original"), F.count("*").alias("pages"))
        .filter("pages > 1")
    )
    is_revisit = F.coalesce(page.id > original.id, F.lit(False))
    warc_date = F.lit(
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    http_headers = _format_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("body"),
        },
    )
    record_body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("body"))
    warc_headers = _format_header_block(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id(page),
            "WARC-Date": warc_date,
            "WARC-Target-URI": page.uri,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, _record_id(original)),
            "WARC-Refers-To-Target-URI": F.when(is_revisit, original.uri),
            "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
            PAGE_ID_HEADER: page.id,
            REFERS_TO_PAGE_ID_HEADER: F.when(is_revisit, original.id),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.length(http_headers) + F.length(record_body),
        },
    )
    # Casting to string preserves the raw bytes, and lineSep appends the two CRLFs required after each record.
    serialized = (
        Lookup(originals, ["digest", "check"])
        .join(records)
        .select(F.concat(warc_headers, http_headers, record_body).cast("string"))
    )
    serialized.write.option("maxRecordsPerFile", records_per_file).text(
        path, compression="none", lineSep=2 * CRLF
    )


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 digest in uppercase base32, per WARC convention. Ten hex digits map to eight base32 digits."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 41, 10)
        )
        return F.translate(
            F.concat(*chunks),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return evaluate_once(F.sha1(payload), hex_to_base32)


def _format_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block, including the terminating blank line. Null fields are omitted."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(CRLF, F.lit(first_line), *lines, F.lit(CRLF)).cast("binary")


def _record_id(page: Column) -> Column:
    """Build a name-based UUID, so IDs are stable across task retries and a revisit can derive its original's ID."""
    name_hash = F.md5(F.concat_ws(" ", page.id.cast("string"), page.uri, "digest"))
    return F.regexp_replace(
        name_hash, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
