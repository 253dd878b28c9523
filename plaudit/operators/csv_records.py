"""Quote-aware CSV parsing from physical lines, parallelized even within a single large file.

Spark's ``multiLine`` reader assigns each file to one task, because a task that starts mid-file
cannot know whether it is inside a quoted field. Here, lines are grouped into small chunks, and
each chunk's final quote state is computed for both cases. A window over these summaries, one small
row per thousand lines, resolves the actual state. If a chunk starts mid-record, its leading fragment
is appended to the chunk where that record began. The text is shuffled once, by chunk and never by file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions.fields import FIELDS

LINES_PER_CHUNK = 1024

# Spark rows are limited to 2 GiB, and each record's row stores its text twice: raw and as fields.
LARGEST_RECORD_BYTES = 2**30

# A quote only opens a quoted field at the field's start, so parsing recovers after a stray quote.
_QUOTED = r'(?<![^,\n])"(?:[^"]++|"")*+"'
_ORDINARY = r'[^"\n]++|(?<=[^,\n])"'
_RECORD = rf"(?:{_ORDINARY}|{_QUOTED})*+\n"
_FIELD = rf"(?:{_QUOTED})?+[^,]*+"

_CHUNK = ["file_name", "chunk"]


def parse_csv_records(
    lines: DataFrame,
    order: Sequence[str] = ("line_id",),
    lines_per_chunk: int = LINES_PER_CHUNK,
) -> DataFrame:
    """Return one row per CSV record in each ``file_name``, with its ``raw_text`` and unquoted ``fields``.

    The ``order`` columns sort a file's lines, and the last must be an integer. Together with
    ``record_no``, they also sort and identify the records. Every line belongs to exactly one record,
    including headers and blank lines. After an unterminated quote, each line becomes a separate
    record. A record too large for a Spark row raises an error with its file name and approximate offset.
    """
    *outer_columns, line_column = order
    chunk = F.struct(
        *outer_columns, F.expr(f"{line_column} DIV {lines_per_chunk}")
    ).alias("chunk")
    sorted_lines = _collect_sorted_texts(
        F.concat("line_text", F.lit("\n")), line_column
    )
    chunks = lines.groupBy("file_name", chunk).agg(sorted_lines.alias("lines"))
    chunks = chunks.selectExpr(
        *_CHUNK,
        f"lines[0].{line_column} AS {line_column}",
        "array_join(lines.text, '') AS text",
    )

    records = F.posexplode(
        F.regexp_extract_all("text", F.lit(rf"{_RECORD}|[^\n]*+\n"), 0)
    )
    return (
        _align_to_records(chunks)
        .select(
            "file_name",
            *(f"chunk.{name}" for name in outer_columns),
            line_column,
            records.alias("record_no", "raw_text"),
        )
        .withColumn("raw_text", F.btrim("raw_text", F.lit("\n")))
        .withColumn(FIELDS, _split_and_unquote_fields(F.col("raw_text")))
    )


def _align_to_records(chunks: DataFrame) -> DataFrame:
    """Realign chunk boundaries so that no record spans multiple chunks.

    Both shuffle hash joins build at most one row per chunk, so the chunks are neither reshuffled nor sorted.
    """
    head = F.when(
        F.col("continues").isNotNull(), _rest_of_open_record(F.col("text"))
    ).otherwise("")
    chunks_with_head = chunks.join(
        _find_chunk_continuations(chunks).hint("shuffle_hash"), _CHUNK
    ).withColumn("head", head)
    tails = (
        chunks_with_head.filter("continues IS NOT NULL")
        .groupBy("file_name", "continues")
        .agg(
            F.array_join(
                _collect_sorted_texts(F.col("head"), "chunk")["text"], ""
            ).alias("tail")
        )
        .withColumnRenamed("continues", "chunk")
    )
    text = F.concat_ws("", F.substr("text", F.length("head") + 1), "tail")
    return (
        chunks_with_head.join(tails.hint("shuffle_hash"), _CHUNK, "left")
        .withColumn("text", text)
        .select(chunks.columns)
    )


def _find_chunk_continuations(chunks: DataFrame) -> DataFrame:
    """Map each chunk to the earlier chunk whose last record it ``continues``, or to null."""
    text = F.col("text")
    quote_prefixed_text = F.concat(F.lit('"'), "text")
    complete_records_pattern = rf"\A(?:{_RECORD})*+\z"
    transitions = chunks.select(
        *_CHUNK,
        F.octet_length(text).alias("bytes"),
        (~text.rlike(complete_records_pattern)).alias("opens"),
        (~quote_prefixed_text.rlike(complete_records_pattern)).alias("stays_open"),
        quote_prefixed_text.rlike(rf"\A{_RECORD}").alias("ends_record"),
    )

    # Each chunk preserves the quote state, toggles it, or resets it to a fixed value. The current
    # state is therefore the last reset value, inverted once for each toggling chunk since.
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    toggle_count = F.count_if(F.expr("opens AND NOT stays_open")).over(preceding_window)
    reset_state = F.expr("CASE WHEN opens = stays_open THEN flips + int(opens) END")
    starts_in_quotes = (
        F.coalesce(F.last(reset_state, True).over(preceding_window), F.lit(0))
        + F.col("flips")
    ) % 2 == 1
    record_start = F.expr(
        "CASE WHEN ends_record OR NOT starts_open THEN struct(chunk, offset) END"
    )
    last_end_chunk = F.max(F.when(F.col("ends_record"), F.col("chunk"))).over(
        Window.partitionBy("file_name")
    )
    message = F.format_string(
        "%s has a record too large to hold, from near byte %d",
        "file_name",
        "origin.offset",
    )
    is_too_large = F.col("offset") - F.col("origin.offset") > LARGEST_RECORD_BYTES
    origin_chunk = F.when(is_too_large, F.raise_error(message)).otherwise(
        F.col("origin.chunk")
    )
    return (
        transitions.withColumns(
            {
                "flips": toggle_count,
                "offset": F.coalesce(F.sum("bytes").over(preceding_window), F.lit(0)),
            }
        )
        .withColumn("starts_open", starts_in_quotes)
        .withColumn("origin", F.last(record_start, True).over(preceding_window))
        .select(
            *_CHUNK,
            F.when(
                F.col("starts_open") & (F.col("chunk") <= last_end_chunk), origin_chunk
            ).alias("continues"),
        )
    )


def _rest_of_open_record(text: Column) -> Column:
    """Given text that starts inside quotes, return it up to the record's end, or in full if there is none."""
    return F.substr(
        F.regexp_extract(F.concat(F.lit('"'), text), rf"(?s)\A(?:{_RECORD}|.*)", 0),
        F.lit(2),
    )


def _collect_sorted_texts(text: Column, sort_column: str) -> Column:
    """Aggregate ``(sort_column, text)`` structs into an array in ascending ``sort_column`` order."""
    return F.sort_array(F.collect_list(F.struct(sort_column, text.alias("text"))))


def _split_and_unquote_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )
