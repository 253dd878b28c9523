"""Read raw dump files as physical lines or as quote-aware CSV records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.operators.csv_records import parse_csv_records
from plaudit.operators.parsing import select_valid_records, parse_lines
from plaudit.schema import CORE_PROFILE, Profile

# Sort key for dump lines: file, block within the file, then line within the block.
LINE_ORDER = ("file_path", "block_start", "line_no")
# Sort key for dump records, and the subset of its columns that uniquely identifies a record.
DUMP_ORDER = (*LINE_ORDER, "record_no")
RECORD_ID = ("line_no", "record_no")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per physical line, with ``file_name``, the ``LINE_ORDER`` columns and ``line_text``.

    ``line_no`` is unique in the result and stable across task retries, because a retry reads the
    same bytes. A file uploaded in parts may be passed as a directory named ``file_name=<name>``,
    provided the part names sort in the original order.
    """
    lines_df = spark.read.text(path)
    file_name = F.col("_metadata.file_name")
    if "file_name" in lines_df.columns:
        lines_df = spark.read.schema("value string, file_name string").text(path)
        file_name = F.coalesce("file_name", F.lit(""))
    return lines_df.select(
        file_name.alias("file_name"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line_text"),
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per CSV record: ``file_name``, the ``DUMP_ORDER`` columns, ``raw_text`` and unquoted ``fields``.

    Line breaks within a quoted field are normalized to LF.
    """
    return parse_csv_records(read_lines(spark, path), LINE_ORDER)


def read_dump(
    spark: SparkSession, path: str, profile: Profile, quoted: bool = False
) -> DataFrame:
    """Read the records that are valid for ``profile``, cast to its types, with the ``DUMP_ORDER`` columns.

    By default each line is one record, split on every comma. Set ``quoted`` for quote-aware CSV
    parsing, which requires a shuffle but preserves reviews containing commas or line breaks.
    """
    if quoted:
        return select_valid_records(read_records(spark, path), profile, keep=DUMP_ORDER)
    return parse_lines(
        read_lines(spark, path).withColumn("record_no", F.lit(0)),
        profile,
        keep=DUMP_ORDER,
    )


def read_csv(
    spark: SparkSession, path: str, profile: Profile = CORE_PROFILE
) -> DataFrame:
    """Read the CSV records that are valid for ``profile``, using its declared types without schema inference."""
    return select_valid_records(read_records(spark, path), profile)
