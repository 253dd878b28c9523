"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.operators.partitioning import repartition_small_scan
from plaudit.schema import REVIEW_UPDATE_SCHEMA, KEY_COLUMN, REVIEW_SCHEMA
from plaudit.sources.files import Folder

LINE_SCHEMA = "line_id bigint, file_name string, line_text string"

INPUT_SCHEMAS = {
    "reviews": REVIEW_SCHEMA,
    "review_updates": REVIEW_UPDATE_SCHEMA,
    "dump_lines": LINE_SCHEMA,
    "refresh_lines": f"{LINE_SCHEMA}, dump_no int",
    "spelling_words": "word string, freq bigint",
    "sentiment_weights": "feature string, weight int",
    "aspect_words": "word string, aspect string",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in the data directory."""
    return f"{data_dir}/{name}.parquet"


def register_inputs(spark: SparkSession, data_dir: str) -> None:
    """Register each input table present in the data directory as a temporary view with the same name."""
    for name in INPUT_SCHEMAS:
        if Folder(spark, input_path(data_dir, name)).exists():
            read_input(spark, data_dir, name).createOrReplaceTempView(name)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its schema from ``INPUT_SCHEMAS``."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed reviews, one row per ``row_index``."""
    return read_input(spark, data_dir, "reviews")


def read_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed reviews, repartitioning if needed so text processing uses every core."""
    return repartition_small_scan(read_reviews(spark, data_dir), KEY_COLUMN)


def read_review_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the review updates, numbered by ``update_id`` and batched by ``batch_no``."""
    return read_input(spark, data_dir, "review_updates")


def read_first_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived physical lines of the first raw dump."""
    return read_input(spark, data_dir, "dump_lines")


def read_all_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived lines of every raw dump, assigning ``dump_no`` 0 to the first dump."""
    first_dump_df = read_first_dump(spark, data_dir).withColumn("dump_no", F.lit(0))
    return first_dump_df.unionByName(read_input(spark, data_dir, "refresh_lines"))
