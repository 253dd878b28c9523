"""Convert raw CSV dumps to typed tables once, so that downstream jobs and reports do not have to reparse them."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions.fields import FIELDS
from plaudit.functions.review import all_not_null
from plaudit.operators.ordering import last_per_group
from plaudit.operators.parsing import convert
from plaudit.schema import FULL, KEY_COLUMN, REVIEW_COLUMNS, TYPED_PROFILE
from plaudit.sources.dumps import DUMP_ORDER, read_records
from plaudit.sources.inputs import input_path, read_reviews
from plaudit.sources.tables import store
from plaudit.workspace import cached


def convert_dump(
    spark: SparkSession,
    dump_path: str,
    table_path: str,
    quarantine_path: str,
    data_dir: str | None = None,
) -> DataFrame:
    """Write each well-formed record with its ``file_name``, and return the stored table.

    Values that cannot be cast become null. Records with the wrong number of fields are quarantined
    with their raw text. Blank lines and headers are skipped wherever they appear.
    If ``data_dir`` is set, the dump is also written there as the reviews table, as in ``consolidate_dumps``.
    """
    is_data_row = (F.col("raw_text") != "") & (F.get(FIELDS, 0) != REVIEW_COLUMNS[0])
    has_expected_field_count = F.col("field_count") == len(REVIEW_COLUMNS)
    with cached(read_records(spark, dump_path)) as raw_df:
        if data_dir:
            _store_reviews([raw_df], data_dir)
        records = raw_df.filter(is_data_row).withColumn("field_count", F.size(FIELDS))
        store(
            records.filter(~has_expected_field_count).select(
                "file_name", "raw_text", "field_count"
            ),
            quarantine_path,
        )
        return store(
            convert(
                records.filter(has_expected_field_count), FULL, keep=["file_name"]
            ).drop("field_count"),
            table_path,
        )


def consolidate_dumps(
    spark: SparkSession, dump_paths: Sequence[str], data_dir: str
) -> DataFrame:
    """Deduplicate the dumps into the reviews table of a new data directory, for reports and SQL.

    Keeps the latest well-formed record for each non-null ``row_index``, following the order of ``dump_paths``.
    Non-key values that cannot be cast become null. Returns the stored table.
    """
    if not dump_paths:
        raise ValueError("there is no dump to consolidate")
    _store_reviews([read_records(spark, path) for path in dump_paths], data_dir)
    return read_reviews(spark, data_dir)


def _store_reviews(dumps: Sequence[DataFrame], data_dir: str) -> None:
    order_columns = ["dump_no", *DUMP_ORDER]
    records = reduce(
        DataFrame.union,
        (
            dump.withColumn("dump_no", F.lit(dump_no))
            for dump_no, dump in enumerate(dumps)
        ),
    )
    typed_df = convert(records, TYPED_PROFILE, keep=order_columns).filter(
        all_not_null(KEY_COLUMN) & (F.col("field_count") == len(REVIEW_COLUMNS))
    )
    last_per_group(typed_df, [KEY_COLUMN], order_columns).select(
        *REVIEW_COLUMNS
    ).write.parquet(input_path(data_dir, "reviews"))
