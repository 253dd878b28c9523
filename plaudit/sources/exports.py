"""Lossless exports to a flat directory of plain CSV or Parquet files that any tool can read.

An export replaces this run's previous export at the same path once the new files are complete. Files
not written by this run are never deleted or mixed with the output: if the path contains any, the export
logs a warning and falls back to the first available of ``<path>.1``, ``<path>.2`` and so on.
Concurrent writes to the same path are not supported.
"""

import logging
import re
import uuid
from itertools import chain, count

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from plaudit.sources.files import Folder

log = logging.getLogger(__name__)

# RFC 4180 quoting. An explicit line separator preserves CR and CRLF inside fields.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Limit file size, because a multiline CSV file is not splittable and is read by a single task.
MAX_RECORDS_PER_FILE = 500_000

# Data files written by this run's latest export to each directory, keyed by directory URI.
_exported_files: dict[str, set[str]] = {}


def export_csv(df: DataFrame, path: str) -> str:
    """Export ``df`` as CSV with headers and return the output directory.

    Nulls are written as empty fields and empty strings as ``""``.
    """
    writer = df.write.format("csv").options(
        **CSV_OPTIONS, maxRecordsPerFile=MAX_RECORDS_PER_FILE
    )
    return _export(df.sparkSession, writer, path)


def export_parquet(df: DataFrame, path: str) -> str:
    """Export ``df`` as Parquet and return the output directory."""
    return _export(df.sparkSession, df.write.format("parquet"), path)


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export with the given schema, failing on malformed records."""
    # Spark reads strings equal to nullValue (default "") as null. Use a sentinel that cannot occur
    # in the data, so only unquoted empty fields become null.
    options = {
        **CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.schema(schema).options(**options).csv(path)


def read_parquet_export(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet export, escaping glob characters so Spark treats ``path`` literally."""
    return spark.read.schema(schema).parquet(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path))


def _export(spark: SparkSession, writer: DataFrameWriter, path: str) -> str:
    path = path.rstrip("/")
    candidates = (
        Folder(spark, dest)
        for dest in chain([path], (f"{path}.{suffix}" for suffix in count(1)))
    )
    folder = next(
        dest
        for dest in candidates
        if _list_export_files(dest) <= _exported_files.get(dest.uri(), set())
    )
    if folder.path != path:
        log.warning(
            "%s holds files that this run did not write and was left as it is", path
        )
    old_files = _list_export_files(folder)
    writer.mode("append").save(folder.path)
    _exported_files[folder.uri()] = {
        name
        for name in _list_export_files(folder) - old_files
        if name.startswith("part-")
    }
    for name in old_files:
        folder.remove_file(name)
    log.info("exported to %s", folder.path)
    return folder.path


def _list_export_files(folder: Folder) -> set[str]:
    return set(folder.names()) - {"_SUCCESS"}
