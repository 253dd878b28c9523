"""Load all unprocessed dumps into a table and record each load in a ledger."""

import logging
import re
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.jobs.approval import load_with_approval
from plaudit.jobs.sync import SyncAction
from plaudit.operators.lookup import Lookup
from plaudit.schema import FULL, KEY_COLUMN
from plaudit.sources.dumps import read_dump, read_lines
from plaudit.sources.files import Folder
from plaudit.sources.tables import Table
from plaudit.workspace import cached, compute_metrics

log = logging.getLogger(__name__)

_DUMP_FOLDER_PATTERN = re.compile(r"dump_no=(\d+)")
SUCCESS_MARKER = "_SUCCESS"


def list_complete_dumps(spark: SparkSession, inbox: str) -> dict[int, str]:
    """Return the ``dump_no=<n>`` paths in ``inbox`` by ascending number, stopping before the first incomplete dump.

    A dump is complete once its directory contains a ``_SUCCESS`` marker.
    """
    folder = Folder(spark, inbox)
    all_dumps = sorted(
        (int(match[1]), match[0])
        for match in filter(None, map(_DUMP_FOLDER_PATTERN.fullmatch, folder.names()))
    )
    dirs_with_marker = set(folder.names_holding(SUCCESS_MARKER))
    complete_dumps = list(
        takewhile(lambda dump: dump[1] in dirs_with_marker, all_dumps)
    )
    if len(complete_dumps) < len(all_dumps):
        log.warning(
            "%s/%s has no %s file yet; it and later dumps wait",
            inbox,
            all_dumps[len(complete_dumps)][1],
            SUCCESS_MARKER,
        )
    return {dump_no: f"{inbox}/{name}" for dump_no, name in complete_dumps}


def load_pending_dumps(
    spark: SparkSession, inbox: str, table: Table, ledger: Table
) -> list[int]:
    """Run the approval job on each dump from ``list_complete_dumps`` that is not yet in the ledger.

    Returns the processed dump numbers in ascending order. The job is safe to restart after an
    interruption at any point: a dump committed to the table but not the ledger is not merged again,
    and its ledger entry is computed from the table snapshot preceding that dump.
    """
    dump_paths = list_complete_dumps(spark, inbox)
    pending = sorted(dump_paths.keys() - set(ledger.loads()))
    for dump_no in pending:
        with cached(read_dump(spark, dump_paths[dump_no], FULL)) as reviews:
            load_with_approval(reviews, table, dump_no)
            ledger.put(
                _build_ledger_entry(
                    dump_no, read_lines(spark, dump_paths[dump_no]), reviews, table
                ),
                dump_no,
            )
    return pending


def _build_ledger_entry(
    dump_no: int, lines: DataFrame, reviews: DataFrame, table: Table
) -> DataFrame:
    """Build one row of audit metrics for a completed load. Only the table's key column is read."""
    valid_count = reviews.count()
    if table.loads()[0] == dump_no:
        action = SyncAction.CREATE
        inserted_count = valid_count
        updated_count = 0
        existing_count = 0
    else:
        source_keys = Lookup(reviews.select(KEY_COLUMN).distinct(), KEY_COLUMN)
        match_counts = compute_metrics(
            table.matching(source_keys, before=dump_no),
            rows=F.count("*"),
            keys=F.count_distinct(KEY_COLUMN),
        )
        action = SyncAction.MERGE
        inserted_count = source_keys.row_count - match_counts.keys
        updated_count = match_counts.rows
        existing_count = table.read(before=dump_no).count()
    counts = {
        "lines_read": lines.count(),
        "lines_kept": valid_count,
        "rows_inserted": inserted_count,
        "rows_updated": updated_count,
        "table_rows": existing_count + inserted_count,
    }
    return table.spark.range(1, numPartitions=1).select(
        F.lit(dump_no).alias("dump_no"),
        F.lit(action.value).alias("action"),
        *(F.lit(count).cast("bigint").alias(name) for name, count in counts.items()),
    )
