"""Create a table on its first load and merge into it on subsequent loads."""

import logging
from collections.abc import Iterator, Sequence
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.operators.history import ARRIVAL_ORDER, UPDATE_ID_COLUMNS
from plaudit.operators.merge import MergeSpec, winners
from plaudit.sources.tables import Table

log = logging.getLogger(__name__)


class SyncAction(StrEnum):
    """The action a load performed on its target table."""

    CREATE = "create"
    MERGE = "merge"
    SKIP = "skip"


def sync_table(
    table: Table,
    source_df: DataFrame,
    load: int | None = None,
    order: Sequence[str] = (),
    update_columns: Sequence[str] | None = None,
    insert_columns: Sequence[str] | None = None,
    delivery_id: Sequence[str] = (),
) -> SyncAction:
    """Create the table from all rows of ``source_df`` if it does not exist, otherwise merge on the table's key.

    See ``MergeSpec`` for the last four arguments; the ``order`` columns are not stored. A ``load`` that
    is already committed is skipped. If ``load`` is None, the source is treated as a new load.
    """
    if not table.key:
        raise ValueError(f"{table.path} has no key to merge on")
    committed_loads = table.loads()
    load = table.unnumbered_load() if load is None else load
    if load in committed_loads:
        action = SyncAction.SKIP
    elif committed_loads:
        merge_spec = MergeSpec(
            table.key, order, update_columns, insert_columns, delivery_id
        )
        overwritten_columns = (
            source_df.columns if update_columns is None else update_columns
        )
        matched_df, unmatched_df = table.compare(
            merge_spec.incoming(source_df), unread=overwritten_columns
        )
        table.put(merge_spec.changes(matched_df, unmatched_df), load)
        action = SyncAction.MERGE
    else:
        table.create(source_df.drop(*order), load)
        action = SyncAction.CREATE
    log.info("load %d of %s: %s", load, table.path, action)
    return action


def iter_batches(updates: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield each ``batch_no`` with its updates, in ascending order."""
    for (batch_no,) in sorted(updates.select("batch_no").distinct().collect()):
        yield batch_no, updates.filter(F.col("batch_no") == batch_no)


def overwrite_from_batches(table: Table, updates: DataFrame) -> None:
    """Upsert each batch into a table with unique keys, setting all columns.

    Matched rows are fully replaced, so existing rows do not need to be read.
    """
    for batch_no, batch in iter_batches(updates):
        table.put(
            winners(batch, table.key, ARRIVAL_ORDER, UPDATE_ID_COLUMNS).drop(
                *ARRIVAL_ORDER
            ),
            batch_no,
        )


def merge_batches(
    table: Table,
    updates: DataFrame,
    update_columns: Sequence[str],
    insert_columns: Sequence[str],
) -> None:
    """Upsert each batch on the table's key, setting only the listed columns."""
    for batch_no, batch in iter_batches(updates):
        sync_table(
            table,
            batch,
            batch_no,
            ARRIVAL_ORDER,
            update_columns,
            insert_columns,
            UPDATE_ID_COLUMNS,
        )
