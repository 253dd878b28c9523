"""Publish a table's current snapshot for tools that cannot read its versioned layout."""

from typing import NamedTuple

from plaudit.sources.exports import export_csv, export_parquet, read_parquet_export
from plaudit.sources.files import require_disjoint_paths
from plaudit.sources.tables import Table


class PublishedPaths(NamedTuple):
    """Output directories of the published files."""

    parquet: str
    csv: str


def publish_table(
    table: Table, view_name: str, parquet_path: str, csv_path: str
) -> PublishedPaths:
    """Export the current rows as plain Parquet and CSV, and register them as the temp view ``view_name``.

    The table is not modified. The output paths must not overlap the table path or each other. See
    ``plaudit.sources.exports`` for how existing files at those paths are handled.
    """
    require_disjoint_paths(table.spark, table.path, parquet_path, csv_path)
    current_df = table.read()
    parquet_dir = export_parquet(current_df, parquet_path)
    # Reuse the Parquet export, which has only current rows, to avoid rereading and anti-joining superseded ones.
    csv_dir = export_csv(
        read_parquet_export(table.spark, parquet_dir, current_df.schema), csv_path
    )
    # Point the view at the table rather than the export, since a later publish never deletes the table's files.
    current_df.createOrReplaceTempView(view_name)
    return PublishedPaths(parquet_dir, csv_dir)
