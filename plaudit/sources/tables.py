"""Versioned Parquet tables with idempotent loads."""

from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plaudit.functions.review import all_not_null
from plaudit.operators.lookup import Lookup
from plaudit.sources.versions import (
    VERSION_COLUMN,
    WriteMode,
    UnreadableTableError,
    Version,
    VersionedFolder,
)
from plaudit.workspace import checkpoint

Audit = Callable[[DataFrame], None]

_IS_CURRENT = "_newest IS NULL OR _newest = _number"


class Table:
    """A merge-on-read table made up of a full snapshot and subsequent deltas.

    A load writes only its own rows. With a ``key``, they are upserted, replacing all earlier rows
    with the same non-null key; otherwise they are appended. Once ``max_changes`` deltas of similar
    size accumulate, they are compacted into one (None disables this). As a result, reads open few
    directories, a changed row is rewritten a logarithmic number of times, and the snapshot is only
    compacted by an explicit call to ``compact``.

    Every write has a load ID, and loads that are already committed are skipped, so any job can be
    rerun after a failure. ``audit`` receives each load's written rows before they are published and
    can reject the load by raising. A job that is the only writer for the lifetime of this object, such
    as a stream, can set ``sole_writer`` so the cost of a load does not grow with the table's history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        *,
        max_changes: int | None = 16,
        audit: Audit | None = None,
        sole_writer: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._max_changes = max_changes
        self._audit = audit
        self._folder = VersionedFolder(spark, path, sole_writer)
        self._schemas: dict[Version, StructType] = {}

    def loads(self) -> list[int]:
        """Return the committed load IDs in commit order."""
        return list(dict.fromkeys(version.load for version in self._folder.published()))

    def unnumbered_load(self) -> int:
        """Generate an ID for an unnumbered load. It is negative to avoid collisions with dump numbers."""
        return min([0, *self.loads()]) - 1

    def exists(self) -> bool:
        """Return whether any load has been committed. Raise if the path exists but is not a versioned table."""
        return bool(self.loads())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the table state just before the load ``before``."""
        return self._outcome(self._live(before))

    def matching(self, lookup: Lookup, before: int | None = None) -> DataFrame:
        """Return the result of ``read`` inner-joined with a lookup that is unique on this table's key.

        The latest version is resolved only for the lookup's keys, regardless of how many others have
        changed, and data outside their range is pruned from the scan.
        """
        live_versions = self._live(before)
        stored_df = lookup.narrow(self._scan(live_versions))
        if len(live_versions) > 1:
            lookup = self._with_newest(
                lookup, lookup.sift(_filter_change_rows(stored_df, live_versions))
            )
        return self._current_matches(lookup, stored_df, live_versions)

    def compare(
        self, lookup: Lookup, unread: Sequence[str] = ()
    ) -> tuple[DataFrame, DataFrame]:
        """Return the result of ``matching`` and the unmatched rows of ``lookup``.

        If the keys are small enough to broadcast, the stored rows with those keys are checkpointed so
        both results share one scan. Non-key columns in ``unread`` are pruned from the scan and returned as null.
        """
        live_versions = self._live()
        pruned_cols = set(unread) - set(self.key)
        null_cols = {
            f.name: F.lit(None).cast(f.dataType)
            for f in self._schema(live_versions[0])
            if f.name in pruned_cols
        }
        stored_df = lookup.narrow(self._scan(live_versions)).withColumns(null_cols)
        if lookup.keys().fits_a_broadcast():
            stored_df = checkpoint(lookup.sift(stored_df))
        versioned_lookup = self._with_newest(lookup, stored_df)
        new_df = versioned_lookup.table.filter("_newest IS NULL").drop("_newest")
        null_key_df = lookup.table.filter(~all_not_null(*self.key))
        return self._current_matches(
            versioned_lookup, stored_df, live_versions
        ), new_df.unionByName(null_key_df)

    def create(self, df: DataFrame, load: int = 0) -> None:
        """Write the initial load. An existing table is never overwritten."""
        if self.exists():
            raise FileExistsError(f"a table already exists at {self.path}")
        self._write(df, load, WriteMode.FULL)

    def replace(self, df: DataFrame, load: int) -> None:
        """Replace the table contents with ``df``."""
        if load not in self.loads():
            self._write(df, load, WriteMode.FULL)

    def put(self, df: DataFrame, load: int) -> None:
        """Upsert ``df``, or append it if the table has no key. Create the table if it does not exist."""
        committed_loads = self.loads()
        if load in committed_loads:
            return
        if not committed_loads:
            self._write(df, load, WriteMode.FULL)
            return
        live_versions = self._live()
        self._write(
            _conform_to_schema(df, self._schema(live_versions[0])),
            load,
            WriteMode.REPLACING if self.key else WriteMode.ADDING,
        )
        if self._max_changes and len(live_versions) >= self._max_changes:
            self._fold_changes()

    def rewrite(self, df: DataFrame) -> None:
        """Replace the table contents with ``df`` for maintenance, without consuming a new load ID."""
        self._write(df, self._live()[-1].load, WriteMode.FULL)

    def compact(self) -> None:
        """Compact the current rows into a single snapshot that any Parquet reader can read directly."""
        if len(self._live()) > 1:
            self.rewrite(self.read())

    def live_paths(self) -> list[str]:
        """Return the directories backing the current table state. Superseded versions may be expired."""
        return [self._folder.path_of(version) for version in self._live()]

    def _live(self, before: int | None = None) -> list[Version]:
        versions = list(
            takewhile(lambda version: version.load != before, self._folder.published())
        )
        snapshot_indices = [
            index
            for index, version in enumerate(versions)
            if version.kind == WriteMode.FULL
        ]
        if not snapshot_indices:
            raise UnreadableTableError(f"{self.path} holds no published full copy")
        live_versions = []
        for version in versions[snapshot_indices[-1] :]:
            while live_versions and live_versions[-1].number >= version.since:
                live_versions.pop()
            live_versions.append(version)
        if any(
            (version.kind == WriteMode.REPLACING) != bool(self.key)
            for version in live_versions[1:]
        ):
            raise UnreadableTableError(
                f"{self.path} must be opened with the key that it was written with"
            )
        return live_versions

    def _fold_changes(self) -> None:
        """Compact the trailing deltas, repeating while enough of them have a span no larger than the latest one."""
        while True:
            deltas = self._live()[1:]
            latest = deltas[-1]
            candidates = list(
                takewhile(lambda version: version.span <= latest.span, reversed(deltas))
            )[::-1]
            if len(candidates) < max(2, self._max_changes):
                return
            self._write(
                self._outcome(candidates).hint("rebalance"),
                latest.load,
                latest.kind,
                candidates[0].since,
            )

    def _outcome(self, versions: list[Version]) -> DataFrame:
        """Merge consecutive versions, dropping superseded rows."""
        stored_df = self._scan(versions)
        if self.key and len(versions) > 1:
            stored_df = (
                Lookup(self._newest(_filter_change_rows(stored_df, versions)), self.key)
                .join(stored_df)
                .filter(_IS_CURRENT)
            )
        return stored_df.select(self._schema(versions[0]).names)

    def _schema(self, version: Version) -> StructType:
        if version not in self._schemas:
            self._schemas[version] = self.spark.read.parquet(
                self._folder.path_of(version)
            ).schema
        return self._schemas[version]

    def _scan(self, versions: list[Version]) -> DataFrame:
        """Read all rows of ``versions``, including superseded ones, with their version number in ``_number``."""
        reader = self.spark.read.schema(self._schema(versions[0])).option(
            "basePath", self._folder.base_path
        )
        stored_df = reader.parquet(*map(self._folder.path_of, versions))
        return stored_df.withColumn(
            "_number", F.expr(f"int(substring_index({VERSION_COLUMN}, '-', 1))")
        )

    def _newest(self, stored_df: DataFrame) -> DataFrame:
        """Return the latest version number for each key as ``_newest``."""
        return stored_df.groupBy(self.key).agg(F.expr("max(_number) AS _newest"))

    def _with_newest(self, lookup: Lookup, stored_df: DataFrame) -> Lookup:
        """Drop null keys from ``lookup`` and add each key's ``_newest`` from ``stored_df``, or null if unmatched."""
        latest_versions = lookup.derive(self._newest(stored_df))
        return lookup.derive(
            latest_versions.join(
                lookup.table.filter(all_not_null(*self.key)), unique=True
            )
        )

    def _current_matches(
        self, lookup: Lookup, stored_df: DataFrame, live_versions: list[Version]
    ) -> DataFrame:
        matched_df = lookup.join(stored_df, "inner")
        if len(live_versions) > 1:
            matched_df = matched_df.filter(_IS_CURRENT)
        return matched_df.select(
            *self._schema(live_versions[0]).names,
            *lookup.table.drop(*self.key, "_newest").columns,
        )

    def _write(
        self, df: DataFrame, load: int, mode: WriteMode, since: int | None = None
    ) -> None:
        with self._folder.publishing(load, mode, since) as version:
            path = self._folder.path_of(version)
            df.write.parquet(path)
            if self._audit:
                self._audit(self.spark.read.schema(df.schema).parquet(path))
        if mode == WriteMode.FULL:
            self._schemas[version] = df.schema


def _filter_change_rows(stored_df: DataFrame, versions: list[Version]) -> DataFrame:
    """Return the scanned rows from every version after the first."""
    return stored_df.filter(f"_number > {versions[0].number}")


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder columns to match ``schema``. Raise on a name or type mismatch, which would corrupt the table."""
    if dict(df.dtypes) != {
        field.name: field.dataType.simpleString() for field in schema
    }:
        raise ValueError(
            f"expected {schema.simpleString()}, got {df.schema.simpleString()}"
        )
    return df.select(schema.names)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table and read it back."""
    table = Table(df.sparkSession, path)
    table.create(df)
    return table.read()
