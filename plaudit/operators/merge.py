"""Upserts by key: update matched rows and insert unmatched ones. Rows are never deleted.

Key equality is not null-safe, so a null key never matches. If the target has duplicate keys,
every matching row is updated.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.review import all_not_null
from plaudit.operators.lookup import Lookup
from plaudit.operators.ordering import last_per_group

_NEW = "_new"


class AmbiguousMergeError(ValueError):
    """Raised when the source has duplicate keys and no ordering to resolve them."""


def winners(
    source: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    delivery_id: Sequence[str] = (),
) -> DataFrame:
    """Keep the last row per key by ``order``. Null-key rows are only deduplicated by ``delivery_id``, if given."""
    has_key = all_not_null(*key)
    if delivery_id:
        return last_per_group(
            source, [*key, F.when(~has_key, F.struct(*delivery_id))], order
        )
    return last_per_group(source.filter(has_key), key, order).unionByName(
        source.filter(~has_key)
    )


@dataclass(frozen=True)
class MergeSpec:
    """Configuration for upserting source rows into a target.

    Matched rows get ``update_columns`` from the source, including nulls, and keep their other
    values. Unmatched source rows are inserted with ``insert_columns`` populated and the other
    columns null. Both default to all target columns.

    If the source has duplicate keys, the last row by the ``order`` columns is used. Without
    ``order``, duplicate keys raise an error. All null-key rows are inserted, except that those
    with the same ``delivery_id`` values are treated as redeliveries and deduplicated.
    """

    key: Sequence[str]
    order: Sequence[str] = ()
    update_columns: Sequence[str] | None = None
    insert_columns: Sequence[str] | None = None
    delivery_id: Sequence[str] = ()

    def apply(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Upsert ``source`` into ``target`` and return the full result."""
        source_lookup = self.incoming(source)
        matched_df = source_lookup.join(target, "inner").select(*target.columns, _NEW)
        existing_keys = source_lookup.derive(
            source_lookup.sift(target.select(*self.key)).distinct()
        )
        # Null-key rows bypass the join, which would shuffle them all to a single task.
        has_key = all_not_null(*self.key)
        unmatched_df = existing_keys.join(
            source_lookup.table.filter(has_key), "anti", unique=True
        )
        upserts_df = self.changes(
            matched_df, unmatched_df.unionByName(source_lookup.table.filter(~has_key))
        )
        return upserts_df.unionByName(source_lookup.keys().join(target, "anti"))

    def incoming(self, source: DataFrame) -> Lookup:
        """Return the source as a lookup with one row per non-null key, ready to join to the target."""
        if self.order:
            source = winners(source, self.key, self.order, self.delivery_id)
        lookup = Lookup(source.select(*self.key, F.struct("*").alias(_NEW)), self.key)
        if not self.order:
            duplicate_keys = (
                lookup.table.filter(all_not_null(*self.key))
                .groupBy(*self.key)
                .count()
                .filter("count > 1")
            )
            if example := duplicate_keys.first():
                raise AmbiguousMergeError(
                    f"the source repeats keys, such as {example.asDict()}"
                )
        return lookup

    def changes(self, matched_df: DataFrame, unmatched_df: DataFrame) -> DataFrame:
        """Build updates from the target's inner join with ``incoming``, and inserts from unmatched source rows."""
        dtypes = dict(matched_df.drop(_NEW).dtypes)
        common_cols = dtypes.keys() & set(matched_df.schema[_NEW].dataType.names)

        def build_exprs(
            columns: Sequence[str] | None, defaults: dict[str, str]
        ) -> list[str]:
            assignments = {
                name: f"{_NEW}.`{name}`"
                for name in (dtypes if columns is None else columns)
            }
            if unknown_cols := assignments.keys() - common_cols:
                raise ValueError(
                    f"not columns of both source and target: {sorted(unknown_cols)}"
                )
            return [
                f"cast({expr} AS {dtypes[name]}) AS `{name}`"
                for name, expr in (defaults | assignments).items()
            ]

        updates = matched_df.selectExpr(
            build_exprs(self.update_columns, {name: f"`{name}`" for name in dtypes})
        )
        return updates.unionByName(
            unmatched_df.selectExpr(
                build_exprs(self.insert_columns, dict.fromkeys(dtypes, "NULL"))
            )
        )
