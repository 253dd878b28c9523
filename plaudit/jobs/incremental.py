"""Materialized counts that are maintained incrementally by processing only changed rows."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions.approval import flag_counts, percentage_liked
from plaudit.functions.review import is_english, all_not_null
from plaudit.jobs.sync import iter_batches
from plaudit.models import naive_bayes
from plaudit.operators.history import ARRIVAL_ORDER
from plaudit.operators.lookup import Lookup
from plaudit.operators.ordering import last_per_group
from plaudit.schema import KEY_COLUMN
from plaudit.sources.tables import Table
from plaudit.workspace import checkpoint

Transform = Callable[[DataFrame], DataFrame]


class IncrementalAggregate:
    """An incrementally maintained aggregate over keyed rows, equivalent to a full recompute.

    ``count_fn`` aggregates rows into the ``by`` columns and additive counts, and ``finalize_fn`` adds
    columns derived from the totals. Each load adds the counts of its rows and retracts those of the rows
    they replace. To support this, the ``columns`` that ``count_fn`` reads are stored per key under ``folder``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Sequence[Column | str],
        by: Sequence[str],
        count_fn: Transform,
        finalize_fn: Transform,
        version_order: Sequence[str] = (),
    ):
        self._rows = Table(spark, f"{folder}/rows", [KEY_COLUMN], sole_writer=True)
        self._totals = Table(spark, f"{folder}/totals", sole_writer=True)
        self._columns = [KEY_COLUMN, *columns, *version_order]
        self._by = by
        self._count = count_fn
        self._finish = finalize_fn
        self._version_order = version_order

    def start(self, initial_df: DataFrame) -> None:
        """Aggregate the initial rows as load 0, unless already initialized."""
        self._rows.replace(initial_df.select(self._columns), load=0)
        if not self._totals.exists():
            self._totals.create(self._count(self._rows.read()))

    def apply(self, updates: DataFrame, load: int) -> None:
        """Upsert rows and update the totals. Reapplying a load is a no-op.

        Keeps the latest update per key. If ``version_order`` is set, keeps the latest row in that order
        instead, which may be the existing one. Updates with a null key are ignored.
        """
        committed_loads = self._totals.loads()
        if load in committed_loads:
            return
        if incomplete_loads := set(self._rows.loads()) - {*committed_loads, load}:
            raise RuntimeError(
                f"load {min(incomplete_loads)} was interrupted and must be applied again first"
            )
        sort_key = F.struct(*(self._version_order or ARRIVAL_ORDER)).alias("_order")
        keyed_df = updates.filter(all_not_null(KEY_COLUMN)).select(
            *self._columns, sort_key
        )
        latest_updates = Lookup(
            last_per_group(keyed_df, [KEY_COLUMN], ["_order"]).drop("_order"),
            KEY_COLUMN,
        )
        old_df = self._rows.matching(latest_updates.keys(), before=load)
        new_df = latest_updates.table
        if self._version_order:
            old_df = checkpoint(old_df)
            new_df = last_per_group(
                old_df.unionByName(new_df), [KEY_COLUMN], self._version_order
            )
        self._rows.put(new_df, load)
        self._totals.replace(self._revised_totals(old_df, new_df), load)

    def apply_batches(self, updates: DataFrame) -> None:
        """Apply each batch of updates in order, using its ``batch_no`` as the load number."""
        for batch_no, batch in iter_batches(updates):
            self.apply(batch, batch_no)

    def read(self) -> DataFrame:
        """Return the current aggregate."""
        return self._finish(self._totals.read())

    def history(self, load_column: str) -> DataFrame:
        """Return a snapshot of the aggregate after each load, with the load number as the first column."""
        loads = self._totals.loads()
        snapshots = [
            self._finish(self._totals.read(before=next_load)).select(
                F.lit(load).alias(load_column), "*"
            )
            for load, next_load in zip(loads, [*loads[1:], None])
        ]
        return reduce(DataFrame.unionByName, snapshots)

    def _revised_totals(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        totals = self._totals.read()
        count_columns = [name for name in totals.columns if name not in self._by]
        retractions = self._count(old_df).select(
            *self._by, *((-F.col(name)).alias(name) for name in count_columns)
        )
        return (
            totals.unionByName(self._count(new_df))
            .unionByName(retractions)
            .groupBy(*self._by)
            .agg(*(F.sum(name).alias(name) for name in count_columns))
            .filter(" OR ".join(f"{name} != 0" for name in count_columns))
        )


def open_incremental_approval(
    spark: SparkSession, folder: str, version_order: Sequence[str] = ()
) -> IncrementalAggregate:
    """Open a per-app ``review_count`` and approval aggregate that tracks inserts and recommendation or app changes."""

    def count_by_app(reviews: DataFrame) -> DataFrame:
        grouped_by_app = reviews.filter(all_not_null("app_id")).groupBy("app_id")
        return grouped_by_app.agg(F.count("*").alias("review_count"), *flag_counts())

    def add_percentage_liked(totals: DataFrame) -> DataFrame:
        return totals.select("*", percentage_liked())

    return IncrementalAggregate(
        spark,
        folder,
        ["app_id", "recommended"],
        ["app_id"],
        count_by_app,
        add_percentage_liked,
        version_order,
    )


def open_incremental_model(spark: SparkSession, folder: str) -> IncrementalAggregate:
    """Open an incremental English Naive Bayes model that adds new reviews and retracts the versions they replace."""
    columns = [
        "lang",
        "recommended",
        F.when(is_english(), F.col("review")).alias("review"),
    ]
    return IncrementalAggregate(
        spark,
        folder,
        columns,
        ["feature"],
        naive_bayes.count_features,
        naive_bayes.weigh,
    )
