"""Recommendation change detection over an ordered sequence of updates.

A key's state is its last accepted recommendation, the timestamp and identifiers of the update that
set it, and the number of changes (``flips``) so far.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.review import all_not_null
from plaudit.operators.history import ARRIVAL_ORDER
from plaudit.operators.ordering import with_preceding_max, with_preceding_sum
from plaudit.schema import KEY_COLUMN

_VERSION_COLUMNS = ("timestamp_updated", *ARRIVAL_ORDER, "recommended")
_REQUIRED_COLUMNS = (KEY_COLUMN, "timestamp_updated", "recommended")


def initial_recommendation_states(reviews: DataFrame) -> DataFrame:
    """Return each key's state before any updates are applied."""
    return reviews.filter(all_not_null(*_REQUIRED_COLUMNS)).selectExpr(
        *_REQUIRED_COLUMNS,
        "int(NULL) AS batch_no",
        "bigint(NULL) AS update_id",
        "0L AS flips"
    )


def build_recommendation_history(states: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the existing states and all accepted updates, each with its ``flips``.

    Stale and duplicate updates are skipped. The state before an update is therefore the maximum
    preceding row by event time and arrival order. This running maximum can be computed without
    moving all of a key's updates into one task.
    """
    valid_updates = (
        updates.filter(all_not_null(*_REQUIRED_COLUMNS))
        .select(KEY_COLUMN, "app_id", *_VERSION_COLUMNS)
        .distinct()
    )
    versions = states.unionByName(valid_updates, allowMissingColumns=True).withColumns(
        {"arrived": F.col("flips").isNull(), "version": F.struct(*_VERSION_COLUMNS)}
    )
    return (
        with_preceding_max(
            versions, [KEY_COLUMN], ["arrived", *ARRIVAL_ORDER], "version", "before"
        )
        .filter("before IS NULL OR version > before")
        .withColumn(
            "flips",
            F.expr("coalesce(flips, int(recommended != before.recommended), 0)"),
        )
        .drop("before")
    )


def recommendation_change_events(history: DataFrame) -> DataFrame:
    """Return the updates that change a recommendation, numbered per key from 1 in ``flip_no``."""
    changes = with_preceding_sum(
        history.filter("flips > 0"), [KEY_COLUMN], ["version"], "flips", "earlier_flips"
    )
    return changes.filter("arrived").selectExpr(
        "update_id",
        KEY_COLUMN,
        "app_id",
        "timestamp_updated",
        "recommended AS new_recommended",
        "int(earlier_flips + 1) AS flip_no",
    )


def final_recommendation_states(history: DataFrame) -> DataFrame:
    """Return the final state of each key in the history."""
    final_states = history.groupBy(KEY_COLUMN).agg(
        F.max("version").alias("version"), F.sum("flips").alias("flips")
    )
    return final_states.select(KEY_COLUMN, "version.*", "flips")
