"""Emit an event for every change to a review's recommendation."""

from pyspark.sql import DataFrame

from plaudit.operators.flips import (
    final_recommendation_states,
    recommendation_change_events,
    initial_recommendation_states,
    build_recommendation_history,
)
from plaudit.operators.lookup import Lookup
from plaudit.schema import KEY_COLUMN
from plaudit.streaming.base import StreamJob


class VerdictFlips(StreamJob):
    """Initializes state from ``reviews`` and appends an event whenever an update changes a recommendation.

    Updates must be ordered by ``batch_no`` and ``update_id`` across micro-batches; order within
    a micro-batch does not matter. Duplicates may arrive at any time.
    """

    def __init__(self, reviews: DataFrame, folder: str):
        super().__init__(folder)
        self._verdicts = self.table(reviews.sparkSession, "verdicts", [KEY_COLUMN])
        self._flips = self.table(reviews.sparkSession, "flips")
        self._verdicts.put(initial_recommendation_states(reviews), load=0)

    def apply(self, batch_df: DataFrame, load: int) -> None:
        batch_keys = Lookup(batch_df.select(KEY_COLUMN).distinct(), KEY_COLUMN)
        history_df = build_recommendation_history(
            self._verdicts.matching(batch_keys, before=load), batch_df
        )
        self._flips.put(recommendation_change_events(history_df), load)
        self._verdicts.put(final_recommendation_states(history_df), load)

    def read(self) -> DataFrame:
        return self._flips.read()
