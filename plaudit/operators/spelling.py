"""Symmetric-delete spelling correction, implemented as an equi-join on deletion keys.

Two words share a key if deleting at most one character from each makes them equal. This covers a single
insertion, deletion, substitution or transposition without comparing each word to the whole dictionary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.operators.lookup import Lookup

# Shorter words have too many candidates to correct reliably; longer tokens are not real words.
CORRECTABLE_LENGTH_RANGE = (4, 30)


class SpellingCorrector:
    """Corrects words against a dictionary of unique ``word`` values and their ``freq``."""

    def __init__(self, dictionary: DataFrame):
        is_eligible = F.length("word") <= CORRECTABLE_LENGTH_RANGE[1] + 1
        index_df = _explode_lookup_keys(dictionary, is_eligible).selectExpr(
            "_spelling_key", "word AS _entry", "freq AS _freq"
        )
        self._index = Lookup(index_df, "_spelling_key", recompute=True)
        self._listed = self._index.derive(
            dictionary.selectExpr("word AS _spelling_key", "true AS _listed")
        )

    def readings(self, tokens: DataFrame) -> DataFrame:
        """Expand each row map-side into one row per spelling candidate (``corrected``) for its ``word``.

        The best candidate sorts first by ascending ``rarity``, then ``corrected``. ``rarity`` is 0 for
        an unchanged word and negative for a candidate from the dictionary.
        """
        flagged_df = self._listed.join(
            tokens.withColumn("_spelling_key", F.col("word"))
        )
        needs_correction = F.col("_listed").isNull() & F.length("word").between(
            *CORRECTABLE_LENGTH_RANGE
        )
        keyed_df = _explode_lookup_keys(
            flagged_df.withColumn("_doubtful", needs_correction), F.col("_doubtful")
        )
        return (
            self._index.join(
                keyed_df.withColumn(
                    "_spelling_key", F.expr("IF(_doubtful, _spelling_key, NULL)")
                )
            )
            .filter("_entry IS NOT NULL OR _deleted = 0")
            .select(
                *tokens.columns,
                F.coalesce("_entry", "word").alias("corrected"),
                F.expr("coalesce(-_freq, 0) AS rarity"),
            )
        )

    def correct(self, vocabulary: DataFrame) -> DataFrame:
        """Add ``listed``, ``candidate_count`` and ``corrected`` to a table of distinct ``word`` values.

        An out-of-vocabulary word is corrected to its most frequent candidate, with ties broken
        lexicographically. Words that are in the dictionary or have no candidate are unchanged.
        """
        is_correctable = F.length("word").between(*CORRECTABLE_LENGTH_RANGE)
        matches = (
            self._index.join(_explode_lookup_keys(vocabulary, is_correctable))
            .filter("_entry IS NOT NULL OR _deleted = 0")
            .groupBy(vocabulary.columns)
            .agg(
                F.expr("bool_or(_entry <=> word) AS listed"),
                F.expr("int(count(DISTINCT _entry)) AS _entries"),
                F.expr(
                    "min_by(_entry, struct(-_freq, _entry)) FILTER (WHERE _entry IS NOT NULL) AS _best"
                ),
            )
        )
        should_replace = is_correctable & ~F.col("listed") & F.col("_best").isNotNull()
        return matches.select(
            *vocabulary.columns,
            "listed",
            F.when(should_replace, F.col("_entries"))
            .otherwise(0)
            .alias("candidate_count"),
            F.when(should_replace, F.col("_best"))
            .otherwise(F.col("word"))
            .alias("corrected"),
        )


def _explode_lookup_keys(df: DataFrame, with_deletions: Column) -> DataFrame:
    """Return one row per key: the word itself and, where ``with_deletions`` is true, each one-character deletion."""
    num_deletions = F.when(with_deletions, F.length("word")).otherwise(0)
    exploded_df = df.withColumn(
        "_deleted", F.explode(F.sequence(F.lit(0), num_deletions))
    )
    return exploded_df.withColumn(
        "_spelling_key",
        F.expr("left(word, _deleted - 1) || substr(word, _deleted + 1)"),
    )
