"""Size-aware, skew-tolerant joins between a lookup table and a large DataFrame."""

import copy
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.operators.partitioning import get_shuffle_partitions
from plaudit.workspace import checkpoint_with_metrics, compute_metrics

BROADCAST_LIMIT_KEY = "spark.plaudit.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Fraction of rows sampled to detect hot keys. Affects partitioning only, never the result.
SKEW_SAMPLE_FRACTION = 0.01


class Lookup:
    """A lookup table with one or a few rows per key that picks a join strategy from its measured size.

    A table smaller than ``spark.plaudit.broadcastLimitBytes`` is broadcast, so the other side is not
    shuffled. Larger tables use a shuffle join that salts each hot key, including null, across a
    number of tasks proportional to its share of the rows.

    The table is checkpointed by default. Set ``recompute`` to skip this if it is cheap to recompute.
    """

    def __init__(
        self, table: DataFrame, on: str | Sequence[str], recompute: bool = False
    ):
        self.on = [on] if isinstance(on, str) else list(on)
        varlen_cols = _variable_width_columns(table)
        int_keys = [c for c in _integer_columns(table) if c in self.on]
        aggs = {"rows": F.expr("count(1)")}
        aggs |= {
            f"bytes of {c}": F.expr(f"coalesce(sum(octet_length(string(`{c}`))), 0)")
            for c in varlen_cols
        }
        aggs |= {
            f"{bound} of {c}": F.expr(f"{bound}(`{c}`)")
            for c in int_keys
            for bound in ("min", "max")
        }
        if recompute:
            self.table, metrics = table, compute_metrics(table, **aggs)
        else:
            self.table, metrics = checkpoint_with_metrics(table, **aggs)
        self.row_count = metrics["rows"]
        self._text_bytes = {c: metrics[f"bytes of {c}"] for c in varlen_cols}
        self._key_ranges = {
            c: (metrics[f"min of {c}"], metrics[f"max of {c}"]) for c in int_keys
        }

    def derive(self, table: DataFrame) -> "Lookup":
        """Return a lookup over a subset of these rows, optionally dropping columns or adding fixed-width ones.

        The existing metrics give an upper bound on its size, so no Spark job is triggered.
        """
        if (
            unmeasured_cols := set(_variable_width_columns(table))
            - self._text_bytes.keys()
        ):
            raise ValueError(f"the size of {sorted(unmeasured_cols)} is unknown")
        derived = copy.copy(self)
        derived.table = table
        return derived

    def keys(self) -> "Lookup":
        """Return a lookup with only the join key columns."""
        return self.derive(self.table.select(self.on))

    def size_in_bytes(self) -> int:
        """Estimate the hash table size: 8 bytes per value, 24 per row, plus variable-width data."""
        word_count = self.row_count * (len(self.table.columns) + 3)
        return 8 * word_count + sum(
            self._text_bytes[name] for name in _variable_width_columns(self.table)
        )

    def fits_a_broadcast(self) -> bool:
        limit = self.table.sparkSession.conf.get(
            BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)
        )
        return self.size_in_bytes() < int(limit)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the min/max range of the integer keys, so Parquet scans can skip row groups and pages."""
        for name in _integer_columns(df):
            if name in self._key_ranges:
                df = df.filter(F.col(f"`{name}`").between(*self._key_ranges[name]))
        return df

    def sift(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` with a semi join if the keys can be broadcast; otherwise return it unchanged."""
        keys = self.keys()
        return keys.join(df, "semi") if keys.fits_a_broadcast() else df

    def join(self, df: DataFrame, how: str = "left", unique: bool = False) -> DataFrame:
        """Return the equivalent of ``df.join(table, on, how)`` for a ``left``, ``inner``, ``semi`` or ``anti`` join.

        Set ``unique`` if the join key is unique in ``df``, to skip hot key detection.
        """
        if self.fits_a_broadcast():
            return df.join(F.broadcast(self.table), self.on, how)
        if how == "inner":
            df = self.sift(df)
        if unique:
            return df.join(self.table, self.on, how)
        return salted_join(df, self.table, self.on, how)


def salted_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts the hot keys in ``df`` and replicates their ``table`` rows for each salt."""
    hot_keys = F.broadcast(_find_hot_keys(df, on))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.withColumn("_key", F.struct(*on)).join(
            hot_keys, "_key", "left"
        )
        return joined_df.select(*side_df.columns, salt.alias("_salt"))

    # Salting by input partition also spreads out exact duplicate rows, and unlike a random salt
    # it does not depend on the row order in a retried task.
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = add_salt(df, F.spark_partition_id() % num_salts)
    replicated_df = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return salt counts for keys exceeding one task's share of rows. There are fewer such keys than tasks."""
    sample_df = df.select(F.struct(*on).alias("_key")).sample(
        fraction=SKEW_SAMPLE_FRACTION, seed=0
    )
    key_counts, metrics = checkpoint_with_metrics(
        sample_df.groupBy("_key").count(), rows=F.sum("count")
    )
    rows_per_task = (metrics.rows or 1) / get_shuffle_partitions(df.sparkSession)
    num_salts = F.ceil(F.col("count") / rows_per_task).cast("int")
    return key_counts.select("_key", num_salts.alias("_salts")).filter("_salts > 1")


def _variable_width_columns(table: DataFrame) -> list[str]:
    type_prefixes = ("string", "binary", "array", "map", "struct")
    return [
        name for name, sql_type in table.dtypes if sql_type.startswith(type_prefixes)
    ]


def _integer_columns(table: DataFrame) -> list[str]:
    return [
        name
        for name, sql_type in table.dtypes
        if sql_type in ("tinyint", "smallint", "int", "bigint")
    ]
