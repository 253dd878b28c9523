"""Exact stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.operators.lookup import Lookup
from plaudit.schema import KEY_COLUMN

BAND_BITS = 12


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    one_in: int = 10,
    key: str = KEY_COLUMN,
    seed: int = 0,
) -> DataFrame:
    """Sample ``ceil(n / one_in)`` of each stratum's ``n`` rows and add their ``sample_weight``.

    The rows with the lowest hashes of their unique ``key`` are selected, so the sample does not
    depend on input order or partitioning. Null is treated as a regular stratum value.

    To avoid sorting an entire stratum, row counts per hash bucket determine a cutoff. Only the
    buckets up to that cutoff are shuffled, and each is ranked separately.
    """
    hashed_df = df.withColumn("_lot", F.xxhash64(key, F.lit(seed))).withColumns(
        {"_stratum": F.struct(*strata), "_band": F.shiftright("_lot", 64 - BAND_BITS)}
    )
    stratum_window = Window.partitionBy("_stratum")
    cutoffs = (
        hashed_df.groupBy("_stratum", "_band")
        .count()
        .withColumn("_size", F.sum("count").over(stratum_window))
        .withColumn(
            "_below",
            F.sum("count").over(stratum_window.orderBy("_band")) - F.col("count"),
        )
        .withColumn("_quota", F.expr(f"(_size + {one_in - 1}) DIV {one_in}"))
        .filter("_below < _quota AND _quota <= _below + count")
        .selectExpr(
            "_stratum",
            "_band AS _last_band",
            "_quota - _below AS _places",
            "_size / _quota AS sample_weight",
        )
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("_stratum", "_band").orderBy("_lot", key)
    )
    return (
        Lookup(cutoffs, "_stratum")
        .join(hashed_df, "inner")
        .filter("_band <= _last_band")
        .withColumn("_place", rank_in_bucket)
        .filter("_band < _last_band OR _place <= _places")
        .select(*df.columns, "sample_weight")
    )
