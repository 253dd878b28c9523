"""Mix sources according to target weights and distribute the result across shuffled shards.

Each source's documents are concatenated in a seeded order, for as many epochs as its target requires, and the
resulting stream is split into fixed-size blocks. A binary tree over the shards divides the sources' exact block
quotas: each node samples its left subtree's share from the multivariate hypergeometric distribution. Each shard
is therefore distributed like an equal slice of a global shuffle of the blocks, but computes its share
independently with a single root-to-leaf traversal.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.llm.frames import (
    column,
    pack_with_row_key,
    has_duplicate_values,
    row_key,
    stored,
    unpack_row_struct,
)
from plaudit.operators.ordering import with_preceding_sum, top_per_group

WHITESPACE_CHARACTERS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARACTERS}]+"


@dataclass(frozen=True)
class Mix:
    """An assignment of documents to shards. ``placements`` has one row per sampled copy of a document."""

    docs: DataFrame
    id_column: str
    text: str
    sized: DataFrame
    placements: DataFrame
    shards: int

    def accounts(self) -> DataFrame:
        """Return each input row's id, ``size``, ``source_size``, ``target`` and sampled word count (``taken``)."""
        sampled_words_df = self.placements.groupBy("number").agg(
            F.sum("words").alias("taken")
        )
        return self.sized.join(sampled_words_df, "number", "left").select(
            F.col("key.id").alias(self.id_column),
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows, including repeats, with their ``shard``. Each shard is one shuffled partition."""
        keyed_df = pack_with_row_key(self.docs, self.id_column)
        if has_duplicate_values(self.sized, "key"):
            keyed_df = stored(keyed_df.dropDuplicates(["key"]), "distinct-documents")
        prefix_pattern = F.format_string(
            f"^(?:[{WHITESPACE_CHARACTERS}]*+{WORD_PATTERN}+){{%d}}+", "words"
        )
        truncated_row = F.col("row").withField(
            f"`{self.text}`", F.regexp_substr(F.col("row")[self.text], prefix_pattern)
        )
        row = (
            F.when(F.col("words") < F.col("size"), truncated_row)
            .otherwise(F.col("row"))
            .alias("row")
        )
        assigned_df = self.placements.join(keyed_df, "key").select(
            row, "shard", "place"
        )
        shuffled_df = assigned_df.repartitionById(
            self.shards, "shard"
        ).sortWithinPartitions("place")
        return unpack_row_struct(shuffled_df, shard=F.col("shard"))


@dataclass(frozen=True)
class Mixer:
    """Allocates ``budget`` times the corpus word count across sources according to ``weights``.

    ``weights`` is either a mapping from source to weight (unlisted sources get zero) or a sequence that is cycled
    over the sources in code-point order. Each source is capped at ``max_epochs`` times its size, and the excess is
    redistributed to the others by weight. A source's last document is truncated to meet its target word count. With
    ``whole_documents``, nothing is truncated and the target is missed by at most half a document. The mix has one
    shard per ``shard_blocks`` blocks of ``block_words`` words, and at least ``min_shards`` shards.

    Only the per-source metadata must fit on one machine. Exceeding ``max_sources`` raises an error.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 1.0
    whole_documents: bool = False
    block_words: int = 32_768
    shard_blocks: int = 256
    min_shards: int = 12
    max_sources: int = 200_000
    seed: int = 0

    def mix(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text: str = "text",
        source: str = "source",
    ) -> Mix:
        """Plan the mix. The result is deterministic for the given rows and ``seed``, regardless of partitioning.

        Words are split on ASCII whitespace. Null and blank texts have no words and are never sampled. A null source
        is a separate source that sorts last. Every row counts as a document, including duplicates and null ids.
        """
        spark = docs.sparkSession
        sizes_df = docs.select(
            row_key(docs, id_column).alias("key"),
            F.monotonically_increasing_id().alias("number"),
            column(source).cast("string").alias("source"),
            F.regexp_count(F.coalesce(column(text), F.lit("")), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
        )
        sizes_df = stored(sizes_df, "document-sizes")
        sources = self._sources(sizes_df)
        sizes_df = sizes_df.join(
            F.broadcast(spark.createDataFrame(sources)), F.expr("source <=> name")
        )
        sizes_df = sizes_df.drop("source", "name")

        quotas = np.ceil(sources["target"].to_numpy() / self.block_words).astype(
            np.int64
        )
        num_shards = max(self.min_shards, math.ceil(quotas.sum() / self.shard_blocks))
        placements_df = self._blocks(sizes_df).join(
            self._draws(spark, quotas, num_shards), ["source_no", "block"]
        )
        sort_key = F.xxhash64("source_no", "start", F.lit(self.seed))
        return Mix(
            docs,
            id_column,
            text,
            sizes_df,
            placements_df.withColumn("place", sort_key),
            num_shards,
        )

    def _sources(self, sizes_df: DataFrame) -> pa.Table:
        totals = (
            sizes_df.groupBy("source").sum("size").limit(self.max_sources + 1).collect()
        )
        if len(totals) > self.max_sources:
            raise ValueError(
                f"there are more than {self.max_sources} sources; group them or raise max_sources"
            )
        totals.sort(key=lambda row: (row.source is None, row.source))
        names = [name for name, _ in totals]
        sizes = [size for _, size in totals]
        if isinstance(self.weights, Mapping):
            weights = [self.weights.get(name, 0) for name in names]
        else:
            weights = list(islice(cycle(self.weights), len(names)))
        targets = allocate_capped_shares(
            self.budget * sum(sizes),
            weights,
            [self.max_epochs * size for size in sizes],
        )
        column_types = {
            "source_no": pa.int64(),
            "name": pa.string(),
            "source_size": pa.int64(),
            "target": pa.float64(),
        }
        return pa.table(
            [range(len(names)), names, sizes, targets], schema=pa.schema(column_types)
        )

    def _blocks(self, sizes_df: DataFrame) -> DataFrame:
        """Return each sampled document copy with its ``words`` count, ``start`` offset and starting ``block``."""
        hashed_df = sizes_df.filter("size > 0").withColumn(
            "lot", F.xxhash64("key", F.lit(self.seed))
        )
        offsets_df = stored(
            with_preceding_sum(
                hashed_df, ["source_no"], ["lot", "key", "number"], "size", "offset"
            ),
            "streams",
        )
        stream_df = (
            offsets_df.withColumn(
                "epoch",
                F.explode(F.sequence(F.lit(0), F.expr("floor(target / source_size)"))),
            )
            .filter("epoch * source_size < target")
            .withColumn("start", F.expr("epoch * source_size + offset"))
        )
        if self.whole_documents:
            sampled_df = _select_documents_for_target(stream_df).withColumn(
                "words", F.col("size")
            )
        else:
            sampled_df = stream_df.withColumn(
                "words", F.expr("least(size, bigint(round(target)) - start)")
            ).filter("words > 0")
        block = F.expr(f"start div {self.block_words} AS block")
        return sampled_df.select(
            "key", "number", "size", "words", "source_no", "start", block
        )

    def _draws(
        self, spark: SparkSession, quotas: np.ndarray, num_shards: int
    ) -> DataFrame:
        """Return one row per source block with its assigned shard."""
        seed = self.seed
        rng = np.random.default_rng(seed)
        # Draw n of a source maps to block (stride * n + shift) mod quota, a permutation as stride and quota are coprime.
        strides, shifts = rng.integers(1, quotas + 2), rng.integers(0, quotas + 1)
        while (has_common_factor := (np.gcd(strides, quotas) > 1) & (quotas > 0)).any():
            strides += has_common_factor

        def assign_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                starts, counts = get_shard_draw_ranges(quotas, num_shards, shard, seed)
                source_ids = np.repeat(np.arange(len(quotas)), counts)
                draw_indices = (
                    np.arange(len(source_ids))
                    + (starts + counts - counts.cumsum())[source_ids]
                )
                block_ids = (
                    strides[source_ids] * draw_indices + shifts[source_ids]
                ) % quotas[source_ids]
                shard_ids = np.full(len(source_ids), shard, np.int32)
                yield pa.record_batch(
                    {"source_no": source_ids, "block": block_ids, "shard": shard_ids}
                )

        return spark.range(num_shards).mapInArrow(
            assign_blocks, "source_no long, block long, shard int"
        )


def allocate_capped_shares(
    total: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Allocate ``total`` by weight, capping each share and redistributing the excess among the others."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights cannot be negative")
    positive_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight
    }
    remaining = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    shares = [0.0] * len(weights)
    for i in sorted(
        positive_weights, key=lambda i: Fraction(caps[i]) / positive_weights[i]
    ):
        share = min(
            Fraction(caps[i]), remaining * positive_weights[i] / remaining_weight
        )
        remaining, remaining_weight, shares[i] = (
            remaining - share,
            remaining_weight - positive_weights[i],
            float(share),
        )
    return shares


def get_shard_draw_ranges(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each source's first draw index and draw count for ``shard``. Requires under a billion total blocks."""
    total_blocks = int(quotas.sum())
    low = 0
    high = num_shards
    starts, counts = np.zeros_like(quotas), quotas
    while high - low > 1 and counts.any():
        middle = (low + high) // 2
        left_capacity = (
            total_blocks * middle // num_shards - total_blocks * low // num_shards
        )
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_capacity)
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            starts = starts + left_counts
            counts = counts - left_counts
    return starts, counts


def _select_documents_for_target(stream_df: DataFrame) -> DataFrame:
    """Select whole documents up to each source's target, plus the one (if any) that brings it closest to the target."""
    within_target = F.expr("start + size <= target")
    cutoffs_df = (
        stream_df.filter(~within_target)
        .groupBy("source_no")
        .agg(F.min("start").alias("start"))
    )
    target_error = F.expr("abs(start + size - target)")
    candidates_df = (
        stream_df.filter(~within_target)
        .drop("start")
        .join(F.broadcast(cutoffs_df), "source_no")
    )
    best_fit_df = top_per_group(
        candidates_df.filter(target_error < F.expr("target - start")),
        ["source_no"],
        [target_error, "offset"],
        1,
        "choice",
    )
    return stream_df.filter(within_target).unionByName(best_fit_df.drop("choice"))
