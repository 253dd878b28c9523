"""Near-duplicate detection with SimHash fingerprints and covering LSH, which has no false negatives (Pagh, 2016)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.components import (
    EDGE_SCHEMA,
    contract_to_stars,
    min_label_per_component,
)
from plaudit.llm.frames import (
    column,
    pack_with_row_key,
    has_duplicate_values,
    row_key,
    stored,
    unpack_row_struct,
    limit_arrow_batch_size,
)

FINGERPRINT_BITS = 64
HASH_SEED = 42
MAX_SHINGLES_IN_MEMORY = 60_000

# Expected number of members sampled from a maximum-size bucket when checking for oversized buckets.
SAMPLES_PER_BUCKET = 64


@dataclass(frozen=True)
class SimHash:
    """Matches texts whose fingerprints are within a Hamming distance of ``max_distance``.

    Fingerprints are deduplicated first, so exact duplicates add no comparisons. Each is assigned to one bucket
    per covering mask and compared only within its buckets. Buckets larger than about ``max_bucket`` are split
    recursively by a covering family over their remaining bits; this affects partitioning but never the result.

    Null and blank texts have fingerprint zero and are matched like any other text. Rows with a null or
    duplicate id are included.
    """

    shingle_words: int = 4
    max_distance: int = 4
    max_bucket: int = 2048

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 8:
            raise ValueError(
                "shingles need a word, and the distance must be from 0 to 8 bits"
            )

    def groups(
        self, docs: DataFrame, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``fingerprint`` (a signed long) and ``component_id``.

        ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null.
        """
        fingerprints = self._fingerprints(docs, column(id_column), text)
        return fingerprints.join(self._components(fingerprints), "node", "left").select(
            F.col("label").alias(id_column),
            F.col("node").alias("fingerprint"),
            F.col("smallest").alias("component_id"),
        )

    def deduplicate(
        self, docs: DataFrame, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Keep exactly one full row per group, even among identical rows: the one with the smallest id, nulls last."""
        fingerprints = self._fingerprints(docs, row_key(docs, id_column), text)
        duplicate_keys = (
            fingerprints.join(self._components(fingerprints), "node")
            .filter("label != smallest")
            .selectExpr("label AS key")
        )
        deduplicated = pack_with_row_key(docs, id_column).join(
            stored(duplicate_keys.distinct(), "near-copies"), "key", "anti"
        )
        return unpack_row_struct(
            deduplicated.dropDuplicates(["key"])
            if has_duplicate_values(fingerprints, "label")
            else deduplicated
        )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return enough edges (``child``, ``parent``) to connect all near-duplicates among distinct ``node`` values."""
        entries = self._bucket_entries(fingerprints).drop("bits")
        bucket_keys = [F.col("mask"), _masked_bits()]
        return (
            entries.repartition(*bucket_keys)
            .sortWithinPartitions(*bucket_keys, "node")
            .mapInArrow(
                lambda batches: contract_to_stars(
                    _find_near_duplicate_pairs(batches, self.max_distance)
                ),
                EDGE_SCHEMA,
            )
        )

    def _fingerprints(self, docs: DataFrame, label: Column, text: str) -> DataFrame:
        @F.arrow_udf("long")
        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    fingerprint(value.as_py() or b"", self.shingle_words)
                    for value in texts
                ],
                pa.int64(),
            )

        limit_arrow_batch_size(docs.sparkSession)
        fingerprints = docs.select(
            label.alias("label"),
            compute_fingerprints(column(text).cast("binary")).alias("node"),
        )
        return stored(fingerprints, "fingerprints")

    def _components(self, fingerprints: DataFrame) -> DataFrame:
        nodes = stored(
            fingerprints.groupBy("node").agg(F.min("label").alias("label")),
            "distinct-fingerprints",
        )
        return min_label_per_component(nodes, self.links(nodes))

    def _bucket_entries(self, fingerprints: DataFrame) -> DataFrame:
        """Return one row (``node``, ``mask``, ``bits``) per fingerprint and bucket, splitting oversized buckets."""

        @F.arrow_udf("array<long>")
        def refine_masks(masks: pa.Array) -> pa.Array:
            families = [
                covering_masks(self.max_distance, mask) for mask in masks.to_pylist()
            ]
            return pa.array(families, pa.list_(pa.int64()))

        def assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
            return df.select("node", F.explode(masks).alias("mask")).withColumn(
                "bits", _masked_bits()
            )

        stride = max(1, self.max_bucket // SAMPLES_PER_BUCKET)
        # Above 2 ** distance members, a bucket has enough differing bits for every refined mask to fix a new bit.
        split_threshold = max(self.max_bucket // stride, 2**self.max_distance)
        entries = assign_buckets(
            fingerprints, F.lit(covering_masks(self.max_distance)).cast("array<long>")
        )
        while True:
            sample = entries.filter(F.pmod(F.xxhash64("node"), F.lit(stride)) == 0)
            bucket_sizes = sample.groupBy("mask", "bits").agg(
                F.count_distinct("node").alias("members")
            )
            oversized = stored(
                bucket_sizes.filter(F.col("members") > split_threshold),
                "crowded-buckets",
            )
            if oversized.isEmpty():
                return entries
            refined = entries.join(
                oversized.withColumn("finer", refine_masks("mask")),
                ["mask", "bits"],
                "left",
            )
            entries = assign_buckets(refined, F.coalesce("finer", F.array("mask")))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash as a signed integer: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle is treated as one.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, MAX_SHINGLES_IN_MEMORY), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def covering_masks(distance: int, fixed_bits: int = 0) -> list[int]:
    """Build signed masks containing ``fixed_bits``, such that any ``distance`` other bits are excluded by some mask.

    Each free bit is labelled with a vector of ``distance + 1`` bits. Every non-zero vector defines a mask of
    the bits whose label has an odd dot product with it. For any ``distance`` labels, some vector is
    orthogonal to all of them. Each mask contains about half of the free bits; odd-parity labels are assigned
    first because they preserve that ratio when few bits are free.
    """
    vectors = range(1, 2 ** (distance + 1))
    labels = sorted(
        vectors, key=lambda vector: (vector.bit_count() % 2 == 0, vector.bit_count())
    )
    bit_labels = list(
        zip(
            (bit for bit in range(FINGERPRINT_BITS) if not fixed_bits >> bit & 1),
            cycle(labels),
        )
    )
    masks = (
        sum(1 << bit for bit, label in bit_labels if (label & vector).bit_count() % 2)
        for vector in vectors
    )
    return [
        fixed_bits | int.from_bytes(mask.to_bytes(FINGERPRINT_BITS // 8), signed=True)
        for mask in masks
    ]


def _masked_bits() -> Column:
    return F.col("node").bitwiseAND(F.col("mask"))


def _find_near_duplicate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matching pairs by comparing each entry with earlier ones in its bucket. Input must be sorted by bucket."""
    nodes = masks = np.empty(0, np.int64)
    for batch in batches:
        num_buffered = len(nodes)
        nodes = np.append(nodes, batch["node"].to_numpy())
        masks = np.append(masks, batch["mask"].to_numpy())
        bits = nodes & masks
        is_bucket_start = np.append(
            True, (masks[1:] != masks[:-1]) | (bits[1:] != bits[:-1])
        )
        bucket_start = np.flatnonzero(is_bucket_start)[is_bucket_start.cumsum() - 1]
        rows, lag = np.arange(num_buffered, len(nodes)), 1
        while len(rows := rows[rows - lag >= bucket_start[rows]]):
            matches = rows[
                np.bitwise_count((nodes[rows] ^ nodes[rows - lag]).view(np.uint64))
                <= max_distance
            ]
            if len(matches):
                yield nodes[matches], nodes[matches - lag]
            lag += 1
        nodes = nodes[bucket_start[-1] :]
        masks = masks[bucket_start[-1] :]
