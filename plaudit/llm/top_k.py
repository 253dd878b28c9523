"""Exact top-k inner-product search using the no-random-access (NRA) algorithm (Fagin, Lotem and Naor, 2001)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.llm.expressions import all_finite
from plaudit.llm.frames import column, stored
from plaudit.operators.ordering import top_per_group

MAX_QUERIES_IN_MEMORY = 128
MAX_LONG = 2**63 - 1


def search_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector: str = "embedding",
    scale: int = 1024,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` rows of ``corpus`` per query, as ``query_id``, 1-based ``rank``, row id and ``score``.

    Each component x is quantized to ``floor(scale * x)`` and shorter vectors are zero-padded. The score is the
    exact inner product, which must fit in 64 bits. Ties go to the smaller id, and a query never matches its own
    id. Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate candidates
    are ranked separately; queries with the same id share one ranking.

    Both inputs are split into blocks of about ``block_rows`` rows. Each task searches one corpus block for one
    query block and emits only ``k`` rows per query, so neither input has to fit in memory.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def quantize(df: DataFrame) -> DataFrame:
        components = F.transform(
            column(vector), lambda x: F.floor(x.cast("double") * scale)
        )
        valid_df = df.filter(column(id_column).isNotNull() & all_finite(column(vector)))
        return valid_df.select(
            column(id_column).cast("long").alias("id"), components.alias("vector")
        )

    def materialize_and_count_blocks(df: DataFrame) -> tuple[DataFrame, int]:
        indexed_df = stored(
            df.withColumn("number", F.monotonically_increasing_id()),
            "quantized-vectors",
        )
        return indexed_df, max(1, math.ceil(indexed_df.count() / block_rows))

    def search(query_table: pa.Table, candidates: pa.Table) -> pa.Table:
        schema = pa.schema(dict.fromkeys(("query_id", "id", "score"), pa.int64()))
        return pa.Table.from_batches(
            [
                pa.record_batch(arrays, schema)
                for arrays in _search_tile(query_table, candidates, k)
            ],
            schema,
        )

    query_df, query_blocks = materialize_and_count_blocks(quantize(queries).distinct())
    candidate_df, corpus_blocks = materialize_and_count_blocks(quantize(corpus))
    tile_keys = ["query_block", "corpus_block"]
    tile_top_k = (
        _replicate_to_tiles(
            query_df, "query_block", query_blocks, "corpus_block", corpus_blocks
        )
        .groupBy(tile_keys)
        .cogroup(
            _replicate_to_tiles(
                candidate_df, "corpus_block", corpus_blocks, "query_block", query_blocks
            ).groupBy(tile_keys)
        )
        .applyInArrow(search, "query_id long, id long, score long")
    )
    ranked = top_per_group(tile_top_k, ["query_id"], [F.desc("score"), "id"], k, "rank")
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")


class SortedLists:
    """One list of (value, row) entries per dimension of ``matrix``, sorted by value."""

    def __init__(self, matrix: np.ndarray):
        self.rows = matrix.argsort(axis=0, kind="stable")
        self.values = np.take_along_axis(matrix, self.rows, axis=0)

    def winners(
        self, queries: np.ndarray, eligible: np.ndarray, k: int
    ) -> tuple[np.ndarray, int]:
        """Return the ``eligible`` mask (queries by rows) pruned to each query's top ``k``, and the scan depth.

        Weights can have either sign, so the lists are scanned from both ends, half of the remainder at a time.
        An unseen value lies between the values at its list's two cursors, which gives every score a lower and
        an upper bound. A row is pruned once its upper bound falls below the k-th highest lower bound, and a
        query is complete when only ``k`` rows remain. Ties go to the earlier row.
        """
        num_rows, num_dims = self.values.shape
        seen = np.zeros_like(self.values)
        unseen = np.ones_like(self.values)
        tie_break = np.arange(num_rows)[::-1].astype(self.values.dtype)
        candidate_mask, depth = eligible.copy(), 0
        while len(active_queries := np.flatnonzero(candidate_mask.sum(axis=1) > k)):
            next_depth = depth + max(1, (num_rows - 2 * depth) // 4)
            for entries in (
                slice(depth, next_depth),
                slice(num_rows - next_depth, num_rows - depth),
            ):
                seen[self.rows[entries], np.arange(num_dims)] = self.values[entries]
                unseen[self.rows[entries], np.arange(num_dims)] = 0
            depth = next_depth

            weights = queries[active_queries] * num_rows
            active_rows = np.flatnonzero(candidate_mask[active_queries].any(axis=0))
            at_low_end = weights * self.values[depth - 1]
            at_high_end = weights * self.values[num_rows - depth]
            partial_scores = weights @ seen[active_rows].T + tie_break[active_rows]
            unseen_mask = unseen[active_rows].T
            lower = partial_scores + np.minimum(at_low_end, at_high_end) @ unseen_mask
            upper = partial_scores + np.maximum(at_low_end, at_high_end) @ unseen_mask
            active_mask = candidate_mask[np.ix_(active_queries, active_rows)]
            kth_lower = np.partition(
                np.where(active_mask, lower, lower.min()), -k, axis=1
            )[:, [-k]]
            candidate_mask[np.ix_(active_queries, active_rows)] = active_mask & (
                upper >= kth_lower
            )
        return candidate_mask, depth


def _replicate_to_tiles(
    df: DataFrame,
    block_column: str,
    num_blocks: int,
    other_block_column: str,
    num_other_blocks: int,
) -> DataFrame:
    """Hash each row to one block and replicate it for every block of the other input."""
    return df.select(
        "id",
        "vector",
        F.pmod(F.xxhash64("number"), F.lit(num_blocks)).cast("int").alias(block_column),
        F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))).alias(
            other_block_column
        ),
    )


def _search_tile(
    query_table: pa.Table, candidates: pa.Table, k: int
) -> Iterator[list[np.ndarray]]:
    """Yield the query ids, candidate ids and scores of one tile's top-k matches. Only these are fully scored."""
    if not query_table.num_rows or not candidates.num_rows:
        return
    candidates = candidates.sort_by("id")
    query_ids = query_table["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    num_dims = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (query_table, candidates)
        ),
    )
    queries, matrix = _pad_vectors(query_table["vector"], num_dims), _pad_vectors(
        candidates["vector"], num_dims
    )
    # float64 multiplication is fastest and is exact below 2 ** 53; fall back to Python integers beyond that.
    max_product = math.prod(
        max(int(vectors.max()), -int(vectors.min()), 1) for vectors in (queries, matrix)
    )
    dtype = (
        np.float64
        if (max_product * num_dims + 1) * len(candidate_ids) < 2**53
        else object
    )
    queries, matrix = queries.astype(dtype), matrix.astype(dtype)

    sorted_lists = SortedLists(matrix)
    for start in range(0, len(queries), MAX_QUERIES_IN_MEMORY):
        batch = slice(start, start + MAX_QUERIES_IN_MEMORY)
        top_k_mask, _ = sorted_lists.winners(
            queries[batch], query_ids[batch, None] != candidate_ids, k
        )
        query_idx, row_idx = top_k_mask.nonzero()
        scores = (queries[batch][query_idx] * matrix[row_idx]).sum(axis=1)
        if len(overflows := np.flatnonzero(abs(scores) >= MAX_LONG)):
            pair = f"query {query_ids[batch][query_idx[overflows[0]]]} and row {candidate_ids[row_idx[overflows[0]]]}"
            raise OverflowError(
                f"the score of {pair} does not fit 64 bits; lower the scale"
            )
        yield [
            query_ids[batch][query_idx],
            candidate_ids[row_idx],
            scores.astype(np.int64),
        ]


def _pad_vectors(vectors: pa.ChunkedArray, num_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    matrix[np.arange(num_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
