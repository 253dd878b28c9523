import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from plaudit.llm.simhash import SimHash, covering_masks, fingerprint
from tests.helpers import assert_rows, make_df
from tests.llm.helpers import (
    assert_extra_columns_preserved,
    find_connected_components,
    generate_text,
    make_df_with_extra_columns,
)

ORIGINAL = generate_text(0, 400)
ROWS = [
    *((doc_id, f"{ORIGINAL} edit{doc_id}") for doc_id in range(10, 30)),
    *((doc_id, generate_text(doc_id)) for doc_id in range(30, 40)),
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r"),
    (4, "Two Words"),
    (5, "two \n words"),
    (6, "É x"),
    (7, "é x"),
    (8, generate_text(8)),
    (8, generate_text(8)),
    (8, generate_text(9)),
    (None, generate_text(30)),
    (None, generate_text(99)),
]


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def find_near_duplicate_groups(fingerprints):
    pairs = combinations(range(len(fingerprints)), 2)
    return find_connected_components(
        len(fingerprints),
        (
            pair
            for pair in pairs
            if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= 4
        ),
    )


def test_masks_cover_all_four_bit_differences():
    bit_flips = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], 4)],
        np.uint64,
    ).view(np.int64)
    masks = covering_masks(4)
    assert len(masks) == 31
    assert np.any([bit_flips & mask == 0 for mask in masks], axis=0).all()

    bucket_flips = bit_flips[bit_flips & masks[7] == 0]
    refined_masks = covering_masks(4, masks[7])
    assert all(mask & masks[7] == masks[7] != mask for mask in refined_masks)
    assert np.any([bucket_flips & mask == 0 for mask in refined_masks], axis=0).all()


def test_fingerprint_does_not_truncate_long_text():
    text = generate_text(1, 30_000) + " tail" * 70_000
    assert fingerprint(text.encode(), 4) == to_signed_int64(
        reference_simhash("tail tail tail tail")
    )


def test_groups_match_brute_force(spark):
    fingerprints = [reference_simhash(text) for _, text in ROWS]
    expected = [
        (
            doc_id,
            to_signed_int64(bits),
            min({ROWS[member][0] for member in group} - {None}, default=None),
        )
        for (doc_id, _), bits, group in zip(
            ROWS, fingerprints, find_near_duplicate_groups(fingerprints)
        )
    ]
    assert len({bits for _, bits, component in expected if component == 10}) > 3
    assert_rows(SimHash().groups(make_df_with_extra_columns(spark, ROWS)), expected)


def test_splitting_oversized_buckets_preserves_connected_components(
    spark, nothing_fits_a_broadcast, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = random.Random(0)
    unmasked_bits = ~covering_masks(4)[0] & (2**64 - 1)
    fingerprints = list(
        {rng.getrandbits(64) & rng.getrandbits(64) & unmasked_bits for _ in range(400)}
    )
    edges = (
        SimHash(max_bucket=32)
        .links(
            make_df(
                spark,
                [(to_signed_int64(bits),) for bits in fingerprints],
                "node bigint",
            )
        )
        .collect()
    )
    index_by_node = {
        to_signed_int64(bits): index for index, bits in enumerate(fingerprints)
    }
    assert len(edges) > 50
    assert find_connected_components(
        len(fingerprints),
        ((index_by_node[src], index_by_node[dst]) for src, dst in edges),
    ) == find_near_duplicate_groups(fingerprints)


def test_deduplicate_keeps_one_complete_row_per_group(spark):
    deduplicated = (
        SimHash().deduplicate(make_df_with_extra_columns(spark, ROWS)).collect()
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [1, 4, 6, 7, 8, 8, 10, *range(30, 40), None]
    )
    assert all((row.doc_id, row.text) in ROWS for row in deduplicated)
    assert_extra_columns_preserved(deduplicated)


def test_rejects_excessive_max_distance():
    with pytest.raises(ValueError, match="distance"):
        SimHash(max_distance=20)
