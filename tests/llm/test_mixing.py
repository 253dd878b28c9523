import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from plaudit.llm.mixing import Mixer, allocate_capped_shares, get_shard_draw_ranges
from tests.llm.helpers import assert_extra_columns_preserved, make_df_with_extra_columns

SCHEMA = "doc_id long, text string, source string"
MIXER = Mixer(
    weights=(5, 2, 1),
    budget=1.5,
    max_epochs=2,
    whole_documents=True,
    block_words=100,
    min_shards=4,
)


def corpus():
    rng = random.Random(0)
    sources = rng.choices(["B", "a", "é", None], weights=[1, 6, 6, 6], k=400)
    rows = [
        (doc_id, "word\t" * rng.randint(1, 40), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (400, None, "a"),
        (401, " ", "ü"),
        (402, "long " * 3000, "é"),
        (None, "x y", "B"),
    ]
    return rows + edge_cases + [(403, "z", "B")] * 3


def test_excess_is_redistributed_until_no_share_exceeds_its_cap():
    assert allocate_capped_shares(100, [5, 2, 1], [10, 40, 1000]) == [10, 40, 50]
    assert allocate_capped_shares(100, [3, 1, 0], [1000, 1000, 1000]) == [75, 25, 0]
    assert allocate_capped_shares(100, [1, 1], [0, 30]) == [0, 30]


def test_shard_ranges_are_disjoint_and_cover_each_quota():
    quotas = np.array([1000, 0, 37, 1, 462])
    offsets, counts = map(
        np.array,
        zip(*(get_shard_draw_ranges(quotas, 13, shard, seed=0) for shard in range(13))),
    )
    assert (counts.sum(axis=0) == quotas).all()
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert set(counts.sum(axis=1)) == {115, 116}


def test_shard_counts_have_hypergeometric_mean_and_variance():
    counts = [
        get_shard_draw_ranges(np.array([30, 70]), 5, 3, seed)[1][0]
        for seed in range(2000)
    ]
    assert np.mean(counts) == pytest.approx(6, abs=0.15)
    assert np.var(counts) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.1)


def test_sources_approximate_targets_and_output_matches_accounting(spark, many_slices):
    rows = corpus()
    source_by_id = {doc_id: source for doc_id, _, source in rows}
    source_sizes = {
        name: sum(
            len((text or "").split()) for _, text, source in rows if source == name
        )
        for name in [*"Baéü", None]
    }
    caps = [2 * size for size in source_sizes.values()]
    targets = dict(
        zip(
            source_sizes,
            allocate_capped_shares(
                1.5 * sum(source_sizes.values()), [5, 2, 1, 5, 2], caps
            ),
        )
    )

    accounting_rows = (
        MIXER.mix(make_df_with_extra_columns(spark, rows, SCHEMA)).accounts().collect()
    )
    assert len(accounting_rows) == len(rows)
    words_by_source = Counter()
    copies_by_id = Counter()
    for doc_id, doc_size, source_size, target, sampled_words in accounting_rows:
        assert (source_size, target) == (
            source_sizes[source_by_id[doc_id]],
            targets[source_by_id[doc_id]],
        )
        assert sampled_words in (0, doc_size, 2 * doc_size)
        words_by_source[source_by_id[doc_id]] += sampled_words
        copies_by_id[doc_id] += doc_size and sampled_words // doc_size
    assert words_by_source["B"] == 2 * source_sizes["B"]
    assert all(
        abs(words_by_source[name] - target) <= (1500 if name == "é" else 20)
        for name, target in targets.items()
    )

    mixed_rows = (
        MIXER.mix(make_df_with_extra_columns(spark, rows[::-1], SCHEMA, partitions=3))
        .documents()
        .collect()
    )
    assert Counter(row.doc_id for row in mixed_rows) == +copies_by_id
    assert {row[:3] for row in mixed_rows} <= set(rows)
    assert [row.shard for row in mixed_rows] == sorted(row.shard for row in mixed_rows)
    assert all(
        len({row.source for row in mixed_rows if row.shard == shard}) >= 3
        for shard in range(4)
    )
    assert_extra_columns_preserved(mixed_rows)


def test_truncates_last_document_to_meet_exact_word_target(spark):
    text = " a\tb\n" * 50_000
    mix = Mixer([1], budget=1.5, max_epochs=2).mix(
        make_df_with_extra_columns(spark, [(1, text, None)], SCHEMA)
    )
    assert mix.accounts().collect() == [(1, 100_000, 100_000, 150_000.0, 150_000)]
    assert sorted(row.text for row in mix.documents().collect()) == [
        text[:124_999],
        text,
    ]


def test_named_weights_exclude_unlisted_sources(spark):
    docs_df = make_df_with_extra_columns(
        spark, [(1, "a b", "wanted"), (2, "c d", "other")], SCHEMA
    )
    accounting_df = Mixer({"wanted": 1}, max_epochs=3).mix(docs_df).accounts()
    assert sorted(accounting_df.select("doc_id", "taken").collect()) == [(1, 4), (2, 0)]
    with pytest.raises(ValueError, match="more than 1 sources"):
        replace(MIXER, max_sources=1).mix(docs_df)
