import os
import random
from collections import Counter
from dataclasses import replace

import pytest
import tiktoken

from plaudit.llm.bpe import SPLIT_PATTERN, BytePairCodec, merge_pairs, split_words
from plaudit.llm.queries import RANK_FILE
from tests.helpers import plan_of
from tests.llm.helpers import (
    assert_extra_columns_preserved,
    generate_text,
    make_df_with_extra_columns,
)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load(f"{os.environ['TOKENIZER_DIR']}/{RANK_FILE}")


def make_tiktoken_encoder(codec, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=codec.ranks, special_tokens={}
    ).encode_ordinary


def test_merge_pairs_matches_tiktoken(codec):
    rng = random.Random(0)
    encode = make_tiktoken_encoder(codec, r"(?s).+")
    for _ in range(3000):
        word = "".join(
            rng.choices(
                rng.choice(["a", "ab ", "etaoinshr", "日本語é😀", "-=.0"]),
                k=rng.randint(1, 40),
            )
        )
        assert merge_pairs(word.encode(), codec.ranks) == encode(word)


@pytest.mark.parametrize("character_class", [r"\p{L}+", r"\p{N}+", r"\s+"])
def test_character_classes_match_tiktoken_for_all_code_points(character_class):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    encode_matches = make_tiktoken_encoder(
        BytePairCodec({bytes([byte]): byte for byte in range(256)}), character_class
    )
    matched_chars = "".join(split_words(all_chars, character_class))
    assert not set(matched_chars) ^ set(bytes(encode_matches(all_chars)).decode())


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, codec, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    rng = random.Random(0)
    fragments = [
        *" \t\n\r\x00\x1c\x85\xa0 ​﻿é́ß中😀½٣'Aa1.",
        "'ll",
        "'S",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        " ",
        "ab" * 10_000,
        generate_text(0, 10_000),
        *("".join(rng.choices(fragments, k=30)) for _ in range(300)),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (7, "same id"),
        (7, "same id"),
        (-1, "a new letter: \U000323b0's"),
    ]

    encoded_df = replace(codec, block_characters=12_000).encode(
        make_df_with_extra_columns(spark, rows)
    )
    decoded_rows = codec.decode(
        encoded_df.withColumn("kept_ids", encoded_df.token_ids)
    ).collect()
    encode = make_tiktoken_encoder(codec)
    assert Counter(
        (row.doc_id, tuple(row.kept_ids), bytes(row.decoded)) for row in decoded_rows
    ) == Counter(
        (doc_id, tuple(encode(text or "")), (text or "").encode())
        for doc_id, text in rows
    )
    assert_extra_columns_preserved(decoded_rows)
    assert (
        plan_of(encoded_df).count("Exchange ") == 2
    ), "only the words and their ids should be shuffled"
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_encode_matches_tiktoken_when_distinct_words_exceed_memory_limit(spark, codec):
    rows = [(seed, generate_text(seed)) for seed in range(20)]
    encode = make_tiktoken_encoder(codec)
    encoded_df = replace(codec, block_characters=1000, words_in_memory=5).encode(
        make_df_with_extra_columns(spark, rows)
    )
    assert {row.doc_id: row.token_ids for row in encoded_df.collect()} == {
        doc_id: encode(text) for doc_id, text in rows
    }


def test_encode_preserves_block_without_words(spark, codec):
    encoded_df = codec.encode(
        make_df_with_extra_columns(spark, [(1, None), (2, "")]).select("text")
    )
    assert encoded_df.collect() == [([],), ([],)]


def test_decode_returns_empty_for_missing_ids_and_null_for_unknown_ids(spark, codec):
    known_id = codec.ranks[b"a"]
    rows = list(
        enumerate([None, [], [known_id, known_id], [known_id, 999_999], [None]])
    )
    decoded_df = codec.decode(
        make_df_with_extra_columns(spark, rows, "doc_id long, token_ids array<int>")
    )
    assert {row.doc_id: row.decoded for row in decoded_df.collect()} == {
        0: b"",
        1: b"",
        2: b"aa",
        3: None,
        4: None,
    }
