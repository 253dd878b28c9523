"""Byte-level BPE that encodes each distinct word in the corpus only once.

1. Texts are split into pre-tokens ("words"), one block of documents at a time. Each block dictionary-encodes its
   words, storing a dictionary index per position, so even the most frequent word is emitted only once per block.
2. The words are hash-partitioned into shards, and each distinct word is encoded in its shard.
3. The token ids are joined back to their blocks, and each document is reassembled by position.

The positions, which make up most of the data, are stored in a bucketed table and are never shuffled.
"""

import base64
import heapq
import re
import uuid
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from plaudit.llm.frames import (
    column,
    materialize_bucketed,
    unpack_row_struct,
    limit_arrow_batch_size,
)
from plaudit.operators.partitioning import get_shuffle_partitions

# Pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. tiktoken does not recognize them and splits them as symbols.
POST_UNICODE_16_CHARACTERS = (
    r"՘֋֌࢏౜೜₏₝-₟꟎꟏꟒꟔꟝-꟱꭬꭭"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EEE\U00011B0A\U00011DB0-\U00011DF1\U0001246F"
    r"\U00012475-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF"
    r"\U00018CD6-\U00018CDA\U00018D09-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24"
    r"\U0001DF2B-\U0001DFFF\U0001E6C0-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD"
    r"\U000323B0-\U0003FC3F"
)
# The leading single-range check rejects most characters before the full character class is tested.
_POST_UNICODE_16_PATTERN = re.compile(rf"[^\x00-՗](?<=[{POST_UNICODE_16_CHARACTERS}])")

# This byte never occurs in valid UTF-8, so it is a safe word delimiter.
SEPARATOR = b"\xff"

# Per-document overhead added to the block size, so that empty documents also count towards the limit.
ROW_CHARACTERS = 256

DOCUMENTS_PER_JOIN = 512


@dataclass(frozen=True)
class BytePairCodec:
    """BPE encoder and decoder. ``ranks`` maps token bytes to token ids; lower ids merge first.

    There are no special tokens. A task buffers the words of about ``block_characters`` of text at a time, or caches
    the ids of about ``words_in_memory`` distinct words. If a shuffle partition exceeds the cache, some words are
    re-encoded, so using too few partitions increases runtime rather than memory usage.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN
    block_characters: int = 16_000_000
    words_in_memory: int = 2_000_000

    @classmethod
    def load(cls, path: str, max_tokens: int = 1_000_000) -> "BytePairCodec":
        """Load a local rank file with one base64 token and id per line. Its size is capped because it is broadcast."""
        lines = Path(path).read_text(encoding="ascii").strip().splitlines()
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)
        }
        if len(lines) > max_tokens or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                f"{path} must have a token for every byte and at most {max_tokens} tokens"
            )
        return cls(ranks)

    def encode(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Replace the text column with ``token_ids``. Null or empty text produces an empty array.

        No id column is required: each input row, including duplicates, is returned once with its other columns.
        """
        limit_arrow_batch_size(docs.sparkSession)
        rows = docs.select(
            F.struct("*").withField(f"`{text}`", F.lit("")).alias("row"),
            column(text).alias("text"),
        )
        n_shards = get_shuffle_partitions(docs.sparkSession)
        schema = StructType.fromDDL(
            "kind string, block string, shard int, words binary, numbers binary"
        )
        exploded = rows.withColumn("text", F.col("text").cast("binary")).mapInArrow(
            lambda batches: self._explode(batches, n_shards),
            schema.add("rows", ArrayType(rows.schema["row"].dataType)),
        )
        blocks = materialize_bucketed(exploded, "pre-tokens", bucket_by="block")

        words = (
            blocks.filter("kind = 'words'")
            .select("block", "shard", "words")
            .repartitionById(n_shards, "shard")
        )
        ids = words.mapInArrow(
            self._encode_words, "block string, shard int, ids binary"
        )
        positions = blocks.filter("kind = 'positions'").select(
            "block", "numbers", "rows"
        )
        out_schema = positions.selectExpr(
            "rows[0] AS row", "NULL::array<int> AS token_ids"
        ).schema
        joined = (
            positions.groupBy("block")
            .cogroup(ids.groupBy("block"))
            .applyInArrow(_reassemble_documents, out_schema)
        )
        return unpack_row_struct(joined, token_ids=F.col("token_ids")).drop(text)

    def decode(self, docs: DataFrame, ids: str = "token_ids") -> DataFrame:
        """Replace the token ids with ``decoded`` bytes: empty if there are no ids, null if any id is unknown.

        The ids are joined to the broadcast vocabulary inside a UDF, one batch of documents at a time, because
        exploding to one row per token would cost several times as much as encoding.
        """
        limit_arrow_batch_size(docs.sparkSession)
        vocab = pa.record_batch(
            {"id": pa.array(self.ranks.values(), pa.int32()), "bytes": list(self.ranks)}
        )
        broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocab)

        @F.arrow_udf("binary")
        def decode_ids(documents: pa.Array) -> pa.Array:
            starts = range(0, len(documents), DOCUMENTS_PER_JOIN)
            chunks = (documents.slice(start, DOCUMENTS_PER_JOIN) for start in starts)
            return pa.concat_arrays(
                [_join_tokens(chunk, broadcast_vocab.value) for chunk in chunks]
            )

        return docs.withColumn(
            "decoded", decode_ids(column(ids).cast("array<int>"))
        ).drop(ids)

    def _explode(
        self, batches: Iterator[pa.RecordBatch], n_shards: int
    ) -> Iterator[pa.RecordBatch]:
        block = _DocumentBlock()
        for batch in batches:
            start = 0
            for end, text in enumerate(batch["text"], start=1):
                content = (text.as_py() or b"").decode(errors="replace")
                block.add(split_words(content, self.pattern), len(content))
                if block.characters >= self.block_characters:
                    block.rows.append(batch["row"].take(np.arange(start, end)))
                    yield from block.close(n_shards)
                    block, start = _DocumentBlock(), end
            block.rows.append(batch["row"].take(np.arange(start, len(batch))))
        if block.characters:
            yield from block.close(n_shards)

    def _encode_words(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Encode each block's words in this shard to token ids, preserving word order."""
        cache: dict[bytes, bytes] = {}
        for batch in batches:
            packed_ids = []
            for packed_words in batch["words"]:
                if len(cache) > self.words_in_memory:
                    cache.clear()
                words = zstandard.decompress(packed_words.as_py()).split(SEPARATOR)
                for word in words:
                    if word not in cache:
                        cache[word] = array(
                            "i", merge_pairs(word, self.ranks)
                        ).tobytes()
                encodings = list(map(cache.get, words))
                lengths = np.fromiter(map(len, encodings), np.int32) // 4
                packed_ids.append(
                    _pack_arrays(lengths, np.frombuffer(b"".join(encodings), np.int32))
                )
            yield batch.drop_columns("words").append_column(
                "ids", pa.array(packed_ids, pa.binary())
            )


def split_words(text: str, pattern: str) -> list[str]:
    """Return all matches of ``pattern``, using the Unicode 16 definition of letters and digits."""
    if text.isascii() or not _POST_UNICODE_16_PATTERN.search(text):
        return regex.findall(pattern, text, concurrent=False)
    masked = _POST_UNICODE_16_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
    return [
        text[match.start() : match.end()] for match in regex.finditer(pattern, masked)
    ]


def merge_pairs(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word to token ids by repeatedly merging the lowest-ranked pair, leftmost first on ties.

    A word that is already a token maps directly to its id. Segments are kept in a linked list and candidate
    merges in a heap, so a word of n bytes takes O(n log n) steps.
    """
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if (
                start > 0
                and (rank := get_rank(word[prev_starts[start] : end])) is not None
            ):
                heapq.heappush(heap, (rank, prev_starts[start], start, end))
            if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, end, ends[end]))
    return [ranks[word[start : ends[start]]] for start in range(size) if ends[start]]


class _DocumentBlock:
    """A dictionary-encoded block of documents: its distinct words and a dictionary index (slot) per position."""

    def __init__(self) -> None:
        self.slot_of: dict[str, int] = defaultdict(count().__next__)
        self.slots, self.lengths = array("i"), array("i")
        self.rows: list[pa.Array] = []
        self.characters = 0

    def add(self, words: list[str], n_characters: int) -> None:
        self.slots.fromlist(list(map(self.slot_of.__getitem__, words)))
        self.lengths.append(len(words))
        self.characters += n_characters + ROW_CHARACTERS

    def close(self, n_shards: int) -> Iterator[pa.RecordBatch]:
        """Flush the block as one ``words`` row per non-empty hash shard and one ``positions`` row."""
        words = np.array([word.encode() for word in self.slot_of], object)
        self.slot_of.clear()
        shard_ids = np.fromiter(map(zlib.crc32, words), np.int64) % n_shards
        shard_order = shard_ids.argsort(kind="stable")
        used_shards, shard_starts = np.unique(shard_ids[shard_order], return_index=True)
        records = [
            {
                "kind": "words",
                "shard": shard,
                "words": zstandard.compress(SEPARATOR.join(words[slots])),
            }
            for shard, slots in zip(
                used_shards.tolist(), np.split(shard_order, shard_starts[1:])
            )
        ]
        records.append(
            {
                "kind": "positions",
                "numbers": _pack_arrays(shard_ids, self.lengths, self.slots),
            }
        )

        block_id = uuid.uuid4().hex
        rows = pa.concat_arrays(self.rows)
        types = {"kind": pa.string(), "block": pa.string(), "shard": pa.int32()}
        schema = pa.schema(types | dict.fromkeys(("words", "numbers"), pa.binary()))
        batch = pa.RecordBatch.from_pylist(
            [record | {"block": block_id} for record in records], schema
        )
        yield batch.append_column(
            "rows", pa.ListArray.from_arrays([0] * len(records) + [len(rows)], rows)
        )


def _reassemble_documents(positions: pa.Table, replies: pa.Table) -> pa.Table:
    """Rebuild one block's documents by concatenating the token ids of their words in position order."""
    shard_ids, lengths, slots = _unpack_arrays(positions["numbers"][0].as_py())
    encoded_shards = [
        _unpack_arrays(packed.as_py()) for packed in replies.sort_by("shard")["ids"]
    ]
    id_counts, ids = (
        map(np.concatenate, zip(*encoded_shards))
        if encoded_shards
        else np.empty((2, 0), np.int32)
    )
    in_shard_order = pa.ListArray.from_arrays(_lengths_to_offsets(id_counts), ids)
    by_slot = in_shard_order.take(shard_ids.argsort(kind="stable").argsort())
    doc_offsets = _lengths_to_offsets(lengths)
    token_ids = []
    for start in range(0, len(lengths), DOCUMENTS_PER_JOIN):
        bounds = doc_offsets[start : start + DOCUMENTS_PER_JOIN + 1]
        by_position = by_slot.take(slots[bounds[0] : bounds[-1]])
        token_ids.append(
            pa.ListArray.from_arrays(
                by_position.offsets.take(bounds - bounds[0]), by_position.values
            )
        )
    pa.default_memory_pool().release_unused()
    return pa.table(
        {
            "row": pc.list_flatten(positions["rows"]),
            "token_ids": pa.chunked_array(token_ids),
        }
    )


def _join_tokens(documents: pa.Array, vocab: pa.RecordBatch) -> pa.Array:
    """Decode each list of token ids to bytes using an order-preserving hash join with the vocabulary."""
    token_bytes = vocab["bytes"].take(pc.index_in(documents.flatten(), vocab["id"]))
    lengths = pc.list_value_length(documents).fill_null(0).to_numpy()
    return pc.binary_join(
        pa.ListArray.from_arrays(_lengths_to_offsets(lengths), token_bytes), b""
    )


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, lengths.cumsum()).astype(np.int32)


def _pack_arrays(*arrays: np.ndarray | array) -> bytes:
    """Serialize arrays of small integers to one blob, grouping bytes by significance for better compression."""
    numbers = np.concatenate(
        [[len(arrays), *map(len, arrays)], *arrays], dtype="<i4", casting="same_kind"
    )
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack_arrays(packed: bytes) -> list[np.ndarray]:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    numbers = np.stack(byte_planes, axis=1).view("<i4").ravel()
    sizes, values = np.split(numbers[1:], [numbers[0]])
    return np.split(values, sizes.cumsum()[:-1])
