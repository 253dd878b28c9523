"""Parallel reader for WARC archives of any size.

A task that starts in the middle of a file cannot identify record boundaries, because a payload may contain text
that looks like a record. Instead, each task lists the candidate records in its split (a byte range), each with
the offset of its successor. The real records are those reachable along this chain from the start of the file.
Pointer jumping finds them in a logarithmic number of steps: in memory within a split, and with joins across splits.
Only offsets are shuffled, never payloads.
"""

import gzip
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plaudit.llm.frames import stored
from plaudit.workspace import compute_metrics

WARC_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
HEADER_FIELDS_PATTERN = re.compile(rb"(?:(?:[!-9;-~]++:|[ \t])[^\r\n]*+\r\n)*+")
CONTENT_LENGTH_PATTERN = re.compile(
    rb"\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r", re.IGNORECASE
)
BLANK_LINE = b"\r\n\r\n"

LOOKAHEAD_BYTES = 64 * 1024
BATCH_BYTES = 4 * 1024 * 1024

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)
CANDIDATE_SCHEMA = pa.schema(
    {"file": pa.string()}
    | dict.fromkeys(("size", "start", "end"), pa.int64())
    | dict.fromkeys(("offsets", "successors", "exits"), pa.list_(pa.int64()))
)


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = 16 * 1024 * 1024
) -> DataFrame:
    """Read all WARC records at ``path`` (a file, directory or glob), with one task per ``range_bytes`` split.

    Each row has ``file``, ``offset``, ``headers`` keyed by lowercase name, ``http_head`` (null unless the record
    is an HTTP message) and ``payload``. Empty files produce no rows. If a file is truncated or its record chain
    is broken, the job fails with the file and offset rather than silently dropping the remaining records.

    A ``.gz`` file must contain one gzip member per record, as is standard for crawler output.
    Tasks open files through Arrow, which supports local and mounted directories, HDFS, S3, GCS and Azure.
    """
    listing = spark.read.format("binaryFile").load(path).where("length > 0")
    files = stored(
        listing.selectExpr("_metadata.file_path AS file", "length AS size"), "archives"
    )
    splits_per_file = F.ceil(F.col("size") / range_bytes)
    split_counts = compute_metrics(
        files, total=F.sum(splits_per_file), most=F.max(splits_per_file)
    )
    num_partitions = split_counts.total or 1

    splits = files.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes)))
    )
    splits = splits.withColumn(
        "end", F.least(F.col("start") + range_bytes, "size")
    ).repartition(num_partitions)
    candidates = stored(
        splits.mapInArrow(_find_candidates, from_arrow_schema(CANDIDATE_SCHEMA)),
        "record-candidates",
    )

    entry_offsets = _find_range_entry_offsets(files, candidates, split_counts.most or 1)
    entry_offsets = entry_offsets.withColumn(
        "start", F.expr(f"offset - offset % {range_bytes}")
    )
    reachable_splits = candidates.join(entry_offsets, ["file", "start"]).where(
        "offset < size"
    )
    return reachable_splits.repartition(num_partitions).mapInArrow(
        _read_records, from_arrow_schema(RECORD_SCHEMA)
    )


def _find_range_entry_offsets(
    files: DataFrame, candidates: DataFrame, max_splits_per_file: int
) -> DataFrame:
    """Find the offsets at which each file's record chain enters a split. Each iteration doubles the hop length."""
    join_keys = ["file", "offset"]
    reachable = files.select("file", F.lit(0).cast("long").alias("offset"))
    hops = candidates.select("file", F.inline(F.arrays_zip("offsets", "exits"))).toDF(
        *join_keys, "target"
    )
    hops = hops.join(
        reachable.union(hops.select("file", "target").distinct()), join_keys, "semi"
    )
    for _ in range((max_splits_per_file - 1).bit_length()):
        hops = stored(hops, "hops")
        reachable = stored(
            reachable.union(
                hops.join(reachable, join_keys, "semi").select("file", "target")
            ),
            "entries",
        )
        hops = (
            hops.toDF(*join_keys, "via")
            .join(hops.toDF("file", "via", "target"), ["file", "via"])
            .drop("via")
        )
    return reachable


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find each split's candidate record offsets, their successors, and the offsets where their chains exit it."""
    for split in (split for batch in batches for split in batch.to_pylist()):
        scan = _scan_members if split["file"].endswith(".gz") else _scan_records
        with _open_archive(split["file"]) as archive:
            candidates = list(
                scan(archive, split["start"], split["end"], split["size"])
            )
        offsets, successors = np.array(candidates, np.int64).reshape(-1, 2).T
        tail_indices, _ = _follow_record_chains(
            offsets, successors, offsets == split["start"]
        )
        chains = {
            "offsets": offsets,
            "successors": successors,
            "exits": successors[tail_indices],
        }
        yield pa.RecordBatch.from_pylist([split | chains], CANDIDATE_SCHEMA)


def _scan_members(
    archive: pa.NativeFile, start: int, end: int, size: int
) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each complete gzip member that starts in the split."""
    data = archive.read_at(min(end + LOOKAHEAD_BYTES, size) - start, start)
    for magic in GZIP_MAGIC.finditer(data):
        if start + magic.start() >= end:
            break
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        pos = magic.start()
        with suppress(zlib.error):
            while not decompressor.eof and start + pos < size:
                chunk = data[pos : pos + LOOKAHEAD_BYTES] or archive.read_at(
                    LOOKAHEAD_BYTES, start + pos
                )
                decompressor.decompress(chunk)
                pos += len(chunk)
        if decompressor.eof:
            yield start + magic.start(), start + pos - len(decompressor.unused_data)


def _scan_records(
    archive: pa.NativeFile, start: int, end: int, size: int
) -> Iterator[tuple[int, int]]:
    """Yield the start offset and declared record end of each well-formed WARC header that starts in the split."""
    data = archive.read_at(min(end + LOOKAHEAD_BYTES, size) - start, start)
    fields_end, length_match = 0, None
    for magic in WARC_MAGIC.finditer(data):
        if start + magic.start() >= end:
            break
        # A match inside the previous candidate's header fields reuses their end offset, to avoid rescanning lines.
        if magic.end() > fields_end:
            fields_end = HEADER_FIELDS_PATTERN.match(data, magic.end()).end()
            while data.find(b"\n", fields_end) < 0 and (
                remaining_bytes := size - start - len(data)
            ):
                data += archive.read_at(
                    min(len(data), remaining_bytes), start + len(data)
                )
                fields_end = HEADER_FIELDS_PATTERN.match(data, fields_end).end()
            length_match = CONTENT_LENGTH_PATTERN.search(
                data, magic.start(), fields_end
            )
        elif length_match and length_match.start() < magic.start():
            length_match = CONTENT_LENGTH_PATTERN.search(
                data, magic.start(), fields_end
            )
        if length_match and data.startswith(b"\r\n", fields_end):
            successor = start + fields_end + 2 + int(length_match[1]) + len(BLANK_LINE)
            if successor <= size:
                yield start + magic.start(), successor


def _follow_record_chains(
    offsets: np.ndarray, successors: np.ndarray, reachable: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Use pointer jumping within a split to find each candidate's chain tail and propagate the ``reachable`` mask."""
    pointer = np.where(
        np.isin(successors, offsets),
        offsets.searchsorted(successors),
        np.arange(len(offsets)),
    )
    reachable = reachable.copy()
    for _ in range(len(offsets).bit_length()):
        reachable[pointer[reachable]] = True
        pointer = pointer[pointer]
    return pointer, reachable


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read and parse the records reachable from each split's verified entry offset."""
    for split in (split for batch in batches for split in batch.to_pylist()):
        file, entry_offset = split["file"], split["offset"]
        offsets = np.array(split["offsets"], np.int64)
        successors = np.array(split["successors"], np.int64)
        _, reachable = _follow_record_chains(
            offsets, successors, offsets == entry_offset
        )
        offsets = offsets[reachable]
        successors = successors[reachable]
        if (chain_end := int(successors.max(initial=entry_offset))) < split["end"]:
            raise ValueError(f"{file} has no whole WARC record at offset {chain_end}")
        with _open_archive(file) as archive:
            data = archive.read_at(chain_end - entry_offset, entry_offset)
        decompress = gzip.decompress if file.endswith(".gz") else bytes
        batch_boundaries = np.flatnonzero(np.diff(offsets // BATCH_BYTES)) + 1
        for bounds in np.split(
            np.stack([offsets, successors], axis=1), batch_boundaries
        ):
            records = [
                _parse_record(
                    file,
                    start,
                    decompress(data[start - entry_offset : end - entry_offset]),
                )
                for start, end in bounds.tolist()
            ]
            yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _parse_record(file: str, offset: int, record: bytes) -> dict:
    head, _, block = record.removesuffix(BLANK_LINE).partition(BLANK_LINE)
    length_match = CONTENT_LENGTH_PATTERN.search(head + b"\r")
    if not (
        WARC_MAGIC.match(record)
        and record.endswith(BLANK_LINE)
        and length_match
        and int(length_match[1]) == len(block)
    ):
        raise ValueError(f"{file} has no whole WARC record at offset {offset}")
    headers: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[
        1:
    ]:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    http_head = None
    if headers.get("content-type", "").startswith("application/http"):
        message_head, _, block = block.partition(BLANK_LINE)
        http_head = message_head.decode("latin-1")
    return {
        "file": file,
        "offset": offset,
        "headers": headers,
        "http_head": http_head,
        "payload": block,
    }


def _open_archive(uri: str) -> pa.NativeFile:
    file_system, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return file_system.open_input_file(path)
