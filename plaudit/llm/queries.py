"""Queries that run each corpus operator on a full table in a data directory and return an auditable report."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.llm.bpe import BytePairCodec
from plaudit.llm.embedding_dedup import SpillForest
from plaudit.llm.license_rules import FAMILY_NAMES
from plaudit.llm.licenses import scan_licenses
from plaudit.llm.line_dedup import dedup_lines
from plaudit.llm.mixing import Mixer
from plaudit.llm.pii import find_pii
from plaudit.llm.quality import QualityModel, QualityTrainer
from plaudit.llm.simhash import SimHash
from plaudit.llm.top_k import search_top_k
from plaudit.llm.warc_reader import read_warc
from plaudit.llm.warc_writer import (
    PAGE_ID_HEADER,
    REFERS_TO_PAGE_ID_HEADER,
    payload_digest,
    write_warc,
)
from plaudit.workspace import scratch_path

NEAR_DUPLICATE_SIMHASH = SimHash(shingle_words=4, max_distance=4)
TRAINING_MIX = Mixer(weights=(5, 2, 1), budget=1.5, max_epochs=2)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CONTACT_KINDS = ("email", "ip", "card", "phone")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = NEAR_DUPLICATE_SIMHASH.groups(_read_document_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses per document. The base columns cover name-only MIT, Apache and GPL matches at any position."""
    scanned = scan_licenses(_read_document_texts(spark, data_dir))
    base_detections = F.filter(
        "detections", lambda detection: detection.rule < len(FAMILY_NAMES)
    )

    def format_labels(detections: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(detections.label)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections.start).cast("long").alias("first_word"),
        F.array_max(base_detections.start).cast("long").alias("last_word"),
        format_labels(base_detections).alias("base_labels"),
        format_labels(F.concat(base_detections, "licenses")).alias("labels"),
        F.col("license_score").alias("score"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of three or more lines that appear earlier in the corpus from each document."""
    return dedup_lines(_read_document_texts(spark, data_dir), window=3).drop("removed")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count (cosine similarity >= 0.95), group, and group representative flag."""
    return SpillForest(threshold=0.95).groups(read_table(spark, data_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten other vectors by integer inner product for each vector whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10, scale=1024)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read them back. Revisit records report their full payload's size and digest."""
    path = scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), path, min_revisit_bytes=0)
    headers = F.col("headers")
    is_response = headers["warc-type"] == "response"
    declared_bytes = F.regexp_extract("http_head", "Content-Length: ([0-9]+)", 1).cast(
        "long"
    )
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return read_warc(spark, path).select(
        headers[PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
        F.when(is_response, F.length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        F.when(is_response, payload_digest(F.col("payload")))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers[REFERS_TO_PAGE_ID_HEADER.lower()].cast("long").alias("refers_to"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four most common kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_pii(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in CONTACT_KINDS
        ),
        F.sha2(format_spans(filter_spans(*CONTACT_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out third of the labels."""
    docs = _read_document_texts(spark, data_dir)
    scored = train_quality_model(docs, data_dir).score(docs)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words each document contributes to the training mix, with its source's size and target."""
    return TRAINING_MIX.mix(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    ).accounts()


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and of the decoded bytes."""
    return encode_and_decode(_read_document_texts(spark, data_dir))


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Build the ``token_round_trip`` report for ``docs``. The rank file directory defaults to ``$TOKENIZER_DIR``."""
    codec = BytePairCodec.load(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{RANK_FILE}"
    )
    encoded = codec.encode(docs.select("doc_id", "text")).withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "ids_sha256": F.sha2(
                F.array_join(F.col("token_ids").cast("array<string>"), ","), 256
            ),
        }
    )
    return (
        codec.decode(encoded)
        .withColumn("decoded_sha256", F.sha2("decoded", 256))
        .drop("decoded")
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on ``docs`` using the labels in ``data_dir``, excluding the holdout set."""
    return QualityTrainer().fit(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
