"""Test whole-table reports and the corpus pipeline on sample tables, empty tables and edge cases."""

import base64
import hashlib
import re
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from plaudit.llm import queries, queries_sql
from plaudit.llm.frames import stored
from tests.helpers import assert_rows
from tests.llm.helpers import (
    assert_extra_columns_preserved,
    generate_text,
    make_df_with_extra_columns,
)
from tests.llm.test_pii import REFERENCE_RULES
from tests.llm.test_quality import corpus
from tests.llm.test_simhash import find_near_duplicate_groups, reference_simhash

TABLES = ("documents", "labels", "embeddings", "pages")
REPORTS = (
    queries.simhash_groups,
    queries.license_scan,
    queries.deduplicated_lines,
    queries.embedding_groups,
    queries.nearest_vectors,
    queries.archived_pages,
    queries.personal_data,
    queries.quality_scores,
    queries.source_mix,
    queries.token_round_trip,
    corpus_pipeline.run,
)


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.001")


def read_table_rows(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_empty_tables_give_empty_results(spark, sample_dir, tmp_path, report):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert report(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "report",
    [queries.deduplicated_lines, queries.nearest_vectors],
    ids=lambda report: report.__name__,
)
def test_report_matches_reference_sql(spark, data_root, report):
    data_dir = str(data_root / "sf0.01")
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert_rows(
            report(spark, data_dir),
            connection.sql(getattr(queries_sql, report.__name__.upper())).fetchall(),
        )


def test_simhash_report(spark, sample_dir):
    ids, texts = zip(*read_table_rows(sample_dir, "documents", "doc_id", "text"))
    fingerprints = [reference_simhash(text) for text in texts]
    min_doc_ids = [
        min(ids[member] for member in group)
        for group in find_near_duplicate_groups(fingerprints)
    ]
    assert_rows(
        queries.simhash_groups(spark, sample_dir),
        zip(ids, (f"{bits:016x}" for bits in fingerprints), min_doc_ids),
    )


def test_license_report_keeps_family_names_overlapped_by_longer_matches(
    spark, tmp_path
):
    texts = [
        None,
        "See: GNU Lesser General Public License; MIT-License, Apache License 2.0 and mit license.",
    ]
    pq.write_table(
        pa.table({"doc_id": [0, 1], "text": texts}), tmp_path / "documents.parquet"
    )
    labels = "apache,apache-2.0,gpl,lgpl,mit"
    assert_rows(
        queries.license_scan(spark, str(tmp_path)),
        [
            (0, 0, 0, None, None, "", "", 0.0),
            (1, 15, 4, 3, 13, "apache,gpl,mit", labels, 0.4),
        ],
    )


def test_personal_data_report(spark, sample_dir):
    def build_expected_row(doc_id, text):
        spans = [
            [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text)
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        serialized_spans = ",".join(span for kind_spans in spans for span in kind_spans)
        return doc_id, *map(len, spans), sha256(serialized_spans), serialized_spans

    documents = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows(
        queries.personal_data(spark, sample_dir),
        [build_expected_row(*document) for document in documents],
    )


def test_archive_report(spark, tmp_path):
    pages = {4: "é", 2: "é", 7: None, 9: "", 5: "other"}
    table = pa.table(
        {
            "page_id": list(pages),
            "url": ["http://a.example/"] * 5,
            "html": list(pages.values()),
        }
    )
    pq.write_table(table, tmp_path / "pages.parquet")

    def build_expected_row(page_id, original_id):
        payload = (pages[page_id] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "revisit" if original_id else "response",
            original_id,
        )

    assert_rows(
        queries.archived_pages(spark, str(tmp_path)),
        map(build_expected_row, pages, [2, None, None, 7, None]),
    )


def test_quality_report_is_accurate_without_label_leakage(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "quality"))
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    corrupted_labels = [
        quality ^ (doc_id in held_out_ids) for doc_id, quality in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": corrupted_labels}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pq.read_table(data_dir / "documents.parquet"), tmp_path / "documents.parquet"
    )

    predictions = {
        row.doc_id: row
        for row in queries.quality_scores(spark, str(tmp_path)).collect()
    }
    assert {doc_id for doc_id in labels if predictions[doc_id].held_out} == held_out_ids
    assert sum(
        predictions[doc_id].predicted == labels[doc_id] for doc_id in held_out_ids
    ) >= 0.97 * len(held_out_ids)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    labels = pa.table(
        {"doc_id": range(80), "quality": [int(doc_id % 4 > 0) for doc_id in range(80)]}
    )
    pq.write_table(labels, tmp_path / "labels.parquet")
    footer = "\n".join(generate_text(seed, 20) for seed in (500, 501, 502))
    article = generate_text(503, 20_000)
    edge_cases = [
        (200, f"{generate_text(504)}\n{footer}"),
        (201, f"{generate_text(505)}\n{footer}"),
        (202, footer),
    ]
    edge_cases += [
        (203, article),
        (204, f"{article} More."),
        (205, None),
        (206, ""),
        (None, generate_text(506)),
        *corpus([1]),
    ]
    rows = [
        (doc_id, text, None, "web" if doc_id else None, None)
        for doc_id, text in corpus(range(100)) + edge_cases
    ]
    docs = make_df_with_extra_columns(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )

    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert not results or docs.dtypes[:5] == results[0][0]
        docs = stored(stage(spark, docs, str(tmp_path)), name)
        results.append((docs.dtypes[:5], docs.collect()))
    filtered, cleaned, deduplicated, mixed, tokenized = (rows for _, rows in results)
    filtered_ids, cleaned_ids, deduplicated_ids = (
        Counter(row.doc_id for row in rows)
        for rows in (filtered, cleaned, deduplicated)
    )

    assert filtered_ids.keys() - {205, 206} == {
        None,
        *range(200, 205),
        *(doc_id for doc_id in range(100) if doc_id % 4),
    }
    assert filtered_ids - cleaned_ids == {202: 1}
    assert [(row.text, row.n_chars) for row in cleaned if row.doc_id == 201] == [
        (generate_text(505), len(generate_text(505)))
    ]
    assert (cleaned_ids - deduplicated_ids).keys() - {206} == {1, 204}
    assert set(mixed) <= set(deduplicated) and max(Counter(mixed).values()) == 2
    assert Counter((row.doc_id, row.decoded_sha256) for row in tokenized) == Counter(
        (row.doc_id, sha256(row.text)) for row in mixed
    )
    assert_extra_columns_preserved(mixed)
