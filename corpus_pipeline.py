"""Transform raw documents into a tokenized training mix.

Each stage consumes the full output of the previous one. All but the last preserve the ``documents`` schema.
Null or empty text, null or duplicate ids, and empty tables are handled as defined by each operator, and
extra columns are passed through unchanged.
"""

import argparse
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.llm.frames import stored, unpack_row_struct
from plaudit.llm.line_dedup import dedup_lines
from plaudit.llm.queries import (
    NEAR_DUPLICATE_SIMHASH,
    TRAINING_MIX,
    encode_and_decode,
    train_quality_model,
    read_table,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. Without labels, keep all."""
    return train_quality_model(docs, sf_dir).accepted(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line sequences and recompute ``n_chars``. Drop documents that become blank as a result."""
    deduped_df = dedup_lines(
        docs.select(
            "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
        )
    )
    is_changed = F.col("n_removed") > 0
    filtered_df = deduped_df.filter(~is_changed | F.col("text").rlike(r"\S"))
    updated_columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = F.when(is_changed, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
    return unpack_row_struct(filtered_df, **updated_columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return NEAR_DUPLICATE_SIMHASH.deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the shuffled training mix from whole documents, with one row each time a document is sampled."""
    packed_df = docs.select(
        "doc_id",
        "text",
        "source",
        F.struct("*").withField("text", F.lit("")).alias("row"),
    )
    return unpack_row_struct(
        replace(TRAINING_MIX, whole_documents=True).mix(packed_df).documents(),
        text=F.col("text"),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode each row, returning its id, token count, and hashes of the token ids and decoded text."""
    return encode_and_decode(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(session, arguments.data_dir).write.parquet(arguments.output)
