"""Preprocess raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
return the `documents` schema. Extra columns are dropped, and empty input produces empty output.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from riskloom.llm.jaccard import drop_near_duplicates
from riskloom.llm.mixing import mix_sources
from riskloom.llm.packing import assemble_sequences, pack_documents
from riskloom.llm.quality import filter_documents
from riskloom.llm.queries import (
    END_OF_DOCUMENT_ID,
    TOKENIZER_FILE,
    assign_source_weights,
    read_corpus_table,
)
from riskloom.llm.substrings import remove_repeated_passages
from riskloom.llm.tokens import read_tokenizer
from riskloom.session import build_session
from riskloom.workspace import staged

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null or empty text counts as too short; other nulls are ignored."""
    return filter_documents(docs.select(DOCUMENT_COLUMNS))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8).

    Duplicate rows collapse to one. Texts with no words never match other documents.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 35-word span, and drop documents whose words are all removed.

    `n_chars` is recomputed for modified texts. Other documents, including those with null text, are unchanged.
    """
    cleaned = remove_repeated_passages(docs.select(DOCUMENT_COLUMNS), window=35)
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    remaining = cleaned.filter(is_unchanged | (col("n_removed") < col("n_words")))
    return remaining.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample shuffled documents by source weight, with a budget of 1.5 times the input word count.

    A document sampled twice yields two rows. A null source is weighted like any other; null text counts as zero words.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return mix_sources(
        docs, assign_source_weights(docs), budget=1.5, max_epochs=2
    ).rows.select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2,048-token sequences. Null text yields only the end-of-document ID."""
    return pack_documents(docs, read_tokenizer(TOKENIZER_FILE), END_OF_DOCUMENT_ID)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, and return the packed segments with their token IDs.

    Each intermediate result is staged as Parquet on shared storage and deleted once the next one is written.
    """
    docs = read_corpus_table(spark, sf_dir)
    *preprocessing_stages, (_, pack) = STAGES
    with ExitStack() as stack:
        for name, stage_fn in preprocessing_stages:
            with stack.pop_all():
                docs = stack.enter_context(staged(stage_fn(spark, docs, sf_dir), name))
        return pack(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet table for the sequences"
    )
    parser.add_argument(
        "--pad-id", type=int, default=0, help="the id that fills up the last sequence"
    )
    args = parser.parse_args()
    segments = run(build_session("corpus pipeline"), args.data)
    assemble_sequences(segments, args.pad_id).write.parquet(args.output)


if __name__ == "__main__":
    main()
