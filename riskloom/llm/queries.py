"""Corpus operators with their production settings, run on a directory of `documents`, `embeddings` and `pages`.

Every query takes `(spark, data_dir)` and reports counts and checksums instead of large texts and id lists.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    crc32,
    flatten,
    lit,
    row_number,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from riskloom.llm.jaccard import jaccard_components
from riskloom.llm.language import train_language_model
from riskloom.llm.licenses import NAME_TEMPLATES, scan_licenses
from riskloom.llm.mixing import mix_sources
from riskloom.llm.packing import pack_documents
from riskloom.llm.quality import REPEATED_PHRASES, TOO_SHORT, annotate_quality
from riskloom.llm.sharding import shard_by_bytes, stored_size
from riskloom.llm.substrings import remove_repeated_passages
from riskloom.llm.text import null_as_empty, normalize_whitespace, word_count
from riskloom.llm.tokens import read_tokenizer
from riskloom.llm.vector_search import VectorIndex, quantize
from riskloom.llm.warc import parse_page_id, read_warc, write_warc
from riskloom.plans.skew import broadcast_if_small
from riskloom.sources.tables import table_path
from riskloom.workspace import new_temp_path, materialize

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
}

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHT_CYCLE = (3, 1, 2)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign `SOURCE_WEIGHT_CYCLE` round-robin to the distinct sources, in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit(list(SOURCE_WEIGHT_CYCLE))[source_index % len(SOURCE_WEIGHT_CYCLE)]
    return docs.select("source").distinct().withColumn("weight", weight)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, highest containment score and exact license name match positions."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    name_matches = F.filter(
        "matches",
        lambda m: (m["template"] < len(NAME_TEMPLATES)) & (size(m["verbatim_at"]) > 0),
    )
    positions = flatten(name_matches["verbatim_at"])
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(positions).cast("bigint").alias("n_base"),
        array_min(positions).alias("first_word"),
        array_max(positions).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        zeroifnull(array_max("matches.containment")).alias("score"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of nearly equal byte size, keeping identical texts adjacent."""
    docs = read_corpus_table(spark, data_dir)
    annotated = docs.withColumns(
        {
            "size": stored_size(),
            "text_crc32": crc32(null_as_empty("text").cast("binary")),
        }
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded = shard_by_bytes(annotated, shards=16)
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors of every fiftieth embedding by quantized inner product, excluding itself."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors = embeddings.select(
        "vec_id", quantize("embedding", scale=256).alias("vector")
    )
    return VectorIndex.build(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, deduplicating large payloads, and return the record metadata read back."""
    archive_dir = new_temp_path(spark, "archives")
    write_warc(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=1000
    )
    return read_warc(spark, archive_dir, split_bytes=2**22).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir),
        read_tokenizer(TOKENIZER_FILE),
        END_OF_DOCUMENT_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target, for a mixture 1.5 times the corpus size."""
    docs = read_corpus_table(spark, data_dir)
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    mixture = mix_sources(
        doc_sizes,
        assign_source_weights(doc_sizes),
        budget=1.5,
        max_epochs=2,
        size=col("size"),
    )
    sampled = mixture.rows.groupBy("doc_id").agg(
        F.sum("size").alias("taken"), F.min("shard").alias("first_shard")
    )
    targets = broadcast_if_small(
        mixture.sources.withColumnRenamed("source", "origin"), mixture.sources.count()
    )
    return (
        doc_sizes.join(targets, col("source").eqNullSafe(col("origin")))
        .join(sampled, "doc_id", "left")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "first_shard",
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out the texts and labels of a quarter of them from training."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", is_held_out)
    model = train_language_model(docs.filter(~col("held_out")).select("text", "lang"))
    return model.identify(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "family_pred"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = TOO_SHORT.rejects(col) | REPEATED_PHRASES.rejects(col)
    annotated = annotate_quality(read_corpus_table(spark, data_dir), report=metrics)
    return annotated.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return each document's word counts and a digest of the remaining words."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), window=35
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose four-word shingle sets have Jaccard similarity >= 0.85."""
    components = jaccard_components(
        read_corpus_table(spark, data_dir), shingle_words=4, threshold=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id")
