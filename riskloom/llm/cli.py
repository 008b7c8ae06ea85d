"""Prepare text corpora on Apache Spark. Each subcommand applies one operator and writes a new table or folder."""

import argparse
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.jaccard import drop_near_duplicates
from riskloom.llm.language import LanguageModel, train_language_model
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.mixing import mix_sources
from riskloom.llm.packing import assemble_sequences, pack_documents
from riskloom.llm.quality import QUALITY_METRICS, annotate_quality, filter_documents
from riskloom.llm.sharding import shard_by_bytes, write_shards
from riskloom.llm.substrings import remove_repeated_passages
from riskloom.llm.vector_search import VectorIndex, quantize
from riskloom.llm.warc import read_warc, write_warc
from riskloom.session import build_session

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"corpus {args.command}", args.master
    )
    args.run(spark, args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m riskloom.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, input_help: str = "Parquet table of documents"
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--input", required=True, help=input_help)
        subparser.add_argument("--output", required=True, help="new folder to write to")
        return subparser

    add_command("filter", _filter)
    add_command("judge", _annotate_quality).add_argument(
        "--report",
        nargs="+",
        choices=list(QUALITY_METRICS),
        default=[],
        help="measures to add",
    )
    dedup_parser = add_command("dedup", _dedup)
    dedup_parser.add_argument("--shingle-words", type=int, default=5)
    dedup_parser.add_argument(
        "--threshold",
        type=float,
        default=0.8,
        help="least Jaccard similarity of near copies",
    )
    add_command("cut-passages", _dedup_passages).add_argument(
        "--window", type=int, default=35, help="fewest words of a repeat"
    )
    add_command("licenses", _scan_licenses).add_argument(
        "--threshold", type=float, default=0.8, help="least share of a notice"
    )
    add_command("train-languages", _train_language_model).add_argument(
        "--docs-per-language", type=int, default=1000
    )
    add_command("languages", _detect_languages).add_argument(
        "--model", required=True, help="folder that train-languages wrote"
    )

    mix_parser = add_command("mix", _mix)
    mix_parser.add_argument(
        "--weights", required=True, help="CSV file with the header source,weight"
    )
    mix_parser.add_argument(
        "--budget",
        type=float,
        default=1.5,
        help="words to draw, as a multiple of the corpus's",
    )
    mix_parser.add_argument(
        "--max-epochs", type=float, default=2, help="most passes over any source"
    )
    mix_parser.add_argument("--seed", type=int, default=0)
    pack_parser = add_command("pack", _pack)
    pack_parser.add_argument(
        "--tokenizer",
        type=Path,
        required=True,
        help="local vocabulary file of the tokenizers library",
    )
    pack_parser.add_argument(
        "--end-id", type=int, required=True, help="the id that follows each document"
    )
    pack_parser.add_argument(
        "--pad-id", type=int, default=0, help="the id that fills up the last sequence"
    )
    pack_parser.add_argument("--sequence-length", type=int, default=2048)
    add_command("shard", _shard).add_argument("--shards", type=int, default=16)

    search_parser = add_command(
        "search", _search, "Parquet table of vec_id and embedding"
    )
    search_parser.add_argument(
        "--queries", required=True, help="table of the same columns"
    )
    search_parser.add_argument("--k", type=int, default=5, help="results per query")
    add_command("archive", _archive, "Parquet table of page_id, url and html")
    read_parser = add_command(
        "read-archives", _read_archives, "folder of .warc.gz files"
    )
    read_parser.add_argument(
        "--report-damage",
        action="store_true",
        help="list unreadable stretches instead of failing",
    )
    return parser


def _filter(spark: SparkSession, args: Arguments) -> None:
    """Keep the documents that pass the quality rules."""
    filter_documents(spark.read.parquet(args.input)).write.parquet(args.output)


def _annotate_quality(spark: SparkSession, args: Arguments) -> None:
    """Annotate each document with whether it passes the quality rules and, if not, which rule it fails."""
    annotate_quality(spark.read.parquet(args.input), report=args.report).write.parquet(
        args.output
    )


def _dedup(spark: SparkSession, args: Arguments) -> None:
    """Remove exact and near-duplicate documents, keeping one per cluster."""
    docs = spark.read.parquet(args.input)
    drop_near_duplicates(docs, args.shingle_words, args.threshold).write.parquet(
        args.output
    )


def _dedup_passages(spark: SparkSession, args: Arguments) -> None:
    """Remove every passage that occurs more than once in the corpus."""
    remove_repeated_passages(spark.read.parquet(args.input), args.window).write.parquet(
        args.output
    )


def _scan_licenses(spark: SparkSession, args: Arguments) -> None:
    """List the license notices in every document."""
    scan_licenses(
        spark.read.parquet(args.input), threshold=args.threshold
    ).write.parquet(args.output)


def _train_language_model(spark: SparkSession, args: Arguments) -> None:
    """Train a language identification model on documents with a lang label, and save it."""
    model = train_language_model(
        spark.read.parquet(args.input), docs_per_language=args.docs_per_language
    )
    model.save(spark, args.output)


def _detect_languages(spark: SparkSession, args: Arguments) -> None:
    """Annotate each document with the language predicted by a saved model."""
    model = LanguageModel.load(spark, args.model)
    model.identify(spark.read.parquet(args.input)).write.parquet(args.output)


def _mix(spark: SparkSession, args: Arguments) -> None:
    """Sample documents from each source in proportion to the given weights, in shuffled order."""
    weights = spark.read.csv(
        args.weights, "source string, weight double", header=True, mode="FAILFAST"
    )
    docs = spark.read.parquet(args.input)
    mixture = mix_sources(docs, weights, args.budget, args.max_epochs, seed=args.seed)
    mixture.rows.write.parquet(args.output)
    mixture.sources.orderBy("target", ascending=False).show()


def _pack(spark: SparkSession, args: Arguments) -> None:
    """Tokenize the documents and pack them into fixed-length training sequences, recording document boundaries."""
    tokenizer = args.tokenizer.read_text(encoding="utf-8")
    length = args.sequence_length
    chunks = pack_documents(
        spark.read.parquet(args.input), tokenizer, args.end_id, length
    )
    assemble_sequences(chunks, args.pad_id, length).write.parquet(args.output)


def _shard(spark: SparkSession, args: Arguments) -> None:
    """Write the documents as shards of roughly equal byte size, one folder per shard."""
    write_shards(
        shard_by_bytes(spark.read.parquet(args.input), args.shards), args.output
    )


def _search(spark: SparkSession, args: Arguments) -> None:
    """Find the top-k embeddings by inner product for each query, excluding the query's own id."""

    def read_vectors(path: str) -> DataFrame:
        return spark.read.parquet(path).select(
            "vec_id", quantize("embedding").alias("vector")
        )

    index = VectorIndex.build(read_vectors(args.input))
    index.search(read_vectors(args.queries), args.k).write.parquet(args.output)


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Write pages to WARC files, deduplicating large payloads."""
    print(f"Wrote {write_warc(spark.read.parquet(args.input), args.output)} records.")


def _read_archives(spark: SparkSession, args: Arguments) -> None:
    """Convert WARC files to a table with one row per record."""
    read_warc(spark, args.input, report_damage=args.report_damage).write.parquet(
        args.output
    )
