"""End-to-end CLI tests for the corpus operators. All texts and URLs are synthetic."""

import os
from pathlib import Path

import pytest

from riskloom.llm.cli import main
from riskloom.llm.queries import TABLE_SCHEMAS, TOKENIZER_FILE
from riskloom.sources.tables import create_local_df
from tests.llm.corpus import documents, generate_words
from tests.support import column

TEXTS = [
    generate_words(1, 60),
    generate_words(1, 60),
    [*generate_words(2, 56), "under the MIT license"],
    "too short",
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a command on `input_dir` (the `TEXTS` by default) and returns its output path."""
    documents(spark, TEXTS, sources=["web", "web", "code", "chat"]).write.parquet(
        f"{tmp_path}/docs"
    )

    def run_command(command: str, *options: str, input_dir: str = "docs") -> str:
        main(
            [
                command,
                f"--input={tmp_path / input_dir}",
                f"--output={tmp_path / command}",
                *options,
            ]
        )
        return str(tmp_path / command)

    return run_command


@pytest.mark.parametrize(
    ("words", "result", "expected"),
    [
        (["filter"], "doc_id", [0, 1, 2]),
        (["judge", "--report", "n_words"], "n_words", [60, 60, 60, 2]),
        (["dedup"], "doc_id", [0, 2, 3]),
        (["cut-passages"], "n_removed", [60, 60, 0, 0]),
        (["licenses"], "array_join(matches.label, ',')", ["", "", "mit", ""]),
        (["shard", "--shards=2"], "doc_id", [0, 1, 2, 3]),
    ],
    ids=["filter", "judge", "dedup", "cut-passages", "licenses", "shard"],
)
def test_command_writes_operator_output(spark, run, words, result, expected):
    output_df = spark.read.parquet(run(*words)).selectExpr(
        "doc_id", f"{result} AS result"
    )
    assert column(output_df, "result", "doc_id") == expected


def test_packs_mix_output_into_fixed_length_sequences(spark, run, tmp_path):
    (tmp_path / "weights.csv").write_text("source,weight\ncode,1\n")
    assert column(
        spark.read.parquet(run("mix", f"--weights={tmp_path}/weights.csv")),
        "doc_id",
        "epoch",
    ) == [2, 2]
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    packed_path = run(
        "pack",
        f"--tokenizer={tokenizer_path}",
        "--end-id=1",
        "--sequence-length=64",
        input_dir="mix",
    )
    assert set(
        map(len, column(spark.read.parquet(packed_path), "ids", "sequence_id"))
    ) == {64 * 4}


def test_saved_model_detects_languages_and_is_not_overwritten(spark, run, tmp_path):
    texts = ["the weather is fine", "der Himmel ist schön", "il fait très beau", None]
    langs = ["en", "de", "fr", None]
    documents(spark, texts, langs=langs).write.parquet(f"{tmp_path}/labelled")
    model_path = run("train-languages", input_dir="labelled")
    predictions_df = spark.read.parquet(
        run("languages", f"--model={model_path}", input_dir="labelled")
    )
    assert column(predictions_df, "lang_pred", "doc_id") == ["en", "de", "fr", "und"]
    with pytest.raises(FileExistsError):
        run("train-languages")


def test_search_returns_nearest_neighbors(spark, run, tmp_path):
    embeddings = [(1, [1.0, 0.0]), (2, [0.9, 0.2]), (3, [0.0, 1.0])]
    create_local_df(
        spark, embeddings, "vec_id bigint, embedding array<float>"
    ).write.parquet(f"{tmp_path}/vectors")
    neighbors_df = spark.read.parquet(
        run("search", f"--queries={tmp_path}/vectors", "--k=1", input_dir="vectors")
    )
    assert column(neighbors_df, "vec_id", "query_id") == [2, 1, 2]


def test_archived_pages_round_trip(spark, run, tmp_path):
    create_local_df(
        spark, [(1, "http://example.com/", "<p>Hi</p>")], TABLE_SCHEMAS["pages"]
    ).write.parquet(f"{tmp_path}/pages")
    run("archive", input_dir="pages")
    records_df = spark.read.parquet(
        run("read-archives", "--report-damage", input_dir="archive")
    )
    assert column(records_df, "payload", "offset") == [b"<p>Hi</p>"]
