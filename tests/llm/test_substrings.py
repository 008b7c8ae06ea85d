"""Substring deduplication removes the same passages as a brute-force comparison of all windows."""

import random
from collections import Counter

import pytest

from riskloom.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    are_conflicting_columns_preserved,
    documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import records


def deduplicate_by_brute_force(texts: list[list[str]], window: int) -> list[list[str]]:
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    duplicate_starts = [
        [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        for ngrams in ngrams_by_doc
    ]
    removed_by_doc = [
        {start + offset for start in starts for offset in range(window)}
        for starts in duplicate_starts
    ]
    return [
        [word for i, word in enumerate(words) if i not in removed]
        for words, removed in zip(texts, removed_by_doc)
    ]


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_every_residue(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 14, 35, 70])
def test_removes_window_length_duplicates_at_any_offset_but_not_shorter_ones(
    spark, window
):
    texts, rng = [], random.Random(window)
    for shift in range(120):
        passage = generate_words(shift, window - shift % 2)
        texts.append(generate_words(1000 + shift, shift // 2) + passage)
        texts.append(
            generate_words(2000 + shift, rng.randrange(60)) + passage + ["end"]
        )
    texts += [
        rng.choices("ab", k=3000),
        ["again"] * (window + 1),
        generate_words(5000, 60_000) + generate_words(5000, window),
    ]
    rows = records(
        remove_repeated_passages(documents(spark, texts).repartition(5), window),
        "doc_id",
    )
    expected = deduplicate_by_brute_force(texts, window)
    assert [split_words(row["text"]) for row in rows] == expected
    assert [row["n_words"] - row["n_removed"] for row in rows] == list(
        map(len, expected)
    )


def test_preserves_whitespace_outside_removed_spans(spark):
    rows = records(
        remove_repeated_passages(documents(spark, ["é\tx\n\na b  c\nz ", "a b c"]), 3),
        "doc_id",
    )
    assert [row["text"] for row in rows] == ["é\tx\n\nz ", ""]
    assert rows[0]["removed_spans"] == [{"start": 2, "length": 3}]


def test_preserves_edge_case_texts_and_conflicting_columns(spark):
    rows = records(
        remove_repeated_passages(
            with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "N_Words")
        ),
        "doc_id",
    )
    assert [(row["text"], row["n_words"]) for row in rows] == [
        (text, len(split_words(text))) for text in EDGE_CASE_TEXTS
    ]
    assert are_conflicting_columns_preserved(rows)


def test_duplicates_are_detected_by_text_not_doc_id(spark):
    texts = [
        generate_words(1, 40),
        generate_words(1, 40),
        generate_words(2, 41),
        generate_words(3, 42),
        generate_words(4, 43),
    ]
    docs = documents(spark, texts, [1, 1, 1, None, None])
    assert [
        row["n_removed"] for row in records(remove_repeated_passages(docs), "n_words")
    ] == [40, 40, 0, 0, 0]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
