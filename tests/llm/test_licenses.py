"""The filtered join finds the same matches as a brute-force comparison of every block with every template."""

import random

import pytest

from riskloom.llm.licenses import LicenseTemplate, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import column, records


def matches_by_brute_force(
    words: list[str], templates: list[list[str]], threshold: float
) -> list[dict]:
    stride, matches = max(map(len, templates)), []
    bigrams = list(zip(words, words[1:]))
    starts = range(0, len(words), stride)
    for template_id, template_words in enumerate(templates):
        template_bigrams = set(zip(template_words, template_words[1:]))
        scores = {
            i: len(template_bigrams & set(bigrams[i : i + 2 * stride]))
            / len(template_bigrams)
            for i in starts
        }
        if blocks := [i for i, score in scores.items() if score >= threshold]:
            exact_offsets = [
                i
                for i in range(len(words))
                if words[i : i + len(template_words)] == template_words
            ]
            metrics = {
                "containment": max(scores.values()),
                "first_block": blocks[0],
                "verbatim_at": exact_offsets,
            }
            matches.append(
                {"template": template_id, "label": f"label{template_id}", **metrics}
            )
    return matches


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1])
def test_scan_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    template_texts = [
        rng.choices("abcdef", [9, 5, 3, 2, 1, 1], k=length)
        for length in (2, 3, 4, 6, 6, 9, 12)
    ] + [["a"] * 3]
    texts = [
        rng.choices("abcdefx", [9, 5, 3, 2, 1, 1, 4], k=rng.randint(0, 120))
        for _ in range(200)
    ]
    templates = [
        LicenseTemplate(f"label{i}", " ".join(words))
        for i, words in enumerate(template_texts)
    ]
    actual = column(
        scan_licenses(documents(spark, texts), templates, threshold),
        "matches",
        "doc_id",
    )
    assert actual == [
        matches_by_brute_force(words, template_texts, threshold) for words in texts
    ]


def test_detects_reworded_multiline_notice_at_end_of_long_text(spark):
    notice = "\n# Permission is hereby granted, free of charge, to any\n# company obtaining a copy of this software"
    (row,) = records(
        scan_licenses(documents(spark, [" ".join(generate_words(1, 100_000)) + notice]))
    )
    assert [
        (match["label"], match["containment"], match["verbatim_at"])
        for match in row["matches"]
    ] == [("mit", 13 / 15, [])]


def test_edge_case_and_duplicate_rows_are_scanned_independently(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_TEXTS, "CC BY-NC", "CC BY-NC"], [None] * 2 + [1] * 8
        )
    )
    assert sorted(len(row["matches"]) for row in records(scan_licenses(docs))) == [
        0
    ] * 8 + [1, 1]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).count() == 0


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("mit", "MIT")])
