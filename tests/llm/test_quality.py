"""The quality filter applies its rules in the cheapest order and short-circuits on the first failed rule."""

from pyspark.sql.functions import lit

from riskloom.llm.quality import (
    REPEATED_PHRASES,
    TOO_SHORT,
    QualityRule,
    estimate_rules,
    annotate_quality,
    filter_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    are_conflicting_columns_preserved,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import column, get_query_plan, records

# Synthetic texts, each deliberately corrupted to fail exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_words(1, 49),
    "repeated_phrases": generate_words(2, 30) * 2,
    "repeated_lines": " ".join(generate_words(3, 90)) + "\nmore" * 5,
    "many_symbols": [f"{word}#" for word in generate_words(4, 60)],
    "few_letters": [str(1000 + i) for i in range(60)],
    "shouting": [word.upper() for word in generate_words(5, 60)],
    "odd_word_length": [word * 5 for word in generate_words(6, 60)],
}


def test_each_rule_rejects_its_violation_and_clean_texts_pass(spark):
    docs = documents(
        spark,
        [
            *LOW_QUALITY_TEXTS.values(),
            generate_words(7, 50),
            generate_words(8, 100_000),
        ],
    )
    assert column(annotate_quality(docs), "rejected_by", "doc_id") == [
        *LOW_QUALITY_TEXTS,
        None,
        None,
    ]
    assert column(filter_documents(docs.union(docs)), "doc_id", "doc_id") == [
        7,
        7,
        8,
        8,
    ]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    too_long_rule = QualityRule("long", lambda get_metric: get_metric("n_words") > 100)
    docs = documents(spark, [generate_words(seed, 2000) * 2 for seed in range(20)])
    estimates = estimate_rules(docs, [TOO_SHORT, REPEATED_PHRASES, too_long_rule])
    assert [estimate.rule for estimate in estimates] == [
        too_long_rule,
        REPEATED_PHRASES,
        TOO_SHORT,
    ]
    assert [estimate.rejection_rate for estimate in estimates] == [1, 1, 0]


def test_rejection_short_circuits_later_rules(spark, monkeypatch):
    estimates = estimate_rules(
        documents(spark, []),
        [
            TOO_SHORT,
            QualityRule("trap", lambda get_metric: lit(1) / get_metric("n_words") > 1),
        ],
    )
    monkeypatch.setattr("riskloom.llm.quality.estimate_rules", lambda *_: estimates)
    assert column(
        annotate_quality(documents(spark, ["", generate_words(1, 60)])),
        "kept",
        "doc_id",
    ) == [False, True]


def test_rejects_edge_case_texts_and_preserves_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "kept", "n_words"
    )
    rows = records(annotate_quality(docs, report=["n_words"]), "doc_id")
    assert [(row["kept"], row["n_words"]) for row in rows] == [
        (False, count) for count in (0, 0, 0, 1, 5, 1, 3, 4)
    ]
    assert are_conflicting_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert filter_documents(documents(spark, [])).count() == 0


def test_filter_tokenizes_once_without_python_udfs_or_shuffle(spark, tiny_dir):
    plan = get_query_plan(
        filter_documents(spark.read.parquet(f"{tiny_dir}/documents.parquet"))
    )
    assert plan.count(r"\S+") == 1
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
