"""Document quality rules, evaluated as a short-circuit cascade using only Spark SQL functions.

A document is rejected by the first rule it fails, and the remaining rules are skipped. For independent rules, the
cheapest order is by rejection rate per unit of cost. Both are estimated from a sample.
"""

import functools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    median,
    posexplode,
    reflect,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from riskloom.llm.frames import let, unique_column_name
from riskloom.llm.text import null_as_empty, split_words

_REPEAT_WINDOW = 3


def _count_duplicate_lines(text: Column) -> Column:
    return let(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once, comparing trigrams by 64-bit hash."""

    def hash_ngram(start: Column) -> Column:
        return xxhash64(
            *[get(words, start + offset) for offset in range(_REPEAT_WINDOW)]
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, i - 1)["hash"], get(sorted_ngrams, i + 1)["hash"]
            )

        return F.filter(sorted_ngrams, is_duplicate)["start"]

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: start - get(starts, i - 1))
        return aggregate(
            gaps, lit(0), lambda total, gap: total + least(gap, lit(_REPEAT_WINDOW))
        )

    starts = sequence(lit(0), size(words) - _REPEAT_WINDOW)
    ngrams = transform(
        starts,
        lambda start: struct(hash_ngram(start).alias("hash"), start.alias("start")),
    )
    duplicate_starts = sort_array(let(sort_array(ngrams), find_duplicate_starts))
    return when(
        size(words) > _REPEAT_WINDOW, let(duplicate_starts, count_covered_words)
    ).otherwise(0)


# Metrics available to rules, as functions of a document's text and words.
QUALITY_METRICS: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(concat_ws("", words)),
    "n_symbols": lambda text, words: regexp_count(text, lit("[#*$%&|<>]")),
    "n_letters": lambda text, words: length(
        regexp_replace(text, r"[^\p{L}\p{M}]+", "")
    ),
    "n_capitals": lambda text, words: length(regexp_replace(text, r"\P{Lu}+", "")),
    "n_lines": lambda text, words: size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: _count_duplicate_lines(text),
    "n_repeat_words": lambda text, words: _count_repeated_ngram_words(words),
}


@dataclass(frozen=True)
class QualityRule:
    """A named rejection rule. `rejects` takes a lookup from metric name to column; a null result counts as a pass."""

    name: str
    rejects: Callable[[Callable[[str], Column]], Column]


TOO_SHORT = QualityRule("too_short", lambda metric: metric("n_words") < 50)
REPEATED_PHRASES = QualityRule(
    "repeated_phrases",
    lambda metric: 100 * metric("n_repeat_words") > 50 * metric("n_words"),
)
STANDARD_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    QualityRule(
        "repeated_lines",
        lambda metric: 100 * metric("n_dup_lines") > 40 * metric("n_lines"),
    ),
    QualityRule(
        "many_symbols",
        lambda metric: 100 * metric("n_symbols") > 25 * metric("n_words"),
    ),
    QualityRule(
        "few_letters",
        lambda metric: 100 * metric("n_letters") < 50 * metric("word_chars"),
    ),
    QualityRule(
        "shouting",
        lambda metric: 100 * metric("n_capitals") > 50 * metric("word_chars"),
    ),
    QualityRule(
        "odd_word_length",
        lambda metric: ~try_divide(metric("word_chars"), metric("n_words")).between(
            2, 20
        ),
    ),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and per-document cost, measured on a sample."""

    rule: QualityRule
    rejection_rate: float
    nanoseconds: float


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> list[RuleEstimate]:
    """Profile each rule on about `sample_rows` documents and sort by rejection rate per unit of cost, descending.

    Rules are timed on the executors to exclude scan and scheduling overhead. Metrics in `report` are always
    computed, so they don't count toward a rule's cost. If there are no documents, the rule order is preserved.
    """

    def time_rule(rule: QualityRule, metric: Callable[[str], Column]) -> Column:
        return struct(
            _clock().alias("began"),
            rule.rejects(metric).alias("rejects"),
            _clock().alias("ended"),
        )

    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    trials = _evaluate_with_metrics(
        report, lambda metric: array(*[time_rule(rule, metric) for rule in rules])
    )
    elapsed_ns = col("trial.ended").cast("bigint") - col("trial.began").cast("bigint")
    rule_stats = (
        sample.select(trials.alias("trials"))
        .select(posexplode("trials").alias("rule", "trial"))
        .groupBy("rule")
        .agg(
            count_if("trial.rejects") / count("*"),
            greatest(median(elapsed_ns), lit(1.0)),
        )
    )
    stats_by_rule = {i: stats for i, *stats in rule_stats.collect()}
    estimates = [
        RuleEstimate(rule, *stats_by_rule.get(i, (0.0, 1.0)))
        for i, rule in enumerate(rules)
    ]
    return sorted(
        estimates, key=lambda estimate: -estimate.rejection_rate / estimate.nanoseconds
    )


def annotate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    report: Sequence[str] = (),
) -> DataFrame:
    """Add `kept`, `rejected_by` and the `QUALITY_METRICS` named in `report`, replacing columns of the same name.

    `kept` is independent of rule order. `rejected_by` names the first failed rule in evaluation order, so it can
    vary between runs for a document that fails several. Null text is treated as empty and all its metrics are zero.
    Each row is evaluated independently on its full text, so duplicate rows get the same result.
    """
    verdict_col = unique_column_name(docs, "verdict")
    columns = {name: col(verdict_col)[name] for name in [*report, "rejected_by"]}
    annotated = _with_verdict(docs, rules, report, verdict_col)
    return annotated.withColumns(
        {**columns, "kept": columns["rejected_by"].isNull()}
    ).drop(verdict_col)


def filter_documents(
    docs: DataFrame, rules: Sequence[QualityRule] = STANDARD_RULES
) -> DataFrame:
    """Return the rows of `docs` that `annotate_quality` marks as `kept`, with their columns unchanged."""
    verdict_col = unique_column_name(docs, "verdict")
    return (
        _with_verdict(docs, rules, (), verdict_col)
        .filter(col(verdict_col)["rejected_by"].isNull())
        .drop(verdict_col)
    )


def _with_verdict(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    report: Sequence[str],
    output_col: str,
) -> DataFrame:
    if not rules:
        raise ValueError("A cascade needs at least one rule.")
    ordered_rules = [estimate.rule for estimate in estimate_rules(docs, rules, report)]

    def build_verdict(metric: Callable[[str], Column]) -> Column:
        first_failed_rule = coalesce(
            *[when(rule.rejects(metric), rule.name) for rule in ordered_rules]
        )
        return struct(
            *[metric(name).alias(name) for name in report],
            first_failed_rule.alias("rejected_by")
        )

    # Use a generator (explode) so the verdict is computed once, however many filters and projections read it.
    return docs.withColumn(
        output_col, explode(array(_evaluate_with_metrics(report, build_verdict)))
    )


def _evaluate_with_metrics(
    eager_metrics: Sequence[str], body: Callable[[Callable[[str], Column]], Column]
) -> Column:
    """Call `body` with a metric lookup. Words and `eager_metrics` are computed once per row, the rest on each use."""
    text = null_as_empty("text")

    def with_words(words: Column) -> Column:
        @functools.cache
        def build_metric(name: str) -> Column:
            return QUALITY_METRICS[name](text, words).cast("bigint")

        def with_precomputed(precomputed: Column) -> Column:
            return body(
                lambda name: (
                    precomputed[name] if name in eager_metrics else build_metric(name)
                )
            )

        return let(
            struct(*[build_metric(name).alias(name) for name in eager_metrics]),
            with_precomputed,
        )

    return let(split_words(text), with_words)


def _clock() -> Column:
    return reflect(lit("java.lang.System"), lit("nanoTime"))
