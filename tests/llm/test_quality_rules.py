import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.corpus import (
    collect_by_doc_id,
    create_docs_df,
    generate_text,
    split_words,
)
from votegaps.llm import queries
from votegaps.llm.quality_rules import (
    RULES,
    TextMetrics,
    QualityRule,
    order_rules_by_efficiency,
    drop_low_quality,
    plan_cascade,
    run_cascade,
)

CLEAN_TEXT = generate_text("clean", 120)

# Deliberately degraded test texts, keyed by the rule that should reject them.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 19),
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "symbols": CLEAN_TEXT.replace(" ", "## "),
    "shouting": CLEAN_TEXT.upper(),
    "repeated_lines": "\nRead more\n".join(generate_text(2, 200).split("\n")),
    "stutter": " ".join(f"{word} {word} {word}" for word in CLEAN_TEXT.split()),
    "few_letters": " ".join(str(n * 7919) for n in range(100)),
    "short_words": " ".join(CLEAN_TEXT.replace(" ", "")),
    "long_words": " ".join(generate_text(n, 6).replace(" ", "") for n in range(30)),
}


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_reference_and_filter_matches_report(spark, corpus_dir, corpus):
    result = queries.quality_rules(spark, corpus_dir)
    actual = collect_by_doc_id(result, *result.columns[1:])
    assert {n: row[:-1] for n, row in actual.items()} == {
        n: reference_metrics(t) for n, t in corpus.items()
    }
    assert not any(failed and kept for *_, failed, kept in actual.values())
    retained_texts = collect_by_doc_id(
        drop_low_quality(queries.read_documents(spark, corpus_dir)), "text"
    )
    assert retained_texts == {n: corpus[n] for n, row in actual.items() if row[-1]}


def test_filter_decisions_match_quality_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    joined = (
        queries.quality_rules(spark, sample_dir)
        .filter("not base_failed")
        .join(labels, "doc_id")
    )
    confusion_matrix = Counter((row.quality, row.kept) for row in joined.collect())
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_each_rule_rejects_its_low_quality_example_and_accepts_clean_text():
    for rule in RULES:
        rejected = rule.rejects(
            TextMetrics(pa.array([CLEAN_TEXT, LOW_QUALITY_TEXTS[rule.name]]))
        )
        assert rejected.tolist() == [False, True], rule.name


def test_cascade_skips_texts_rejected_by_earlier_rules():
    seen = []

    def spy(metrics):
        seen.extend(metrics.texts.to_pylist())
        return metrics["n_words"] < 0

    texts = pa.array([*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT])
    for rules in (RULES, RULES[::-1]):
        n_rules_passed = run_cascade(
            TextMetrics(texts), [*rules, QualityRule("spy", spy)]
        )
        assert (n_rules_passed > len(RULES)).tolist() == [False] * len(
            LOW_QUALITY_TEXTS
        ) + [True]
    assert seen == [CLEAN_TEXT, CLEAN_TEXT]


def test_rule_efficiency_excludes_texts_rejected_by_cheaper_rule():
    rejected = np.array(
        [[1, 1, 1, 0, 0], [1, 1, 1, 0, 0], [0, 0, 0, 1, 0], [0] * 5], bool
    )
    assert order_rules_by_efficiency(np.array([2.0, 1.0, 2.0, 1.0]), rejected) == [
        1,
        2,
        3,
        0,
    ]


def test_rule_order_adapts_to_corpus(spark):
    for name in ("symbols", "shouting"):
        docs = create_docs_df(
            spark, enumerate([LOW_QUALITY_TEXTS[name]] * 300 + [CLEAN_TEXT] * 100)
        )
        assert plan_cascade(docs, RULES, sample_rows=200)[0].name == name
