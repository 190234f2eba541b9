"""Tests for text statistics against a Python reference, and for learned rules and their held-out accuracy."""

import random
import re
from collections import Counter

import numpy as np

from shoptrail.llm import queries
from shoptrail.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from shoptrail.llm.quality_rules import (
    QUALITY_COLUMNS,
    evaluate_quality,
    learn_quality_rules,
    remove_low_quality,
)
from tests.builders import create_df
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    run_statement,
    words_of,
)


def reference_counts(text: str) -> tuple:
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated),
        failed,
        not failed,
        None,
    )


def test_counts_and_base_checks_match_reference(spark):
    rng = random.Random(6)
    passage = make_random_text(rng, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(rng, 49),
        make_random_text(rng, 50),
        "a a a a",
        "<a> | b\n\n \n<a> | b\n<a> | b\r\n \n$&#*%",
    ]
    texts += [
        f"{passage} {make_random_text(rng, gap_length)} {passage}"
        for gap_length in (29, 30)
    ]
    texts += [
        make_random_text(rng, 150_000, vocabulary=70),
        *(make_random_text(rng, 60, vocabulary=size) for size in range(2, 9)),
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (None, texts[-1])]
    result_df = evaluate_quality(documents(spark, rows), DecisionList())
    assert_rows_equal(
        result_df.select("doc_id", *QUALITY_COLUMNS),
        [(doc_id, *reference_counts(text or "")) for doc_id, text in rows],
    )


def test_learns_conjunction_and_second_rule_despite_label_noise():
    rng = np.random.default_rng(0)
    train, holdout = (
        {name: rng.random(6000) for name in ("a", "b", "c", "noise")} for _ in range(2)
    )

    def compute_labels(features):
        return (features["a"] > 0.6) & (features["b"] <= 0.3) | (features["c"] > 0.95)

    rules = learn_decision_list(
        train, compute_labels(train) ^ (rng.random(6000) < 0.03)
    ).rules
    assert [
        {condition.feature for condition in rule.conditions} for rule in rules[:2]
    ] == [{"a", "b"}, {"c"}]
    assert (
        np.any([rule.holds(holdout) for rule in rules], axis=0)
        == compute_labels(holdout)
    ).mean() > 0.99


def test_learns_no_rules_from_single_class_or_constant_features():
    features = {"a": np.arange(30.0), "same": np.ones(30)}
    assert not learn_decision_list(features, np.ones(30, bool)).rules
    assert not learn_decision_list(features, np.zeros(30, bool)).rules
    assert not learn_decision_list({"same": features["same"]}, features["a"] > 20).rules


def test_reports_first_matching_rule_and_leaves_retained_rows_unchanged(spark):
    rng = random.Random(1)
    clean = make_random_text(rng, 60)
    conditions = Condition("symbols_per_word", True, 0.2), Condition(
        "capital_share", True, 0.1
    )
    rules = DecisionList(tuple(Rule((condition,)) for condition in conditions))
    docs_df = documents(
        spark,
        enumerate([clean, clean.upper(), clean.upper().replace(" ", "# "), "SHORT#"]),
    )
    expected = [
        (True, None),
        (False, "capital_share > 0.1"),
        (False, "symbols_per_word > 0.2"),
        (False, None),
    ]
    assert (
        collect_rows(
            evaluate_quality(docs_df, rules)
            .orderBy("doc_id")
            .select("kept", "rejected_by")
        )
        == expected
    )
    assert collect_rows(remove_low_quality(docs_df, rules)) == [
        (0, clean, *CONFLICTING_COLUMN_NAMES)
    ]


def test_ignores_null_conflicting_and_unmatched_labels(spark):
    rng = random.Random(2)
    texts = [
        make_random_text(rng, 60).upper() if doc_id % 2 else make_random_text(rng, 60)
        for doc_id in range(40)
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in [*range(20), 3, 3, 777]]
    labels += [
        (None, 0),
        *((doc_id, quality) for doc_id in range(20, 40) for quality in (0, 1, None)),
    ]
    labels = create_df(spark, "doc_id bigint, quality int", labels)
    decision_list = learn_quality_rules(documents(spark, enumerate(texts)), labels)
    assert [str(rule).split(" 0.")[0] for rule in decision_list.rules] == [
        "capital_share >"
    ]


def test_learned_rules_generalize_to_holdout_set(spark, sample_dir):
    docs_df, labels_df = (
        queries.read_table(spark, sample_dir("0.01"), name)
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    holdout_df = evaluate_quality(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), rules
    ).filter("NOT base_failed")
    confusion_matrix = Counter(collect_rows(holdout_df.select("quality", "kept")))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_quality_query_matches_reference_sql_in_single_pass_without_udfs(
    spark, sample_dir
):
    result_df = queries.quality_decision_list(spark, sample_dir("0.001"))
    assert_rows_equal(
        result_df.drop("kept", "rejected_by"),
        run_statement(sample_dir("0.001"), "base_quality_counts"),
    )
    plan = result_df.filter("kept")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 1 and not re.search(
        "Python|Arrow|Exchange", plan
    )
