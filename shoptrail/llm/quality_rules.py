"""Quality filtering by a decision list that is learned from labelled documents.

Measuring and judging are built-in expressions in one pass over the corpus; no row goes through Python.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline, isnull, when, xxhash64

from shoptrail.llm.corpus import (
    bounded_sample,
    wrap_input_row,
    unwrap_input_row,
    text_or_empty,
)
from shoptrail.llm.decision_list import DecisionList, learn_decision_list
from shoptrail.llm.text_statistics import text_counts, text_features

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
QUALITY_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "rejected_by",
)


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Rules that reject what ``labels`` gives a ``quality`` of 0, among documents that pass the base checks.

    They are fitted on the statistics of at most ``max_examples`` labelled documents, drawn by a hash of the id.
    Null labels, labels that contradict each other and labels without a document are ignored. Without examples of
    both kinds there are no rules, and only the base checks reject.
    """
    agreed = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("highest")
    )
    usable = agreed.filter("quality = highest").join(
        documents.select("doc_id").distinct(), "doc_id"
    )
    chosen = broadcast(bounded_sample(usable, max_examples, "doc_id"))
    labelled = documents.select("doc_id", "text").join(chosen, "doc_id")
    features = text_features()
    measured = _add_quality_metrics(labelled).filter(~col("base_failed"))
    examples = measured.select(
        xxhash64("row.doc_id"), col("row.quality") == 0, *features.values()
    ).distinct()
    # Sorting here and not in the query keeps each task from sending a top list of its own.
    table = np.array(sorted(examples.limit(max_examples).collect()), float).reshape(
        -1, len(features) + 2
    )
    return learn_decision_list(
        dict(zip(features, table[:, 2:].T)), table[:, 1].astype(bool)
    )


def evaluate_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Each row with the columns `VERDICT`: five counts of `text_counts`, and the decision.

    ``base_failed`` means fewer than `MIN_WORDS` words, or more than `MAX_REPEAT_PERCENT` of them in repeated
    windows. Otherwise ``rejected_by`` is the first rule that holds, if any. The rest is ``kept``.

    A null text has no words and fails. Rows are judged independently, so null ids, repeated rows and an empty
    table need no rule. Input columns named like a result are replaced.
    """
    return unwrap_input_row(_apply_quality_rules(documents, rules), *QUALITY_COLUMNS)


def remove_low_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """The rows that `judge_quality` keeps, unchanged."""
    return _apply_quality_rules(documents, rules).filter("kept").select("row.*")


def _add_quality_metrics(documents: DataFrame) -> DataFrame:
    # From a generator, the counts are computed once. Filters on them would otherwise each get their own copy.
    counted = wrap_input_row(documents, inline(array(text_counts(text_or_empty()))))
    repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return counted.withColumn("base_failed", (col("n_words") < MIN_WORDS) | repetitive)


def _apply_quality_rules(documents: DataFrame, rules: DecisionList) -> DataFrame:
    passed = ~col("base_failed")
    ruled = _add_quality_metrics(documents).withColumn(
        "rejected_by", when(passed, rules.first_match(text_features()))
    )
    return ruled.withColumn("kept", passed & isnull("rejected_by"))
