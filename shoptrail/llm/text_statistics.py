"""Per-document text statistics for quality rules, using built-in expressions that require no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from shoptrail.llm.corpus import WORD_PATTERN, words

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


def text_counts(text: Column) -> Column:
    """Return a struct of word, line and character counts for a non-null text.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts lines that contain a word and duplicate an
    earlier line. ``n_repeat_words`` counts words covered by any repeated trigram, including its first occurrence.
    """

    def build_counts(word_array: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(word_array),
            "word_chars": length(array_join(word_array, "")),
            "n_symbols": _count_matching_chars(text, SYMBOL_PATTERN),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(word_array),
            "n_lines": size(lines),
            "n_capitals": _count_matching_chars(text, r"\p{Lu}"),
            "n_non_letters": _count_matching_chars(text, r"[^\p{L}\p{M}\x20\x09-\x0D]"),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return _let(
        words(text),
        lambda word_array: _let(
            lines_with_words, lambda lines: build_counts(word_array, lines)
        ),
    )


def text_features() -> dict[str, Column]:
    """Return the features available to quality rules, from `text_counts` fields as columns. A 0/0 ratio is 0."""

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "n_words": col("n_words").cast("double"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "non_letter_share": ratio("n_non_letters", "word_chars"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
    }


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of once per reference or array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _count_matching_chars(text: Column, character_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{character_class}+", ""))


def _count_repeated_words(word_array: Column) -> Column:
    """Count words covered by repeated n-grams. Sorting makes duplicates adjacent, keeping the cost near linear."""
    n_ngrams = greatest(size(word_array) - (REPEAT_WINDOW - 1), lit(0))

    def build_ngram(first_word: Column, start: Column) -> Column:
        next_words = (word_array[start + offset] for offset in range(1, REPEAT_WINDOW))
        return struct(
            concat_ws(" ", first_word, *next_words).alias("words"), start.alias("start")
        )

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (get(ordered, index - 1).words == ngram.words) | (
                get(ordered, index + 1).words == ngram.words
            )

        return sort_array(F.filter(ordered, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, index: start - get(starts, index - 1))
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(REPEAT_WINDOW))
        )

    ngrams = transform(F.slice(word_array, 1, n_ngrams), build_ngram)
    return _let(_let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
