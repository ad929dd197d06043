"""Quality filtering by a learned list of readable threshold rules.

The rules are learned from the statistics of a bounded sample of labelled documents, and applied as
one conditional expression. Judging is a single pass of built-in expressions, without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.decision_list import Rule, first_match, learn_rules
from orderlake.llm.tables import deterministic_sample, get_consistent_labels
from orderlake.llm.text_statistics import text_statistics


@dataclass(frozen=True)
class BaseLimits:
    """What a document must meet before any learned rule is asked. The limits themselves pass."""

    least_words: int = 50
    most_repeated_percent: int = 50

    def failed(self) -> Column:
        words = F.col("n_words")
        repeated = F.col("n_repeat_words")
        return (words < self.least_words) | (
            100 * repeated > self.most_repeated_percent * words
        )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 20_000,
    base: BaseLimits = BaseLimits(),
) -> list[Rule]:
    """Rules that reject documents (``doc_id``, ``text``) like those labelled ``quality`` 0.

    At most ``max_docs`` labelled documents are read, chosen by a hash of their id, and those that
    fail the base limits are set aside. Null and contradictory labels are ignored, and rows that
    share an id count once. Without examples of both kinds there are no rules.
    """
    chosen = deterministic_sample(
        get_consistent_labels(labels, "quality"), "doc_id", max_docs
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = sample.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    ratios = _rule_features()
    examples = _add_text_statistics(sample, "doc_id", "label").filter(~base.failed())
    rows = sorted(
        examples.select(F.xxhash64("doc_id"), "label", *ratios.values()).collect()
    )
    table = np.array([row[1:] for row in rows], float).reshape(
        len(rows), len(ratios) + 1
    )
    return learn_rules(dict(zip(ratios, table[:, 1:].T)), table[:, 0] == 0)


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule], base: BaseLimits = BaseLimits()
) -> DataFrame:
    """``doc_id``, the ``text_statistics``, ``base_failed``, ``kept`` and the rule ``rejected_by``.

    A document is kept if it meets the base limits and no rule holds; the first rule that holds is
    named. There is one row for each given row, whatever its id. A null or empty text has no words,
    and so fails the base limits.
    """
    measured = _add_text_statistics(docs, "doc_id").withColumn(
        "base_failed", base.failed()
    )
    rejected_by = F.when(~F.col("base_failed"), first_match(rules, _rule_features()))
    return measured.withColumns(
        {
            "kept": ~F.col("base_failed") & rejected_by.isNull(),
            "rejected_by": rejected_by,
        }
    )


def _add_text_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """Behind a generator, the counts are taken once however many filters and ratios use them."""
    return docs.select(*keep, F.inline(F.array(text_statistics(F.col("text")))))


def _rule_features() -> dict[str, Column]:
    """What rules may test."""

    def ratio(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(whole, F.lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "non_letter_share": ratio("n_non_letters", "word_chars"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "n_words": F.col("n_words"),
    }
