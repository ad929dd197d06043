"""Word-level language identification with backoff to shorter and shorter character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary (OOV) word gets the mean score of its known character n-grams, using the highest
order with a match (Jauhiainen, Lindén and Jauhiainen, 2016). A text's score is the sum of its word
scores.

Spark counts features over a bounded sample. The resulting model has a fixed maximum size and is
shipped to every task, so prediction is a single pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import (
    distinct,
    lengths_to_offsets,
    run_indices,
    concat_ranges,
    run_sums,
)
from orderlake.llm.batches import (
    map_batches,
    map_text,
    sanitize_text,
    struct_array,
    chunk_text_batches,
)
from orderlake.llm.words import Vocabulary, Words
from orderlake.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_WHOLE_WORD = 0
_LETTER = r"\p{L}"

# Smoothing: a feature unseen in a language gets this fraction of the model's minimum frequency.
_UNSEEN_FRACTION = 0.1


@dataclass(frozen=True)
class LanguageIdentifier:
    """Sparse model of each feature's per-language log gain over the unseen-feature baseline."""

    languages: list[str]
    longest_ngram: int
    features: pd.Index
    offsets: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of the text's most likely ``lang`` and its probability as ``score``.

        Returns ``und`` with score 0 if the text is null or has no letters, or the model is empty.
        Ties are broken by the most labelled training documents, then by language name.
        """
        return map_text(text, self._predict, "lang string, score double")

    def _predict(self, texts: pa.Array) -> pa.Array:
        best = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            words = Words.of_letters(texts)
            vocabulary, inverse = words.vocabulary()
            lang_scores = self._word_scores(vocabulary).T
            logits = np.column_stack(
                [run_sums(s[inverse], words.offsets) for s in lang_scores]
            )
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            logits = logits[has_letter]
            best[has_letter] = logits.argmax(axis=1)
            score[has_letter] = 1 / np.exp(
                logits - logits.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return struct_array(
            lang=pa.array([*self.languages, UNDETERMINED]).take(best), score=score
        )

    def _word_scores(self, vocabulary: Vocabulary) -> np.ndarray:
        unscored = np.arange(len(vocabulary.hashes))
        scores, is_known = self._mean_gains(vocabulary.hashes, np.ones_like(unscored))
        for order in range(self.longest_ngram, 0, -1):
            unscored = unscored[~is_known]
            scores[unscored], is_known = self._mean_gains(
                *vocabulary.ngrams(unscored, order)
            )
        return scores

    def _mean_gains(
        self, keys: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's mean gains over its known features, and a mask of words with any.

        ``counts`` is the number of features per word.
        """
        feature_idx = self.features.get_indexer(keys)
        word_idx = run_indices(counts)[feature_idx >= 0]
        feature_idx = feature_idx[feature_idx >= 0]
        sizes = self.offsets[feature_idx + 1] - self.offsets[feature_idx]
        entries = concat_ranges(self.offsets[feature_idx], sizes)
        n_languages = len(self.languages)
        flat_idx = (
            np.repeat(word_idx, sizes) * n_languages + self.entry_languages[entries]
        )
        gains = np.bincount(
            flat_idx, self.entry_gains[entries], len(counts) * n_languages
        )
        n_known = np.bincount(word_idx, minlength=len(counts))
        return (
            gains.reshape(-1, n_languages) / np.maximum(n_known, 1)[:, None],
            n_known > 0,
        )


def train_language_identifier(
    docs: DataFrame,
    docs_per_language: int = 2000,
    longest_ngram: int = 4,
    max_entries: int = 5_000_000,
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang`` from about ``docs_per_language`` documents per language.

    Documents are sampled by a hash of ``doc_id``. ``max_entries`` is split evenly across languages
    and feature kinds: a budget of N entries keeps features with a relative frequency of at least
    1/N. Rows with no language or no letters contribute no features. Rows are not deduplicated.
    """
    labelled = docs.select("doc_id", F.col("lang").cast("string"), "text").dropna(
        subset="lang"
    )
    lang_counts_df = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    lang_counts = lang_counts_df.take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} different languages.")
    names = [row.lang for row in lang_counts]
    fractions = F.lit([docs_per_language / row["count"] for row in lang_counts]).cast(
        "array<double>"
    )
    language = (
        F.array_position(F.lit(names).cast("array<string>"), F.col("lang")).cast("int")
        - 1
    )
    sample = labelled.where(
        F.xxhash64("doc_id") / 2.0**64 + 0.5 < F.get(fractions, language)
    )
    features = map_batches(
        sample.select(language.alias("language"), sanitize_text().alias("text")),
        partial(_count_features, longest_ngram=longest_ngram),
        "language long, kind long, feature long, uses long",
    )
    counts = features.groupBy("language", "kind", "feature").agg(
        F.sum("uses").alias("uses")
    )
    counts = materialize(counts, "language-features")
    # Small enough to broadcast: one row per language and feature kind.
    totals = counts.groupBy("language", "kind").agg(F.sum("uses").alias("total"))
    entries = (
        counts.join(F.broadcast(totals), ["language", "kind"])
        .select(
            "feature", "language", (F.col("uses") / F.col("total")).alias("frequency")
        )
        .where(F.col("frequency") >= len(names) * (longest_ngram + 1) / max_entries)
    )
    return _build_identifier(entries.toArrow(), names, longest_ngram)


def _count_features(
    batches: Iterator[pa.RecordBatch], longest_ngram: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches):
        for language in pc.unique(chunk["language"]).to_pylist():
            texts = chunk["text"].filter(pc.equal(chunk["language"], language))
            vocabulary, inverse = Words.of_letters(texts).vocabulary()
            word_counts = np.bincount(inverse)
            counts_by_kind = {_WHOLE_WORD: (vocabulary.hashes, word_counts)}
            for order in range(1, longest_ngram + 1):
                ngrams, n_ngrams = vocabulary.ngrams(np.arange(len(word_counts)), order)
                keys, inverse = distinct(ngrams)
                counts_by_kind[order] = keys, np.bincount(
                    inverse, np.repeat(word_counts, n_ngrams)
                )
            for kind, (keys, counts) in counts_by_kind.items():
                yield pa.record_batch(
                    {
                        "language": np.full(len(keys), language),
                        "kind": np.full(len(keys), kind),
                        "feature": keys.view(np.int64),
                        "uses": counts.astype(np.int64),
                    }
                )


def _build_identifier(
    entries: pa.Table, names: list[str], longest_ngram: int
) -> LanguageIdentifier:
    keys, feature_idx = distinct(entries["feature"].to_numpy().view(np.uint64))
    language_ids, language_idx = np.unique(
        entries["language"].to_numpy(), return_inverse=True
    )
    frequencies = entries["frequency"].to_numpy()
    gains = np.log(frequencies / (_UNSEEN_FRACTION * frequencies.min(initial=1)))
    sort_order = np.argsort(feature_idx)
    return LanguageIdentifier(
        [names[language_id] for language_id in language_ids],
        longest_ngram,
        pd.Index(keys),
        lengths_to_offsets(np.bincount(feature_idx)),
        language_idx[sort_order].astype(np.int16),
        gains[sort_order].astype(np.float32),
    )
