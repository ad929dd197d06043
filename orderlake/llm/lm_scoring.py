"""Document scoring with an n-gram language model smoothed by deleted interpolation.

The model (Jelinek and Mercer, 1980) interpolates a uniform distribution with the maximum-likelihood
estimate of every order. Mixture weights are tied across contexts by *frequency bucket*, defined by
the length of the longest context suffix seen in training and the log2 bin of its count.

A fraction of the training documents is *deleted* from the counts, and expectation-maximisation (EM)
fits the weights that maximise their likelihood under the remaining counts. Scoring then uses the
counts of all training documents. Rare n-grams are not pruned, and only the weights are collected to
the driver.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import distinct, lengths_to_offsets, run_sums
from orderlake.llm.tables import releasing_shuffles
from orderlake.llm.word_blocks import Block, WordBlocks
from orderlake.llm.words import BOUNDARY, ngram_hashes

# Corpus splits, the two kinds of count, and a mask of which splits contribute to each kind.
_RETAINED, _DELETED, _SCORED_ONLY = range(3)
_ALL_TRAINING, _WITHOUT_DELETED = range(2)
_PART_TOTALS_MASK = np.array([[1, 1], [1, 0], [0, 0]])

_MAX_ORDER = 4
_FREQUENCY_BUCKETS = 64
_BASE_PSEUDO_COUNT = 0.1

# Tokens in the deleted split are counted on a fixed grid. Each probability estimate is quantized by
# its log2 distance below the token's best estimate, in steps of 0.5. The last level means zero.
_QUANTIZATION_LEVELS = 32
_PRIOR_TOKENS = 0.5
_CONVERGENCE_TOLERANCE = 1e-8

_SCORE_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long, base_score double,
    score double"""


@dataclass(frozen=True)
class _Totals:
    """Document count, token count and vocabulary size for one kind of count."""

    kind: int
    docs: int
    tokens: int
    vocabulary: int


class InterpolatedModel:
    """N-gram model trained on the documents (``doc_id``, ``text``) where ``is_training`` is true.

    Text is tokenized on ASCII whitespace, with A-Z lowercased and one end token appended. Words are
    keyed by 64-bit hashes, and longer n-grams by hashes with a collision rate of about one in 250
    million. One in ``deleted_one_in`` training documents, selected by id hash, is used to fit
    ``weights``, which has one row per frequency bucket.

    Null text is treated as empty and yields only the end token. Rows are counted and scored
    regardless of id, including duplicates. Rows where ``is_training`` is null are only scored.
    Buckets with no tokens from the deleted split use uniform weights. If there are no training
    documents, all scores are 0.
    """

    def __init__(
        self,
        docs: DataFrame,
        is_training: Column,
        order: int = 3,
        deleted_one_in: int = 10,
    ):
        if not 1 <= order <= _MAX_ORDER:
            raise ValueError(f"The order must be from 1 to {_MAX_ORDER}.")
        is_deleted = F.pmod(F.xxhash64("doc_id"), F.lit(deleted_one_in)) == 0
        split = F.when(is_training, F.when(is_deleted, _DELETED).otherwise(_RETAINED))
        self._blocks = WordBlocks(
            docs, split.otherwise(_SCORED_ONLY), len(_PART_TOTALS_MASK)
        )
        self._counts = [
            self._blocks.count(
                partial(_count_ngrams, order=n), _PART_TOTALS_MASK, 8 if n == 1 else 6
            )
            for n in range(1, order + 1)
        ]
        self.weights = self._learn_weights(order)

    def scores(self) -> DataFrame:
        """Return one row of scores per document, including training documents.

        - ``held_out``: whether the document was excluded from training.
        - ``n_tokens``: number of tokens in the document.
        - ``n_known``: number of those tokens that are in the training vocabulary.
        - ``train_tokens``: total number of training tokens.
        - ``base_score``: baseline log10 probability under a unigram model with add-0.1 smoothing.
        - ``score``: log10 probability of the text.
        """
        totals = self._totals(_ALL_TRAINING)
        score_fn = partial(_score_block, totals=totals, weights=self.weights)
        train_tokens = F.lit(totals.tokens).cast("long").alias("train_tokens")
        return self._blocks.apply(score_fn, self._counts, _SCORE_SCHEMA).select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            train_tokens,
            "base_score",
            "score",
        )

    def _totals(self, kind: int) -> _Totals:
        n_docs = int(_PART_TOTALS_MASK[:, kind] @ self._blocks.n_docs)
        n_words = int(_PART_TOTALS_MASK[:, kind] @ self._blocks.n_words)
        return _Totals(kind, n_docs, n_words + n_docs, self._counts[0].n_keys[kind])

    def _learn_weights(self, order: int) -> np.ndarray:
        count_cells = partial(
            _count_deleted_interpolation_cells, totals=self._totals(_WITHOUT_DELETED)
        )
        cell_counts = self._blocks.apply(
            count_cells, self._counts, "bucket long, cell long, tokens long", _DELETED
        )

        def fit_bucket_weights(bucket_cells: pa.Table) -> pa.Table:
            return _expectation_maximisation(bucket_cells, order)

        weights_df = (
            cell_counts.groupBy("bucket", "cell")
            .agg(F.sum("tokens").alias("tokens"))
            .groupBy("bucket")
            .applyInArrow(fit_bucket_weights, "bucket long, weights array<double>")
        )
        weights = _uniform_weights(order)
        with releasing_shuffles(weights_df.sparkSession):
            for row in weights_df.collect():
                weights[row.bucket] = row.weights
        return weights


def _extract_ngrams(block: Block, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's distinct n-grams and the index of the n-gram ending at each token."""
    tokens = np.insert(block.words, np.cumsum(block.counts), BOUNDARY)
    return distinct(ngram_hashes(tokens, block.counts + 1, order))


def _count_ngrams(block: Block, order: int) -> tuple[np.ndarray, np.ndarray]:
    keys, inverse = _extract_ngrams(block, order)
    return keys, np.bincount(inverse)


def _estimate_probabilities(
    block: Block, answers: list[np.ndarray], totals: _Totals
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's estimates (uniform to highest order), frequency bucket and unigram count.

    Every word has a successor, so a context's count equals that of the n-gram preceding the token.
    """
    ngram_counts = [
        counts[:, totals.kind][_extract_ngrams(block, n)[1]]
        for n, counts in enumerate(answers, 1)
    ]
    probs = np.empty((len(ngram_counts) + 1, len(ngram_counts[0])))
    probs[0], probs[1] = 1 / (totals.vocabulary + 1), ngram_counts[0] / max(
        totals.tokens, 1
    )
    usable_order = np.full(len(ngram_counts[0]), min(totals.tokens, 1))
    frequency = np.zeros(len(ngram_counts[0]))
    for n in range(2, len(probs)):
        context_counts = np.roll(ngram_counts[n - 2], 1)
        context_counts[lengths_to_offsets(block.counts + 1)[:-1]] = totals.docs
        probs[n] = ngram_counts[n - 1] / np.maximum(context_counts, 1)
        usable_order += context_counts > 0
        frequency = np.where(context_counts > 0, context_counts, frequency)
    return (
        probs,
        usable_order * _FREQUENCY_BUCKETS + np.frexp(frequency)[1],
        ngram_counts[0],
    )


def _uniform_weights(order: int) -> np.ndarray:
    """Return per-bucket weights that are uniform over the orders with an observed context."""
    order_mask = np.repeat(np.tri(order + 1), _FREQUENCY_BUCKETS, axis=0)
    return order_mask / order_mask.sum(axis=1, keepdims=True)


def _count_deleted_interpolation_cells(
    block: Block, answers: list[np.ndarray], totals: _Totals
) -> pa.Table:
    probs, buckets, _ = _estimate_probabilities(block, answers, totals)
    relative_probs = np.maximum(
        probs / probs.max(axis=0), 2 ** ((1 - _QUANTIZATION_LEVELS) / 2)
    )
    levels = np.rint(-2 * np.log2(relative_probs)).astype(np.int64)
    grid_size = _QUANTIZATION_LEVELS ** len(levels)
    cells = np.ravel_multi_index(levels, (_QUANTIZATION_LEVELS,) * len(levels))
    keys, counts = np.unique(buckets * grid_size + cells, return_counts=True)
    return pa.table(
        {"bucket": keys // grid_size, "cell": keys % grid_size, "tokens": counts}
    )


def _expectation_maximisation(cells: pa.Table, order: int) -> pa.Table:
    """Fit one bucket's weights with EM. A weak prior keeps every usable order's weight positive."""
    cells = cells.sort_by("cell")
    bucket = cells["bucket"][0].as_py()
    counts = cells["tokens"].to_numpy()
    levels = np.column_stack(
        np.unravel_index(
            cells["cell"].to_numpy(), (_QUANTIZATION_LEVELS,) * (order + 1)
        )
    )
    probs = np.where(levels < _QUANTIZATION_LEVELS - 1, 2 ** (-levels / 2), 0)
    weights = _uniform_weights(order)[bucket]
    prior = _PRIOR_TOKENS * (weights > 0)
    objective, improvement = -np.inf, np.inf
    while improvement > _CONVERGENCE_TOLERANCE * counts.sum():
        expected_counts = weights * (counts / (probs @ weights) @ probs) + prior
        weights = expected_counts / expected_counts.sum()
        new_objective = counts @ np.log(probs @ weights) + prior @ np.log(
            weights + (prior == 0)
        )
        objective, improvement = new_objective, new_objective - objective
    return pa.table({"bucket": [bucket], "weights": [weights]})


def _score_block(
    block: Block, answers: list[np.ndarray], totals: _Totals, weights: np.ndarray
) -> pa.Table:
    probs, buckets, counts = _estimate_probabilities(block, answers, totals)
    interpolated = sum(weight[buckets] * prob for weight, prob in zip(weights.T, probs))
    base_total = totals.tokens + _BASE_PSEUDO_COUNT * (totals.vocabulary + 1)
    offsets = lengths_to_offsets(block.counts + 1)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": np.full(len(block.counts), block.part == _SCORED_ONLY),
            "n_tokens": block.counts + 1,
            "n_known": run_sums(counts > 0, offsets),
            "base_score": run_sums(
                np.log10((counts + _BASE_PSEUDO_COUNT) / base_total), offsets
            ),
            "score": run_sums(np.log10(interpolated), offsets),
        }
    )
