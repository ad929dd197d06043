"""Tag toxic spans with a conditional random field (CRF) and score documents from its marginals.

Tokens are lowercased runs of letters. A token's features are the word and its prefixes, which
generalise to inflected forms. The CRF is trained on span-labelled tokens. When only document-level
labels are available, ``mark_cue_words`` derives the spans first.

Training uses a bounded sample. The tagger is small and is shipped to every task, so scoring is a
single pass over the full texts without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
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
    run_start_mask,
    run_sums,
    mix64,
)
from orderlake.llm.batches import (
    list_array,
    map_batches,
    map_text,
    sanitize_text,
    struct_array,
    chunk_text_batches,
)
from orderlake.llm.chain_crf import fit_chain_crf, marginals, minimise
from orderlake.llm.tables import deterministic_sample, get_consistent_labels
from orderlake.llm.words import Words, character_starts, ngram_hashes
from orderlake.sources.scratch import materialize

SPANS_TYPE = "array<struct<start: long, end: long>>"

# The empty prefix is shared by every word and acts as the bias feature.
_PREFIX_LENGTHS = (0, 3, 4, 5, 6, 7)
_N_FEATURES = len(_PREFIX_LENGTHS) + 1
_CRF_L2_PENALTY = 0.1
_SCORE_L2_PENALTY = 0.3

# A cue must occur in several toxic documents, be far more frequent in them than in clean ones, and
# pass a likelihood-ratio test whose null hypothesis is that it is only slightly more frequent.
_MIN_CUE_DOCUMENTS = 3
_CUE_RATIO = 8
_NON_TOXIC_RATIO = 2
_CUE_EVIDENCE = 6
_MAX_CUE_CANDIDATES = 500_000

_SNIPPET_TOKENS = 8
_UNMARKED_ONE_IN = 12


@dataclass(frozen=True)
class ToxicityTagger:
    """A CRF token tagger and a logistic model that maps its marginals to a document score."""

    features: pd.Index
    weights: np.ndarray
    coupling: float
    score_weights: np.ndarray

    def tag(self, text: Column | str = "text") -> Column:
        """Return a struct of the text's toxicity probability (``score``) and toxic ``spans``.

        A span is a run of tokens that each have a toxicity probability above 0.5, given as
        zero-based character offsets ``start`` and ``end`` (exclusive). Null or empty text has no
        spans and gets the baseline score of a text with no evidence of toxicity.
        """
        return map_text(text, self._tag, f"score double, spans {SPANS_TYPE}")

    def evidence(self, text: Column | str = "text") -> Column:
        """Return the document features: a bias of 1, and log count and density of toxic tokens."""

        def compute_features(texts: pa.Array) -> pa.Array:
            evidence = _document_features(*self._marginals(texts))
            return list_array(
                evidence.ravel(), np.arange(len(texts) + 1) * evidence.shape[1]
            )

        return map_text(text, compute_features, "array<double>")

    def _tag(self, texts: pa.Array) -> pa.Array:
        words, token_probs = self._marginals(texts)
        score = _sigmoid(_document_features(words, token_probs) @ self.score_weights)
        return struct_array(
            score=score, spans=_extract_spans(texts, words, token_probs > 0.5)
        )

    def _marginals(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        words, features, tokens = _tokenise(texts)
        feature_ids = self.features.get_indexer(features.ravel()).reshape(
            features.shape
        )
        scores = np.append(self.weights, 0)[feature_ids].sum(axis=1)
        return words, marginals(
            scores[tokens], self.coupling, run_start_mask(run_indices(words.counts))
        )


def drop_toxic(
    docs: DataFrame, tagger: ToxicityTagger, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``text`` scores below the threshold, unchanged and including duplicates."""
    return docs.where(tagger.tag()["score"] < threshold)


def train_from_document_labels(
    docs: DataFrame, labels: DataFrame, docs_per_label: int = 4000
) -> ToxicityTagger:
    """Train on the documents (``doc_id``, ``text``) that have ``labels`` (``doc_id``, ``toxic``).

    Samples at most ``docs_per_label`` documents per class by id hash, then adjusts the intercept to
    the proportion of toxic documents among all labels. Null and conflicting labels are ignored.
    Exact duplicates and most near duplicates count once, so that ordinary words in a heavily
    duplicated toxic text are not mistaken for cues.
    """
    valid_labels = get_consistent_labels(labels, "toxic").withColumnRenamed(
        "label", "toxic"
    )
    toxic, clean = (
        valid_labels.where(F.col("toxic") == value) for value in (True, False)
    )
    sampled_labels = deterministic_sample(toxic, "doc_id", docs_per_label).unionByName(
        deterministic_sample(clean, "doc_id", docs_per_label)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("likeness", map_text("text", _minhash, "long"))
        .groupBy("likeness", "toxic")
        .agg(F.max("text").alias("text"))
    )
    tagger = train_tagger(mark_cue_words(materialize(sample, "toxicity-sample")))
    class_counts = dict(valid_labels.groupBy("toxic").count().collect())
    toxic_odds = np.divide(
        *(max(class_counts.get(value, 0), docs_per_label) for value in (True, False))
    )
    return replace(
        tagger, score_weights=tagger.score_weights + [np.log(toxic_odds), 0, 0]
    )


def mark_cue_words(examples: DataFrame) -> DataFrame:
    """Annotate documents (``text``, ``toxic``) with ``spans`` of words that indicate toxicity."""
    rows = examples.select(
        sanitize_text().alias("text"), F.col("toxic").cast("boolean")
    ).dropna()
    count_columns = ["toxic_docs", "toxic_uses", "clean_uses"]
    candidates = (
        map_batches(
            rows,
            _count_features,
            ", ".join(f"{c} long" for c in ["feature", *count_columns]),
        )
        .groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .where(F.col("toxic_docs") >= _MIN_CUE_DOCUMENTS)
        .orderBy(F.desc("toxic_uses"), "feature")
        .limit(_MAX_CUE_CANDIDATES)
    )
    cues = pd.Index(_select_cues(candidates.toArrow()))

    def find_cue_spans(texts: pa.Array) -> pa.Array:
        words, features, tokens = _tokenise(texts)
        is_cue = cues.get_indexer(features.ravel()).reshape(features.shape) >= 0
        return _extract_spans(texts, words, is_cue.any(axis=1)[tokens])

    return rows.withColumn("spans", map_text("text", find_cue_spans, SPANS_TYPE))


def train_tagger(
    examples: DataFrame, max_snippets: int = 50_000, max_docs: int = 100_000
) -> ToxicityTagger:
    """Train a tagger on documents with ``text``, ``toxic`` and ``spans``.

    Only tokens that start within a span of a toxic document are labelled toxic; spans in clean
    documents provide hard negatives. The CRF is fitted on at most ``max_snippets`` eight-token
    snippets, sampled from those that overlap a span plus one in twelve of the rest. The document
    classifier is fitted on at most ``max_docs`` full texts.

    Rows with a null label are ignored, and null spans are treated as empty. If there are no toxic
    tokens, the returned tagger finds no spans and scores every document close to 0.
    """
    rows = examples.select(
        sanitize_text().alias("text"),
        F.col("toxic").cast("boolean"),
        F.col("spans").cast(SPANS_TYPE),
    )
    rows = materialize(rows.dropna(subset="toxic"), "toxicity-examples")
    snippets = map_batches(
        rows, _extract_snippets, "draw long, features array<long>, tags array<boolean>"
    )
    snippets = snippets.orderBy("draw", "tags").limit(max_snippets).toArrow()
    tags = pc.list_flatten(snippets["tags"]).to_numpy()
    if not tags.any():
        return ToxicityTagger(
            pd.Index([], np.uint64), np.zeros(0), 0.0, np.array([-10.0, 0, 0])
        )
    tagger = _fit_crf(snippets, tags)
    doc_features = rows.select(
        F.xxhash64("text").alias("draw"), "toxic", tagger.evidence().alias("x")
    )
    doc_features = (
        materialize(doc_features, "toxicity-evidence")
        .orderBy("draw", "toxic")
        .limit(max_docs)
    )
    return replace(
        tagger, score_weights=_fit_document_classifier(doc_features.toArrow())
    )


def _tokenise(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the tokens, a row of hashed features per distinct word, and each token's row index."""
    words = Words.of_letters(texts)
    vocabulary, tokens = words.vocabulary()
    features = [vocabulary.hashes, *map(vocabulary.prefixes, _PREFIX_LENGTHS)]
    return words, np.column_stack(features), tokens


def _minhash(texts: pa.Array) -> pa.Array:
    """Compute one MinHash per text over five-word shingles, so similar texts tend to collide."""
    words = Words.between_spaces(texts)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    shingles = ngram_hashes(words.hashes(), words.counts, 5).view(np.int64)
    np.minimum.at(min_hashes, run_indices(words.counts), shingles)
    return pa.array(min_hashes)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count features by class. The ``*_uses`` columns count distinct (document, word) pairs."""
    for chunk in chunk_text_batches(batches):
        words, features, tokens = _tokenise(chunk["text"])
        keys, feature_ids = distinct(features.ravel())
        doc_word_pairs = np.sort(run_indices(words.counts) << 32 | tokens)
        doc, word = np.divmod(doc_word_pairs[run_start_mask(doc_word_pairs)], 1 << 32)
        word_features = feature_ids.reshape(features.shape)[word]
        toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[doc]
        doc_feature_pairs = np.sort(
            (doc[toxic, None] << 32 | word_features[toxic]).ravel()
        )
        occurrences = {
            "toxic_docs": doc_feature_pairs[run_start_mask(doc_feature_pairs)]
            & 0xFFFFFFFF,
            "toxic_uses": word_features[toxic].ravel(),
            "clean_uses": word_features[~toxic].ravel(),
        }
        counts = {
            name: np.bincount(ids, minlength=len(keys))
            for name, ids in occurrences.items()
        }
        yield pa.record_batch({"feature": keys.view(np.int64), **counts})


def _select_cues(candidates: pa.Table) -> np.ndarray:
    """Return the features that pass the frequency-ratio and likelihood-ratio tests.

    Every word has the bias feature, so the maximum counts are the class totals.
    """
    toxic = candidates["toxic_uses"].to_numpy()
    clean = candidates["clean_uses"].to_numpy()
    base_odds = toxic.max(initial=1) / clean.max(initial=1)
    toxic_rate = toxic / (toxic + clean)
    null_odds = _NON_TOXIC_RATIO * base_odds
    log_likelihood_ratio = toxic * np.log(toxic_rate * (1 + null_odds) / null_odds)
    log_likelihood_ratio += clean * np.log(
        np.maximum(1 - toxic_rate, 1e-12) * (1 + null_odds)
    )
    is_cue = (toxic >= _CUE_RATIO * base_odds * clean) & (
        log_likelihood_ratio >= _CUE_EVIDENCE
    )
    return candidates["feature"].to_numpy().view(np.uint64)[is_cue]


def _extract_snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches):
        words, features, tokens = _tokenise(chunk["text"])
        in_span = _within_spans(chunk["text"], words, chunk["spans"])
        tags = in_span & np.repeat(
            chunk["toxic"].to_numpy(zero_copy_only=False), words.counts
        )
        positions = concat_ranges(0 * words.counts, words.counts)
        bounds = np.append(
            np.flatnonzero(positions % _SNIPPET_TOKENS == 0), len(tokens)
        )
        hashes = run_sums(
            mix64(features[tokens, 0] + positions.view(np.uint64)), bounds
        ).view(np.int64)
        is_sampled = (run_sums(in_span, bounds) > 0) | (hashes % _UNMARKED_ONE_IN == 0)
        lengths = np.diff(bounds)[is_sampled]
        token_indices = concat_ranges(bounds[:-1][is_sampled], lengths)
        offsets = lengths_to_offsets(lengths)
        sampled_features = features[tokens[token_indices]].ravel().view(np.int64)
        yield pa.record_batch(
            {
                "draw": hashes[is_sampled],
                "features": list_array(sampled_features, offsets * _N_FEATURES),
                "tags": list_array(tags[token_indices], offsets),
            }
        )


def _fit_crf(snippets: pa.Table, tags: np.ndarray) -> ToxicityTagger:
    """Fit the CRF. Only features of toxic tokens get weights; the bias feature covers the rest."""
    token_features = pc.list_flatten(snippets["features"]).to_numpy().view(np.uint64)
    token_features = token_features.reshape(-1, _N_FEATURES)
    words, tokens = distinct(token_features[:, 0])
    word_features = np.empty((len(words), _N_FEATURES), np.uint64)
    word_features[tokens] = token_features
    keys = pd.Index(distinct(token_features[tags].ravel())[0])
    feature_ids = keys.get_indexer(word_features.ravel())
    is_first = run_start_mask(
        run_indices(pc.list_value_length(snippets["tags"]).to_numpy())
    )
    crf_params = fit_chain_crf(
        feature_ids.reshape(word_features.shape),
        tokens,
        tags,
        is_first,
        _CRF_L2_PENALTY,
    )
    return ToxicityTagger(keys, *crf_params, score_weights=np.zeros(3))


def _document_features(words: Words, toxic: np.ndarray) -> np.ndarray:
    """Build document features from token marginals.

    Marginals are squared so that many low-probability tokens do not add up to one toxic token.
    """
    soft_count = run_sums(toxic * toxic, words.offsets)
    density = 100 * soft_count / (words.counts + 20)
    return np.column_stack(
        [np.ones(len(soft_count)), np.log1p(soft_count), np.log1p(density)]
    )


def _fit_document_classifier(doc_features: pa.Table) -> np.ndarray:
    evidence = (
        pc.list_flatten(doc_features["x"]).to_numpy().reshape(len(doc_features), -1)
    )
    loss = partial(
        _logistic_loss, evidence=evidence, toxic=doc_features["toxic"].to_numpy()
    )
    return minimise(loss, np.ones(evidence.shape[1]), gain=1e-10)


def _logistic_loss(
    weights: np.ndarray, evidence: np.ndarray, toxic: np.ndarray
) -> tuple[float, np.ndarray]:
    logits = evidence @ weights
    loss = np.logaddexp(0, np.where(toxic, -logits, logits)).sum()
    gradient = (_sigmoid(logits) - toxic) @ evidence
    return (
        loss + _SCORE_L2_PENALTY * weights @ weights / 2,
        gradient + _SCORE_L2_PENALTY * weights,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _text_starts(texts: pa.Array) -> np.ndarray:
    """Return each text's character offset in ``Words.data``, which pads it with two spaces."""
    return lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 2) + 1


def _extract_spans(texts: pa.Array, words: Words, flagged: np.ndarray) -> pa.Array:
    """Return the character spans of consecutive flagged tokens in each text."""
    tokens = np.flatnonzero(flagged)
    doc = np.searchsorted(words.offsets, tokens, "right") - 1
    is_span_start = run_start_mask(doc) | run_start_mask(
        tokens - np.arange(len(tokens))
    )
    char_starts = character_starts(words.data)
    text_starts = _text_starts(texts)[doc[is_span_start]]
    spans = struct_array(
        start=np.searchsorted(char_starts, words.starts[tokens[is_span_start]])
        - text_starts,
        end=np.searchsorted(char_starts, words.ends[tokens[np.roll(is_span_start, -1)]])
        - text_starts,
    )
    return list_array(
        spans, np.searchsorted(doc[is_span_start], np.arange(len(texts) + 1))
    )


def _within_spans(texts: pa.Array, words: Words, spans: pa.Array) -> np.ndarray:
    """Return a mask of the tokens that start within a span of their text."""
    doc = pc.list_parent_indices(spans).to_numpy()
    text_starts = _text_starts(texts)
    token_starts = np.searchsorted(character_starts(words.data), words.starts)
    start, end = (bound.fill_null(0).to_numpy() for bound in spans.flatten().flatten())
    first, last = (
        np.searchsorted(
            token_starts,
            text_starts[doc] + np.clip(bound, 0, np.diff(text_starts)[doc]),
        )
        for bound in (start, np.maximum(start, end))
    )
    in_span = np.zeros(len(token_starts), bool)
    in_span[concat_ranges(first, last - first)] = True
    return in_span
