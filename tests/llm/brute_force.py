"""Brute-force Python reference implementations of the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return [word.encode().lower().decode() for word in words(text)]


def shingles(text, width=5):
    tokens = lower_words(text)
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width, 0) + 1)
    } - {()}


def connected_components(ids, edges):
    """Map each id to the minimum id in its connected component and its own degree."""
    parent, degree = {i: i for i in ids}, Counter()

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        degree.update((a, b))
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {i: (find_root(i), degree[i]) for i in ids}


def jaccard_components(texts, threshold=Fraction(4, 5), width=5):
    """Return (id, shingle count, component, degree) rows by comparing all pairs that share a shingle."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n * threshold.denominator
        >= threshold.numerator * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), *group)
        for doc_id, group in connected_components(shingle_sets, edges).items()
    ]


def embedding_components(points, threshold=0.9):
    """Return (id, degree, component, kept) for each row of an embedding matrix."""
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    edges = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)).tolist()
    components = connected_components(range(len(points)), edges)
    return [(i, degree, root, i == root) for i, (root, degree) in components.items()]


def base_statistics(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def source_targets(sizes, weights, volume, max_epochs):
    """Compute per-source targets, iteratively capping at ``max_epochs`` and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = volume * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if targets[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


class NgramCounts:
    """N-gram counts for a corpus. ``None`` is both the start padding and the end-of-text token."""

    def __init__(self, texts, order):
        self.order = order
        self.ngrams = Counter()
        self.contexts = Counter()
        for text in texts:
            for ngrams in self.events(text):
                self.ngrams.update(ngrams)
                self.contexts.update(ngram[:-1] for ngram in ngrams)
        self.tokens = self.contexts[()]
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.ngrams)

    def events(self, text):
        """Yield the n-grams of every order ending at each token."""
        tokens = [None] * (self.order - 1) + lower_words(text) + [None]
        for end in range(self.order, len(tokens) + 1):
            yield [tuple(tokens[end - n : end]) for n in range(1, self.order + 1)]

    def estimates(self, text):
        """Yield each token's frequency bucket and probability estimates, from uniform to highest order."""
        for ngrams in self.events(text):
            context_counts = [n for ngram in ngrams if (n := self.contexts[ngram[:-1]])]
            bucket = 64 * len(context_counts) + (
                context_counts[-1].bit_length() if len(context_counts) > 1 else 0
            )
            probabilities = [
                self.ngrams[ngram] / max(self.contexts[ngram[:-1]], 1)
                for ngram in ngrams
            ]
            yield bucket, [1 / (self.vocabulary + 1), *probabilities]

    def score(self, text, weights):
        return sum(
            math.log10(weights[bucket] @ p) for bucket, p in self.estimates(text)
        )

    def base(self, text):
        """Return the total, in-vocabulary and training token counts, and the add-0.1 unigram score."""
        counts = [self.ngrams[ngrams[0]] for ngrams in self.events(text)]
        total = self.tokens + 0.1 * (self.vocabulary + 1)
        score = sum(math.log10((count + 0.1) / total) for count in counts)
        return len(counts), sum(count > 0 for count in counts), self.tokens, score
