"""A linear-chain conditional random field (CRF) with binary tags (Lafferty et al., 2001).

The tags before and after a sequence are fixed as negative. Any transition matrix then reduces to a
single *coupling* weight between adjacent positive tokens. A tag sequence's score is the sum of its
positive tokens' feature weights plus one coupling per adjacent positive pair. Sequences are
concatenated in flat arrays, and ``is_first`` marks the first token of each.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

_CONVERGENCE_TOLERANCE = 1e-11
_MAX_SCORE = 40
_LBFGS_HISTORY_SIZE = 8


def marginals(scores: np.ndarray, coupling: float, is_first: np.ndarray) -> np.ndarray:
    """Return each token's probability of being positive, given per-token feature weight sums."""
    return _forward_backward(scores, coupling, is_first)[0]


def fit_chain_crf(
    features: np.ndarray,
    tokens: np.ndarray,
    tags: np.ndarray,
    is_first: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and coupling by maximum likelihood with L2 regularization.

    Each token indexes a row of ``features``, which holds that word's feature indices, with -1 for
    features that have no weight.
    """
    n_features = features.max(initial=-1) + 1
    word_idx, slot_idx = np.nonzero(features >= 0)
    observed_pairs = np.count_nonzero(tags & np.roll(tags, 1) & ~is_first)

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        word_sums = np.bincount(tokens, values, len(features))
        return np.bincount(
            features[word_idx, slot_idx], word_sums[word_idx], n_features
        )

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores = np.bincount(
            word_idx, weights[features[word_idx, slot_idx]], len(features)
        )[tokens]
        coupling = weights[-1]
        probs, expected_pairs, log_partition = _forward_backward(
            scores, coupling, is_first
        )
        loss = (
            log_partition
            - _clip_scores(scores[tags]).sum()
            - _clip_scores(coupling) * observed_pairs
        )
        gradient = np.append(
            sum_by_feature(probs - tags), expected_pairs - observed_pairs
        )
        return (
            loss + l2_penalty * weights @ weights / 2,
            gradient + l2_penalty * weights,
        )

    curvature = (
        np.append(sum_by_feature(np.where(tags, 0.05, 0.002)), 0.05 * tags.sum())
        + l2_penalty
    )
    weights = minimise(compute_loss_and_gradient, 1 / curvature)
    return weights[:-1], float(weights[-1])


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    scale: np.ndarray,
    gain: float = 1e-4,
) -> np.ndarray:
    """Minimize a convex loss with L-BFGS from zero, until relative improvement is at most ``gain``.

    ``scale`` is a diagonal preconditioner (estimated inverse curvature) used only to speed up
    convergence.
    """
    params = np.zeros(len(scale))
    loss, gradient = loss_fn(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        step = -_newton_direction(gradient, scale, history)
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        params = params + step
        if loss - trial[0] <= gain * abs(loss):
            return params
        if step @ (grad_delta := trial[1] - gradient) > 0:
            history.append((step, grad_delta))
        loss, gradient = trial


def _newton_direction(
    gradient: np.ndarray, scale: np.ndarray, history: deque
) -> np.ndarray:
    if not history:
        return scale * gradient / max(np.abs(scale * gradient).max(), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= scale * (step @ grad_delta) / (grad_delta @ (scale * grad_delta))
    for step, grad_delta in history:
        direction += step * (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        )
    return direction


def _forward_backward(
    scores: np.ndarray, coupling: float, is_first: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return token marginals, expected adjacent positive pairs and the log partition function."""
    odds = np.exp(_clip_scores(scores))
    coupling_factor = np.exp(_clip_scores(coupling))
    forward = _forward_messages(odds, coupling_factor, is_first)
    backward = _forward_messages(
        odds[::-1], coupling_factor, np.roll(is_first, -1)[::-1]
    )[::-1]
    forward_odds = odds * forward
    probs = forward_odds * backward / (1 + forward_odds * backward)
    prev_odds = np.roll(forward_odds, 1) * coupling_factor * ~is_first
    return (
        probs,
        np.sum(probs * prev_odds / (1 + prev_odds)),
        np.log1p(forward_odds).sum(),
    )


def _forward_messages(
    odds: np.ndarray, coupling_factor: float, is_first: np.ndarray
) -> np.ndarray:
    """Compute the factor by which preceding tokens scale each token's odds of being positive.

    The recurrence is vectorized over all tokens, then repeated for those whose predecessor changed.
    Its fixed point equals the standard left-to-right forward pass. A token's influence decays
    quickly, so it converges in a few iterations regardless of sequence length.
    """

    def compute_message(prev_odds: np.ndarray) -> np.ndarray:
        return (1 + coupling_factor * prev_odds) / (1 + prev_odds)

    messages = np.where(is_first, 1, compute_message(np.roll(odds, 1)))
    has_predecessor = np.append(~is_first, False)
    stale_idx = np.flatnonzero(has_predecessor)
    while len(stale_idx):
        new_messages = compute_message(odds[stale_idx - 1] * messages[stale_idx - 1])
        changed = (
            np.abs(new_messages - messages[stale_idx])
            > _CONVERGENCE_TOLERANCE * new_messages
        )
        messages[stale_idx] = new_messages
        stale_idx = stale_idx[changed] + 1
        stale_idx = stale_idx[has_predecessor[stale_idx]]
    return messages


def _clip_scores(scores: np.ndarray | float) -> np.ndarray:
    return np.clip(scores, -10 * _MAX_SCORE, _MAX_SCORE)
