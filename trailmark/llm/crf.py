"""A binary linear-chain conditional random field (CRF) with maximum-likelihood training and Viterbi decoding.

Each item in a chain has binary features, whose weights sum to the emission score of label 1, and a
transition type, which selects the transition matrix applied between the previous item and this one.
"""

from collections.abc import Sequence

import numpy as np

from trailmark.llm.arrays import sizes_to_offsets, segment_indices, segment_sums
from trailmark.llm.numerics import minimize


def viterbi(
    emissions: Sequence[float], transitions: Sequence[Sequence[Sequence[float]]]
) -> list[bool]:
    """Return the highest-scoring label sequence for one chain.

    ``transitions[i][a][b]`` is the weight of moving from label ``a`` to ``b`` at item ``i``. The initial label is 0.
    """
    score_0, score_1, backpointers = 0.0, -np.inf, []
    for emission, ((w00, w01), (w10, w11)) in zip(emissions, transitions):
        backpointers.append(
            (score_1 + w10 > score_0 + w00, score_1 + w11 > score_0 + w01)
        )
        score_0, score_1 = (
            max(score_0 + w00, score_1 + w10),
            max(score_0 + w01, score_1 + w11) + emission,
        )
    labels = [score_1 > score_0]
    for backpointer in reversed(backpointers):
        labels.append(backpointer[labels[-1]])
    return labels[-2::-1]


def compute_pairwise_marginals(
    scores: np.ndarray, lengths: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the log partition function summed over all chains, and each item's pairwise label marginals.

    ``scores[i, a, b]`` is the score of label ``b`` at item ``i`` following label ``a``. The chains are
    concatenated, and the forward-backward algorithm is vectorized across them.
    """
    starts = sizes_to_offsets(lengths)[:-1]
    steps = range(lengths.max(initial=0))
    forward = np.tile([0.0, -np.inf], (len(scores), 1))
    backward = np.zeros((len(scores), 2))
    for step in steps[1:]:
        idx = starts[lengths > step] + step
        forward[idx] = np.logaddexp.reduce(
            forward[idx - 1, :, None] + scores[idx - 1], axis=1
        )
    for step in reversed(steps[1:]):
        idx = starts[lengths > step] + step
        backward[idx - 1] = np.logaddexp.reduce(
            scores[idx] + backward[idx, None, :], axis=2
        )
    path_scores = forward[:, :, None] + scores + backward[:, None, :]
    log_partitions = np.logaddexp.reduce(path_scores[starts].reshape(-1, 4), axis=1)
    return log_partitions.sum(), np.exp(
        path_scores - np.repeat(log_partitions, lengths)[:, None, None]
    )


def fit_crf(
    features: np.ndarray,
    feature_counts: np.ndarray,
    transition_types: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and one transition matrix per transition type by L2-regularized maximum likelihood.

    ``features`` holds the concatenated feature IDs of all items, and ``feature_counts`` the number of
    features per item. ``lengths`` holds the chain lengths, which must all be positive.
    """
    n_features = features.max(initial=-1) + 1
    n_transition_types = transition_types.max(initial=-1) + 1
    item_idx = segment_indices(feature_counts)[0]
    feature_offsets = sizes_to_offsets(feature_counts)
    prev_labels = np.where(segment_indices(lengths)[1] > 0, np.roll(labels, 1), 0)
    observed = np.zeros((len(labels), 2, 2))
    observed[np.arange(len(labels)), prev_labels, labels] = 1
    type_one_hot = (transition_types == np.arange(n_transition_types)[:, None]).astype(
        float
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores = weights[n_features:].reshape(-1, 2, 2)[transition_types]
        scores[:, :, 1] += segment_sums(weights[features], feature_offsets)[:, None]
        log_partition, expected = compute_pairwise_marginals(scores, lengths)
        residuals = expected - observed
        feature_gradient = np.bincount(
            features, residuals[:, :, 1].sum(axis=1)[item_idx], n_features
        )
        gradient = np.concatenate(
            [feature_gradient, (type_one_hot @ residuals.reshape(-1, 4)).ravel()]
        )
        loss = log_partition - (scores * observed).sum()
        return (
            loss + l2_penalty * (weights @ weights) / 2,
            gradient + l2_penalty * weights,
        )

    weights = minimize(
        objective, n_features + 4 * n_transition_types, max_steps=120, tolerance=1e-5
    )
    return weights[:n_features], weights[n_features:].reshape(-1, 2, 2)
