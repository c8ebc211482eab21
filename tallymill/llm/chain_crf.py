"""A binary linear-chain conditional random field (CRF), vectorised over a batch of sequences.

Sequences are concatenated, and ``is_first`` marks the first item of each. An item's emission score
for label 1 is linear in the features of the current, previous and next items.
"""

from typing import NamedTuple

import numpy as np

from tallymill.llm.fitting import minimise

# Clip log-potentials to this magnitude to avoid overflow. Probabilities saturate well before it.
_MAX_EVIDENCE = 100.0


class ChainModel(NamedTuple):
    """Parameters of a linear-chain CRF.

    ``weights`` has one column each for the current, previous and next item's features.
    ``transitions`` has one row per source state: label 0, label 1 and start of sequence.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its full sequence."""
        pair_marginals, _ = forward_backward(
            self.log_potentials(features, is_first), is_first
        )
        return pair_marginals[:, 1].sum(axis=0).clip(0, 1)

    def log_potentials(self, features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return log-potentials indexed by [previous label, label, item]."""
        current_scores, prev_scores, next_scores = (features @ self.weights).T
        emissions = (
            current_scores + _lag(prev_scores, is_first) + _lead(next_scores, is_first)
        )
        scores = np.where(
            is_first, self.transitions[2, :, None], self.transitions[:2, :, None]
        )
        scores[:, 1] += emissions
        return scores.clip(-_MAX_EVIDENCE, _MAX_EVIDENCE)


def forward_backward(
    log_potentials: np.ndarray, is_first: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the pairwise marginals and the log normaliser summed over all sequences.

    Marginals are indexed by [previous label, label, item].
    """
    potentials = np.exp(log_potentials)
    is_last = np.roll(is_first, -1)
    forward = _prefix_products(potentials, is_first).sum(axis=0)
    prev_forward = np.where(is_first, 0.5, np.roll(forward, 1, axis=1))
    next_potentials = np.where(is_last, 1.0, np.roll(potentials, -1, axis=2)).transpose(
        1, 0, 2
    )
    backward = _prefix_products(next_potentials[..., ::-1], is_last[::-1]).sum(axis=0)[
        :, ::-1
    ]
    forward_scores = prev_forward[:, None] * potentials
    pair_scores = forward_scores * backward
    return (
        pair_scores / pair_scores.sum(axis=(0, 1)),
        np.log(forward_scores.sum(axis=(0, 1))).sum(),
    )


def fit_chain_model(
    features: np.ndarray,
    is_first: np.ndarray,
    labels: np.ndarray,
    ridge: float,
    iterations: int,
) -> ChainModel:
    """Fit the CRF by maximising the conditional log-likelihood with an L2 (ridge) penalty."""
    observed = np.zeros((2, 2, len(labels)))
    observed[np.roll(labels, 1), labels, np.arange(len(labels))] = 1

    def unpack(params: np.ndarray) -> ChainModel:
        return ChainModel(params[6:].reshape(-1, 3), params[:6].reshape(3, 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = unpack(params).log_potentials(features, is_first)
        expected, log_normaliser = forward_backward(scores, is_first)
        d_scores = expected - observed
        d_emission = d_scores[:, 1].sum(axis=0)
        d_context = np.column_stack(
            [d_emission, _lead(d_emission, is_first), _lag(d_emission, is_first)]
        )
        grads = [
            d_scores @ ~is_first,
            (d_scores @ is_first).sum(axis=0),
            features.T @ d_context,
        ]
        loss = log_normaliser - (scores * observed).sum() + ridge * params @ params / 2
        return loss, np.concatenate([grad.ravel() for grad in grads]) + ridge * params

    return unpack(minimise(objective, np.zeros(6 + 3 * features.shape[1]), iterations))


def _prefix_products(matrices: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Compute cumulative products of 2 x 2 matrices per sequence, each normalised to sum to 1.

    Uses a stride-doubling scan, so a sequence of a million items takes twenty vectorised steps.
    """
    indices = np.arange(len(is_first))
    positions = indices - np.maximum.accumulate(np.where(is_first, indices, 0))
    products = matrices / matrices.sum(axis=(0, 1))
    stride = 1
    while len(indices := indices[positions[indices] >= stride]):
        left = products.take(indices - stride, axis=2)
        right = products.take(indices, axis=2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[..., indices] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return products


def _lag(values: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    return np.where(is_first, 0.0, np.roll(values, 1))


def _lead(values: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    return np.roll(np.where(is_first, 0.0, values), -1)
