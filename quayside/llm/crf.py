"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class ChainCrf:
    """A CRF that scores a label sequence as the sum of `features @ weights` for each item
    labelled 1 and `transitions[a, b]` for each transition from label a to label b."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray) -> list[bool]:
        """Return the most likely label sequence using Viterbi decoding. Ties resolve to label 1."""
        if len(features) == 0:
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        first_emission, *emissions = (features @ self.weights).tolist()
        score_0 = 0.0
        score_1 = first_emission
        backpointers = []
        for emission in emissions:
            into_0 = (score_0 + trans_00, score_1 + trans_10)
            into_1 = (score_0 + trans_01, score_1 + trans_11)
            best_prev = into_0[1] >= into_0[0], into_1[1] >= into_1[0]
            score_0 = into_0[best_prev[0]]
            score_1 = into_1[best_prev[1]] + emission
            backpointers.append(best_prev)
        labels = [score_1 >= score_0]
        for best_prev in reversed(backpointers):
            labels.append(best_prev[labels[-1]])
        return labels[::-1]

    def expectations(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's marginal probability of label 1 and the expected transition counts.

        Uses the forward-backward algorithm. `features` has shape (positions, sequences, features).
        """
        odds = np.exp(np.clip(features @ self.weights, -200, 200))
        unary = np.stack([np.ones_like(odds), odds], axis=-1)
        pairwise = np.exp(self.transitions)
        forward = unary.copy()
        backward = np.ones_like(unary)
        for step in range(1, len(unary)):
            forward[step] *= _normalize(forward[step - 1]) @ pairwise
            backward[-step - 1] = (
                _normalize(backward[-step] * unary[-step]) @ pairwise.T
            )
        prefix = forward[:-1].reshape(-1, 2)
        suffix = (backward * unary)[1:].reshape(-1, 2)
        normalizer = (prefix @ pairwise * suffix).sum(axis=1, keepdims=True)
        return _normalize(forward * backward)[..., 1], pairwise * (
            (prefix / normalizer).T @ suffix
        )


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / (weights[..., :1] + weights[..., 1:])


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    prior: ChainCrf,
    precision: float,
    n_steps: int = 150,
) -> ChainCrf:
    """Fit a CRF by MAP estimation, using a Gaussian prior with mean `prior` and given `precision`.

    The arrays are indexed by position, then by sequence. Uses the Adam optimizer.
    """

    def build_model(params: np.ndarray) -> ChainCrf:
        return ChainCrf(params[:-4], params[-4:].reshape(2, 2))

    observed_transitions = np.bincount(
        (2 * labels[:-1] + labels[1:]).ravel(), minlength=4
    )
    params = prior_mean = np.concatenate([prior.weights, prior.transitions.ravel()])
    moment_1 = moment_2 = 0.0
    for step in range(1, n_steps + 1):
        marginals, expected_transitions = build_model(params).expectations(features)
        weight_grad = np.tensordot(labels - marginals, features, axes=2)
        grad = np.append(
            weight_grad, observed_transitions - expected_transitions.ravel()
        )
        grad -= precision * (params - prior_mean)
        moment_1 = 0.9 * moment_1 + 0.1 * grad
        moment_2 = 0.999 * moment_2 + 0.001 * grad**2
        scale = np.sqrt(moment_2 / (1 - 0.999**step)) + 1e-8
        params = params + _LEARNING_RATE * moment_1 / (1 - 0.9**step) / scale
    return build_model(params)
