"""A linear-chain conditional random field (Lafferty et al., 2001), trained and decoded in numpy.

A batch of texts is packed into one token sequence, with ``CONTEXT_RADIUS`` padding tokens around each text.
Each token is represented by its *form*, a row index into a table of feature ids; form 0 is padding.
Label 0 is the background label, which padding always has. A token's emission score for a label is the sum
of the feature weights of all tokens within ``CONTEXT_RADIUS``.
"""

from typing import NamedTuple

import numpy as np

from gaugefold.llm.optimisers import lbfgs
from gaugefold.llm.texts import offsets_to_segment_ids

CONTEXT_RADIUS = 2
_CONTEXT_OFFSETS = range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)

# Ids for features unseen in training (zero weight), the padding feature, and the first regular feature.
UNSEEN_FEATURE, _GAP_FEATURE, FIRST_FEATURE = range(3)


class Chain(NamedTuple):
    """A padded sequence of ``forms``, the ``features`` of each form, and the non-padding positions (``places``)."""

    forms: np.ndarray
    features: np.ndarray
    places: np.ndarray

    @classmethod
    def of(
        cls, token_forms: np.ndarray, features: np.ndarray, offsets: np.ndarray
    ) -> "Chain":
        """Build a chain from the tokens of several texts, each token given as a row index into ``features``."""
        positions = np.arange(len(token_forms)) + CONTEXT_RADIUS * (
            offsets_to_segment_ids(offsets) + 1
        )
        forms = np.zeros(len(token_forms) + CONTEXT_RADIUS * len(offsets), np.int64)
        forms[positions] = token_forms + 1
        return cls(
            forms,
            np.pad(features, ((1, 0), (0, 0)), constant_values=_GAP_FEATURE),
            positions,
        )


class Field(NamedTuple):
    """CRF weights: emissions indexed by (context offset, feature, label), transitions by (label, next label)."""

    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        chain: Chain,
        labels: np.ndarray,
        num_labels: int,
        steps: int = 80,
        l2_penalty: float = 0.1,
    ) -> "Field":
        """Fit the weights by maximising the L2-regularised log-likelihood of the token ``labels``."""
        shape = len(_CONTEXT_OFFSETS), int(chain.features.max()) + 1, num_labels
        targets = np.zeros(len(chain.forms), np.int64)
        targets[chain.places] = labels

        def unpack_weights(weights: np.ndarray) -> Field:
            transitions, emissions = np.split(weights, [num_labels**2])
            return cls(
                emissions.reshape(shape), transitions.reshape(num_labels, num_labels)
            )

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            loss, grads = unpack_weights(weights).loss(chain, targets)
            flat_grad = np.concatenate([grads.transitions, grads.emissions], axis=None)
            return (
                loss + l2_penalty * weights @ weights / 2,
                flat_grad + l2_penalty * weights,
            )

        return unpack_weights(
            lbfgs(objective, np.zeros(num_labels**2 + np.prod(shape)), steps).astype(
                np.float32
            )
        )

    def scores(self, chain: Chain) -> np.ndarray:
        """Return the emission score of each label at each position in the chain."""
        scores = np.zeros(
            (len(chain.forms), len(self.transitions)), self.emissions.dtype
        )
        for offset, weights in zip(_CONTEXT_OFFSETS, self.emissions):
            scores += (
                weights[chain.features]
                .sum(axis=1)
                .take(np.roll(chain.forms, -offset), axis=0)
            )
        return scores

    def decode(self, chain: Chain) -> np.ndarray:
        """Return the most likely label sequence for the non-padding tokens using Viterbi decoding.

        Where the background label leads by more than any two transitions could offset, an optimal path
        passes through it. The spans between such tokens are independent and are decoded as a batch.
        """
        scores = self.scores(chain)
        transitions = self.transitions
        max_gains = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[:1]
        ).max(axis=1)
        is_ambiguous = np.zeros(len(scores), bool)
        for label in range(1, len(transitions)):
            is_ambiguous |= scores[:, label] + max_gains[label] > scores[:, 0]
        timesteps = _get_timestep_indices(is_ambiguous & (chain.forms > 0))
        best_scores = None
        for positions in timesteps:
            incoming = (
                transitions[0]
                if best_scores is None
                else (
                    best_scores[: len(positions)].T[:, :, None] + transitions[:, None]
                ).max(axis=0)
            )
            scores[positions] = best_scores = scores[positions] + incoming
        labels = np.zeros(len(scores), np.int64)
        for positions in reversed(timesteps):
            labels[positions] = (
                scores[positions] + transitions.T[labels[positions + 1]]
            ).argmax(axis=1)
        return labels[chain.places]

    def loss(self, chain: Chain, targets: np.ndarray) -> tuple[float, "Field"]:
        """Return the negative log-likelihood and its gradient (forward-backward expected minus observed counts)."""
        scores = self.scores(chain)
        exp_transitions = np.exp(self.transitions)
        scores -= scores.max(axis=1, keepdims=True)
        likelihoods = np.exp(scores)
        one_hot = np.eye(len(exp_transitions))[targets]
        forward = one_hot.copy()
        backward = one_hot.copy()
        timesteps = _get_timestep_indices(chain.forms > 0)
        for positions in timesteps:
            forward[positions] = _normalise_rows(
                forward[positions - 1] @ exp_transitions * likelihoods[positions]
            )
        for positions in reversed(timesteps):
            backward[positions] = _normalise_rows(
                backward[positions + 1] @ exp_transitions.T * likelihoods[positions]
            )
        incoming = forward[:-1] @ exp_transitions
        is_token = chain.forms[1:, None] > 0
        log_partition = np.log(
            (incoming * np.where(is_token, likelihoods[1:], one_hot[1:])).sum(axis=1)
        ).sum()
        target_score = (
            scores[chain.places, targets[chain.places]].sum()
            + self.transitions[targets[:-1], targets[1:]].sum()
        )

        joint = incoming * backward[1:]
        normalisers = joint.sum(axis=1, keepdims=True)
        grad_transitions = (forward[:-1] / normalisers).T @ backward[
            1:
        ] * exp_transitions - one_hot[:-1].T @ one_hot[1:]
        errors = (joint / normalisers - one_hot[1:]).T
        grad_emissions = np.zeros_like(self.emissions)
        for offset, grad in zip(_CONTEXT_OFFSETS, grad_emissions):
            forms = np.roll(chain.forms, -offset)[1:]
            form_errors = np.stack(
                [np.bincount(forms, error, len(chain.features)) for error in errors],
                axis=1,
            )
            np.add.at(grad, chain.features, form_errors[:, None])
        return log_partition - target_score, Field(grad_emissions, grad_transitions)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)


def _get_timestep_indices(mask: np.ndarray) -> list[np.ndarray]:
    """For each timestep t, return the index of the t-th element of every run of true values, longest run first."""
    starts, ends = (
        np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    order = np.argsort(starts - ends, kind="stable")
    starts, lengths = starts[order], (ends - starts)[order]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    return [starts[:count] + step for step, count in enumerate(active_counts)]
