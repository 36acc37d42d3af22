"""A skip-chain conditional random field, with loopy belief propagation for inference.

See Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities in Information
Extraction" (2004). In addition to the linear-chain edges, skip edges connect all mentions of a key
in a document to one hub: the mention whose local context most strongly supports a nonzero label.
Evidence therefore reaches any number of mentions in one iteration. The hub receives a message only
from the strongest other mention, since repetition alone adds no evidence and would otherwise
outweigh any contextual cue.

Skip edges create cycles, so messages on all edges are updated in parallel until the beliefs
converge. All documents in a batch form one graph, with no edges between documents.
"""

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

from vaultmere.llm.arrays import offsets_to_segment_ids, run_bounds

_CONVERGENCE_TOLERANCE = 0.02
# Messages on cycles can oscillate indefinitely. After this many iterations, a skip-edge message is
# replaced only by a stronger one. Evidence still propagates any distance, and the chain itself is
# acyclic, so every text converges.
_FREE_STEPS = 8


class Graph(NamedTuple):
    """A CRF graph: `features` has a column of feature ids per token, `firsts` each text's start.

    `skip_to` lists the later mentions grouped by key, and `skip_from` the matching first mentions.
    """

    features: np.ndarray
    firsts: np.ndarray
    skip_from: np.ndarray
    skip_to: np.ndarray


class Weights(NamedTuple):
    """Log potentials for feature-label pairs, and for label pairs on chain and skip edges."""

    emission: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


class _Beliefs(NamedTuple):
    """Beliefs with one row per label. Endpoint (cavity) beliefs exclude their edge's messages."""

    tokens: np.ndarray
    chain_ends: tuple[np.ndarray, np.ndarray]
    skip_ends: tuple[np.ndarray, np.ndarray]
    skip_edges: tuple[np.ndarray, np.ndarray]


class _Mentions(NamedTuple):
    """Tokens with skip edges grouped by key, with each group's start and each token's key index."""

    tokens: np.ndarray
    starts: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, graph: Graph) -> "_Mentions":
        bounds = run_bounds(graph.skip_from)
        tokens = np.insert(graph.skip_to, bounds[:-1], graph.skip_from[bounds[:-1]])
        offsets = bounds + np.arange(len(bounds))
        return cls(tokens, offsets[:-1], offsets_to_segment_ids(offsets))

    def speakers(self, outside_probs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each mention's message sender and the hubs, given the probabilities of label 0."""
        hubs = self._least(outside_probs)
        masked_probs = outside_probs.copy()
        masked_probs[hubs] = np.inf
        senders = hubs[self.keys]
        senders[hubs] = self._least(masked_probs)
        return senders, hubs

    def _least(self, values: np.ndarray) -> np.ndarray:
        min_indices = np.flatnonzero(
            values == np.minimum.reduceat(values, self.starts)[self.keys]
        )
        return min_indices[np.searchsorted(min_indices, self.starts)]


def compute_marginals(weights: Weights, graph: Graph) -> np.ndarray:
    """Return the marginal probability of each label (row) for each token (column)."""
    return _propagate_beliefs(weights, graph).tokens


def fit(
    graph: Graph,
    labels: np.ndarray,
    shape: tuple[int, int],
    *,
    epochs: int = 50,
    learning_rate: float = 0.5,
    l2_penalty: float = 0.05,
) -> Weights:
    """Fit the weights by maximum likelihood using Adam. `shape` is (n_features, n_labels).

    The gradient is observed minus expected counts, with expectations computed from the beliefs.
    """
    n_labels = shape[1]
    weights = Weights(
        *(np.zeros(size, np.float32) for size in (shape, *[(n_labels,) * 2] * 2))
    )
    one_hot = np.eye(n_labels, dtype=np.float32)[:, labels]
    *observed_counts, _ = _counts(
        weights, graph, _beliefs_from_labels(one_hot, (graph.skip_from, graph.skip_to))
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for epoch in range(1, epochs + 1):
        beliefs = _propagate_beliefs(weights, graph)
        expected_counts = _counts(weights, graph, beliefs)
        # The hubs, and therefore the skip edges, depend on the current weights.
        observed_counts[2:] = [
            _expected_skip_counts(
                weights, _beliefs_from_labels(one_hot, beliefs.skip_edges)
            )
        ]
        for param, m, v, observed, expected in zip(
            weights, first_moments, second_moments, observed_counts, expected_counts
        ):
            gradient = observed - expected - l2_penalty * param
            m += 0.3 * (gradient - m)
            v += 0.3 * (gradient**2 - v)
            param += learning_rate * (1.05 - epoch / epochs) * m / (np.sqrt(v) + 0.05)
    return weights


def _beliefs_from_labels(
    one_hot: np.ndarray, skip_edges: tuple[np.ndarray, np.ndarray]
) -> _Beliefs:
    skip_ends = tuple(one_hot[:, end] for end in skip_edges)
    return _Beliefs(one_hot, (one_hot[:, :-1], one_hot[:, 1:]), skip_ends, skip_edges)


def _propagate_beliefs(weights: Weights, graph: Graph) -> _Beliefs:
    scores = sum(weights.emission.take(row, axis=0) for row in graph.features)
    scores = np.ascontiguousarray(scores.T)
    unary = np.exp(np.maximum(scores - scores.max(axis=0), -30))
    chain = np.exp(weights.chain)
    skip = np.exp(weights.skip)
    mentions = _Mentions.of(graph)
    text_starts = graph.firsts
    text_lengths = np.diff(text_starts, append=unary.shape[1])

    from_left = np.ones_like(unary)
    from_right = np.ones_like(unary)
    from_skip = np.ones((len(skip), len(mentions.tokens)), unary.dtype)
    received_outside_probs = np.ones_like(from_skip[0])
    beliefs = _normalize(unary)
    # Freeze each text's beliefs once they converge, so they do not depend on the rest of the batch.
    marginals = beliefs.copy()
    is_active = np.ones(len(text_starts), bool)
    for step in count():
        chain_ends = (beliefs / from_right)[:, :-1], (beliefs / from_left)[:, 1:]
        from_left[:, 1:], from_right[:, :-1] = _compute_messages(chain, *chain_ends)
        from_left[:, text_starts] = from_right[:, text_starts - 1] = 1
        updated = unary * from_left * from_right
        local_beliefs = _normalize(updated.take(mentions.tokens, axis=1))
        senders, hubs = mentions.speakers(local_beliefs[0])
        sender_beliefs = local_beliefs.take(senders, axis=1)
        messages = np.where(
            senders < np.arange(len(senders)),
            *_compute_messages(skip, sender_beliefs, sender_beliefs),
        )
        should_update = (step < _FREE_STEPS) | (
            sender_beliefs[0] < received_outside_probs - _CONVERGENCE_TOLERANCE
        )
        np.copyto(from_skip, messages, where=should_update)
        np.copyto(received_outside_probs, sender_beliefs[0], where=should_update)
        updated[:, mentions.tokens] = local_beliefs * from_skip
        updated = _normalize(updated)
        np.copyto(marginals, updated, where=np.repeat(is_active, text_lengths))
        is_active &= (
            np.maximum.reduceat(np.abs(updated - beliefs).max(axis=0), text_starts)
            > _CONVERGENCE_TOLERANCE
        )
        beliefs = updated
        if not is_active.any():
            break
    spokes = np.delete(np.arange(len(senders)), hubs)
    skip_edges = mentions.tokens[senders[spokes]], mentions.tokens[spokes]
    return _Beliefs(
        marginals,
        chain_ends,
        (sender_beliefs[:, spokes], local_beliefs[:, spokes]),
        skip_edges,
    )


def _compute_messages(
    potential: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return _normalize(potential.T @ left), _normalize(potential @ right)


def _normalize(values: np.ndarray) -> np.ndarray:
    return values * (1 / values.sum(axis=0))


def _counts(weights: Weights, graph: Graph, beliefs: _Beliefs) -> Sequence[np.ndarray]:
    """Compute the expected emission, chain and skip counts under the given beliefs."""
    features = graph.features.ravel()
    n_templates = len(graph.features)
    emission = [
        np.bincount(features, np.tile(row, n_templates), len(weights.emission))
        for row in beliefs.tokens
    ]
    is_edge = np.ones(beliefs.tokens.shape[1], bool)
    is_edge[graph.firsts] = False
    chain = _expected_pair_counts(
        weights.chain, *(end[:, is_edge[1:]] for end in beliefs.chain_ends)
    )
    return np.transpose(emission), chain, _expected_skip_counts(weights, beliefs)


def _expected_skip_counts(weights: Weights, beliefs: _Beliefs) -> np.ndarray:
    skip = _expected_pair_counts(weights.skip, *beliefs.skip_ends)
    # Skip edges are symmetric and only penalize label disagreement. Rewarding agreement would let
    # a word be tagged as a name through repetition alone.
    return (skip + skip.T) * (1 - np.eye(len(skip)))


def _expected_pair_counts(
    log_potential: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    potential = np.exp(log_potential)
    return potential * (left / (left * (potential @ right)).sum(axis=0) @ right.T)
