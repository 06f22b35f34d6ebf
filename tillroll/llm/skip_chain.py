"""A skip-chain conditional random field (Sutton and McCallum, 2004).

Chain edges connect adjacent tokens, and skip edges connect mentions of the same word at any
distance. All skip edges share one potential table, which propagates labels from mentions with
informative context to those without. The graph has cycles, so inference uses loopy belief
propagation. The graphs of many documents are processed in one batch, independently of each
other.
"""

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

# A node resends its messages only if an incoming log message changes by more than this.
TOLERANCE = 0.02
# Loopy belief propagation may not converge. Also limits how many mentions evidence can cross.
MAX_SWEEPS = 60
# Rarer features get no weight, so the model learns contexts instead of memorising training words.
MIN_FEATURE_COUNT = 8

_DISALLOWED_LOGIT = np.float32(-1e4)


class Graph(NamedTuple):
    """Nodes with their hashed ``features``, feature ``values`` and ``allowed`` label mask.

    ``successors`` has one row for chain edges and one for skip edges. Each entry is the target of
    that node's outgoing edge, or -1 if it has none. Targets are unique within a row.
    """

    features: np.ndarray
    values: np.ndarray
    allowed: np.ndarray
    successors: np.ndarray

    def edges(self, edge_type: int) -> tuple[np.ndarray, np.ndarray]:
        sources = np.flatnonzero(self.successors[edge_type] >= 0)
        return sources, self.successors[edge_type, sources]


@dataclass(frozen=True)
class SkipChainCrf:
    """CRF log potentials: ``unary`` by feature and label, ``pairwise`` by edge type and label pair.

    ``unary`` has a row for each of the sorted ``features``, plus a final zero row for unknown ones.
    """

    features: np.ndarray
    unary: np.ndarray
    pairwise: np.ndarray

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label at each node."""
        return _softmax(self._propagate(self._numbered(graph))[0])

    def _numbered(self, graph: Graph) -> Graph:
        """Return the graph with feature hashes replaced by row indices into ``unary``."""
        feature_idx = np.searchsorted(self.features, graph.features)
        feature_idx[
            np.append(self.features, np.uint64(0))[feature_idx] != graph.features
        ] = len(self.features)
        return graph._replace(features=feature_idx)

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Return log beliefs and the incoming forward and backward messages per edge type."""
        beliefs = _DISALLOWED_LOGIT * ~graph.allowed
        for features, values in zip(graph.features, graph.values):
            beliefs += self.unary.take(features, axis=0) * values[:, None]
        incoming = np.zeros((2, 2, *beliefs.shape), np.float32)
        schedule = []
        for edge_type, potentials in enumerate(np.exp(self.pairwise)):
            sources, targets = graph.edges(edge_type)
            predecessors = np.full(len(beliefs), -1)
            predecessors[targets] = sources
            schedule.append(
                (graph.successors[edge_type], potentials, *incoming[edge_type])
            )
            schedule.append((predecessors, potentials.T, *incoming[edge_type, ::-1]))

        active = np.arange(len(beliefs))
        for _ in range(MAX_SWEEPS):
            needs_update = np.zeros(len(beliefs), bool)
            for neighbours, potentials, sent_messages, reverse_messages in schedule:
                senders = active[neighbours[active] >= 0]
                receivers = neighbours[senders]
                cavities = _softmax(
                    beliefs.take(senders, 0) - reverse_messages.take(senders, 0)
                )
                messages = np.log(cavities @ potentials)
                delta = messages - sent_messages.take(receivers, 0)
                sent_messages[receivers] = messages
                beliefs[receivers] = beliefs.take(receivers, 0) + delta
                needs_update[receivers[_row_maxima(np.abs(delta)) > TOLERANCE]] = True
            active = np.flatnonzero(needs_update)
            if not len(active):
                break
        return beliefs, incoming

    def _gradients(self, graph: Graph, labels: np.ndarray) -> list[np.ndarray]:
        """Return the negative log-likelihood gradients: expected minus observed counts."""
        beliefs, incoming = self._propagate(graph)
        errors = _softmax(beliefs)
        errors[np.arange(len(labels)), labels] -= 1
        weighted_errors = np.tile(errors.T, len(graph.features)) * graph.values.ravel()
        unary = [
            np.bincount(graph.features.ravel(), row, len(self.unary))
            for row in weighted_errors
        ]

        pairwise = np.exp(self.pairwise)
        for edge_type, counts in enumerate(pairwise):
            sources, targets = graph.edges(edge_type)
            left = _softmax(beliefs[sources] - incoming[edge_type, 1, sources])
            right = _softmax(beliefs[targets] - incoming[edge_type, 0, targets])
            counts *= (
                left / (left @ counts * right).sum(axis=1, keepdims=True)
            ).T @ right
            np.subtract.at(counts, (labels[sources], labels[targets]), 1)
        return [np.stack(unary, axis=1), pairwise]


def fit(
    graph: Graph,
    labels: np.ndarray,
    epochs: int,
    learning_rate: float,
    l1_penalty: float,
) -> SkipChainCrf:
    """Fit the CRF by maximum likelihood, using full-batch Adam with learning rate decay.

    L1 regularisation keeps the weights of spurious context features at zero.
    """
    unique_features, counts = np.unique(graph.features, return_counts=True)
    features = unique_features[counts >= MIN_FEATURE_COUNT]
    num_labels = graph.allowed.shape[1]
    shapes = (len(features) + 1, num_labels), (2, num_labels, num_labels)
    weights = [np.zeros(shape, np.float32) for shape in shapes]
    moments = [np.zeros((2, *shape)) for shape in shapes]
    model = SkipChainCrf(features, *weights)
    graph = model._numbered(graph)
    for epoch in range(1, epochs + 1):
        epoch_lr = (
            learning_rate
            * (1 - epoch / (epochs + 1))
            * np.sqrt(1 - 0.99**epoch)
            / (1 - 0.9**epoch)
        )
        for param, gradient, (mean, mean_square) in zip(
            weights, model._gradients(graph, labels), moments
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.01 * (gradient**2 - mean_square)
            step_size = epoch_lr / (np.sqrt(mean_square) + 1)
            param -= step_size * mean
            param -= np.clip(param, -step_size * l1_penalty, step_size * l1_penalty)
        model.unary[-1] = 0
        # Zero the diagonal: rewarding agreement would label any word that recurs often enough.
        model.pairwise[:, range(num_labels), range(num_labels)] = 0
    return model


def _row_maxima(values: np.ndarray) -> np.ndarray:
    """Return each row's maximum. Much faster than ``max(axis=1)`` when there are few columns."""
    return reduce(np.maximum, values.T)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(np.maximum(logits - _row_maxima(logits)[:, None], -60))
    return weights / reduce(np.add, weights.T)[:, None]
