"""Conditional random field (CRF) inference and training using loopy belief propagation."""

from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-3
_UNDAMPED_SWEEPS = 20
_MAX_SWEEPS = 500
# Rarer features are dropped: they would overfit the examples and leave no training signal for the edge weights.
_MIN_FEATURE_COUNT = 12


@dataclass(frozen=True)
class Graph:
    """64-bit feature keys of shape (templates, nodes), and the ``(from, to)`` node arrays of each edge type.

    Within an edge type, a node has at most one outgoing and one incoming edge.
    """

    features: np.ndarray
    edges: list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class CRFModel:
    """Log-potentials: a (labels, sorted ``features``) node matrix, and a (labels, labels) matrix per edge type.

    Features are looked up by their full key, because with feature hashing a collision would occasionally
    give an uninformative context the weight of a predictive one.
    """

    features: np.ndarray
    node_weights: np.ndarray
    edge_weights: np.ndarray

    def columns(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key in ``features``, or ``len(features)`` for unknown keys."""
        indices = np.searchsorted(self.features, keys)
        return np.where(
            self.features.take(indices, mode="clip") == keys,
            indices,
            len(self.features),
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    values = np.exp(logits - logits.max(axis=0))
    return values / values.sum(axis=0)


def _propagate_beliefs(
    model: CRFModel, graph: Graph, columns: np.ndarray
) -> tuple[np.ndarray, list[list[np.ndarray]]]:
    """Pass sum-product messages both ways along every edge until convergence; return log-beliefs and messages.

    Messages are damped if convergence is slow. If they still oscillate, the last beliefs are returned.
    """
    weights = np.pad(model.node_weights, ((0, 0), (0, 1)))
    beliefs = sum(weights.take(indices, axis=1) for indices in columns)
    messages = [
        [np.zeros((len(beliefs), len(nodes)), beliefs.dtype) for nodes in edge]
        for edge in graph.edges
    ]
    for sweep in range(_MAX_SWEEPS):
        max_delta = 0.0
        step_size = 1.0 if sweep < _UNDAMPED_SWEEPS else 0.5
        for endpoints, incoming, potential in zip(
            graph.edges, messages, np.exp(model.edge_weights)
        ):
            for sender, receiver, factor in ((0, 1, potential.T), (1, 0, potential)):
                message = np.log(
                    factor
                    @ _softmax(
                        beliefs.take(endpoints[sender], axis=1) - incoming[sender]
                    )
                )
                delta = step_size * (message - message[0] - incoming[receiver])
                incoming[receiver] += delta
                beliefs[:, endpoints[receiver]] += delta
                max_delta = max(max_delta, np.abs(delta).max(initial=0))
        if max_delta < _TOLERANCE:
            break
    return beliefs, messages


def marginals(model: CRFModel, graph: Graph) -> np.ndarray:
    """Return marginal probabilities of shape (labels, nodes): exact on trees, approximate on graphs with cycles."""
    return _softmax(_propagate_beliefs(model, graph, model.columns(graph.features))[0])


def _gradient(
    model: CRFModel, graph: Graph, columns: np.ndarray, one_hot: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return node and edge gradients: expected feature counts under the beliefs, minus observed counts."""
    beliefs, messages = _propagate_beliefs(model, graph, columns)
    errors = _softmax(beliefs) - one_hot
    size = len(model.features)
    node_grads = [
        np.bincount(columns.reshape(-1), np.tile(error, len(columns)), size)[:size]
        for error in errors
    ]
    edge_grads = []
    for (a, b), (msg_to_a, msg_to_b), potential in zip(
        graph.edges, messages, np.exp(model.edge_weights)
    ):
        left = _softmax(beliefs[:, a] - msg_to_a)
        right = _softmax(beliefs[:, b] - msg_to_b)
        left /= (left * (potential @ right)).sum(axis=0)
        edge_grads.append(
            potential * (left @ right.T) - one_hot[:, a] @ one_hot[:, b].T
        )
    return np.array(node_grads), np.array(edge_grads)


def fit(
    graph: Graph,
    labels: np.ndarray,
    n_labels: int,
    epochs: int = 80,
    l2_penalty: float = 0.3,
) -> CRFModel:
    """Fit with Adam, maximising the log-likelihood of ``labels`` minus ``l2_penalty * sum(weights**2) / 2``."""
    keys, counts = np.unique(graph.features, return_counts=True)
    keys = keys[counts >= min(_MIN_FEATURE_COUNT, counts.max())]
    weights = [
        np.zeros(shape, np.float32)
        for shape in ((n_labels, len(keys)), (len(graph.edges), n_labels, n_labels))
    ]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    model = CRFModel(keys, *weights)
    one_hot = np.eye(n_labels, dtype=np.float32)[:, labels]
    columns = model.columns(graph.features)
    for epoch in range(epochs):
        gradients = _gradient(model, graph, columns, one_hot)
        for param, first_moment, second_moment, gradient in zip(
            weights, first_moments, second_moments, gradients
        ):
            gradient = gradient + l2_penalty * param
            # Fast moment decay lets the step size recover from the very large gradients of the first epochs.
            first_moment += 0.3 * (gradient - first_moment)
            second_moment += 0.3 * (gradient**2 - second_moment)
            param -= (
                0.5 * (1 - epoch / epochs) * first_moment / np.sqrt(second_moment + 0.1)
            )
    return model
