"""Learn space partitions from a bounded sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-NN graph is split into balanced partitions, using label propagation to reduce the edge cut. A softmax
classifier is then trained to predict, from a vector's direction, which partitions contain its neighbours.
"""

import math
from dataclasses import dataclass

import numpy as np

_GRAPH_DEGREE = 16
_ROWS_PER_MATMUL = 512
_MAX_IMBALANCE = 1.05
_PROPAGATION_PASSES = 20
_TRAINING_STEPS = 80


@dataclass(frozen=True)
class Router:
    weights: np.ndarray
    bias: np.ndarray

    @property
    def partitions(self) -> int:
        return len(self.bias)

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return _l2_normalize(vectors) @ self.weights + self.bias

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's partitions in descending order of probability."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")


def fit_router(sample: np.ndarray, num_partitions: int) -> Router:
    """Partition a shuffled sample's k-NN graph and train a router on the labels of each point and its neighbours."""
    points = _l2_normalize(sample).astype(np.float32)
    neighbours = build_knn_graph(points, min(_GRAPH_DEGREE, len(points)))
    labels = partition_graph(
        neighbours,
        assign_with_capacity(points @ points[:num_partitions].T),
        num_partitions,
    )
    return _fit_softmax(
        points,
        _count_votes(
            np.arange(len(points))[:, None], labels[neighbours], num_partitions
        )
        / neighbours.shape[1],
    )


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each point's ``degree`` nearest neighbours, normally including the point itself."""
    blocks = np.array_split(points, math.ceil(len(points) / _ROWS_PER_MATMUL))
    return np.vstack(
        [
            np.argpartition(block @ points.T, -degree, axis=1)[:, -degree:].copy()
            for block in blocks
        ]
    )


def partition_graph(
    neighbours: np.ndarray, labels: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Run size-constrained label propagation: move each node to its most connected partition, capacity permitting."""
    nodes = np.arange(len(neighbours))[:, None]
    for _ in range(_PROPAGATION_PASSES):
        votes = _count_votes(nodes, labels[neighbours], num_partitions) + _count_votes(
            neighbours, labels[nodes], num_partitions
        )
        # Use the neighbours' own votes to break the frequent ties between partitions with one or two edges each.
        labels = assign_with_capacity(
            votes + sum(votes[column] for column in neighbours.T) / 2
        )
    return labels


def assign_with_capacity(affinity: np.ndarray) -> np.ndarray:
    """Assign each row to its best column with remaining capacity. Rows with higher affinity take priority."""
    num_rows, num_columns = affinity.shape
    capacity = np.full(num_columns, math.ceil(_MAX_IMBALANCE * num_rows / num_columns))
    assignments = np.zeros(num_rows, np.intp)
    pending = np.arange(num_rows)
    while len(pending):
        preferred = np.where(capacity > 0, affinity[pending], -np.inf).argmax(axis=1)
        order = np.lexsort((-affinity[pending, preferred], preferred))
        pending = pending[order]
        preferred = preferred[order]
        is_accepted = (
            np.arange(len(preferred)) - np.searchsorted(preferred, preferred)
            < capacity[preferred]
        )
        assignments[pending[is_accepted]] = preferred[is_accepted]
        capacity -= np.bincount(preferred[is_accepted], minlength=num_columns)
        pending = pending[~is_accepted]
    return assignments


def _count_votes(
    nodes: np.ndarray, labels: np.ndarray, num_partitions: int
) -> np.ndarray:
    flat_idx = (nodes * num_partitions + labels).ravel()
    return (
        np.bincount(flat_idx, minlength=len(nodes) * num_partitions)
        .reshape(-1, num_partitions)
        .astype(np.float32)
    )


def _fit_softmax(points: np.ndarray, targets: np.ndarray) -> Router:
    """Minimize cross-entropy by gradient descent with momentum. Input scaling lets one learning rate suit any data."""
    mean = points.mean(axis=0)
    scale = np.linalg.norm(points - mean, 2) / math.sqrt(len(points)) + 1e-6
    inputs = np.hstack([(points - mean) / scale, np.ones((len(points), 1), np.float32)])
    weights = np.zeros((inputs.shape[1], targets.shape[1]), np.float32)
    velocity = np.zeros_like(weights)
    learning_rate = math.sqrt(targets.shape[1])
    for _ in range(_TRAINING_STEPS):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors = exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        velocity = 0.9 * velocity - learning_rate * inputs.T @ errors / len(inputs)
        weights += velocity
    coefficients = weights[:-1].astype(np.float64) / scale
    return Router(coefficients, weights[-1] - mean @ coefficients)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
