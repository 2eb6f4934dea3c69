"""Learned partitioning of a vector space (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a sample is partitioned into balanced cells with few edges between them. A small
classifier then generalizes that partition from the sample to every vector.
"""

import math
from dataclasses import dataclass

import numpy as np

from kerfline.llm.common.arrays import concat_ranges, run_bounds

# Maximum cell size in the sample, as a multiple of the mean cell size.
MAX_IMBALANCE = 1.1

_REFINING_SWEEPS = 30
_TRAINING_STEPS = 60
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class Router:
    """A softmax regression that predicts the cells of a vector's neighbours from its direction."""

    weights: np.ndarray

    @property
    def dimensions(self) -> int:
        """The number of vector dimensions."""
        return len(self.weights) - 1

    @property
    def cells(self) -> int:
        """The number of cells."""
        return self.weights.shape[1]

    def home_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable cell for each vector."""
        return (_build_features(vectors) @ self.weights).argmax(axis=1)

    def ranked_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return all cells for each vector, in descending order of probability."""
        return np.argsort(
            -(_build_features(vectors) @ self.weights), axis=1, kind="stable"
        )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit L2 norm."""
    scaled = vectors / np.abs(vectors).max(
        axis=1, keepdims=True, initial=np.finfo(float).tiny
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(min=1e-12)


def partition_graph(
    vectors: np.ndarray, edges: np.ndarray, n_cells: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign nodes to balanced cells, cutting few ``edges`` (a 2 x E array of node indices).

    Starts from a recursive bisection of the space, then moves nodes to the cell that contains most
    of their neighbours. Moves are applied in descending order of gain until that cell is full.
    """
    assignments = np.empty(len(vectors), np.int64)
    _bisect(
        normalize_vectors(vectors), np.arange(len(vectors)), range(n_cells), assignments
    )
    capacity = math.ceil(MAX_IMBALANCE * len(vectors) / n_cells)
    nodes = np.arange(len(vectors))
    for _ in range(_REFINING_SWEEPS):
        neighbour_counts = _count_neighbours_by_cell(edges, assignments, n_cells)
        internal_degree = neighbour_counts[nodes, assignments]
        free_slots = (capacity - np.bincount(assignments, minlength=n_cells)).clip(
            min=0
        )
        neighbour_counts[:, free_slots == 0] = 0
        target_cells = neighbour_counts.argmax(axis=1)
        gain = neighbour_counts[nodes, target_cells] - internal_degree
        # Move a random subset: if all nodes moved at once, neighbours would keep swapping cells.
        candidates = nodes[(gain > 0) & (rng.random(len(nodes)) < 0.5)]
        candidates = candidates[
            np.lexsort((-gain[candidates], target_cells[candidates]))
        ]
        cell_bounds = run_bounds(target_cells[candidates])
        move_counts = np.minimum(
            np.diff(cell_bounds), free_slots[target_cells[candidates[cell_bounds[:-1]]]]
        )
        candidates = candidates[concat_ranges(cell_bounds[:-1], move_counts)]
        assignments[candidates] = target_cells[candidates]
    return assignments


def train_router(
    vectors: np.ndarray, edges: np.ndarray, assignments: np.ndarray, n_cells: int
) -> Router:
    """Train a router with Adam to predict the cell distribution of each node and its neighbours."""
    neighbour_counts = _count_neighbours_by_cell(edges, assignments, n_cells).astype(
        np.float32
    )
    neighbour_counts[np.arange(len(neighbour_counts)), assignments] += 1
    soft_labels = neighbour_counts / neighbour_counts.sum(axis=1, keepdims=True)
    inputs = _build_features(vectors).astype(np.float32)
    weights, first_moment, second_moment = np.zeros(
        (3, inputs.shape[1], n_cells), np.float32
    )
    for step in range(1, _TRAINING_STEPS + 1):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradient = (
            inputs.T
            @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - soft_labels)
            / len(inputs)
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-9)
        )
        weights -= _LEARNING_RATE * (1 - step / (_TRAINING_STEPS + 1)) * update
    return Router(weights.astype(np.float64))


def _build_features(vectors: np.ndarray) -> np.ndarray:
    """Normalize the vectors and append a bias column scaled to match a typical component."""
    bias = np.full((len(vectors), 1), vectors.shape[1] ** -0.5)
    return np.hstack([normalize_vectors(vectors), bias])


def _bisect(
    points: np.ndarray, nodes: np.ndarray, cells: range, assignments: np.ndarray
) -> None:
    """Assign ``nodes`` evenly to ``cells`` by recursive bisection along their principal axis."""
    if len(cells) == 1 or len(nodes) < 2:
        assignments[nodes] = cells[0]
        return
    centred = points[nodes] - points[nodes].mean(axis=0)
    axis = centred[np.linalg.norm(centred, axis=1).argmax()]
    for _ in range(10):
        axis = normalize_vectors((centred @ axis @ centred)[None])[0]
    nodes = nodes[np.argsort(centred @ axis, kind="stable")]
    half = len(cells) // 2
    split = len(nodes) * half // len(cells)
    _bisect(points, nodes[:split], cells[:half], assignments)
    _bisect(points, nodes[split:], cells[half:], assignments)


def _count_neighbours_by_cell(
    edges: np.ndarray, assignments: np.ndarray, n_cells: int
) -> np.ndarray:
    """Count the edges between each node and each cell, in either direction."""
    flat_idx = edges * n_cells + assignments[edges[::-1]]
    return np.bincount(flat_idx.ravel(), minlength=len(assignments) * n_cells).reshape(
        -1, n_cells
    )
