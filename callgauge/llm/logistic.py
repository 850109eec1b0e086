"""Sparse logistic regression on a bounded sample, using coordinate descent and Newton steps."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_L2_PENALTY = 0.01
# For inputs in [0, 1], a Newton step below 1.79 always reduces the loss, so the fit terminates.
_MAX_STEP = 1.5
_TOLERANCE = 0.01
_MAX_NEW_FEATURES_PER_STEP = 200
_MAX_UPDATED_FEATURES_PER_STEP = 2000
_ROWS_PER_BATCH = 2000
_INNER_STEPS = 300
_LINE_SEARCH_STEP_SIZES = 0.5 ** np.arange(10)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class BinaryColumns:
    """A sparse binary matrix in CSC form: column j is `features[j]`, nonzero in `rows_of(j)`."""

    features: np.ndarray
    starts: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[np.ndarray]) -> "BinaryColumns":
        """Build the matrix from per-row feature lists with a single sort."""
        offsets = np.cumsum([0, *map(len, rows)])
        entries = np.empty(offsets[-1], [("row", "<i4"), ("feature", "<i4")])
        for row, features in enumerate(rows):
            row_entries = entries[offsets[row] : offsets[row + 1]]
            row_entries["row"], row_entries["feature"] = row, features
        entries.view("<i8").sort()
        is_column_start = np.ones(len(entries), bool)
        is_column_start[1:] = entries["feature"][1:] != entries["feature"][:-1]
        starts = np.append(np.flatnonzero(is_column_start), len(entries))
        return cls(entries["feature"][is_column_start], starts, entries["row"].copy())

    def rows_of(self, column: int) -> np.ndarray:
        """Return the indices of the rows where `column` is nonzero."""
        return self.rows[self.starts[column] : self.starts[column + 1]]

    def sums(self, row_values: np.ndarray) -> np.ndarray:
        """Sum `row_values` over the nonzero rows of each column."""
        return np.add.reduceat(
            row_values.astype(np.float32)[self.rows], self.starts[:-1]
        )


@dataclass(frozen=True)
class LinearModel:
    """A linear log-odds model with weights for selected binary `features` and dense inputs."""

    features: np.ndarray
    weights: np.ndarray
    dense_weights: np.ndarray


def fit_logistic(
    columns: BinaryColumns, dense: np.ndarray, labels: np.ndarray, l1_penalty: float
) -> tuple[LinearModel, np.ndarray]:
    """Fit on rows with non-NaN labels; return the model and predicted probabilities for all rows.

    `l1_penalty` applies to the binary features, so most weights stay 0. Only an active set is
    updated, and each iteration adds the features whose gradient most clearly exceeds the penalty.
    The fit converges when every binary and dense weight is optimal to within the tolerance.
    """
    is_labeled = ~np.isnan(labels)
    targets = np.nan_to_num(labels)
    logits = np.zeros(len(labels))
    weights = np.zeros(len(columns.features))
    dense_weights = np.zeros(dense.shape[1])

    def update_coordinate(
        weight: float, rows: np.ndarray | slice, inputs: np.ndarray | int, l1: float
    ) -> float:
        probs = sigmoid(logits[rows])
        labeled_inputs = inputs * is_labeled[rows]
        neg_gradient = labeled_inputs @ (targets[rows] - probs) - _L2_PENALTY * weight
        curvature = (labeled_inputs * inputs) @ (probs * (1 - probs)) + _L2_PENALTY
        proposal = weight + neg_gradient / curvature
        soft_thresholded = proposal - min(
            max(proposal, -l1 / curvature), l1 / curvature
        )
        delta = min(max(soft_thresholded - weight, -_MAX_STEP), _MAX_STEP)
        logits[rows] += delta * inputs
        return weight + delta

    def update_block(block: np.ndarray) -> None:
        """Take a block Newton step; coordinate descent is slow on correlated features."""
        inputs = np.zeros((len(block), len(labels)), bool)
        for i, column in enumerate(block):
            inputs[i, columns.rows_of(column)] = True
        initial_weights = np.append(weights[block], dense_weights)
        l1 = l1_penalty * (np.arange(len(initial_weights)) < len(block))
        probs = sigmoid(logits)
        residuals = is_labeled * (targets - probs)
        neg_gradient = [
            *(residuals[columns.rows_of(j)].sum() for j in block),
            *(residuals @ dense),
        ]
        hessian = _compute_hessian(inputs, dense, is_labeled * probs * (1 - probs))
        direction = _solve_proximal_newton_step(
            hessian, neg_gradient - _L2_PENALTY * initial_weights, initial_weights, l1
        )
        logit_delta = dense @ direction[len(block) :]
        for column, delta in zip(block, direction):
            logit_delta[columns.rows_of(column)] += delta

        def compute_loss(step_size: float) -> float:
            new_logits = logits + step_size * logit_delta
            new_weights = initial_weights + step_size * direction
            log_losses = is_labeled * (
                np.logaddexp(0, new_logits) - targets * new_logits
            )
            return (
                log_losses.sum()
                + l1 @ np.abs(new_weights)
                + _L2_PENALTY / 2 * new_weights @ new_weights
            )

        step_size = min([0.0, *_LINE_SEARCH_STEP_SIZES], key=compute_loss)
        weights[block], dense_weights[:] = np.split(
            initial_weights + step_size * direction, [len(block)]
        )
        logits[:] += step_size * logit_delta

    active_set = np.array([], np.int64)
    while True:
        for column in active_set:
            weights[column] = update_coordinate(
                weights[column], columns.rows_of(column), 1, l1_penalty
            )
        for column, inputs in enumerate(dense.T):
            dense_weights[column] = update_coordinate(
                dense_weights[column], slice(None), inputs, 0.0
            )
        for block in np.array_split(
            active_set, len(active_set) // _MAX_UPDATED_FEATURES_PER_STEP + 1
        ):
            update_block(block)
        residuals = is_labeled * (targets - sigmoid(logits))
        neg_gradient = columns.sums(residuals) - _L2_PENALTY * weights
        violations = np.abs(
            neg_gradient - l1_penalty * np.sign(weights)
        ) - l1_penalty * (weights == 0)
        dense_violations = np.abs(residuals @ dense - _L2_PENALTY * dense_weights)
        if (
            not (violations > _TOLERANCE).any()
            and not (dense_violations > _TOLERANCE).any()
        ):
            break
        scores = np.where(
            weights == 0, violations / np.sqrt(np.diff(columns.starts)), 0
        )
        candidates = np.flatnonzero(scores > 0)
        candidates = candidates[
            np.argsort(-scores[candidates], kind="stable")[:_MAX_NEW_FEATURES_PER_STEP]
        ]
        active_set = np.append(np.flatnonzero(weights), candidates)
    is_nonzero = weights != 0
    return LinearModel(
        columns.features[is_nonzero], weights[is_nonzero], dense_weights
    ), sigmoid(logits)


def _compute_hessian(
    binary: np.ndarray, dense: np.ndarray, variances: np.ndarray
) -> np.ndarray:
    """Compute the Hessian of the loss, with the binary weights ordered before the dense ones."""
    hessian = _L2_PENALTY * np.eye(len(binary) + dense.shape[1], dtype=np.float32)
    for batch_start in range(0, len(dense), _ROWS_PER_BATCH):
        rows = slice(batch_start, batch_start + _ROWS_PER_BATCH)
        scaled = np.vstack([binary[:, rows], dense[rows].T], dtype=np.float32)
        scaled *= np.sqrt(variances[rows]).astype(np.float32)
        hessian += scaled @ scaled.T
    return hessian


def _solve_proximal_newton_step(
    hessian: np.ndarray,
    neg_gradient: np.ndarray,
    initial_weights: np.ndarray,
    l1: np.ndarray,
) -> np.ndarray:
    """Approximate the L1-penalized Newton step with accelerated proximal gradient descent."""
    scales = np.sqrt(hessian.diagonal())
    step_sizes = 1 / (scales * (hessian @ (1 / scales)))
    weights = lookahead = initial_weights
    for iteration in range(_INNER_STEPS):
        proposal = lookahead + step_sizes * (
            neg_gradient - hessian @ (lookahead - initial_weights).astype(np.float32)
        )
        prev_weights = weights
        weights = proposal - proposal.clip(-step_sizes * l1, step_sizes * l1)
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return weights - initial_weights
