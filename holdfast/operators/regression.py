"""Linear and logistic regression using sparse cross-products aggregated on the executors.

Second-order methods need one pass for least squares and about seven for log loss, and converge to
the exact optimum. Spark ML would need a hundred passes or more to approximate it, because a full
one-hot encoding plus an intercept makes it fall back to its iterative solver. The aggregates hold a
few values per level and one per co-occurring pair of levels, so columns may have any cardinality.

Weights are ordered as the design's indicators, then its numeric features, then the intercept. Null
numeric values are treated as 0.
"""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.arrays import reduce_batches
from holdfast.operators.design import Design
from holdfast.runtime import get_parallelism

COLLINEARITY_CUTOFF = 1e-12
SOLVER_TOLERANCE = 1e-14
STEP_TOLERANCE = 1e-9
MAX_PASSES = 100

# Maps each row's linear predictor and target to its loss and first and second derivatives.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class LogisticFit:
    """Fitted weights and their unpenalised mean log loss."""

    weights: list[float]
    log_loss: float


class _LossDerivatives(NamedTuple):
    """Loss, gradient and Hessian (stored as three blocks), summed over a set of rows."""

    rows: int
    loss: float
    gradient: np.ndarray
    among_numbers: np.ndarray
    level_by_number: np.ndarray
    level_pairs: Counter


def linear_predictor(design: Design, weights: list[float] | np.ndarray) -> Column:
    """Return the weighted sum of each row's inputs. Identical inputs give identical results."""

    @F.arrow_udf("double")
    def value(inputs: pa.Array) -> pa.Array:
        return pa.array(
            _weighted_sum(design, np.asarray(weights), *_extract_inputs(design, inputs))
        )

    return value(design.inputs())


def fitted_value(df: DataFrame, design: Design, target: str) -> Column:
    """Return the least-squares fit of ``target``, unique even for constant or collinear inputs."""
    zeros = np.zeros(sum(design.level_counts) + len(design.numbers) + 1)
    stats = _sum_derivatives(df, design, target, _squared_error, zeros)
    if stats is None:
        return F.lit(None).cast("double")
    return linear_predictor(
        design, _solve_conjugate_gradient(stats, zeros, -stats.gradient)
    )


def fit_logistic(
    df: DataFrame, design: Design, target: str, penalty: float
) -> LogisticFit:
    """Minimise mean log loss plus ``penalty`` times the squared weights, using Newton's method.

    The intercept is not penalised. ``df`` is scanned once per pass and must contain both classes.
    """
    ridge = np.append(
        np.full(sum(design.level_counts) + len(design.numbers), 2 * penalty), 0.0
    )
    weights = np.zeros(len(ridge))
    step = np.zeros(len(ridge))
    best_objective = np.inf
    for _ in range(MAX_PASSES):
        trial_weights = weights - step
        stats = _sum_derivatives(df, design, target, _log_loss, trial_weights)
        objective = stats.loss / stats.rows + ridge @ trial_weights**2 / 2
        if objective > best_objective + STEP_TOLERANCE:
            step = step / 2
            continue
        weights, best_objective = trial_weights, objective
        step = _solve_conjugate_gradient(
            stats, stats.rows * ridge, stats.gradient + stats.rows * ridge * weights
        )
        if np.abs(step).max() < STEP_TOLERANCE:
            return LogisticFit(weights.tolist(), float(stats.loss / stats.rows))
    raise ArithmeticError(
        f"logistic regression did not converge in {MAX_PASSES} passes"
    )


def _squared_error(value: np.ndarray, target: np.ndarray) -> tuple:
    return (value - target) ** 2 / 2, value - target, np.ones(len(value))


def _log_loss(value: np.ndarray, target: np.ndarray) -> tuple:
    proba = np.exp(-np.logaddexp(0.0, -value))
    return (
        np.logaddexp(0.0, value) - target * value,
        proba - target,
        proba * (1.0 - proba),
    )


def _extract_inputs(
    design: Design, inputs: pa.StructArray
) -> tuple[list[np.ndarray], np.ndarray]:
    codes, numerics = design.read(inputs)
    return codes, np.vstack([np.nan_to_num(numerics), np.ones(len(inputs))])


def _weighted_sum(
    design: Design, weights: np.ndarray, codes: list[np.ndarray], numerics: np.ndarray
) -> np.ndarray:
    *level_weights, numeric_weights = np.split(
        weights, np.cumsum(design.level_counts, dtype=int)
    )
    level_sum = sum(
        np.append(lookup, 0.0)[code] for lookup, code in zip(level_weights, codes)
    )
    return sum(
        (weight * values for weight, values in zip(numeric_weights, numerics)),
        level_sum,
    )


def _sum_derivatives(
    df: DataFrame, design: Design, target: str, loss_fn: Loss, weights: np.ndarray
) -> _LossDerivatives | None:
    """Aggregate the loss, gradient and Hessian in one pass. Return None if ``df`` is empty."""
    counts = design.level_counts
    offsets = np.cumsum([0, *counts])
    n_levels = sum(counts)

    def compute_derivatives(batch: pa.RecordBatch) -> tuple:
        codes, numerics = _extract_inputs(design, batch["inputs"])
        values = _weighted_sum(design, weights, codes, numerics)
        losses, row_gradients, row_hessians = loss_fn(
            values, batch["target"].to_numpy()
        )

        def sum_by_level(terms: np.ndarray) -> np.ndarray:
            sums = (
                np.bincount(code, terms, n + 1)[:n] for code, n in zip(codes, counts)
            )
            return np.concatenate([[], *sums])

        level_pairs = Counter()
        for a, b in combinations(range(len(codes)), 2):
            valid = (codes[a] < counts[a]) & (codes[b] < counts[b])
            pair_ids = (
                (offsets[a] + codes[a][valid]) * n_levels + offsets[b] + codes[b][valid]
            )
            pair_ids, inverse = np.unique(pair_ids, return_inverse=True)
            level_pairs.update(
                dict(zip(pair_ids.tolist(), np.bincount(inverse, row_hessians[valid])))
            )
        weighted = numerics * row_hessians
        gradient = np.append(sum_by_level(row_gradients), numerics @ row_gradients)
        cross_block = np.column_stack([sum_by_level(terms) for terms in weighted])
        return (
            len(values),
            losses.sum(),
            gradient,
            weighted @ numerics.T,
            cross_block,
            level_pairs,
        )

    num_tasks = get_parallelism(df.sparkSession)
    input_df = df.select(design.inputs(), F.col(target).cast("double")).toDF(
        "inputs", "target"
    )
    stats = reduce_batches(
        input_df.coalesce(num_tasks),
        compute_derivatives,
        lambda *partials: [*map(add, *partials)],
        num_tasks,
    )
    return stats and _LossDerivatives(*stats)


def _solve_conjugate_gradient(
    stats: _LossDerivatives, ridge: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve ``(Hessian + diag(ridge)) @ x = rhs`` using preconditioned conjugate gradients.

    The solution is not updated along directions in which the inputs do not vary.
    """
    n_levels = len(stats.level_by_number)
    cross_block = stats.level_by_number
    row_idx, col_idx = np.divmod(
        np.fromiter(stats.level_pairs, np.int64), max(n_levels, 1)
    )
    pair_values = np.fromiter(stats.level_pairs.values(), float)
    diagonal = cross_block[:, -1] + ridge[:n_levels]
    dense_block = stats.among_numbers + np.diag(ridge[n_levels:])

    def matvec(vector: np.ndarray) -> np.ndarray:
        levels, numerics = np.split(vector, [n_levels])
        off_diagonal = np.bincount(row_idx, pair_values * levels[col_idx], n_levels)
        off_diagonal += np.bincount(col_idx, pair_values * levels[row_idx], n_levels)
        level_product = diagonal * levels + off_diagonal + cross_block @ numerics
        return np.append(level_product, levels @ cross_block + dense_block @ numerics)

    scale = np.sqrt(np.where(np.diag(dense_block) > 0, np.diag(dense_block), 1.0))
    scale = np.outer(scale, scale)
    dense_inverse = (
        np.linalg.pinv(dense_block / scale, COLLINEARITY_CUTOFF, hermitian=True) / scale
    )

    def precondition(vector: np.ndarray) -> np.ndarray:
        levels, numerics = np.split(vector, [n_levels])
        return np.append(
            levels / np.where(diagonal > 0, diagonal, np.inf), dense_inverse @ numerics
        )

    solution = np.zeros(len(rhs))
    residual = rhs
    direction = precondition(rhs)
    initial_error = error = direction_norm_sq = residual @ direction
    while error > SOLVER_TOLERANCE**2 * initial_error:
        hessian_product = matvec(direction)
        if direction @ hessian_product <= COLLINEARITY_CUTOFF * direction_norm_sq:
            break
        step = error / (direction @ hessian_product)
        solution = solution + step * direction
        residual = residual - step * hessian_product
        preconditioned = precondition(residual)
        beta = residual @ preconditioned / error
        error = residual @ preconditioned
        direction = preconditioned + beta * direction
        direction_norm_sq = error + beta**2 * direction_norm_sq
    return solution
