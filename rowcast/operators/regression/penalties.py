"""Elastic-net penalties and a solver for the quadratic problem that penalised fits reduce to.

The size of that problem depends on the number of coefficients, not the number of rows.
"""

from collections.abc import Callable, Generator, Sequence
from dataclasses import dataclass

import numpy as np

# Standardised features count as collinear along directions with a relative variance below this.
COLLINEARITY_TOLERANCE = 1e-11
OPTIMALITY_TOLERANCE = 1e-14
MAX_STEPS = 100_000

# A solver coroutine: yields vectors, receives their matrix-vector products, returns the solution.
Search = Generator[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Penalty:
    """An elastic-net penalty.

    ``reg_param`` is the regularisation strength. ``elastic_net`` is the mixing parameter, from 0
    (ridge) to 1 (lasso).
    """

    reg_param: float = 0.0
    elastic_net: float = 0.0

    def __post_init__(self) -> None:
        if self.reg_param < 0 or not 0 <= self.elastic_net <= 1:
            raise ValueError(
                "reg_param must be at least 0, and elastic_net between 0 and 1"
            )

    @property
    def lasso(self) -> float:
        return self.reg_param * self.elastic_net

    @property
    def ridge(self) -> float:
        return self.reg_param * (1 - self.elastic_net)


NO_PENALTY = Penalty()


def penalty_grid(
    reg_params: Sequence[float], elastic_nets: Sequence[float]
) -> tuple[Penalty, ...]:
    """Return a penalty for every parameter combination, with ``reg_params`` varying slowest."""
    return tuple(
        Penalty(float(reg), float(mix)) for reg in reg_params for mix in elastic_nets
    )


def quadratic_search(
    linear_term: np.ndarray,
    ridge: np.ndarray,
    lasso: np.ndarray,
    start: np.ndarray | None = None,
) -> Search:
    """Minimise ``b @ A @ b / 2 + ridge @ b**2 / 2 - linear_term @ b + lasso @ abs(b)`` over ``b``.

    The solver is matrix-free: it only needs products with ``A``, so it works for any number of
    features. It runs conjugate gradients on the non-zero coefficients. A coefficient that would
    change sign is clamped to zero, and clamped coefficients are freed once their residual norm
    exceeds that of the free ones (Dostal and Schoeberl, 2005). Without a penalty, collinear
    features get the solution closest to ``start``.
    """
    point = np.zeros(len(linear_term)) if start is None else start.copy()
    residual = (
        linear_term - (yield point) - ridge * point
        if point.any()
        else linear_term.copy()
    )
    tolerance = (OPTIMALITY_TOLERANCE * np.linalg.norm(linear_term)) ** 2
    is_smooth = lasso == 0
    direction = 0.0
    prev_norm_sq = np.inf
    for _ in range(MAX_STEPS):
        is_free = is_smooth | (point != 0)
        free_residual = is_free * (residual - lasso * np.sign(point))
        clamped_residual = ~is_free * (
            residual - np.minimum(np.maximum(residual, -lasso), lasso)
        )
        norm_sq = free_residual @ free_residual
        clamped_norm_sq = clamped_residual @ clamped_residual
        if norm_sq + clamped_norm_sq <= tolerance:
            return point + 0.0
        if clamped_norm_sq > norm_sq:
            direction = clamped_residual
            norm_sq = clamped_norm_sq
            prev_norm_sq = np.inf
        else:
            direction = free_residual + norm_sq / prev_norm_sq * direction
            prev_norm_sq = norm_sq
        product = (yield direction) + ridge * direction
        curvature = direction @ product
        is_flat = curvature <= COLLINEARITY_TOLERANCE * (direction @ direction)
        cg_step = np.inf if is_flat else norm_sq / curvature
        shrinking = np.flatnonzero(~is_smooth & (point * direction < 0))
        breakpoints = -point[shrinking] / direction[shrinking]
        step = min(cg_step, breakpoints.min(initial=np.inf))
        if step == np.inf:
            return point + 0.0
        point = point + step * direction
        residual = residual - step * product
        if step < cg_step:
            point[shrinking[breakpoints == step]], prev_norm_sq = 0.0, np.inf
            if not is_flat and (breakpoints < cg_step).sum() > 1:
                # Try a full projected step to zero several coefficients; accept it if it is better.
                delta = (cg_step - step) * direction
                delta[shrinking[breakpoints < cg_step]] = -point[
                    shrinking[breakpoints < cg_step]
                ]
                product = (yield delta) + ridge * delta
                if delta @ (product / 2 - residual + lasso * np.sign(point)) < 0:
                    point = point + delta
                    residual = residual - product
    raise ArithmeticError(f"the penalised fit did not converge in {MAX_STEPS} steps")


def minimise_batched(
    solvers: Sequence[Search], matmul: Callable[[np.ndarray], np.ndarray]
) -> list[np.ndarray]:
    """Run solvers that share a matrix in lockstep, with one batched ``matmul`` call per round."""
    solutions = [None] * len(solvers)
    products = dict.fromkeys(range(len(solvers)))
    while products:
        vectors = {}
        for index, product in products.items():
            try:
                vectors[index] = solvers[index].send(product)
            except StopIteration as stop:
                solutions[index] = stop.value
        products = (
            dict(zip(vectors, matmul(np.array(list(vectors.values())))))
            if vectors
            else {}
        )
    return solutions
