"""In-memory NumPy reference implementations of the models and metrics.

They share no code with the library, and favour simplicity over performance.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd


def buckets(*keys: pd.Series) -> np.ndarray:
    hash_inputs = (
        ":".join(["42", *(str(int(part)) for part in key)]) for key in zip(*keys)
    )
    digests = (hashlib.md5(text.encode()).hexdigest() for text in hash_inputs)
    return np.array([int(digest[:8], 16) % 10_000 for digest in digests])


def filter_finite_rows(df: pd.DataFrame, columns: Sequence[str]) -> pd.DataFrame:
    return df[np.isfinite(df[list(columns)].astype(float)).all(axis=1)].reset_index(
        drop=True
    )


def cast_to_string(column: pd.Series) -> pd.Series:
    return column.map(
        lambda value: value if isinstance(value, str) else str(int(value)), "ignore"
    )


def build_design_matrix(
    df: pd.DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    learn_from: pd.DataFrame | None = None,
    omit_rarest: bool = True,
) -> pd.DataFrame:
    """Build a dense matrix of numeric and one-hot encoded features, with one column per term."""
    columns = {name: df[name] for name in numeric_cols}
    for name in categorical_cols:
        counts = Counter(
            cast_to_string((df if learn_from is None else learn_from)[name].dropna())
        )
        levels = [
            value for _, value in sorted((-n, value) for value, n in counts.items())
        ]
        values = cast_to_string(df[name])
        columns |= {
            f"{name}={v}": values == v for v in (levels[:-1] if omit_rarest else levels)
        }
    return pd.DataFrame(columns).astype(float)


def with_intercept(x: pd.DataFrame | np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x])


def ridge(
    x: pd.DataFrame | np.ndarray, y: pd.Series | np.ndarray, reg: float = 0.0
) -> np.ndarray:
    """Fit ridge regression by augmented least squares and return the intercept and coefficients."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    non_constant = np.ptp(x, axis=0) > 0
    scaled = (x - x.mean(axis=0))[:, non_constant] / x.std(axis=0)[non_constant]
    penalty_rows = np.sqrt(len(y) * reg / (y.std() or 1)) * np.eye(non_constant.sum())
    target = np.append(y - y.mean(), np.zeros(len(penalty_rows)))
    coefficients = np.zeros(x.shape[1])
    solution = np.linalg.lstsq(np.vstack([scaled, penalty_rows]), target)[0]
    coefficients[non_constant] = solution / x.std(axis=0)[non_constant]
    return np.append(y.mean() - coefficients @ x.mean(axis=0), coefficients)


def r2_and_rmse(
    y: pd.Series | np.ndarray, predicted: np.ndarray
) -> tuple[float, float]:
    y = np.asarray(y, float)
    mse = np.mean((y - np.asarray(predicted)) ** 2)
    return 1 - mse / y.var() if np.ptp(y) else np.nan, np.sqrt(mse)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


class PenalisedLoss:
    """Elastic net objective for linear or logistic regression on a given dataset."""

    def __init__(
        self,
        x: pd.DataFrame,
        y: pd.Series,
        reg: float,
        l1_ratio: float,
        logistic: bool = False,
    ):
        self.x = with_intercept(x)
        self.y = np.asarray(y, float)
        self.logistic = logistic
        self.scale = self.x.std(axis=0, ddof=int(logistic)) * (
            np.ptp(self.x, axis=0) > 0
        )
        self.lasso, self.ridge = reg * l1_ratio, reg * (1 - l1_ratio) / (
            1 if logistic else self.y.std()
        )

    def at(self, weights: np.ndarray) -> float:
        margins = self.x @ weights
        scaled = self.scale * weights
        if self.logistic:
            losses = np.logaddexp(0, margins) - self.y * margins
        else:
            losses = (margins - self.y) ** 2 / 2
        return (
            losses.mean()
            + self.lasso * np.abs(scaled).sum()
            + self.ridge * scaled @ scaled / 2
        )

    def minimiser(self) -> np.ndarray:
        non_constant = self.scale > 0
        mean = self.x.mean(axis=0)[non_constant]
        z = with_intercept((self.x[:, non_constant] - mean) / self.scale[non_constant])
        gram = z.T @ z / len(z)
        moment = z.T @ self.y / len(z)
        penalised = np.arange(len(gram)) > 0

        def gradient(beta: np.ndarray) -> np.ndarray:
            fitted = z.T @ sigmoid(z @ beta) / len(z) if self.logistic else gram @ beta
            return fitted - moment + self.ridge * beta * penalised

        lipschitz = (
            np.linalg.eigvalsh(gram)[-1] / (4 if self.logistic else 1) + self.ridge
        )
        solution = _accelerated_descent(gradient, 1 / lipschitz, self.lasso * penalised)
        weights = np.zeros(len(non_constant))
        weights[non_constant] = solution[1:] / self.scale[non_constant]
        weights[0] = solution[0] - weights[non_constant] @ mean
        return weights

    def minimum(self) -> float:
        return self.at(self.minimiser())


def _accelerated_descent(
    gradient: Callable, step: float, l1_penalty: np.ndarray
) -> np.ndarray:
    current = lookahead = np.zeros(len(l1_penalty))
    momentum_steps = 0
    for _ in range(30_000):
        updated = lookahead - step * gradient(lookahead)
        updated = np.sign(updated) * np.maximum(np.abs(updated) - step * l1_penalty, 0)
        if np.abs(updated - lookahead).max() <= 1e-12 * np.abs(updated).max():
            break
        momentum_steps = (
            0 if (lookahead - updated) @ (updated - current) > 0 else momentum_steps + 1
        )
        current, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - current)
    return updated


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.column_stack([((points - center) ** 2).sum(axis=1) for center in centers])


def run_lloyd_kmeans(
    points: np.ndarray, centers: np.ndarray, max_iterations: int = 20
) -> np.ndarray:
    for _ in range(max_iterations):
        labels, previous = squared_distances(points, centers).argmin(axis=1), centers
        centers = np.array(
            [
                points[labels == i].mean(axis=0) if i in labels else c
                for i, c in enumerate(previous)
            ]
        )
        if np.linalg.norm(centers - previous, axis=1).max() <= 1e-4:
            break
    return centers


def best_known_sse(points: np.ndarray, k: int) -> float:
    """Return the lowest sum of squared errors over ten k-means runs with k-means++ seeding."""
    rng, errors = np.random.default_rng(0), []
    for _ in range(10):
        centers = points[[rng.integers(len(points))]]
        while len(centers) < k:
            costs = squared_distances(points, centers).min(axis=1)
            centers = np.vstack(
                [centers, points[rng.choice(len(points), p=costs / costs.sum())]]
            )
        errors.append(
            squared_distances(points, run_lloyd_kmeans(points, centers))
            .min(axis=1)
            .sum()
        )
    return min(errors)


def within_cluster_sse(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == i].var(axis=0).sum() * (labels == i).sum()
        for i in np.unique(labels)
    )


def silhouettes(points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette score from pairwise squared Euclidean distances."""
    _, labels, sizes = np.unique(clusters, return_inverse=True, return_counts=True)
    scores = np.zeros(len(points))
    for index, (point, label) in enumerate(zip(points, labels)):
        if sizes[label] > 1:
            totals = np.bincount(labels, ((points - point) ** 2).sum(axis=1))
            a = totals[label] / (sizes[label] - 1)
            b = np.delete(totals / sizes, label).min()
            scores[index] = (b - a) / max(a, b) if max(a, b) else 0
    return scores


def fit_predict_greedy_tree(
    df: pd.DataFrame, numeric_cols: Sequence[str], category_col: str, depth: int
) -> pd.Series:
    """Fit a tree by exhaustive split search and return the mean ``label`` of each row's leaf."""
    mean, best_gain, left_mask = df.label.mean(), 1e-12, None
    category_means = df.groupby(category_col).label.transform("mean")
    for values in (
        [*(df[name] for name in numeric_cols), category_means] if depth else []
    ):
        left = df.label.groupby(values).agg(["size", "sum"]).cumsum().iloc[:-1]
        gains = (
            (left["sum"] - mean * left["size"]) ** 2
            / left["size"]
            / (len(df) - left["size"])
        )
        if gains.max() > best_gain:
            best_gain, left_mask = gains.max(), values <= gains.idxmax()
    if left_mask is None:
        return pd.Series(mean, df.index)
    predictions = [
        fit_predict_greedy_tree(child_df, numeric_cols, category_col, depth - 1)
        for _, child_df in df.groupby(left_mask)
    ]
    return pd.concat(predictions).loc[df.index]


def solve_ridge_factors(
    fixed_factors: np.ndarray, ratings: np.ndarray, reg: float
) -> np.ndarray:
    """Solve the ALS update for one user or item, given a fixed factor vector for each rating."""
    gram = fixed_factors.T @ fixed_factors + reg * len(ratings) * np.eye(
        fixed_factors.shape[1]
    )
    return np.linalg.solve(gram, fixed_factors.T @ ratings)
