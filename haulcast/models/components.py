"""Principal component analysis (PCA) and RBF kernel PCA."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from haulcast.functions.draws import SEED, uniform
from haulcast.functions.values import to_double_array
from haulcast.operators.matrices import (
    apply_in_tiles,
    map_vectors,
    reduce_rows,
    to_matrix,
)
from haulcast.operators.scaling import Scaler
from haulcast.session import create_local_df

DEFAULT_LANDMARKS = 256

_SCHEMA = (
    "features array<string>, scale_lo array<double>, scale_hi array<double>, centre array<double>, "
    "loadings array<array<double>>, explained_variance array<double>, landmarks array<array<double>>"
)


def _rbf_kernel(matrix: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Compute exp(-squared distance / number of features) between each row and each landmark."""
    log_kernel = matrix @ (2 * landmarks.T)
    log_kernel -= np.square(matrix).sum(axis=1)[:, None]
    log_kernel -= np.square(landmarks).sum(axis=1)
    log_kernel /= matrix.shape[1]
    return np.exp(log_kernel, out=log_kernel)


@dataclass(frozen=True, eq=False)
class Projection:
    """A PCA transform: scales rows, applies the RBF kernel if `landmarks` is set, then centres and projects them."""

    scaler: Scaler
    centre: np.ndarray | None = None
    loadings: np.ndarray | None = None
    explained_variance: np.ndarray | None = None
    landmarks: np.ndarray | None = None

    def lift(self, matrix: np.ndarray) -> np.ndarray:
        scaled = self.scaler.scale(matrix)
        return scaled if self.landmarks is None else _rbf_kernel(scaled, self.landmarks)

    def names(self, prefix: str) -> list[str]:
        return [f"{prefix}{i + 1}" for i in range(self.loadings.shape[1])]

    def output_scaler(self, prefix: str) -> Scaler:
        """Return a scaler that matches the components' total variance to that of the standardised features.

        All components use the same scale factor, which preserves their relative variances.
        """
        names = tuple(self.names(prefix))
        scale = float(
            np.sqrt(self.explained_variance.sum() / len(self.scaler.features))
        )
        return Scaler(names, (0.0,) * len(names), (scale,) * len(names))

    def transform(self, df: DataFrame, prefix: str) -> DataFrame:
        """Add the components as columns `{prefix}1`, `{prefix}2` and so on."""

        def project(matrix: np.ndarray) -> np.ndarray:
            return apply_in_tiles(
                lambda tile: (self.lift(tile) - self.centre) @ self.loadings, matrix
            )

        projected = df.withColumn(
            "_components", map_vectors(project, to_double_array(self.scaler.features))
        )
        component_exprs = (
            f"_components[{i}] AS {name}" for i, name in enumerate(self.names(prefix))
        )
        return projected.selectExpr("*", *component_exprs).drop("_components")

    def to_table(self, spark: SparkSession) -> DataFrame:
        arrays = (self.centre, self.loadings, self.explained_variance, self.landmarks)
        fitted_params = (None if array is None else array.tolist() for array in arrays)
        return create_local_df(
            spark,
            [(self.scaler.features, self.scaler.lo, self.scaler.hi, *fitted_params)],
            _SCHEMA,
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Projection":
        row = table.first()
        return cls(
            Scaler(*map(tuple, row[:3])),
            *(None if values is None else np.array(values) for values in row[3:]),
        )


def _fit_projection(
    df: DataFrame, unfitted: Projection, basis: np.ndarray, n_components: int
) -> Projection:
    """Fit the top principal components of the mapped features in `basis`, computing their covariance in one pass."""

    def compute_moments(matrix: np.ndarray) -> tuple:
        features = unfitted.lift(matrix)
        return len(features), features.sum(axis=0), features.T @ features

    n_dims = len(basis)
    moments = reduce_rows(
        df, unfitted.scaler.features, compute_moments, summary_bytes=8 * n_dims**2
    )
    n_rows, feature_sums, gram_matrix = moments or (
        1,
        np.zeros(n_dims),
        np.zeros((n_dims, n_dims)),
    )
    centre = feature_sums / n_rows
    variances, eigenvectors = np.linalg.eigh(
        basis.T @ (gram_matrix / n_rows - np.outer(centre, centre)) @ basis
    )
    loadings = basis @ eigenvectors[:, ::-1][:, :n_components]
    loadings *= np.sign(
        loadings[np.abs(loadings).argmax(axis=0), np.arange(loadings.shape[1])]
    )
    # Data with very few distinct rows yields fewer components than requested, so pad the rest with zeros.
    n_missing = n_components - loadings.shape[1]
    return replace(
        unfitted,
        centre=centre,
        loadings=np.pad(loadings, ((0, 0), (0, n_missing))),
        explained_variance=np.pad(
            np.maximum(variances[::-1][:n_components], 0), (0, n_missing)
        ),
    )


def fit_pca(df: DataFrame, scaler: Scaler, n_components: int) -> Projection:
    """Fit exact PCA on the scaled rows. Each component is signed so its largest-magnitude loading is positive."""
    return _fit_projection(
        df, Projection(scaler), np.eye(len(scaler.features)), n_components
    )


def fit_kernel_pca(
    df: DataFrame,
    scaler: Scaler,
    n_components: int,
    key_cols: Sequence[str],
    n_landmarks: int = DEFAULT_LANDMARKS,
    seed: int = SEED,
) -> Projection:
    """Fit kernel PCA using the Nystroem approximation (Williams and Seeger, 2001).

    A fixed-size random sample of landmark rows spans the feature space, and the components are fitted on all rows.
    The cost is linear in the row count, whereas the exact kernel matrix would be quadratic.
    """
    sample = (
        df.orderBy(uniform(seed, "landmark", *key_cols))
        .limit(n_landmarks)
        .select(to_double_array(scaler.features))
        .toArrow()
    )
    landmarks = (
        scaler.scale(to_matrix(sample[0]))
        if sample.num_rows
        else np.zeros((1, len(scaler.features)))
    )
    eigenvalues, eigenvectors = np.linalg.eigh(_rbf_kernel(landmarks, landmarks))
    above_tolerance = eigenvalues > 1e-8 * eigenvalues[-1]
    basis = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    return _fit_projection(
        df, Projection(scaler, landmarks=landmarks), basis, n_components
    )
