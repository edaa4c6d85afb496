"""Feature attribution for tree ensembles using exact Shapley (SHAP) values (Lundberg et al., 2020).

Given a subset of known features, a row follows the splits on those features and takes both branches of every other
split, weighted by training row counts. A feature's *contribution* is its marginal effect on the expected output,
averaged over all feature orderings.

The probability of reaching a leaf is a product with one factor per feature on its path. The average over orderings
is therefore the integral of a low-degree polynomial (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly
with a few points.
"""

from collections import defaultdict
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.functions.values import literal_at_index, to_double_array
from haulcast.models.ensembles import Ensemble, Tree
from haulcast.operators.matrices import map_vectors
from haulcast.schema import TARGET

# Rows are explained in batches sized to keep intermediate arrays within this many elements, regardless of tree depth.
MAX_CELLS = 1 << 16

_UNBOUNDED_CONDITION = (-np.inf, np.inf, 1.0)


def _get_path_conditions(
    tree: Tree, leaf: int
) -> list[tuple[int, float, float, float]]:
    """Return `(feature, lo, hi, cover_fraction)` for each feature on the path to `leaf`.

    Values in (lo, hi] lead to the leaf. `cover_fraction` is the fraction of training rows passed by the feature's splits.
    """
    conditions = defaultdict(lambda: _UNBOUNDED_CONDITION)
    for node in (leaf >> levels_up for levels_up in range(leaf.bit_length() - 1)):
        feature, threshold = tree.feature[node // 2], tree.threshold[node // 2]
        lo, hi, cover_fraction = conditions[feature]
        lo, hi = (max(lo, threshold), hi) if node % 2 else (lo, min(hi, threshold))
        conditions[feature] = (
            lo,
            hi,
            cover_fraction * tree.n_rows[node] / tree.n_rows[node // 2],
        )
    return [(feature, *condition) for feature, condition in conditions.items()]


class _Paths(NamedTuple):
    """Root-to-leaf conditions, indexed by path position and leaf. Short paths are padded with always-true conditions."""

    feature: np.ndarray
    lo: np.ndarray
    hi: np.ndarray
    share: np.ndarray
    leaf_value: np.ndarray

    @classmethod
    def of(cls, tree: Tree) -> "_Paths":
        leaves = np.flatnonzero((tree.feature < 0) & (tree.n_rows > 0))
        paths = [_get_path_conditions(tree, leaf) for leaf in leaves.tolist()]
        max_path_len = max(map(len, paths))
        feature, *rest = np.array(
            [
                path
                + [(path[0][0], *_UNBOUNDED_CONDITION)] * (max_path_len - len(path))
                for path in paths
            ]
        ).T
        return cls(
            feature.astype(int),
            *(array[..., None] for array in rest),
            tree.value[leaves, None]
        )

    def contributions(
        self, matrix: np.ndarray, points: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute each row's feature contributions using the given quadrature points and weights on [0, 1]."""
        values = matrix.T[self.feature]
        prob_deltas = ((values > self.lo) & (values <= self.hi)) - self.share
        probs_by_point = (self.share + point * prob_deltas for point in points)
        leave_one_out = sum(
            weight * probs.prod(axis=0) / probs
            for weight, probs in zip(weights, probs_by_point, strict=True)
        )
        flat_indices = self.feature[..., None] + matrix.shape[1] * np.arange(
            len(matrix)
        )
        leaf_contributions = self.leaf_value * prob_deltas * leave_one_out
        return np.bincount(
            flat_indices.ravel(), leaf_contributions.ravel(), matrix.size
        ).reshape(matrix.shape)


def _group_equivalent_rows(
    tree: Tree, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group rows that take the same branch at every split of `tree`.

    Returns a representative row index for each group, and the group ID of each row.
    """
    group_ids = np.zeros(columns.shape[1], np.intp)
    for split_nodes in batched(np.flatnonzero(tree.feature >= 0).tolist(), 16):
        branch_bits = np.zeros(len(group_ids), np.uint16)
        for node in split_nodes:
            branch_bits += branch_bits
            branch_bits += columns[tree.feature[node]] > tree.threshold[node]
        group_ids = (
            pa.array(group_ids << 16 | branch_bits)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.intp)
        )
    representatives = np.empty(group_ids.max() + 1, np.int64)
    representatives[group_ids] = np.arange(len(group_ids))
    return representatives, group_ids


class Explainer:
    """Computes SHAP values. For every row, `base_value` plus the contributions equals the model's prediction."""

    def __init__(self, model: Ensemble):
        self._trees = [
            (tree, _Paths.of(tree)) for tree in model.trees if tree.feature[1] >= 0
        ]
        constant_output = sum(
            tree.value[1] for tree in model.trees if tree.feature[1] < 0
        )
        expected_output = sum(
            (paths.leaf_value * paths.share.prod(axis=0)).sum()
            for _, paths in self._trees
        )
        self.base_value = float(constant_output + expected_output)
        max_path_len = max((len(paths.feature) for _, paths in self._trees), default=1)
        points, weights = np.polynomial.legendre.leggauss((max_path_len + 1) // 2)
        self._rule = (points + 1) / 2, weights / 2

    def run(self, matrix: np.ndarray) -> np.ndarray:
        """Compute contributions from raw feature rows. A row with any missing feature gets all NaN."""
        is_complete = ~np.isnan(matrix).any(axis=1, keepdims=True)
        matrix = np.nan_to_num(matrix)
        columns = np.ascontiguousarray(matrix.T)
        totals = np.zeros(matrix.shape)
        for tree, paths in self._trees:
            representatives, group_ids = _group_equivalent_rows(tree, columns)
            batch_size = max(MAX_CELLS // paths.feature.size, 1)
            batches = np.split(
                matrix[representatives],
                range(batch_size, len(representatives), batch_size),
            )
            totals += np.concatenate(
                [paths.contributions(batch, *self._rule) for batch in batches]
            ).take(group_ids, axis=0)
        return np.where(is_complete, totals, np.nan)


def explain(df: DataFrame, model: Ensemble) -> DataFrame:
    """Add `base_value`, `contributions` in the model's feature order, and their sum, `predicted`.

    Requires no shuffle. A row with any missing feature gets null for every contribution and for the prediction.
    """
    explainer = Explainer(model)
    contributions = map_vectors(explainer.run, to_double_array(model.features))
    df = df.withColumns(
        {"base_value": F.lit(explainer.base_value), "contributions": contributions}
    )
    return df.withColumn(
        "predicted", F.aggregate("contributions", "base_value", lambda acc, x: acc + x)
    )


def summarise_contributions(explained: DataFrame, model: Ensemble) -> DataFrame:
    """Aggregate the output of `explain` by feature and `split`.

    `mean_effect` is the mean absolute contribution. `direction` is the correlation between the feature's values and
    its contributions, or null if either is constant. `error_rise` is the increase in mean squared error if the
    feature's contributions are removed.
    """
    pairs = F.arrays_zip(
        to_double_array(model.features).alias("value"),
        F.col("contributions").alias("part"),
    )
    error = (F.col(TARGET) - F.col("predicted")).alias("error")
    # A non-outer explode makes Spark filter out empty arrays first, which would compute the contributions twice.
    exploded = explained.select("split", error, pairs.alias("cells")).select(
        "split", "error", F.posexplode_outer("cells")
    )
    value = F.col("col.value")
    contribution = F.col("col.part")
    corr_denominator = F.sqrt(
        F.regr_sxx(contribution, value) * F.regr_syy(contribution, value)
    )
    summary = exploded.groupBy("split", "pos").agg(
        F.avg(F.abs(contribution)).alias("mean_effect"),
        F.try_divide(F.regr_sxy(contribution, value), corr_denominator).alias(
            "direction"
        ),
        F.avg(contribution * (contribution + 2 * F.col("error"))).alias("error_rise"),
    )
    return summary.select(
        literal_at_index(model.features, "pos").alias("feature"),
        *summary.drop("pos").columns
    )
