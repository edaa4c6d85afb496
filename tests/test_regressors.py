import numpy as np
import pandas as pd
import pytest

from haulcast.models.components import Projection
from haulcast.plans import preparation, selection
from haulcast.plans.cleaning_sql import CLEAN_CYCLES
from haulcast.schema import FEATURES, MEASURES
from haulcast.sources.workspace import Workspace
from tests.comparison import to_pandas_by_row_id, rows_of, run_sql
from tests.sample_data import read_complete_feature_rows


def standardise(pdf: pd.DataFrame) -> np.ndarray:
    return ((pdf - pdf.mean()) / pdf.std(ddof=0).replace(0, 1)).to_numpy()


def extract_coefficients(result_df) -> np.ndarray:
    coefficients = dict(rows_of(result_df, "term", "coefficient"))
    return np.array([coefficients[name] for name in (*FEATURES, "intercept")])


def reference_svr_objective(x: np.ndarray, y: np.ndarray) -> float:
    """Return the linear support vector regression objective after 20,000 ADMM iterations."""
    design = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([1.0] * x.shape[1] + [0.0])
    solver = np.linalg.pinv(ridge / 10 + design.T @ design) @ design.T
    residual = 0 * y
    dual = 0 * y
    for _ in range(20_000):
        weights = solver @ (y - residual + dual)
        prox_input = y - design @ weights + dual
        residual = prox_input - np.sign(prox_input) * np.clip(
            np.abs(prox_input) - 0.1, 0, 0.1
        )
        dual = prox_input - residual
    return (
        weights[:-1] @ weights[:-1] / 2
        + np.maximum(np.abs(y - design @ weights) - 0.1, 0).sum()
    )


def test_selection_keeps_most_important_correlated_feature(spark, small, store):
    result_pdf = selection.select_features(spark, small, store).toPandas()
    cycles_pdf = run_sql(CLEAN_CYCLES, small).to_pandas()
    corr_matrix = cycles_pdf.join(
        pd.DataFrame(list(cycles_pdf.measures), columns=MEASURES)
    )[result_pdf.feature].corr()
    assert len(result_pdf) == 59 and result_pdf.importance.sum() == pytest.approx(100)
    ranked_pdf = result_pdf.sort_values(
        ["importance", "feature"], ascending=[False, True]
    )
    assert list(ranked_pdf.importance_rank) == list(range(1, 60))
    for row in ranked_pdf.itertuples():
        already_selected = ranked_pdf.feature[
            ranked_pdf.kept & (ranked_pdf.importance_rank < row.importance_rank)
        ]
        assert row.kept != (corr_matrix.loc[row.feature, already_selected] >= 0.5).any()
    assert (
        result_pdf.test_mae[0]
        < 0.45 * (cycles_pdf.quantity - cycles_pdf.quantity.mean()).abs().mean()
    )
    pairs_df = Workspace(spark, small, store).report_table("correlated_features").read()
    assert pairs_df.count() == np.triu(corr_matrix.abs() > 0.5, 1).sum()


def test_pca_matches_numpy_svd(spark, rough, store):
    z = standardise(read_complete_feature_rows(rough)[list(FEATURES)])
    axes = np.linalg.svd(z, full_matrices=False).Vh[:10].T
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), range(10)])
    np.testing.assert_allclose(
        to_pandas_by_row_id(preparation.principal_components(spark, rough, store)),
        z @ axes,
        atol=1e-8,
    )
    stored_projection = Projection.from_table(
        Workspace(spark, rough, store).table("principal_components").read()
    )
    np.testing.assert_allclose(
        stored_projection.explained_variance, (z @ axes).var(axis=0)
    )


def test_kernel_pca_approximates_exact_solution(spark, rough):
    z = standardise(read_complete_feature_rows(rough)[list(FEATURES)])
    squared_norms = np.square(z).sum(axis=1)
    kernel = np.exp((2 * z @ z.T - squared_norms - squared_norms[:, None]) / 27)
    kernel -= kernel.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(kernel - kernel.mean(axis=1)[:, None])

    result_pdf = to_pandas_by_row_id(
        preparation.kernel_principal_components(spark, rough)
    )
    np.testing.assert_allclose(result_pdf.mean(), 0, atol=1e-9)
    np.testing.assert_allclose(result_pdf.corr(), np.eye(5), atol=1e-6)
    np.testing.assert_allclose(
        result_pdf.var(ddof=0), eigenvalues[::-1][:5] / len(z), rtol=0.05
    )
    assert abs(np.corrcoef(result_pdf.kpc1, eigenvectors[:, -1])[0, 1]) > 0.999
    assert len(result_pdf.drop_duplicates()) == len(np.unique(z, axis=0))
