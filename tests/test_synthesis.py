import tracemalloc

import numpy as np
import pandas as pd
import pytest

from haulcast.models.autoencoder import Autoencoder
from haulcast.models.registry import ModelRegistry
from haulcast.operators.neighbours import _find_nearest_sites, find_nearest_neighbours
from haulcast.operators.resemblance import compare_distributions
from haulcast.plans import synthesis
from haulcast.schema import FEATURES, FLAGS, TARGET
from haulcast.session import create_local_df
from haulcast.sources.workspace import Workspace
from tests.comparison import to_pandas_by_row_id, relative_mae, rows_of
from tests.sample_data import (
    read_complete_feature_rows,
    generate_feature_rows,
    write_source,
)

COLUMNS = [TARGET, *FEATURES]
LATENT = ["z1", "z2", "z3", "z4", "z5"]


def pairwise_distances(vectors: np.ndarray) -> np.ndarray:
    distances = np.array(
        [np.sqrt(np.square(vectors - vector).sum(axis=1)) for vector in vectors]
    )
    np.fill_diagonal(distances, np.inf)
    return distances


def minority_with_distances(source: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    minority = read_complete_feature_rows(source).query(
        "origin == 'cycle' and quantity <= 2000"
    )
    features = minority[list(FEATURES)]
    scaled = (features - features.min()) / (features.max() - features.min()).replace(
        0, 1
    )
    return minority, pd.DataFrame(
        pairwise_distances(scaled.to_numpy()), minority.index, minority.index
    )


def test_nearest_neighbours_are_exact_for_small_table(spark, planted):
    _, distances = minority_with_distances(planted)
    expected = [
        (row_id, rank, neighbour_id, pytest.approx(distance))
        for row_id in distances.index
        for rank, (neighbour_id, distance) in enumerate(
            distances[row_id].sort_values(kind="stable").head().items(), 1
        )
    ]
    assert rows_of(synthesis.find_minority_neighbours(spark, planted)) == expected


@pytest.mark.parametrize("count", [4000, 4200])
def test_neighbour_recall_meets_threshold_across_table_sizes(spark, count):
    vectors = np.random.default_rng(count).random((count, 6))
    points_df = create_local_df(
        spark, enumerate(vectors.tolist()), "id long, vector array<double>"
    )
    knn_distances = np.array(
        [
            [neighbour["distance"] for neighbour in row]
            for _, row in rows_of(find_nearest_neighbours(points_df, 5))
        ]
    )
    assert (
        knn_distances <= np.sort(pairwise_distances(vectors))[:, 4:5] * (1 + 1e-12)
    ).mean() > 0.94


def test_partitioned_search_maintains_recall_with_duplicates_near_duplicates_and_outliers(
    spark, limit_groups
):
    limit_groups(200)
    rng = np.random.default_rng(7)
    uniform_points = rng.random((1200, 8))
    near_duplicates = 0.2 + 1e-9 * rng.random((800, 8))
    vectors = np.vstack(
        [uniform_points, np.full((1000, 8), 0.5), near_duplicates, [[1e6] * 8]]
    )
    points_df = create_local_df(
        spark, enumerate(vectors.tolist()), "id long, vector array<double>"
    )
    actual = rows_of(find_nearest_neighbours(points_df, 5, max_cell=300))
    assert [point_id for point_id, _ in actual] == list(range(len(vectors)))

    knn_ids, knn_distances = (
        np.array([[neighbour[field] for neighbour in row] for _, row in actual])
        for field in ("id", "distance")
    )
    distances = pairwise_distances(vectors)
    np.testing.assert_allclose(
        knn_distances, np.take_along_axis(distances, knn_ids, axis=1)
    )
    assert (np.diff(knn_distances) >= 0).all() and all(
        len(set(row)) == 5 for row in knn_ids
    )
    in_top_k = knn_distances <= np.sort(distances)[:, 4:5] * (1 + 1e-12)
    assert (
        in_top_k[:1200].mean() > 0.9
        and in_top_k[1200:2200].all()
        and in_top_k[2200:].mean() > 0.9
    )


def test_find_nearest_sites_does_not_materialise_full_distance_matrix():
    queries, sites = np.split(np.random.default_rng(3).random((21_000, 27)), [20_000])
    tracemalloc.start()
    try:
        nearest_indices, squared_distances = _find_nearest_sites(queries, sites, 2)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(queries) * len(sites) / 2
    expected = np.square(queries[::199, None] - sites).sum(axis=2)
    np.testing.assert_array_equal(
        np.sort(nearest_indices[::199]), np.sort(np.argsort(expected)[:, :2])
    )
    np.testing.assert_allclose(
        np.sort(squared_distances[::199]), np.sort(expected)[:, :2]
    )


@pytest.mark.parametrize("count", [1, 3])
def test_neighbour_search_and_oversampling_handle_fewer_than_k_rows(
    spark, tmp_path, count
):
    source = write_source(
        tmp_path,
        feature_rows=generate_feature_rows(20)[-count:].assign(
            origin="cycle", quantity=100.0
        ),
    )
    assert synthesis.find_minority_neighbours(spark, source).count() == count * (
        count - 1
    )
    assert synthesis.oversample_minority(spark, source).count() == (
        count if count > 1 else 0
    )


def test_oversampling_interpolates_between_nearest_neighbours(spark, planted):
    minority, distances = minority_with_distances(planted)
    synthetic = to_pandas_by_row_id(synthesis.oversample_minority(spark, planted))
    assert synthetic.index.equals(
        minority.index
    ) and synthetic.gap.mean() == pytest.approx(0.5, abs=0.04)
    ranks = [
        (distances[row_id] < distances[row_id][neighbour_id]).sum()
        for row_id, neighbour_id in synthetic.neighbour_id.items()
    ]
    assert set(ranks) == {0, 1, 2, 3, 4}
    deltas = (
        minority.loc[synthetic.neighbour_id, COLUMNS].to_numpy() - minority[COLUMNS]
    )
    expected = minority[COLUMNS] + synthetic[["gap"]].to_numpy() * deltas
    expected[list(FLAGS)] = minority[list(FLAGS)]
    np.testing.assert_allclose(synthetic[COLUMNS], expected)


def test_autoencoder_outperforms_mean_baseline_on_test_split(spark, planted, store):
    result = to_pandas_by_row_id(synthesis.train_autoencoder(spark, planted, store))
    minority, _ = minority_with_distances(planted)
    assert result.index.equals(minority.index) and result.kl.min() >= 0
    train = minority[COLUMNS][result.split == "train"]
    scaled = (minority[COLUMNS] - train.min()) / (train.max() - train.min())
    mean = scaled[result.split == "train"].mean()
    baseline_nll = -(scaled * np.log(mean) + (1 - scaled) * np.log(1 - mean)).sum(
        axis=1
    )
    assert (baseline_nll - result.nll)[result.split == "test"].mean() > 0.3

    history = (
        Workspace(spark, planted, store)
        .report_table("autoencoder_history")
        .read()
        .toPandas()
    )
    test_loss = (result.kl + result.nll)[result.split == "test"].mean()
    assert len(history) == 50 and history.test_loss.iloc[-1] == pytest.approx(
        test_loss, rel=1e-4
    )
    assert (
        to_pandas_by_row_id(synthesis.encode_latent(spark, planted, store))
        .loc[minority.index, LATENT]
        .equals(result[LATENT])
    )


def test_latent_samples_follow_encoder_distribution(spark, rough):
    minority = read_complete_feature_rows(rough).query("quantity <= 2000")
    encoder = Autoencoder.load(ModelRegistry(Workspace(spark, rough))).encoder
    samples = (
        synthesis.sample_latent(spark, rough)
        .toPandas()
        .pivot(index="row_id", columns="latent_no")
    )
    np.testing.assert_allclose(
        samples[["mu", "log_var"]],
        encoder.run(minority[list(encoder.features)].to_numpy()),
    )
    np.testing.assert_allclose(
        samples.z, samples.mu + np.exp(samples.log_var / 2) * samples.eps
    )
    np.testing.assert_allclose(samples.eps.cov(), np.eye(5), atol=0.1)


def test_generated_rows_match_decoded_latent_samples(spark, tiny):
    decoder = Autoencoder.load(ModelRegistry(Workspace(spark, tiny))).decoder
    synthetic = (
        synthesis.generate_synthetic_rows(spark, tiny)
        .toPandas()
        .set_index("synthetic_no")
        .sort_index()
    )
    assert list(synthetic.index) == list(
        range(len(read_complete_feature_rows(tiny).query("quantity <= 2000")))
    )
    lo = np.array(decoder.scaler.lo)
    hi = np.array(decoder.scaler.hi)
    expected = pd.DataFrame(
        lo + decoder.run_unscaled(synthetic[LATENT].to_numpy()) * (hi - lo),
        columns=decoder.features,
    )
    expected[list(FLAGS)] = np.floor(expected[list(FLAGS)] + 0.5)
    assert list(synthetic.columns) == LATENT + COLUMNS
    np.testing.assert_allclose(synthetic[COLUMNS], expected[COLUMNS])


def test_each_oversampling_variant_uses_its_own_training_set(spark, small, store):
    scored = to_pandas_by_row_id(synthesis.evaluate_oversampling(spark, small, store))
    variants = ("real", "snapshots", "interpolated", "decoded")
    assert max(relative_mae(scored, f"predicted_{name}") for name in variants) < 0.35

    train = scored[scored.split == "train"]
    design_matrix = read_complete_feature_rows(small)[list(FEATURES)].assign(
        intercept=1.0
    )
    weights = np.linalg.lstsq(design_matrix.loc[train.index], train.actual)[0]
    np.testing.assert_allclose(
        scored.predicted_real, design_matrix.loc[scored.index] @ weights
    )
    report_df = (
        Workspace(spark, small, store).report_table("oversampling_errors").read()
    )
    train_sizes = dict(rows_of(report_df, "model", "n_train"))
    assert (
        report_df.count() == 8
        and train_sizes["real"] == len(train) < train_sizes["snapshots"]
    )
    assert (
        train_sizes["interpolated"]
        == train_sizes["decoded"]
        == len(train) + (train.actual <= 2000).sum()
    )


def brute_force_audit_metrics(
    source: pd.DataFrame, synthetic: pd.DataFrame
) -> pd.DataFrame:
    """Compute the expected per-column audit metrics by brute force."""

    def compute_ks_statistic(name: str) -> float:
        values = np.append(source[name], synthetic[name])[:, None]
        ecdfs = [
            (pdf[name].to_numpy() <= values).mean(axis=1) for pdf in (source, synthetic)
        ]
        return np.abs(ecdfs[0] - ecdfs[1]).max()

    varying_cols = [
        name
        for name in source
        if min(source[name].nunique(), synthetic[name].nunique()) > 1
    ]
    correlation_gaps = (
        (source[varying_cols].corr() - synthetic[varying_cols].corr())
        .abs()
        .mask(np.eye(len(varying_cols), dtype=bool))
    )
    metrics = [
        source.count(),
        synthetic.count(),
        source.mean(),
        source.std(ddof=0),
        synthetic.mean(),
    ]
    metrics += [
        synthetic.std(ddof=0),
        source.columns.to_series().map(compute_ks_statistic),
        correlation_gaps.max(),
    ]
    return pd.concat(metrics, axis=1).sort_index()


def test_audit_matches_brute_force_for_both_synthesis_methods(spark, rough, store):
    audit = synthesis.audit_synthetic_rows(spark, rough, store).toPandas()
    minority = read_complete_feature_rows(rough).query("quantity <= 2000")
    assert len(audit) == 56
    for method, source in {
        "decoded": minority,
        "interpolated": minority.query("origin == 'cycle'"),
    }.items():
        synthetic = (
            Workspace(spark, rough, store).table(f"{method}_rows").read().toPandas()
        )
        actual = (
            audit[audit.method == method]
            .set_index("column_name")
            .sort_index()
            .drop(columns="method")
        )
        np.testing.assert_allclose(
            actual,
            brute_force_audit_metrics(source[COLUMNS], synthetic[COLUMNS]),
            atol=1e-9,
        )


def test_compare_distributions_handles_ties_constants_and_empty_source(spark):
    source_df = create_local_df(
        spark,
        [(1, 1, 5), (1, 2, 6), (2, 3, 7), (4, 4, 8)],
        "a double, b double, c double",
    )
    synthetic_df = create_local_df(spark, [(1, 4, 0), (3, 2, 0)], source_df.schema)
    actual = rows_of(
        compare_distributions(source_df, synthetic_df, "abc"),
        "column_name",
        "distance",
        "correlation_gap",
    )
    expected_gap = pytest.approx(1 + np.corrcoef([1, 1, 2, 4], [1, 2, 3, 4])[0, 1])
    assert actual == [
        ("a", 0.25, expected_gap),
        ("b", 0.25, expected_gap),
        ("c", 1.0, None),
    ]
    assert rows_of(compare_distributions(source_df.limit(0), synthetic_df, "a")) == [
        ("a", 0, 2, None, None, 2.0, 1.0, None, None)
    ]
