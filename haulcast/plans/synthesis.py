"""Oversampling of small refuellings, which are rare, using an autoencoder or nearest-neighbour interpolation."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.functions.draws import SEED
from haulcast.models.autoencoder import Autoencoder, init_autoencoder_fit
from haulcast.models.linear import LeastSquares
from haulcast.models.registry import ModelRegistry
from haulcast.models.schedule import TrainingSchedule
from haulcast.models.training import Trainer
from haulcast.operators.merge import union_tagged
from haulcast.operators.metrics import is_real_cycle
from haulcast.operators.oversampling import (
    DEFAULT_NEIGHBOURS,
    interpolate,
    find_similar_rows,
)
from haulcast.operators.resemblance import compare_distributions
from haulcast.operators.scaling import compute_statistics
from haulcast.operators.splits import HOLDOUT_FRACTIONS, filter_split, with_split
from haulcast.plans.common import (
    select_scored_columns,
    read_complete_rows,
    summarise_errors_by_model,
)
from haulcast.schema import FEATURES, FLAGS, TARGET
from haulcast.session import run_concurrently, create_local_df, materialize
from haulcast.sources.workspace import Workspace

MAX_SMALL_LITRES = 2000


def _is_small(litres_column: str = TARGET) -> Column:
    return F.col(litres_column) <= MAX_SMALL_LITRES


def _materialize_small_cycles(workspace: Workspace) -> DataFrame:
    """Materialize the minority class (small real refuellings), a small subset of the table that is read repeatedly."""
    return materialize(
        read_complete_rows(workspace).filter(_is_small() & is_real_cycle())
    )


def _load_small_rows_and_autoencoder(
    workspace: Workspace,
) -> tuple[DataFrame, Autoencoder]:
    return read_complete_rows(workspace).filter(_is_small()), Autoencoder.load(
        ModelRegistry(workspace)
    )


def train_autoencoder(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    hidden: int = 14,
    latent: int = 5,
    schedule: TrainingSchedule = TrainingSchedule(
        epochs=50, batch_size=100, sync_steps=10
    ),
) -> DataFrame:
    """Fit a variational autoencoder to the small real refuellings and return their latent encodings and losses.

    The encoder and decoder are added to the registry, and per-epoch losses are reported in `autoencoder_history`.
    """
    workspace = Workspace(spark, source_dir, store_dir)
    columns = (TARGET, *FEATURES)
    df = with_split(_materialize_small_cycles(workspace), HOLDOUT_FRACTIONS)
    train_stats = compute_statistics(filter_split(df, "train"), columns)
    # The test split is used for validation, but with `steered=False` its loss is only logged and does not affect training.
    trainer = Trainer(
        df.replace("test", "validation", "split"),
        ["row_id"],
        replace(schedule, steered=False),
    )
    (fit,) = trainer.train([init_autoencoder_fit(train_stats, columns, hidden, latent)])
    autoencoder = Autoencoder(*fit.model())
    autoencoder.save(ModelRegistry(workspace))
    history = [
        (epoch.epoch_no, epoch.loss, epoch.val_loss) for epoch in fit.progress.history
    ]
    workspace.report_values(
        "autoencoder_history", history, "epoch_no int, loss double, test_loss double"
    )
    return autoencoder.with_losses(df).select(
        "row_id", "split", TARGET, *autoencoder.latent_means(), "kl", "nll"
    )


def encode_latent(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Encode every small refuelling with the stored autoencoder and return its latent means."""
    df, autoencoder = _load_small_rows_and_autoencoder(
        Workspace(spark, source_dir, store_dir)
    )
    return autoencoder.encode(df).select("row_id", TARGET, *autoencoder.latent_means())


def autoencoder_loss(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the stored autoencoder's loss for each small refuelling: KL divergence plus reconstruction loss."""
    df, autoencoder = _load_small_rows_and_autoencoder(
        Workspace(spark, source_dir, store_dir)
    )
    return autoencoder.with_losses(df).select(
        "row_id", "kl", "nll", (F.col("kl") + F.col("nll")).alias("loss")
    )


def sample_latent(
    spark: SparkSession, source_dir: str, store_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible sample from each small refuelling's latent distribution, one row per dimension."""
    df, autoencoder = _load_small_rows_and_autoencoder(
        Workspace(spark, source_dir, store_dir)
    )
    return autoencoder.sample(df, "row_id", seed)


def generate_synthetic_rows(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    count: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Write samples from the stored decoder to `decoded_rows`. `count` defaults to the number of small refuellings."""
    workspace = Workspace(spark, source_dir, store_dir)
    df, autoencoder = _load_small_rows_and_autoencoder(workspace)
    latent_columns = autoencoder.latent_names
    generated = autoencoder.generate(
        spark, df.count() if count is None else count, FLAGS, seed
    )
    return workspace.table("decoded_rows").replace(
        generated.select("synthetic_no", *latent_columns, TARGET, *FEATURES)
    )


def find_minority_neighbours(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    k: int = DEFAULT_NEIGHBOURS,
) -> DataFrame:
    """Find each small real refuelling's `k` nearest neighbours within the minority class, ranked by distance."""
    neighbours = find_similar_rows(
        _materialize_small_cycles(Workspace(spark, source_dir, store_dir)), FEATURES, k
    )
    return neighbours.select(
        "row_id", F.posexplode("neighbours").alias("nearer", "neighbour")
    ).select(
        "row_id",
        (F.col("nearer") + 1).alias("neighbour_rank"),
        F.col("neighbour.id").alias("neighbour_id"),
        "neighbour.distance",
    )


def oversample_minority(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    k: int = DEFAULT_NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Write one synthetic row per small real refuelling to `interpolated_rows`, by nearest-neighbour interpolation."""
    workspace = Workspace(spark, source_dir, store_dir)
    synthetic = interpolate(
        _materialize_small_cycles(workspace), FEATURES, TARGET, FLAGS, k, seed
    )
    return workspace.table("interpolated_rows").replace(synthetic)


def audit_synthetic_rows(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Generate synthetic rows with both methods and compare each column's distribution with the source data.

    `decoded` rows are compared with all small refuellings, and `interpolated` rows with only the small real ones.
    A large `distance` means a distribution was not preserved, and a large `correlation_gap` means a correlation between
    two columns was lost or introduced. The result is also written to the `synthetic_audit` report.
    """
    workspace = Workspace(spark, source_dir, store_dir)
    columns = (TARGET, *FEATURES)
    minority = read_complete_rows(workspace).filter(_is_small())
    job_args = (spark, source_dir, workspace.store.path)
    decoded_metrics, interpolated_metrics = run_concurrently(
        spark,
        lambda: compare_distributions(
            minority, generate_synthetic_rows(*job_args), columns
        ),
        lambda: compare_distributions(
            minority.filter(is_real_cycle()), oversample_minority(*job_args), columns
        ),
    )
    audit = union_tagged(
        {"decoded": decoded_metrics, "interpolated": interpolated_metrics}, "method"
    )
    return workspace.report(
        "synthetic_audit", audit.select("method", *decoded_metrics.columns)
    )


def evaluate_oversampling(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Score the real cycles with least-squares models fitted on real cycles alone and with each augmentation method.

    The `oversampling_errors` report lists each variant's training row count and test errors, for all and small cycles.
    """
    workspace = Workspace(spark, source_dir, store_dir)
    df = with_split(read_complete_rows(workspace), HOLDOUT_FRACTIONS)
    train = filter_split(df, "train")
    minority = materialize(train.filter(is_real_cycle() & _is_small()))
    autoencoder = Autoencoder.load(ModelRegistry(workspace))
    baseline, *augmentations = run_concurrently(
        spark,
        lambda: LeastSquares.of(train.filter(is_real_cycle()), FEATURES),
        lambda: LeastSquares.of(train.filter(F.col("origin") == "snapshot"), FEATURES),
        lambda: LeastSquares.of(
            materialize(interpolate(minority, FEATURES, TARGET, FLAGS)), FEATURES
        ),
        lambda: LeastSquares.of(
            autoencoder.generate(spark, minority.count(), FLAGS), FEATURES
        ),
    )
    variants = dict(
        zip(
            ("real", "snapshots", "interpolated", "decoded"),
            [baseline, *map(baseline.plus, augmentations)],
            strict=True,
        )
    )
    predictions = (
        problem.solve()[0].prediction().alias(f"predicted_{name}")
        for name, problem in variants.items()
    )
    scored = workspace.table("oversampling_predictions").replace(
        select_scored_columns(df.filter(is_real_cycle()), *predictions)
    )

    row_sets = F.when(_is_small("actual"), F.lit(["all", "small"])).otherwise(
        F.lit(["all"])
    )
    errors = summarise_errors_by_model(
        filter_split(scored, "test").withColumn("row_set", F.explode(row_sets)),
        "row_set",
    )
    train_counts = create_local_df(
        spark,
        ((name, problem.n_rows) for name, problem in variants.items()),
        "model string, n_train bigint",
    )
    workspace.report("oversampling_errors", train_counts.join(errors, "model", "left"))
    return scored
