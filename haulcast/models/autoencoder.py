"""Variational autoencoder (VAE) for encoding small refuelling events and generating synthetic ones."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.functions.draws import SEED, normal
from haulcast.functions.losses import bernoulli_nll, gaussian_kl, reparameterize
from haulcast.functions.values import (
    quote_identifier,
    sql_double_literal,
    to_double_array,
)
from haulcast.models.architectures import plain
from haulcast.models.objectives import Variational
from haulcast.models.registry import ModelRegistry
from haulcast.models.scoring import Model
from haulcast.models.shards import Fit
from haulcast.operators.matrices import map_vectors
from haulcast.operators.scaling import Statistics

ENCODER, DECODER = "vae_encoder", "vae_decoder"

_GENERATED_ROWS_PER_TASK = 1_000_000


def init_autoencoder_fit(
    statistics: Statistics,
    columns: Sequence[str],
    hidden_dim: int,
    latent_dim: int,
    seed: int = SEED,
) -> Fit:
    """Create an untrained VAE over the min-max scaled columns. The encoder and decoder each have one hidden layer."""
    scaler = statistics.minmax_scaler(columns)
    scaled_means = scaler.scale(np.array([statistics[name].mean for name in columns]))
    encoder = plain(len(columns), [hidden_dim], 2 * latent_dim)
    decoder = plain(latent_dim, [hidden_dim], len(columns), "sigmoid")
    return Fit(
        "vae", Variational(encoder, decoder, tuple(scaled_means.tolist())), scaler, seed
    )


@dataclass(frozen=True)
class Autoencoder:
    """A VAE's encoder and decoder.

    The encoder outputs latent means followed by log-variances. The decoder's scaler applies to its outputs.
    """

    encoder: Model
    decoder: Model

    @classmethod
    def load(cls, registry: ModelRegistry) -> "Autoencoder":
        models = registry.latest([ENCODER, DECODER])
        return cls(models[ENCODER], models[DECODER])

    def save(self, registry: ModelRegistry) -> None:
        registry.add({ENCODER: self.encoder, DECODER: self.decoder})

    @property
    def latent_names(self) -> list[str]:
        return [f"z{i + 1}" for i in range(self.decoder.network.layers[0].inputs)]

    def latent_means(self) -> list[Column]:
        """Expand the `mu` array into columns z1, z2 and so on."""
        return [F.col("mu")[i].alias(name) for i, name in enumerate(self.latent_names)]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the array columns `mu` and `log_var`."""
        latent_dim = len(self.latent_names)
        posterior_cols = {
            "mu": F.slice("_encoded", 1, latent_dim),
            "log_var": F.slice("_encoded", latent_dim + 1, latent_dim),
        }
        return (
            df.withColumn("_encoded", self.encoder.outputs())
            .withColumns(posterior_cols)
            .drop("_encoded")
        )

    def with_losses(self, df: DataFrame) -> DataFrame:
        """Add `mu`, the KL divergence `kl`, and the reconstruction cross-entropy `nll` of decoding `mu` without noise."""
        # Capture only the two models in the closure. Serialising `self` would pull in the registry and store as well.
        encoder, decoder = self.encoder, self.decoder
        latent_dim = len(self.latent_names)
        n_features = len(encoder.features)

        def encode_and_reconstruct(matrix: np.ndarray) -> np.ndarray:
            encoded = encoder.run(matrix)
            return np.hstack(
                [
                    encoded,
                    decoder.run_unscaled(encoded[:, :latent_dim]),
                    encoder.scaler.scale(matrix),
                ]
            )

        mu = F.slice("_values", 1, latent_dim)
        log_var = F.slice("_values", latent_dim + 1, latent_dim)
        decoded = F.slice("_values", 2 * latent_dim + 1, n_features)
        scaled = F.slice("_values", -n_features, n_features)
        reconstructed = df.withColumn(
            "_values",
            map_vectors(encode_and_reconstruct, to_double_array(self.encoder.features)),
        )
        losses = {
            "mu": mu,
            "kl": gaussian_kl(mu, log_var),
            "nll": bernoulli_nll(scaled, decoded),
        }
        return reconstructed.withColumns(losses).drop("_values")

    def sample(self, df: DataFrame, key_col: str, seed: int = SEED) -> DataFrame:
        """Return one row per input row and latent dimension, with a reproducible posterior sample `z`."""
        exploded = self.encode(df).select(
            key_col, F.posexplode_outer(F.arrays_zip("mu", "log_var"))
        )
        latent_params = exploded.select(
            key_col, (F.col("pos") + 1).alias("latent_no"), "col.*"
        )
        with_noise = latent_params.withColumn(
            "eps", normal(seed, "latent noise", key_col, "latent_no")
        )
        return with_noise.withColumn(
            "z", reparameterize(F.col("mu"), F.col("log_var"), F.col("eps"))
        )

    def generate(
        self,
        spark: SparkSession,
        n_rows: int,
        flag_cols: Sequence[str] = (),
        seed: int = SEED,
    ) -> DataFrame:
        """Decode `n_rows` standard normal samples into rows in the original units, rounding `flag_cols` to 0 or 1."""
        n_partitions = max(
            spark.sparkContext.defaultParallelism, n_rows // _GENERATED_ROWS_PER_TASK
        )
        row_ids = spark.range(0, n_rows, numPartitions=n_partitions).toDF(
            "synthetic_no"
        )
        latents = row_ids.select(
            "*",
            *(
                normal(seed, name, "synthetic_no").alias(name)
                for name in self.latent_names
            ),
        )
        decoded = latents.withColumn(
            "_shares",
            map_vectors(self.decoder.run_unscaled, to_double_array(self.latent_names)),
        )
        scaler, select_exprs = self.decoder.scaler, []
        for i, (name, lo, hi) in enumerate(
            zip(scaler.features, scaler.lo, scaler.hi, strict=True)
        ):
            expr = f"least({sql_double_literal(lo)} + _shares[{i}] * {sql_double_literal(hi - lo)}, {sql_double_literal(hi)})"
            select_exprs.append(
                f"{f'double({expr} >= 0.5D)' if name in flag_cols else expr} AS {quote_identifier(name)}"
            )
        return decoded.selectExpr(*latents.columns, *select_exprs)
