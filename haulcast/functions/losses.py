"""Loss terms for the fuel networks and the variational autoencoder."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loss weight for a batch with no underestimates, and the epsilon used to clip probabilities away from 0 and 1.
BASE_PENALTY = 0.1
PROBABILITY_MARGIN = 1e-7


def underestimate_penalty_factor(n_underestimates, batch_size):
    """Return the multiplier for a batch's squared error. Accepts columns or Python numbers.

    Underestimates are penalized because a truck that uses more fuel than predicted may run out.
    """
    return BASE_PENALTY + n_underestimates / batch_size


def _array_sum(terms: Column) -> Column:
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)


def gaussian_kl(means: Column, log_variances: Column) -> Column:
    """Return the KL divergence of a diagonal Gaussian from the standard normal. `expm1` keeps it non-negative."""
    return 0.5 * _array_sum(
        F.zip_with(
            means,
            log_variances,
            lambda mu, logvar: mu * mu + (F.expm1(logvar) - logvar),
        )
    )


def bernoulli_nll(targets: Column, probabilities: Column) -> Column:
    """Return the binary cross-entropy, summed over the array elements."""

    def log_likelihood(y: Column, p: Column) -> Column:
        p = F.least(
            F.greatest(p, F.lit(PROBABILITY_MARGIN)), F.lit(1 - PROBABILITY_MARGIN)
        )
        return y * F.log(p) + (1 - y) * F.log(1 - p)

    return -_array_sum(F.zip_with(targets, probabilities, log_likelihood))


def reparameterize(mean: Column, log_variance: Column, noise: Column) -> Column:
    """Sample the latent distribution with the reparameterization trick, given standard normal `noise`."""
    return mean + F.exp(0.5 * log_variance) * noise
