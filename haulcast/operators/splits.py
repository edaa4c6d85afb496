"""Train, validation and test splits."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.functions.draws import SEED, uniform
from haulcast.operators.ordered import with_global_row_number


@dataclass(frozen=True)
class SplitFractions:
    """Expected fractions of test and validation rows. The remainder is used for training."""

    test: float
    validation: float = 0.0


# Hold out 10% or 20% for testing, and use 20% of the remainder for early stopping.
NETWORK_FRACTIONS = SplitFractions(test=0.1, validation=0.18)
BOOSTING_FRACTIONS = SplitFractions(test=0.2, validation=0.16)
HOLDOUT_FRACTIONS = SplitFractions(test=0.2)


def with_split(
    df: DataFrame,
    fractions: SplitFractions,
    group_cols: Sequence[str] = ("cycle_id",),
    seed: int = SEED,
) -> DataFrame:
    """Add a `split` column that depends only on the seed and `group_cols`.

    Snapshots of a cycle are near-duplicates, so each cycle is assigned to a single split to prevent leakage.
    """
    random_value = uniform(seed, "split", *group_cols)
    split_label = F.when(random_value < fractions.test, "test").when(
        random_value < fractions.test + fractions.validation, "validation"
    )
    return df.withColumn("split", split_label.otherwise("train"))


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in the given split: 'train', 'validation' or 'test'."""
    return df.filter(F.col("split") == split_name)


def split_tail(
    df: DataFrame, order_cols: Sequence[str], validation_fraction: Fraction
) -> DataFrame:
    """Hold out exactly the last `validation_fraction` of the ordered rows. Adds `split` and a per-split `row_no`."""
    numbered, n_rows = with_global_row_number(df, order_cols, "row_no")
    n_train = int(n_rows * (1 - validation_fraction))
    is_train = F.col("row_no") < n_train
    return numbered.withColumns(
        {
            "split": F.when(is_train, "train").otherwise("validation"),
            "row_no": F.col("row_no") - F.when(is_train, 0).otherwise(n_train),
        }
    )
