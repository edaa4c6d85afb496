"""Trained networks as column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.functions.values import parse_boolean, literal_at_index, to_double_array
from haulcast.models.network import Network
from haulcast.operators.matrices import apply_in_tiles, map_vectors
from haulcast.operators.scaling import Scaler
from haulcast.operators.sensors import SensorFeatures


@dataclass(frozen=True, eq=False)
class Model:
    """A network with its weights, and the scaler that names, orders and scales its inputs."""

    scaler: Scaler
    network: Network
    weights: np.ndarray

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaler.features

    def run_unscaled(self, matrix: np.ndarray) -> np.ndarray:
        return apply_in_tiles(
            lambda tile: self.network.outputs(self.weights, tile), matrix
        )

    def run(self, matrix: np.ndarray) -> np.ndarray:
        """The outputs for rows of raw features; NaN for a row that lacks one."""
        outputs = self.run_unscaled(self.scaler.scale(matrix))
        outputs[np.isnan(matrix).any(axis=1)] = np.nan
        return outputs

    def outputs(self) -> Column:
        """All outputs as an array; its elements are null where an input is."""
        return map_vectors(self.run, to_double_array(self.features))

    def prediction(self) -> Column:
        return self.outputs()[0]


def _index_shared_features(
    models: Sequence[Model],
) -> tuple[list[str], list[list[int]]]:
    """The features of all the models, and where among them each model finds its own."""
    names = list(dict.fromkeys(name for model in models for name in model.features))
    return names, [[names.index(name) for name in model.features] for model in models]


def predict_all(models: Sequence[Model]) -> Column:
    """An array with one prediction per model. The features cross into Python once for all of them."""
    names, places = _index_shared_features(models)

    def run_all(matrix: np.ndarray) -> np.ndarray:
        return np.hstack(
            [
                model.run(matrix[:, own])
                for model, own in zip(models, places, strict=True)
            ]
        )

    return (
        map_vectors(run_all, to_double_array(names)) if models else to_double_array([])
    )


def score_with_models(
    rows: DataFrame, models: Sequence[Model], *kept: str | Column
) -> DataFrame:
    """One row per row and model that has its inputs: the `kept` columns, `model_no` from 0, and `predicted`."""
    scored = rows.select(
        *kept, F.posexplode(predict_all(models)).alias("model_no", "predicted")
    )
    return scored.filter(F.col("predicted").isNotNull())


def predict_routed(models: Mapping[int, Model], route: str) -> Column:
    """The prediction of the model whose key is in the column `route`; null if there is none.

    Rows are routed inside each batch, so nothing is shuffled however unevenly the models are used.
    """
    names, places = _index_shared_features(list(models.values()))

    def run_chosen(matrix: np.ndarray) -> np.ndarray:
        outputs = np.full((len(matrix), 1), np.nan)
        for (key, model), own in zip(models.items(), places, strict=True):
            chosen = np.flatnonzero(matrix[:, -1] == key)
            if len(chosen):
                outputs[chosen] = model.run(matrix[np.ix_(chosen, own)])
        return outputs

    return map_vectors(run_chosen, to_double_array([*names, route]))[0]


def prepare_live_inputs(snapshots: DataFrame) -> DataFrame:
    """A snapshot's litres and flag describe the last refuelling. The coming one is taken to be normal."""
    return snapshots.withColumns(
        {
            "prev_quantity": F.col("quantity"),
            "prev_normal": parse_boolean(F.col("is_normal")).cast("int"),
            "is_normal": F.lit(1),
        }
    )


def estimate_litres(
    snapshots: DataFrame,
    sensors: SensorFeatures,
    production: Mapping[str, tuple[int, Model]],
    *kept: str
) -> DataFrame:
    """Score each snapshot with the production model for exactly the sensors that it has. Works on streams too.

    Returns the `kept` columns, `model_name`, `model_version` and `predicted`. No smaller model stands in for one
    that has never been promoted.
    """
    combinations = sensors.combinations()
    served = {
        each.mask: production[each.name]
        for each in combinations
        if each.name in production
    }
    names = [None, *(each.name for each in combinations)]
    versions = [
        served[mask][0] if mask in served else None for mask in range(len(names))
    ]
    return (
        prepare_live_inputs(snapshots)
        .withColumn("_sensors", sensors.mask())
        .select(
            *kept,
            literal_at_index(names, "_sensors").alias("model_name"),
            literal_at_index(versions, "_sensors")
            .cast("bigint")
            .alias("model_version"),
            predict_routed(
                {mask: model for mask, (_, model) in served.items()}, "_sensors"
            ).alias("predicted"),
        )
    )
