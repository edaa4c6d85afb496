"""Versioned model storage, and the ledger that tracks which versions are in production.

A version is one immutable row of the `model_store` table, holding the weights, feature order and scaler. Promotion
only rewrites the small `model_ledger` table, so the model, scaler and recorded error switch atomically, and a run that
stops before promotion leaves production unchanged.
"""

from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import astuple
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.models.bookkeeping import batch_by_weight_budget
from haulcast.models.network import Dense, MaxPool, Network, Reshape, RowPairs
from haulcast.models.scoring import Model
from haulcast.operators.promotion import with_promotions
from haulcast.operators.scaling import Scaler
from haulcast.operators.sensors import MODEL_NAMES
from haulcast.schema import TABLE_SCHEMAS
from haulcast.session import create_local_df
from haulcast.sources.workspace import Workspace

# Maximum number of weights loaded, and hence sent to the executors, at a time: all 15 networks at full size.
MAX_LOADED_PARAMETERS = 80_000_000

_PARAMETERLESS_LAYERS = {"reshape": Reshape, "row_pairs": RowPairs, "max_pool": MaxPool}


class ModelVersion(NamedTuple):
    model_name: str
    model_version: int


def n_parameters() -> Column:
    """Count the weights and biases in a row of `model_store`."""
    return F.expr(
        "aggregate(layers, 0L, (n, layer) -> n + size(flatten(layer.weights)) + size(layer.bias))"
    )


def _serialize_layers(model: Model) -> list[dict]:
    kind_by_type = {
        layer_type: kind for kind, layer_type in _PARAMETERLESS_LAYERS.items()
    }
    return [
        (
            {
                "weights": list(parameters[0].T),
                "bias": parameters[1],
                "activation": layer.activation,
            }
            if isinstance(layer, Dense)
            else {
                "weights": [],
                "bias": [],
                "kind": kind_by_type[type(layer)],
                "shape": astuple(layer),
            }
        )
        for layer, parameters in zip(
            model.network.layers, model.network.parameters(model.weights), strict=True
        )
    ]


def _deserialize_model(row: pa.StructScalar) -> Model:
    layers, weights = [], []
    for layer in row["layers"].values:
        if layer["kind"].is_valid:
            layers.append(
                _PARAMETERLESS_LAYERS[layer["kind"].as_py()](*layer["shape"].as_py())
            )
        else:
            bias = layer["bias"].values.to_numpy()
            kernel = (
                layer["weights"].values.flatten().to_numpy().reshape(len(bias), -1).T
            )
            layers.append(Dense(*kernel.shape, layer["activation"].as_py()))
            weights += [kernel.ravel(), bias]
    scaler = Scaler(
        *(tuple(row[name].as_py()) for name in ("features", "scale_lo", "scale_hi"))
    )
    return Model(scaler, Network(tuple(layers)), np.concatenate(weights))


def _version_filter(version_keys: Iterable[tuple[str, int]]) -> Column:
    return F.concat_ws("/", *ModelVersion._fields).isin(
        [f"{name}/{version}" for name, version in version_keys]
    )


def _get_latest_versions(versions: DataFrame, names: Collection[str]) -> dict[str, int]:
    return dict(
        versions.filter(F.col("model_name").isin(*names))
        .groupBy("model_name")
        .max("model_version")
        .collect()
    )


def _batch_versions(versions: DataFrame) -> list[list[ModelVersion]]:
    """Split versions into batches small enough to load at once. Weights are counted in Spark, not collected."""
    sizes = sorted(versions.select(*ModelVersion._fields, n_parameters()).collect())
    return batch_by_weight_budget(
        ((ModelVersion(name, version), size) for name, version, size in sizes),
        MAX_LOADED_PARAMETERS,
    )


def _fetch(
    versions: DataFrame, group: Iterable[ModelVersion]
) -> dict[ModelVersion, Model]:
    rows = versions.filter(_version_filter(group)).toArrow().to_struct_array()
    return {
        ModelVersion(
            row["model_name"].as_py(), row["model_version"].as_py()
        ): _deserialize_model(row)
        for row in rows
    }


def load_models(versions: DataFrame) -> Iterator[dict[ModelVersion, Model]]:
    """Load rows of `model_store` as models, in size-limited batches."""
    return (_fetch(versions, batch) for batch in _batch_versions(versions))


class ModelRegistry:
    """Registry of a workspace's models: those in its source data, and those added to its store since."""

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._added = workspace.table("model_store")

    def versions(self) -> DataFrame:
        dfs = [self._added.read()] if self._added.exists() else []
        if self._workspace.has_source("model_store"):
            dfs.append(self._workspace.source("model_store", pad=True))
        return reduce(
            DataFrame.unionByName,
            dfs
            or [
                create_local_df(self._workspace.spark, [], TABLE_SCHEMAS["model_store"])
            ],
        )

    def ledger(self) -> DataFrame:
        return self._workspace.read("model_ledger")

    def load(self, version_by_name: Mapping[str, int]) -> dict[str, Model]:
        """Load the given version of each named model."""
        versions_df = self.versions().filter(_version_filter(version_by_name.items()))
        batches = _batch_versions(versions_df)
        if len(batches) > 1:
            raise ValueError(
                f"Together these models have more than {MAX_LOADED_PARAMETERS} weights"
            )
        if missing := version_by_name.items() - {
            version for batch in batches for version in batch
        }:
            raise LookupError(f"These versions are not stored: {sorted(missing)}")
        return {
            name: model
            for batch in batches
            for (name, _), model in _fetch(versions_df, batch).items()
        }

    def latest(self, names: Collection[str]) -> dict[str, Model]:
        """Load the latest version of each named model."""
        latest_versions = _get_latest_versions(self.versions(), names)
        return self.load({name: latest_versions.get(name, 1) for name in names})

    def production(
        self, names: Collection[str] = MODEL_NAMES
    ) -> dict[str, tuple[int, Model]]:
        """Return the version and model for each named model that is in production."""
        production_df = self.ledger().filter(
            F.col("model_name").isin(*names) & F.col("model_version").isNotNull()
        )
        version_by_name = dict(production_df.select(*ModelVersion._fields).collect())
        return {
            name: (version_by_name[name], model)
            for name, model in self.load(version_by_name).items()
        }

    def add(
        self, models: Mapping[str, Model], run: str | None = None
    ) -> dict[str, int]:
        """Store each model as the next version of its name, all in one commit, and return the version numbers.

        Idempotent per `run`: repeating a run returns its original version numbers, regardless of later writes.
        """
        for previous_run in self._added.runs() if run else ():
            if isinstance(previous_run, dict) and previous_run["name"] == run:
                return previous_run["versions"]
        existing_df = self.versions().select(*ModelVersion._fields)
        if self._workspace.has_source("model_ledger"):
            existing_df = existing_df.unionByName(
                self._workspace.source("model_ledger", *ModelVersion._fields, pad=True)
            )
        latest_versions = _get_latest_versions(existing_df, models)
        new_versions = {name: (latest_versions.get(name) or 0) + 1 for name in models}
        rows = [
            (
                name,
                new_versions[name],
                model.features,
                model.scaler.lo,
                model.scaler.hi,
                _serialize_layers(model),
            )
            for name, model in models.items()
        ]
        versions_df = create_local_df(
            self._workspace.spark, rows, TABLE_SCHEMAS["model_store"], batch_rows=1
        )
        self._added.append(versions_df, {"name": run, "versions": new_versions})
        return new_versions

    def has_promoted(self, run: str) -> bool:
        """Return whether the run has ever committed to the ledger."""
        return run in self._workspace.table("model_ledger").runs()

    def promote(self, candidates_df: DataFrame, run: str) -> None:
        """Promote the candidates that meet the promotion criteria against the current ledger. Idempotent per run."""
        if not self.has_promoted(run):
            self._workspace.table("model_ledger").replace(
                with_promotions(self.ledger(), candidates_df), run
            )

    def export(self, path: str) -> "ModelRegistry":
        """Copy the ledger and all versions of its models to a self-contained registry, and return that registry."""
        destination = Workspace(self._workspace.spark, path, path)
        ledger_df = self.ledger()
        destination.table("model_store").replace(
            self.versions().join(ledger_df, "model_name", "left_semi")
        )
        destination.table("model_ledger").replace(ledger_df)
        return ModelRegistry(destination)
