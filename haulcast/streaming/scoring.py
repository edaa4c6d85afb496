"""Streaming inference that estimates the litres used so far for each incoming snapshot."""

from pyspark.sql import DataFrame, SparkSession

from haulcast.models.registry import ModelRegistry
from haulcast.models.scoring import estimate_litres
from haulcast.operators.sensors import SensorFeatures
from haulcast.schema import SNAPSHOT_KEY
from haulcast.sources.workspace import Workspace
from haulcast.streaming.landing import LandingZone


def score_arriving_snapshots(
    spark: SparkSession, source_dir: str, store_dir: str, landing: LandingZone
) -> DataFrame:
    """Score each incoming snapshot with the production model for its sensors, and return all predictions so far.

    Predictions are appended to the `live_predictions` Parquet sink, whose metadata log ensures exactly-once output.
    The query is stateless and needs no shuffle. Newly promoted models are picked up on restart.
    """
    workspace = Workspace(spark, source_dir, store_dir)
    sensors = SensorFeatures.from_table(workspace.read("sensor_columns"))
    production_models = ModelRegistry(workspace).production()
    scored_df = estimate_litres(
        landing.read(spark, "snapshot_files"),
        sensors,
        production_models,
        "line_id",
        *SNAPSHOT_KEY
    )
    output_path = (workspace.store / "live_predictions").path
    writer = scored_df.writeStream.format("parquet").option("path", output_path)
    landing.start(writer, workspace, "live_predictions").awaitTermination()
    return spark.read.schema(scored_df.schema).parquet(output_path)
