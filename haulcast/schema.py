"""Schemas for the fleet tables, and column lists shared across jobs.

A *cycle* runs from one refuelling of a truck to the next; the litres dispensed at its end are the target.
A *snapshot* is the telemetry of a cycle that is still in progress.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TARGET = "quantity"
FLAGS = ("is_normal", "prev_normal")
CYCLE_KEY = ("entity", "end_ts")
SNAPSHOT_KEY = ("entity", "snap_ts")
LABEL_KEY = ("entity", "snap_ts", "end_ts")
HISTORY_KEYS = {"cycle_history": CYCLE_KEY, "snapshot_history": SNAPSHOT_KEY}

# Telemetry columns of cycles and snapshots, in table order. subiendo, bajando and plano mean uphill,
# downhill and level; c means loaded and v means empty.
MEASURES = (
    "elapsed",
    "progress",
    "payload",
    "loaded",
    "mean_cycle",
    "idle",
    "active",
    "t_final",
    "distancia_gps",
    "num_cargado",
    "num_registros",
    "num_cargado_subiendo",
    "diff_cota_sub",
    "diff_cota",
    "numero_cargas",
    "vel_mean",
    "vel025",
    "vel075",
    "distancia_pendiente",
    "t_encendido",
    *(
        f"{measure}_{slope}_{load}"
        for measure in ("velocidad", "segundos", "dist", "fuerza")
        for slope in ("subiendo", "bajando", "plano")
        for load in ("c", "v")
    ),
    "angulo",
    "aceleracion_positiva",
    "fuerza_motriz_sum",
    "fuerza_motriz_mean",
    "t_cargas_diff",
    "presion_total",
    "presion_media",
    "temp_neumaticos",
    "t_cargado_mems",
    "velocidad_origin_destination",
    "distancia_origin_destination",
    "t_encendido_mems",
    "prediccion_fuel_rate",
    "rpm",
)

# Engine readings are optional: a row without them is still valid for training.
ENGINE_MEASURES = ("prediccion_fuel_rate", "rpm")
CORE_MEASURES = tuple(name for name in MEASURES if name not in ENGINE_MEASURES)

# Feature columns of a training set, in table order.
FEATURES = (
    "prev_quantity",
    "t_final",
    "distancia_gps",
    "elapsed",
    "num_registros",
    "diff_cota_sub",
    "diff_cota",
    "active",
    "idle",
    "is_normal",
    "prev_normal",
    "vel_mean",
    "vel025",
    "vel075",
    "distancia_pendiente",
    "payload",
    "loaded",
    "numero_cargas",
    "mean_cycle",
    "presion_total",
    "presion_media",
    "temp_neumaticos",
    "t_cargado_mems",
    "t_encendido_mems",
    "prediccion_fuel_rate",
    "rpm",
    "progress",
)

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
INSTANT = TimestampType()


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_FILE_LINE_FIELDS = dict(line_id=LONG, file_path=TEXT)
_CYCLE_FIELDS = dict(
    entity=LONG,
    end_ts=INSTANT,
    start_ts=INSTANT,
    quantity=DOUBLE,
    prev_quantity=DOUBLE,
    is_normal=TEXT,
    prev_normal=TEXT,
    **dict.fromkeys(MEASURES, DOUBLE),
)
_SNAPSHOT_FIELDS = dict(
    entity=LONG,
    snap_ts=INSTANT,
    ref_ts=INSTANT,
    quantity=DOUBLE,
    is_normal=TEXT,
    prediction=DOUBLE,
    **dict.fromkeys(MEASURES, DOUBLE),
)
# Dense layers use the first three fields. Convolutional network layers that have no weights use the last two.
_LAYER_SCHEMA = _struct(
    weights=ArrayType(ArrayType(DOUBLE)),
    bias=ArrayType(DOUBLE),
    activation=TEXT,
    kind=TEXT,
    shape=ArrayType(IntegerType()),
)

LABEL_SCHEMA = _struct(
    entity=LONG,
    snap_ts=INSTANT,
    end_ts=INSTANT,
    ref_ts=INSTANT,
    quantity=DOUBLE,
    prev_quantity=DOUBLE,
    is_normal=TEXT,
    prev_normal=TEXT,
    **dict.fromkeys(MEASURES, DOUBLE),
)

# Schemas of the tables in a source folder.
TABLE_SCHEMAS = {
    "cycle_history": _struct(**_CYCLE_FIELDS),
    "snapshot_history": _struct(**_SNAPSHOT_FIELDS),
    "cycle_files": _struct(**_FILE_LINE_FIELDS, **_CYCLE_FIELDS),
    "snapshot_files": _struct(**_FILE_LINE_FIELDS, **_SNAPSHOT_FIELDS),
    "status_files": _struct(
        **_FILE_LINE_FIELDS,
        entity=LONG,
        checked_ts=INSTANT,
        sensor=TEXT,
        health=TEXT,
        detail=TEXT,
    ),
    "legacy_exports": _struct(file_id=LONG, body=TEXT),
    "feature_rows": _struct(
        row_id=LONG,
        cycle_id=LONG,
        origin=TEXT,
        quantity=DOUBLE,
        **dict.fromkeys(FEATURES, DOUBLE),
    ),
    "holdout_scores": _struct(
        score_id=LONG,
        run_id=LONG,
        model_name=TEXT,
        row_id=LONG,
        origin=TEXT,
        actual=DOUBLE,
        predicted=DOUBLE,
    ),
    "fit_epochs": _struct(
        trial_id=LONG,
        fit_no=LONG,
        epoch_no=LONG,
        loss=DOUBLE,
        val_loss=DOUBLE,
        config=_struct(units=ArrayType(IntegerType()), activation=TEXT, dropout=DOUBLE),
    ),
    "sensor_columns": _struct(sensor=TEXT, features=ArrayType(TEXT)),
    "model_ledger": _struct(
        model_name=TEXT, mae_limit=DOUBLE, model_version=LONG, mae=DOUBLE
    ),
    "model_store": _struct(
        model_name=TEXT,
        model_version=LONG,
        features=ArrayType(TEXT),
        scale_lo=ArrayType(DOUBLE),
        scale_hi=ArrayType(DOUBLE),
        layers=ArrayType(_LAYER_SCHEMA),
    ),
}
