"""Mappings from current column names to their aliases in legacy files and tables."""

# Aliases used in the 2019 text exports.
EXPORT_COLUMN_ALIASES = {
    "entity": ("equipo", "Equipo"),
    "end_ts": ("date", "Date"),
    "quantity": ("cantidad", "Cantidad"),
    "prev_quantity": ("cantidad_anterior", "Cantidad_A"),
    "is_normal": ("carga_normal",),
    "prev_normal": ("carga_normal_anterior", "carga_normal_A"),
    "elapsed": ("diff_hrs", "diff hrs"),
    "payload": ("suma_toneladas", "suma toneladas"),
}

# Aliases used in pickled DataFrames and prepared tables. For snapshots, `date` is the last known refuelling time.
COLUMN_ALIASES = EXPORT_COLUMN_ALIASES | {
    "start_ts": ("fecha_camion_anterior",),
    "snap_ts": ("fecha_now",),
    "ref_ts": ("date", "Date"),
    "progress": ("t_max_encendido_cargas",),
    "loaded": ("t_cargado",),
    "mean_cycle": ("tiempo_ciclo_mean",),
    "idle": ("t_apagado",),
    "active": ("tiempo",),
}
