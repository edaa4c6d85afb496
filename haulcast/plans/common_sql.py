"""DuckDB SQL fragments shared by the reference queries. Each table must be registered as a view of the same name.

The queries describe the final run of the season. They hard-code its dates and limits instead of importing them,
and use the simplest logic instead of mirroring the jobs, so that they can catch bugs in the jobs.
"""

from collections.abc import Iterable

from haulcast.schema import DOUBLE, FEATURES, MEASURES, TABLE_SCHEMAS

MEASURE_LIST = f"[{', '.join(MEASURES)}] AS measures"
CYCLE_COLUMNS = (
    "entity, end_ts, start_ts, quantity, prev_quantity, is_normal, prev_normal"
)
SNAPSHOT_COLUMNS = "entity, snap_ts, ref_ts, quantity, is_normal, prediction"

FILE_PATH_FORMATS = {
    "cycles": "%Y/%-m/cycles_%-d-%-m-%Y",
    "snapshots": "%Y/%-m/%-d/%-d_%-m_%Y_%-H_%-M",
    "status": "%Y/%-m/%-d/status",
}


def nullify_non_finite(table: str) -> str:
    """Build a subquery that replaces NaN and infinite values in `table` with null."""
    double_columns = [
        field.name for field in TABLE_SCHEMAS[table] if field.dataType == DOUBLE
    ]
    return f"(SELECT * REPLACE ({', '.join(f'if(isfinite({x}), {x}, NULL) AS {x}' for x in double_columns)}) FROM {table})"


def all_not_null(columns: Iterable[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def column_map(columns: Iterable[str]) -> str:
    """Build a MAP expression from column names to the row's values."""
    return "MAP {" + ", ".join(f"'{name}': {name}::DOUBLE" for name in columns) + "}"


def unpivot(relation: str, columns: Iterable[str], id_columns: str) -> str:
    """Build a subquery that unpivots `columns` into rows of `id_columns`, `name`, zero-based `place` and `value`."""
    columns = list(columns)
    return f"""(SELECT {id_columns}, unnest({columns}) AS name, unnest(range({len(columns)})) AS place,
                       unnest([{", ".join(columns)}]) AS value FROM {relation})"""


def expected_file_slots(
    feed: str,
    start: str = "2020-02-07",
    end: str = "2020-05-07",
    step_minutes: int | None = None,
) -> str:
    """Build a subquery listing the `file_slot` and `file_path` of a feed's expected files."""
    step = step_minutes or (30 if feed == "snapshots" else 1440)
    return f"""(SELECT slot AS file_slot, strftime(slot, '{FILE_PATH_FORMATS[feed]}') AS file_path
                FROM generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL {step} MINUTE) grid(slot))"""


def parse_file_slot(feed: str) -> str:
    """Build an expression that parses the slot from `file_path`, or yields null if the path is not canonical."""
    parsed = f"try_strptime(string_split(file_path, '/')[-1], '{FILE_PATH_FORMATS[feed].rsplit('/', 1)[1]}')"
    return f"if(strftime({parsed}, '{FILE_PATH_FORMATS[feed]}') = file_path, {parsed}, NULL)"


def site_time_to_instant(local_ts: str) -> str:
    """Convert a site-local time to an instant. Ambiguous and nonexistent times resolve to standard time."""
    standard_ts, dst_ts = (
        f"timezone('UTC', {local_ts} + INTERVAL {hours} HOUR)" for hours in (4, 3)
    )
    return f"""if(timezone('America/Santiago', {standard_ts}) <> {local_ts}
                  AND timezone('America/Santiago', {dst_ts}) = {local_ts}, {dst_ts}, {standard_ts})"""


def flag_to_int(column: str) -> str:
    return f"CASE {column} WHEN 'True' THEN 1 WHEN 'False' THEN 0 END"


COMPLETE_ROWS = f"(SELECT * FROM {nullify_non_finite('feature_rows')} WHERE {all_not_null(('quantity', *FEATURES))})"

SENSOR_COMBINATIONS = """(
SELECT model_name, sensors, list_filter(listed, lambda name, place: list_position(listed, name) = place) AS features
FROM (SELECT 'modelo_' || string_agg(sensor, '_' ORDER BY bit) AS model_name, list(sensor ORDER BY bit) AS sensors,
             flatten(list(features ORDER BY bit)) AS listed
      FROM (SELECT *, 1 << (list_position(['gps', 'loads', 'mems', 'specto'], sensor) - 1) AS bit FROM sensor_columns)
      JOIN range(1, 16) subsets(mask) ON mask & bit > 0
      GROUP BY mask))"""
