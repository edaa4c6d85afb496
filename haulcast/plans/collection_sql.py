"""DuckDB reference queries for the collection jobs."""

from haulcast.plans.common_sql import (
    CYCLE_COLUMNS,
    FILE_PATH_FORMATS,
    MEASURE_LIST,
    SNAPSHOT_COLUMNS,
    nullify_non_finite,
    parse_file_slot,
    site_time_to_instant,
    expected_file_slots,
)

_NEW_CYCLES = f"SELECT * FROM {nullify_non_finite('cycle_files')} JOIN {expected_file_slots('cycles')} USING (file_path)"
_LATEST_CYCLE = """
QUALIFY row_number() OVER (PARTITION BY entity, end_ts ORDER BY file_slot DESC NULLS LAST, line_id) = 1"""

MERGED_CYCLE_ROWS = f"""(
SELECT * FROM ({_NEW_CYCLES} UNION ALL BY NAME SELECT * FROM {nullify_non_finite("cycle_history")}) {_LATEST_CYCLE})"""

MERGED_SNAPSHOT_ROWS = f"""(
SELECT * FROM (SELECT * FROM {nullify_non_finite("snapshot_files")} JOIN {expected_file_slots("snapshots")} USING (file_path)
               UNION ALL BY NAME SELECT * FROM {nullify_non_finite("snapshot_history")})
QUALIFY row_number() OVER (PARTITION BY entity, snap_ts ORDER BY file_slot NULLS LAST, line_id) = 1)"""

MERGED_CYCLES = f"SELECT {CYCLE_COLUMNS}, {MEASURE_LIST} FROM {MERGED_CYCLE_ROWS}"

MERGED_SNAPSHOTS = (
    f"SELECT {SNAPSHOT_COLUMNS}, {MEASURE_LIST} FROM {MERGED_SNAPSHOT_ROWS}"
)

CYCLE_MERGE_CHANGES = f"""
WITH versions AS (
    SELECT 1 AS is_new, {CYCLE_COLUMNS}, {MEASURE_LIST} FROM ({_NEW_CYCLES}) {_LATEST_CYCLE}
    UNION ALL SELECT 0, {CYCLE_COLUMNS}, {MEASURE_LIST} FROM {nullify_non_finite("cycle_history")}),
cycles AS (
    SELECT end_ts, min(is_new) = 0 AS was_there, max(is_new) = 1 AS arrived,
           count(DISTINCT ({CYCLE_COLUMNS}, measures)) = 2 AS differs
    FROM versions GROUP BY entity, end_ts)
SELECT timezone('America/Santiago', end_ts)::DATE AS local_day,
       count(*) FILTER (NOT was_there) AS n_inserted,
       count(*) FILTER (differs) AS n_corrected,
       count(*) FILTER (was_there AND arrived AND NOT differs) AS n_unchanged,
       count(*) FILTER (NOT arrived) AS n_carried,
       n_inserted + n_corrected > 0 AS needs_rewrite
FROM cycles GROUP BY local_day
"""

HOURLY_SNAPSHOT_FILES = f"""
SELECT line_id, file_slot, {SNAPSHOT_COLUMNS}, {MEASURE_LIST}
FROM {nullify_non_finite("snapshot_files")} JOIN {expected_file_slots("snapshots", "2020-02-01", "2020-07-31", 60)} USING (file_path)
"""

_FILE_AGE_COLUMNS = "line_id, file_slot::DATE AS file_day, (DATE '2020-05-07' - file_slot::DATE)::INT AS days_back"

RECENT_CYCLE_FILES = (
    f"SELECT {_FILE_AGE_COLUMNS}, {CYCLE_COLUMNS}, {MEASURE_LIST} FROM ({_NEW_CYCLES})"
)

MISSING_FILES = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, file_slot, file_path AS expected_path
        FROM {expected_file_slots(feed)} ANTI JOIN {table} USING (file_path)"""
    for feed, table in {
        "cycles": "cycle_files",
        "snapshots": "snapshot_files",
        "status": "status_files",
    }.items()
)

FILE_SLOT_DELAYS = f"""
WITH named AS (SELECT file_path, snap_ts, {parse_file_slot("snapshots")} AS file_slot FROM snapshot_files),
timed AS (SELECT *, {site_time_to_instant("file_slot")} AS slot_ts FROM named),
delayed AS (SELECT *, (epoch_us(slot_ts) - epoch_us(snap_ts)) / 1e6 AS delay FROM timed)
SELECT file_path, file_slot, slot_ts, count(*) AS n_rows, count(*) FILTER (delay > 1800) AS n_late,
       max(delay) AS max_delay_s
FROM delayed GROUP BY ALL
"""

TELEMETRY_GAPS = """
WITH filled AS (
    SELECT DISTINCT entity, floor(epoch_us(snap_ts) / 1800e6)::BIGINT AS slot
    FROM snapshot_history WHERE entity IS NOT NULL AND snap_ts IS NOT NULL),
steps AS (SELECT *, lead(slot) OVER (PARTITION BY entity ORDER BY slot) AS following FROM filled)
SELECT entity, to_timestamp((slot + 1) * 1800) AS first_missing, to_timestamp((following - 1) * 1800) AS last_missing,
       following - slot - 1 AS n_slots
FROM steps WHERE following > slot + 1
"""

ARCHIVE_INDEX = f"""
SELECT entity, snap_ts, row_number() OVER (ORDER BY entity NULLS LAST, snap_ts NULLS LAST) - 1 AS row_no,
       wall::DATE AS local_day, strftime(wall, '%d-%m-%Y %H:%M:%S') AS local_time,
       strftime(wall, '{FILE_PATH_FORMATS["snapshots"]}') AS path_key
FROM (SELECT *, timezone('America/Santiago', snap_ts) AS wall FROM snapshot_history)
"""
