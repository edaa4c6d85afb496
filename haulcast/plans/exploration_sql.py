"""DuckDB SQL reference queries for the exploration jobs."""

from collections.abc import Sequence

from haulcast.plans.common_sql import (
    SENSOR_COMBINATIONS,
    column_map,
    nullify_non_finite,
    flag_to_int,
    unpivot,
)
from haulcast.schema import DOUBLE, FEATURES, MEASURES, TABLE_SCHEMAS


def histogram_sql(relation: str, group_keys: str, bins: int) -> str:
    """Build a subquery that computes a histogram of the relation's `value` column for each group."""
    return f"""(
    WITH ends AS (
        SELECT {group_keys}, min(value) AS least, max(value) AS most,
               CASE WHEN least < most THEN 0 WHEN least = 0 THEN 0.001 ELSE abs(least) * 0.001 END AS margin
        FROM {relation} WHERE value IS NOT NULL GROUP BY {group_keys}),
    bins AS (
        SELECT {group_keys}, least - margin AS lo, (most + margin - lo) / {bins} AS width,
               unnest(range(1, {bins} + 1))::INT AS bin_no
        FROM ends)
    SELECT {group_keys}, bin_no, lo + (bin_no - 1) * width AS bin_lo, lo + bin_no * width AS bin_hi,
           count(value) FILTER (least(greatest(ceil((value - lo) / width), 1), {bins}) = bin_no) AS n_rows
    FROM bins JOIN {relation} USING ({group_keys}) GROUP BY ALL)"""


def correlations_sql(table: str, columns: Sequence[str]) -> str:
    unpivoted = unpivot(
        f"(SELECT row_number() OVER () AS line, * FROM {nullify_non_finite(table)})",
        columns,
        "line",
    )
    return f"""(
    WITH cells AS MATERIALIZED (SELECT * FROM {unpivoted} WHERE value IS NOT NULL),
    found AS (
        SELECT x.name AS var1, y.name AS var2, count(*) AS n_rows,
               if(min(x.value) < max(x.value) AND min(y.value) < max(y.value), corr(x.value, y.value), NULL) AS r
        FROM cells x JOIN cells y USING (line) GROUP BY ALL)
    SELECT var1, var2, coalesce(n_rows, 0) AS n_rows, r AS correlation
    FROM (SELECT var1, unnest({list(columns)}) AS var2 FROM (SELECT unnest({list(columns)}) AS var1))
    LEFT JOIN found USING (var1, var2))"""


def _profile_sql(table: str) -> str:
    columns = [field.name for field in TABLE_SCHEMAS[table] if field.dataType == DOUBLE]
    return f"""
    SELECT '{table}' AS table_name, name AS column_name, count(place) AS n_rows, n_rows - count(value) AS n_missing,
           min(value) AS min_value, max(value) AS max_value
    FROM (SELECT unnest({columns}) AS name) LEFT JOIN {unpivot(nullify_non_finite(table), columns, "0 AS line")} USING (name)
    GROUP BY name"""


TABLE_PROFILE = " UNION ALL ".join(
    map(_profile_sql, ("cycle_history", "snapshot_history", "feature_rows"))
)

TARGET_HISTOGRAM = f"""
SELECT *, (row_number() OVER (PARTITION BY origin ORDER BY n_rows DESC, bin_no))::INT AS frequency_rank
FROM {histogram_sql(f"(SELECT origin, quantity AS value FROM {nullify_non_finite('feature_rows')})", "origin", 20)}
"""


def _grid_bin_sql(column: str) -> str:
    lo = f"min({column}) OVER own"
    hi = f"max({column}) OVER own"
    return f"if({lo} = {hi}, 1, least(greatest(ceil(({column} - {lo}) / (({hi} - {lo}) / 20)), 1), 20))::INT"


FEATURE_TARGET_DENSITY = f"""
SELECT name AS feature, target_bin, feature_bin, count(*) AS n_rows, avg(quantity) AS mean_target,
       avg(value) AS mean_feature
FROM (SELECT *, {_grid_bin_sql("quantity")} AS target_bin, {_grid_bin_sql("value")} AS feature_bin
      FROM {unpivot(nullify_non_finite("feature_rows"), FEATURES, "quantity")}
      WHERE quantity IS NOT NULL AND value IS NOT NULL WINDOW own AS (PARTITION BY name))
GROUP BY ALL
"""

CORRELATION_MATRIX = f"SELECT * FROM {correlations_sql('cycle_history', ('quantity', 'prev_quantity', *MEASURES))}"

SOURCE_MODEL_COVERAGE = f"""
WITH cycles AS (
    SELECT {column_map(FEATURES)} AS cells
    FROM (SELECT * REPLACE ({flag_to_int("is_normal")} AS is_normal, {flag_to_int("prev_normal")} AS prev_normal)
          FROM {nullify_non_finite("cycle_history")} WHERE quantity IS NOT NULL)),
filled AS (SELECT list_filter(map_keys(cells), lambda name: cells[name] IS NOT NULL) AS names FROM cycles)
SELECT model_name, array_to_string(features, ',') AS feature_list, len(features)::INT AS n_features,
       count(names) AS n_complete, n_complete / nullif((SELECT count(*) FROM cycle_history), 0) * 100 AS complete_pct
FROM {SENSOR_COMBINATIONS} LEFT JOIN filled ON list_has_all(names, features)
GROUP BY model_name, features
"""

_LIVE_ROWS = f"""(
SELECT * EXCLUDE (quantity, is_normal), quantity AS prev_quantity, {flag_to_int("is_normal")} AS prev_normal,
       1 AS is_normal, date_trunc('month', timezone('America/Santiago', snap_ts))::DATE AS month_start
FROM {nullify_non_finite("snapshot_history")})"""

INPUT_DRIFT = f"""
WITH live AS (
    SELECT * FROM {unpivot(_LIVE_ROWS, FEATURES, "month_start")}
    WHERE name IN (SELECT unnest(features) FROM sensor_columns)),
sides AS (
    SELECT month_start, name, value, true AS is_live FROM live
    UNION ALL
    SELECT month_start, name, value, false
    FROM {unpivot(nullify_non_finite("feature_rows"), FEATURES, "row_id")} JOIN (SELECT DISTINCT month_start, name FROM live)
    USING (name)),
shares AS (
    SELECT *, count(value) FILTER (is_live) OVER so_far / nullif(count(value) FILTER (is_live) OVER whole, 0)
              - count(value) FILTER (NOT is_live) OVER so_far / nullif(count(value) FILTER (NOT is_live) OVER whole, 0)
              AS gap,
           value NOT BETWEEN min(value) FILTER (NOT is_live) OVER whole AND max(value) FILTER (NOT is_live) OVER whole
              AS is_outside
    FROM sides WINDOW whole AS (PARTITION BY month_start, name), so_far AS (whole ORDER BY value))
SELECT month_start, name AS feature, count(*) FILTER (is_live) AS n_rows,
       count(*) FILTER (is_live AND value IS NULL) AS n_missing, avg(value) FILTER (is_live) AS live_mean,
       avg(value) FILTER (NOT is_live) AS training_mean, (sum(is_outside::INT) FILTER (is_live))::BIGINT AS n_outside,
       max(abs(gap)) AS distance
FROM shares GROUP BY month_start, name
"""
