"""DuckDB SQL reference queries for the preparation jobs."""

from haulcast.plans.common_sql import (
    COMPLETE_ROWS,
    SENSOR_COMBINATIONS,
    column_map,
    nullify_non_finite,
    unpivot,
)
from haulcast.schema import FEATURES

SOURCE_FEATURE_VECTORS = f"""
SELECT * FROM (
    SELECT row_id, model_name, quantity, list_transform(features, lambda name: cells[name]) AS features
    FROM (SELECT row_id, quantity, {column_map(FEATURES)} AS cells, 'modelo_gps_loads_specto' AS model_name
          FROM {nullify_non_finite("feature_rows")})
    JOIN {SENSOR_COMBINATIONS} USING (model_name))
WHERE quantity IS NOT NULL AND list_count(features) = len(features)
"""


def _minmax_scale_sql(name: str) -> str:
    lo = f"min({name}) OVER ()"
    hi = f"max({name}) OVER ()"
    return f"({name} - {lo}) / coalesce(nullif({hi} - {lo}, 0), 1) AS {name}"


MINMAX_SCALED = f"SELECT row_id, quantity, {', '.join(map(_minmax_scale_sql, FEATURES))} FROM {nullify_non_finite('feature_rows')}"

STANDARDIZED_GRIDS = f"""
SELECT row_id, (place // 3)::INT AS grid_row, max(z) FILTER (place % 3 = 0) AS c0, max(z) FILTER (place % 3 = 1) AS c1,
       max(z) FILTER (place % 3 = 2) AS c2
FROM (SELECT *, if(min(value) OVER own = max(value) OVER own, 0,
                   (value - avg(value) OVER own) / stddev_pop(value) OVER own) AS z
      FROM {unpivot(COMPLETE_ROWS, FEATURES, "row_id")} WINDOW own AS (PARTITION BY place))
GROUP BY ALL
"""

VALIDATION_TAIL = f"""
SELECT row_id, split, row_number() OVER (PARTITION BY split ORDER BY row_id) - 1 AS row_no, row_no // 4096 AS batch_no
FROM (SELECT row_id,
             if(row_number() OVER (ORDER BY row_id) <= 4 * count(*) OVER () // 5, 'train', 'validation') AS split
      FROM {COMPLETE_ROWS})
"""
