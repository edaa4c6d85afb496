"""DuckDB SQL equivalents of the correlation-based feature selection jobs."""

from haulcast.plans.exploration_sql import correlations_sql
from haulcast.schema import FEATURES

_CORRELATION_MATRIX = correlations_sql("feature_rows", FEATURES)

RANKED_CORRELATIONS = f"""
SELECT var1, var2, correlation, (row_number() OVER (ORDER BY round(correlation, 9) DESC, var1, var2))::INT AS pair_rank,
       abs(correlation) > 0.5 AS is_high
FROM {_CORRELATION_MATRIX} WHERE var1 < var2 AND correlation IS NOT NULL
"""

PRUNED_FEATURES = f"""
WITH RECURSIVE features AS MATERIALIZED (
    SELECT var1 AS feature, list_position({list(FEATURES)}, var1) AS priority, map(list(var2), list(correlation)) AS r
    FROM {_CORRELATION_MATRIX} GROUP BY var1),
walk(prune_mode, priority, survivors, dropped_by) AS (
    SELECT unnest(['signed', 'absolute']), 0, []::VARCHAR[], NULL::VARCHAR
    UNION ALL
    SELECT prune_mode, priority, if(rival IS NULL, list_append(survivors, feature), survivors), rival
    FROM (SELECT prune_mode, features.priority, survivors, feature,
                 list_filter(survivors, lambda x: if(prune_mode = 'signed', r[x], abs(r[x])) >= 0.5)[1] AS rival
          FROM walk JOIN features ON features.priority = walk.priority + 1))
SELECT prune_mode, feature, priority::INT AS priority, dropped_by IS NULL AS kept, dropped_by,
       r[dropped_by] AS correlation
FROM walk JOIN features USING (priority)
"""
