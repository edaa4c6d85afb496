"""DuckDB SQL for scoring and auditing exported boosted trees. The queries expect the tree table as `nodes`."""

from haulcast.plans.common_sql import (
    column_map,
    nullify_non_finite,
    unpivot,
    all_not_null,
)
from haulcast.schema import FEATURES

_COLUMNS = ("quantity", *FEATURES)

# The nodes each complete row visits, with its residual in litres after the earlier trees and the current tree's output.
_NODE_VISIT_CTES = f"""
complete AS MATERIALIZED (
    SELECT row_id, quantity, {column_map(FEATURES)} AS cells,
           dense_rank() OVER (ORDER BY cycle_id) <= count(DISTINCT cycle_id) OVER () * 4 // 5 AS trains
    FROM {nullify_non_finite("feature_rows")} WHERE {" AND ".join(f"{name} IS NOT NULL" for name in _COLUMNS)}),
paths AS (
    SELECT row_id, unnest((SELECT list(tree_no) FROM nodes WHERE node_no = 1)) AS tree_no, 1::BIGINT AS node_no
    FROM complete
    UNION ALL
    SELECT row_id, tree_no, 2 * node_no + (cells[feature] > threshold)::INT
    FROM paths JOIN nodes USING (tree_no, node_no) JOIN complete USING (row_id) WHERE feature IS NOT NULL),
outputs AS (
    SELECT row_id, tree_no, trains, leaf_value AS output,
           quantity + leaf_value - sum(leaf_value) OVER (PARTITION BY row_id ORDER BY tree_no) AS residual
    FROM paths JOIN nodes USING (tree_no, node_no) JOIN complete USING (row_id) WHERE feature IS NULL)"""

# The node table with all statistics recomputed from the splits and the input rows.
RECOMPUTED_NODES = f"""
WITH RECURSIVE {_NODE_VISIT_CTES},
reached AS (
    SELECT tree_no, node_no, count(*) AS n, avg(residual) AS mean
    FROM paths JOIN outputs USING (row_id, tree_no) WHERE trains GROUP BY ALL),
splits AS (
    SELECT tree_no, node_no // 2 AS node_no, product(n) / sum(n) * (max(mean) - min(mean)) ** 2 AS reduction
    FROM reached GROUP BY ALL),
errors AS (SELECT tree_no, avg((residual - output) ** 2) AS mse FROM outputs WHERE NOT trains GROUP BY ALL)
SELECT tree_no, node_no, feature, threshold, reduction AS gain,
       CASE WHEN feature IS NULL THEN mean * if(tree_no = 0, 1, step_size) END AS leaf_value,
       n AS n_rows, step_size, mse AS val_mse
FROM nodes JOIN reached USING (tree_no, node_no) LEFT JOIN splits USING (tree_no, node_no) JOIN errors USING (tree_no)
"""

# Shapley values per feature and complete row, computed by enumerating all feature subsets on each root-to-leaf path.
_CONTRIBUTION_CTES = f"""
complete AS (SELECT * FROM {nullify_non_finite("feature_rows")} WHERE {all_not_null(_COLUMNS)}),
cells AS (SELECT * RENAME (name AS feature) FROM {unpivot("complete", FEATURES, "row_id, quantity")}),
leaves AS (SELECT tree_no, node_no AS leaf_no, leaf_value, n_rows FROM nodes WHERE feature IS NULL),
paths AS (SELECT * EXCLUDE (n_rows), leaf_no >> unnest(range(length(bin(leaf_no)))) AS node_no FROM leaves),
steps AS (
    SELECT paths.*, parent.feature, parent.threshold, child.n_rows / parent.n_rows AS share
    FROM paths JOIN nodes AS child USING (tree_no, node_no)
    JOIN nodes AS parent ON parent.tree_no = child.tree_no AND parent.node_no = child.node_no // 2),
conditions AS (
    SELECT row_id, tree_no, leaf_no, leaf_value, feature, product(share) AS share,
           bool_and((value > threshold) = (node_no % 2 = 1))::INT AS holds
    FROM steps JOIN cells USING (feature) GROUP BY ALL),
numbered AS (
    SELECT *, row_number() OVER leaf - 1 AS bit_no, count(*) OVER leaf AS n
    FROM conditions WINDOW leaf AS (PARTITION BY row_id, tree_no, leaf_no)),
subsets AS (
    SELECT *, bit_count(known) AS k, ((known >> bit_no) & 1) = 1 AS is_known
    FROM (SELECT *, unnest(range(1 << n)) AS known FROM numbered)),
terms AS (
    SELECT row_id, feature,
           leaf_value * product(if(is_known, holds, share)) OVER (PARTITION BY row_id, tree_no, leaf_no, known)
           * if(is_known, 1 / k, -1 / (n - k)) * gamma(k + 1) * gamma(n - k + 1) / gamma(n + 1) AS term
    FROM subsets),
parts AS (
    SELECT row_id, quantity, feature, place, value, coalesce(sum(term), 0) AS part
    FROM cells LEFT JOIN terms USING (row_id, feature) GROUP BY ALL),
explained AS (
    SELECT row_id, (SELECT sum(leaf_value * n_rows) / max(n_rows) FROM leaves) + sum(part) AS predicted,
           list(part ORDER BY place) AS contributions, first(feature ORDER BY abs(part) DESC, place) AS main_feature
    FROM parts GROUP BY row_id)"""

EXPLAINED_PREDICTIONS = f"WITH {_CONTRIBUTION_CTES} SELECT * FROM explained"

# This query also expects a `sides` table that maps each `row_id` to its `split`.
HELD_OUT_IMPORTANCE = f"""
WITH {_CONTRIBUTION_CTES},
gains AS (SELECT feature, 100 * sum(gain) / (SELECT sum(gain) FROM nodes) AS gain_share FROM nodes GROUP BY feature)
SELECT feature, split, avg(abs(part)) AS mean_effect, nullif(corr(part, value), 'NaN'::DOUBLE) AS direction,
       avg((quantity - predicted + part) ** 2 - (quantity - predicted) ** 2) AS error_rise,
       coalesce(any_value(gain_share), 0) AS gain_pct
FROM parts JOIN explained USING (row_id) JOIN sides USING (row_id) LEFT JOIN gains USING (feature)
GROUP BY feature, split
"""
