"""DuckDB SQL equivalents of the scoring and evaluation jobs for stored networks."""

from haulcast.plans.cleaning_sql import CLEAN_CYCLE_ROWS
from haulcast.plans.common_sql import (
    SENSOR_COMBINATIONS,
    column_map,
    nullify_non_finite,
    flag_to_int,
    unpivot,
)
from haulcast.schema import FEATURES

COLUMN_VALUE_MAP = f"{column_map(('quantity', *FEATURES))} AS cells"
SCALED_INPUTS = """list_transform(features, lambda name, place:
    (cells[name] - scale_lo[place]) / coalesce(nullif(scale_hi[place] - scale_lo[place], 0), 1))"""


def forward_pass_sql(input_sql: str) -> str:
    """Build a forward pass query. Input and output have `item`, `model_name`, `model_version` and the list `signal`."""
    return f"""(
    WITH RECURSIVE passing AS (
        SELECT item, model_name, model_version, signal, 0 AS depth
        FROM ({input_sql}) WHERE list_count(signal) = len(signal)
        UNION ALL
        SELECT item, model_name, model_version,
               list_transform(
                   list_transform(layer.weights, lambda unit, no: layer.bias[no] + list_dot_product(unit, signal)),
                   lambda z: CASE layer.activation WHEN 'relu' THEN greatest(z, 0)
                                                   WHEN 'sigmoid' THEN 1 / (1 + exp(-z)) ELSE z END),
               depth + 1
        FROM passing
        JOIN (SELECT model_name, model_version, unnest(layers) AS layer, generate_subscripts(layers, 1) - 1 AS depth
              FROM model_store) USING (model_name, model_version, depth))
    SELECT item, model_name, model_version, signal
    FROM passing JOIN (SELECT model_name, model_version, len(layers) AS depth FROM model_store)
    USING (model_name, model_version, depth))"""


def _predictions_sql(relation: str) -> str:
    """Build a prediction query from `item`, `cells`, `model_name` and `model_version`, skipping incomplete inputs."""
    input_sql = f"""SELECT item, model_name, model_version, {SCALED_INPUTS} AS signal
                 FROM {relation} JOIN model_store USING (model_name, model_version)"""
    return f"(SELECT item, model_name, model_version, signal[1] AS predicted FROM {forward_pass_sql(input_sql)})"


PRODUCTION_SCORES = f"""
WITH cases AS (
    SELECT row_id AS item, quantity, {COLUMN_VALUE_MAP}, model_name, model_version
    FROM (SELECT *, 'modelo_gps_loads_mems_specto' AS model_name FROM {nullify_non_finite("feature_rows")})
    LEFT JOIN model_ledger USING (model_name))
SELECT item AS row_id, quantity AS actual, predicted, abs(predicted - quantity) AS abs_error
FROM cases LEFT JOIN {_predictions_sql("cases")} USING (item)
"""


def snapshot_predictions_sql(table: str, passthrough_columns: str) -> str:
    return f"""
    WITH snapshots AS MATERIALIZED (
        SELECT row_number() OVER () AS item, {passthrough_columns}, {COLUMN_VALUE_MAP}
        FROM (SELECT * REPLACE (1 AS is_normal), quantity AS prev_quantity, {flag_to_int("is_normal")} AS prev_normal
              FROM {nullify_non_finite(table)})),
    named AS (
        SELECT item, arg_max(model_name, len(sensors)) AS model_name
        FROM (SELECT item, list_filter(map_keys(cells), lambda name: cells[name] IS NOT NULL) AS filled FROM snapshots)
        JOIN {SENSOR_COMBINATIONS} ON list_has_all(filled, features) GROUP BY item),
    cases AS (SELECT * FROM snapshots LEFT JOIN named USING (item) LEFT JOIN model_ledger USING (model_name))
    SELECT {passthrough_columns}, cases.model_name, cases.model_version, predicted
    FROM cases LEFT JOIN {_predictions_sql("cases")} USING (item)
    """


SNAPSHOT_PREDICTIONS = snapshot_predictions_sql("snapshot_history", "entity, snap_ts")

_CLEAN_CYCLE_INPUTS = f"""(
SELECT item, cells, unnest(versions, recursive := true)
FROM (SELECT struct_pack(end_ts, quantity) AS item, {COLUMN_VALUE_MAP},
             (SELECT list(struct_pack(model_name, model_version)) FROM model_ledger) AS versions
      FROM {CLEAN_CYCLE_ROWS}))"""

MONTHLY_PRODUCTION_ERRORS = f"""
SELECT errors.*, entry.mae AS ledger_mae, mae_limit, errors.mae < mae_limit AS within_limit
FROM (SELECT model_name, date_trunc('month', timezone('America/Santiago', item.end_ts))::DATE AS month,
             count(*) AS n_rows, avg(predicted - item.quantity) AS bias, avg(abs(predicted - item.quantity)) AS mae
      FROM {_predictions_sql(_CLEAN_CYCLE_INPUTS)} GROUP BY ALL) errors
JOIN model_ledger entry USING (model_name)
"""

_REAL_CYCLE_INPUTS = f"""(
SELECT item, cells, unnest(versions, recursive := true)
FROM (SELECT quantity AS item, {COLUMN_VALUE_MAP},
             (SELECT list(struct_pack(model_name, model_version)) FROM model_store
              WHERE model_name IN (SELECT model_name FROM model_ledger)) AS versions
      FROM {nullify_non_finite("feature_rows")} WHERE origin = 'cycle' AND quantity IS NOT NULL))"""

_VERSION_ERRORS = f"""(
SELECT model_name, model_version, count(*) AS n_rows, avg(abs(predicted - item)) AS mae,
       avg((predicted - item) ** 2) AS mse
FROM {_predictions_sql(_REAL_CYCLE_INPUTS)} GROUP BY ALL)"""

CANDIDATE_VS_PRODUCTION = f"""
WITH errors AS MATERIALIZED {_VERSION_ERRORS},
rivals AS (
    SELECT model_name AS name, model_version AS incumbent_version,
           (SELECT max(model_version) FROM model_store WHERE model_name = entry.model_name) AS candidate_version
    FROM model_ledger entry)
SELECT name AS model_name, candidate_version, incumbent_version, coalesce(candidate.n_rows, 0) AS n_rows,
       candidate.mae AS candidate_mae, incumbent.mae AS incumbent_mae,
       CASE WHEN incumbent.mae <= candidate.mae THEN 'incumbent'
            WHEN candidate.n_rows > 0 THEN 'candidate' END AS better
FROM rivals
LEFT JOIN errors candidate ON candidate.model_name = name AND candidate.model_version = candidate_version
LEFT JOIN errors incumbent ON incumbent.model_name = name AND incumbent.model_version = incumbent_version
"""

STORED_VERSIONS = f"""
SELECT model_name, model_version, model_version IS NOT DISTINCT FROM serving AS in_production,
       list_sum(list_transform(layers, lambda layer: len(layer.bias) * (len(layer.weights[1]) + 1)))::BIGINT
           AS n_parameters,
       coalesce(n_rows, 0) AS n_rows, mse
FROM model_store JOIN (SELECT model_name, model_version AS serving FROM model_ledger) USING (model_name)
LEFT JOIN {_VERSION_ERRORS} USING (model_name, model_version)
"""

RESCALED_CYCLES = f"""
WITH bounds AS (
    SELECT model_name, model_version, name, lo, coalesce(nullif(hi - lo, 0), 1) AS span
    FROM (SELECT model_name, model_version, unnest(features) AS name, unnest(scale_lo) AS lo, unnest(scale_hi) AS hi
          FROM model_store WHERE model_name = 'modelo_gps_loads_mems_specto'))
SELECT row_id, name AS feature, (value - candidate.lo) / candidate.span AS candidate_scaled,
       (value - incumbent.lo) / incumbent.span AS incumbent_scaled
FROM {unpivot(nullify_non_finite("feature_rows"), FEATURES, "row_id, origin")}
JOIN (SELECT * FROM bounds QUALIFY model_version = max(model_version) OVER ()) candidate USING (name)
JOIN (SELECT * FROM bounds SEMI JOIN model_ledger USING (model_name, model_version)) incumbent USING (name)
WHERE origin = 'cycle' AND value IS NOT NULL
"""

PERMUTATION_IMPORTANCE = f"""
WITH inputs AS (
    SELECT model_name, model_version, unnest(features) AS feature, generate_subscripts(features, 1) AS scrambled
    FROM model_store SEMI JOIN model_ledger USING (model_name, model_version)),
cycles AS (
    SELECT row_id, quantity, model_name, model_version, {SCALED_INPUTS} AS own
    FROM (SELECT row_id, quantity, {COLUMN_VALUE_MAP}, unnest((SELECT list(model_name) FROM model_ledger)) AS model_name
          FROM {nullify_non_finite("feature_rows")} WHERE origin = 'cycle' AND quantity IS NOT NULL)
    JOIN model_ledger USING (model_name) JOIN model_store USING (model_name, model_version)),
paired AS (
    SELECT *, coalesce(lead(own) OVER by_id, first(own) OVER by_id) AS following FROM cycles
    WHERE list_count(own) = len(own) WINDOW by_id AS (PARTITION BY model_name ORDER BY row_id)),
cases AS (
    SELECT struct_pack(quantity, scrambled) AS item, model_name, model_version,
           list_transform(own, lambda value, place: if(place = scrambled, following[place], value)) AS signal
    FROM (SELECT *, unnest(range(len(own) + 1)) AS scrambled FROM paired)),
errors AS MATERIALIZED (
    SELECT model_name, item.scrambled, count(*) AS n_rows, avg(abs(signal[1] - item.quantity)) AS error
    FROM {forward_pass_sql("FROM cases")} GROUP BY ALL)
SELECT model_name, feature, model_version, coalesce(intact.n_rows, 0) AS n_rows, intact.error AS mae,
       errors.error AS scrambled_mae,
       (row_number() OVER (PARTITION BY model_name ORDER BY round(errors.error, 3) DESC, feature))::INT AS reliance_rank
FROM inputs LEFT JOIN errors USING (model_name, scrambled)
LEFT JOIN (FROM errors WHERE scrambled = 0) intact USING (model_name)
"""
