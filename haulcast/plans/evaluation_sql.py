"""DuckDB SQL reference queries for the evaluation jobs."""

from haulcast.plans.common_sql import COMPLETE_ROWS, nullify_non_finite
from haulcast.plans.exploration_sql import histogram_sql
from haulcast.schema import FEATURES

_ERRORS = """(
SELECT *, abs(predicted - actual) AS value FROM holdout_scores WHERE isfinite(actual) AND isfinite(predicted))"""
_CYCLE_ERRORS = f"(SELECT * FROM {_ERRORS} WHERE origin = 'cycle')"
_ROW_SETS = f"(SELECT *, 'all' AS row_set FROM {_ERRORS} UNION ALL SELECT *, 'cycle' FROM {_CYCLE_ERRORS})"

ERROR_METRICS = f"""
SELECT run_id, model_name, row_set, count(*) AS n_rows, avg(value) AS mae, avg(value * value) AS mse,
       stddev_pop(value) AS std_pop, stddev_samp(value) AS std_sample, quantile_cont(value, 0.95) AS q95
FROM {_ROW_SETS} GROUP BY ALL
"""

ERROR_DIRECTION = f"""
SELECT run_id, model_name, count(*) AS n_rows, count(*) FILTER (predicted < actual) AS n_under,
       100 * n_under / n_rows AS under_pct, 100 - under_pct AS over_pct,
       (floor(n_under / n_rows * 100) + 1)::INT AS legacy_under, 100 - legacy_under AS legacy_over
FROM {_CYCLE_ERRORS} GROUP BY run_id, model_name
"""

BATCH_LOSSES = f"""
SELECT run_id, model_name, batch_no, count(*) AS n_rows, count(*) FILTER (predicted < actual) AS n_under,
       avg(value * value) AS mse, mse * (0.1 + n_under / 4096) AS loss
FROM (SELECT *, (row_number() OVER (PARTITION BY run_id, model_name ORDER BY score_id) - 1) // 4096 AS batch_no
      FROM {_ERRORS})
GROUP BY run_id, model_name, batch_no
"""

ERROR_HISTOGRAM = f"""
SELECT *, 100 * n_rows / sum(n_rows) OVER (PARTITION BY run_id, model_name) AS pct
FROM {histogram_sql(_CYCLE_ERRORS, "run_id, model_name", 15)}
"""

CALIBRATION = f"""
SELECT run_id, model_name, row_set, greatest(ceil(actual / 230), 1)::INT AS bin_no, count(*) AS n_rows,
       avg(actual) AS mean_actual, avg(predicted) AS mean_predicted, avg(value) AS mae
FROM {_ROW_SETS} WHERE actual BETWEEN 0 AND 4600 GROUP BY ALL
"""

HOLDOUT_ORIGINALS = f"""
SELECT DISTINCT run_id, row_id, tested.origin, quantity
FROM holdout_scores JOIN {COMPLETE_ROWS} tested USING (row_id)
SEMI JOIN (SELECT * FROM {COMPLETE_ROWS} WHERE origin = 'cycle') USING (quantity, {", ".join(FEATURES)})
"""

_CANDIDATES = f"""(
SELECT run_id, model_name, round_even(avg(abs(predicted - actual)) FILTER (origin = 'cycle'), 3) AS mae
FROM {nullify_non_finite("holdout_scores")} GROUP BY ALL)"""

PROMOTION_DECISIONS = f"""
SELECT run_id, model_name, candidate.mae, mae_limit, entry.mae AS incumbent_mae,
       CASE WHEN (candidate.mae < mae_limit) IS NOT TRUE THEN 'reject'
            WHEN candidate.mae >= entry.mae THEN 'keep' ELSE 'promote' END AS decision
FROM {_CANDIDATES} candidate LEFT JOIN {nullify_non_finite("model_ledger")} entry USING (model_name)
"""

UPDATED_LEDGER = f"""
WITH RECURSIVE runs AS MATERIALIZED (
    SELECT model_name, run_id, mae AS offered, row_number() OVER (PARTITION BY model_name ORDER BY run_id) - 1 AS turn
    FROM {_CANDIDATES}),
walk AS (
    SELECT model_name, mae_limit, mae AS old_mae, mae, 0 AS n_promotions, NULL::BIGINT AS promoted_run_id, 0 AS turn
    FROM {nullify_non_finite("model_ledger")}
    UNION ALL
    SELECT model_name, mae_limit, old_mae, if(wins, offered, mae), n_promotions + wins::INT,
           if(wins, run_id, promoted_run_id), turn + 1
    FROM (SELECT *, (offered < mae_limit AND (mae IS NULL OR offered < mae)) IS TRUE AS wins
          FROM walk JOIN runs USING (model_name, turn)))
SELECT * EXCLUDE (turn) FROM walk QUALIFY turn = max(turn) OVER (PARTITION BY model_name)
"""
