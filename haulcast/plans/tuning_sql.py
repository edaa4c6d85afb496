"""DuckDB SQL equivalents of the epoch log analysis jobs."""

from haulcast.plans.common_sql import nullify_non_finite

_EPOCHS = f"""(
SELECT *, row_number() OVER (fit ORDER BY epoch_no) - 1 AS walked, count(*) OVER fit AS n
FROM (SELECT DISTINCT * FROM {nullify_non_finite("fit_epochs")}) WINDOW fit AS (PARTITION BY trial_id, fit_no))"""

LOSS_TAILS = f"""
SELECT trial_id, fit_no, tail_name, epoch_no, tail_size::INT AS tail_size, loss, val_loss
FROM (SELECT *, unnest(['all', 'three_quarters', 'half', 'third', 'quarter']) AS tail_name,
             unnest([n, 3 * n // 4, n // 2, n // 3, n // 4]) AS tail_size
      FROM {_EPOCHS})
WHERE walked >= n - tail_size
"""

TOP_TRIALS = f"""
WITH trials AS (
    SELECT trial_id, count(*)::INT AS n_fits, avg(score) AS val_mse
    FROM (SELECT trial_id, min(val_loss) AS score FROM fit_epochs WHERE isfinite(val_loss) GROUP BY trial_id, fit_no)
    GROUP BY trial_id),
openings AS (SELECT * FROM fit_epochs QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY fit_no, epoch_no) = 1)
SELECT (row_number() OVER (ORDER BY val_mse, trial_id))::INT AS trial_rank, trial_id, n_fits, val_mse,
       config.units, config.activation, config.dropout
FROM trials JOIN openings USING (trial_id) QUALIFY trial_rank <= 10
"""

EARLY_STOPS = f"""
WITH RECURSIVE epochs AS MATERIALIZED {_EPOCHS},
walk AS (
    SELECT DISTINCT trial_id, fit_no, n AS n_epochs, 0 AS walked, 0 AS waited, NULL::BIGINT AS last_epoch,
           NULL::BIGINT AS best_epoch, NULL::DOUBLE AS best_val_loss
    FROM epochs
    UNION ALL
    SELECT trial_id, fit_no, n_epochs, walked + 1, if(improves, 0, waited + 1), epoch_no,
           if(improves, epoch_no, best_epoch), if(improves, val_loss, best_val_loss)
    FROM (SELECT *, val_loss IS NOT NULL AND (best_val_loss - val_loss > 500) IS NOT FALSE AS improves
          FROM walk JOIN epochs USING (trial_id, fit_no, walked) WHERE waited < 25))
SELECT trial_id, fit_no, n_epochs::INT AS n_epochs, if(waited = 25, last_epoch, NULL) AS stop_epoch, best_epoch,
       best_val_loss, (n_epochs - walked)::INT AS epochs_saved
FROM walk QUALIFY walked = max(walked) OVER (PARTITION BY trial_id, fit_no)
"""
