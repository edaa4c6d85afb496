"""DuckDB SQL reference queries for the labelling jobs."""

from haulcast.plans.collection_sql import MERGED_CYCLE_ROWS, MERGED_SNAPSHOT_ROWS
from haulcast.plans.common_sql import MEASURE_LIST, nullify_non_finite

_PERIOD = "BETWEEN TIMESTAMPTZ '2019-11-04 03:00:00+00' AND TIMESTAMPTZ '2020-05-07 13:00:00+00'"
_INTERVAL_JOIN_CONDITION = (
    "s.entity = c.entity AND s.snap_ts BETWEEN c.start_ts AND c.end_ts"
)
_CYCLES = nullify_non_finite("cycle_history")
_SNAPSHOTS = nullify_non_finite("snapshot_history")


def _filter_eligible_cycles(cycles: str) -> str:
    return f"""(
    SELECT * FROM {cycles}
    WHERE end_ts {_PERIOD} AND prev_normal = 'True' AND quantity / nullif(elapsed, 0) <= 240
      AND quantity > 50 AND quantity < 4542 AND payload > 300 AND payload < 8000 AND elapsed < 60
      AND loaded >= 0 AND mean_cycle >= 0
      AND ((quantity <= 1500 AND elapsed < 11 AND payload < 4000) OR (quantity > 1500 AND elapsed >= 11)))"""


def label_rows(cycles: str = _CYCLES, snapshots: str = _SNAPSHOTS) -> str:
    return f"""(
    SELECT * FROM (
        SELECT s.* EXCLUDE (quantity, is_normal), c.end_ts, s.progress <= c.progress AS kept,
               c.quantity / nullif(c.progress, 0) * s.progress AS quantity, s.quantity AS prev_quantity,
               'True' AS is_normal, s.is_normal AS prev_normal
        FROM {_filter_eligible_cycles(cycles)} c JOIN {snapshots} s ON {_INTERVAL_JOIN_CONDITION})
    QUALIFY count(*) FILTER (kept IS NOT TRUE) OVER (PARTITION BY entity, end_ts) <= 2 AND kept AND ref_ts {_PERIOD})"""


LABELS = f"""
SELECT entity, snap_ts, end_ts, ref_ts, quantity, prev_quantity, is_normal, prev_normal, {MEASURE_LIST}
FROM {label_rows()}
"""

LABEL_CHANGES = f"""
SELECT entity, snap_ts, end_ts,
       CASE WHEN was.kept IS NULL THEN 'added' WHEN now.kept IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       was.quantity AS old_quantity, now.quantity AS new_quantity
FROM {label_rows()} was
FULL JOIN {label_rows(MERGED_CYCLE_ROWS, MERGED_SNAPSHOT_ROWS)} now USING (entity, snap_ts, end_ts)
WHERE change_kind <> 'changed' OR (old_quantity IS NULL) <> (new_quantity IS NULL)
   OR abs(new_quantity - old_quantity) > 0.000001
"""

_REPAIRED = f"""(
SELECT * EXCLUDE (progress), progress AS raw_progress,
       if(entity IS NULL OR ref_ts IS NULL OR snap_ts IS NULL, progress,
          max(progress) OVER (PARTITION BY entity, ref_ts ORDER BY snap_ts NULLS LAST)) AS progress
FROM {_SNAPSHOTS})"""

REPAIRED_PROGRESS = f"""
SELECT entity, snap_ts, ref_ts, raw_progress, progress, progress IS DISTINCT FROM raw_progress AS repaired
FROM {_REPAIRED}
"""

REPAIRED_LABELS = f"""
SELECT entity, snap_ts, end_ts, ref_ts, raw_progress, progress, quantity FROM {label_rows(snapshots=_REPAIRED)}
"""

LIVE_PREDICTION_ERRORS = f"""
SELECT entity, count(*) AS n_rows, avg(miss) AS bias, avg(abs(miss)) AS mae,
       quantile_cont(abs(miss), 0.95) AS error_q95, count(*) FILTER (miss < -0.000001) AS n_under
FROM (SELECT entity, prediction - quantity AS miss FROM {label_rows()}
      QUALIFY end_ts = min(end_ts) OVER (PARTITION BY entity, snap_ts))
WHERE isfinite(miss) GROUP BY entity
"""

SNAPSHOT_CYCLE_PAIRS = f"""
SELECT s.entity, snap_ts, start_ts, end_ts, (epoch_us(snap_ts) - epoch_us(start_ts)) / 3600e6 AS hours_into_cycle
FROM cycle_history c JOIN snapshot_history s ON {_INTERVAL_JOIN_CONDITION}
"""

SNAPSHOT_RETENTION = f"""
SELECT c.entity, end_ts, count(snap_ts) AS n_matched, count(*) FILTER (s.progress <= c.progress) AS n_kept,
       n_matched - n_kept AS n_rejected, n_kept / nullif(n_matched, 0) * 100 AS kept_pct
FROM {_filter_eligible_cycles(_CYCLES)} c LEFT JOIN {_SNAPSHOTS} s ON {_INTERVAL_JOIN_CONDITION}
GROUP BY c.entity, end_ts
"""

USABLE_CYCLE_RATIO = f"""
SELECT count(*) AS n_cycles, count(*) FILTER (n_matched = 0) AS n_empty, count(*) FILTER (n_rejected = 0) AS n_usable,
       count(*) FILTER (n_rejected > 2) AS n_discarded, n_usable / nullif(n_cycles, 0) AS usable_share
FROM ({SNAPSHOT_RETENTION})
"""

SECOND_LAG_REFUELLINGS = f"""
SELECT entity, end_ts, prev_quantity, prev_normal,
       if(entity IS NULL, NULL, lag(prev_quantity) OVER chain) AS prev2_quantity,
       if(entity IS NULL, NULL, lag(prev_normal) OVER chain) AS prev2_normal
FROM {_CYCLES} WINDOW chain AS (PARTITION BY entity ORDER BY end_ts NULLS LAST)
"""

PLAUSIBILITY_CHECKS = f"""
SELECT entity, end_ts, quantity / nullif(elapsed, 0) AS hourly_rate, quantity / nullif(progress, 0) AS running_rate,
       CASE WHEN (hourly_rate <= 240) IS NOT TRUE THEN 'rate'
            WHEN ((quantity <= 1500 AND elapsed < 11) OR (quantity > 1500 AND elapsed >= 11)) IS NOT TRUE
                THEN 'duration'
            WHEN (quantity > 1500 OR payload < 4000) IS NOT TRUE THEN 'small_fill_payload'
            WHEN (quantity > 50 AND quantity < 4542) IS NOT TRUE THEN 'quantity'
            WHEN (loaded >= 0) IS NOT TRUE THEN 'loaded'
            WHEN (mean_cycle >= 0) IS NOT TRUE THEN 'mean_cycle'
            WHEN (payload > 300 AND payload < 8000) IS NOT TRUE THEN 'payload'
            WHEN (elapsed < 60) IS NOT TRUE THEN 'elapsed'
            ELSE 'plausible' END AS verdict
FROM {_CYCLES}
"""
