"""DuckDB reference queries for the cleaning jobs."""

from haulcast.plans.collection_sql import MERGED_CYCLE_ROWS, MERGED_SNAPSHOT_ROWS
from haulcast.plans.common_sql import (
    MEASURE_LIST,
    nullify_non_finite,
    flag_to_int,
    all_not_null,
)
from haulcast.plans.labelling_sql import label_rows
from haulcast.schema import FEATURES, MEASURES

_RULES = {
    "recent": "end_ts > TIMESTAMPTZ '2019-11-01 03:00:00+00'",
    "quantity": "quantity > 0 AND quantity < 4542",
    "mean_cycle": "mean_cycle >= 0",
    "payload": "payload > 0 AND payload < 10000",
    "elapsed": "elapsed < 60",
    "idle_active": "idle < elapsed AND active < elapsed",
    "loaded": "loaded BETWEEN 0 AND 48",
    "rate": "quantity / nullif(elapsed, 0) <= 240",
    "flags": "is_normal IN ('True', 'False') AND prev_normal IN ('True', 'False')",
    "complete": all_not_null(("prev_quantity", *MEASURES[:-2])),
}


def _filter_valid_rows(relation: str) -> str:
    """Apply the same validation rules to cycles and snapshots, since labels always end after the first usable day."""
    return f"""(
    SELECT * REPLACE ({flag_to_int("is_normal")} AS is_normal, {flag_to_int("prev_normal")} AS prev_normal)
    FROM (SELECT * FROM {relation} WHERE {" AND ".join(_RULES.values())}))"""


def _deduplicate_labels(labels: str) -> str:
    return f"(SELECT * FROM {labels} QUALIFY end_ts = min(end_ts) OVER (PARTITION BY entity, snap_ts))"


CLEAN_CYCLE_ROWS = _filter_valid_rows(nullify_non_finite("cycle_history"))

CLEAN_CYCLES = f"""
SELECT entity, end_ts, quantity, prev_quantity, is_normal, prev_normal, {MEASURE_LIST}
FROM {CLEAN_CYCLE_ROWS}
"""

CLEAN_SNAPSHOTS = f"""
SELECT entity, snap_ts, end_ts, quantity, prev_quantity, is_normal, prev_normal, {MEASURE_LIST}
FROM {_filter_valid_rows(_deduplicate_labels(label_rows()))}
"""

CLEANING_FUNNEL = f"""
WITH judged AS (
    SELECT [{", ".join(f"({rule}) IS TRUE" for rule in _RULES.values())}] AS passed,
           coalesce(list_position(passed, false), 11) AS first_failure
    FROM {nullify_non_finite("cycle_history")})
SELECT rule_no::INT AS rule_no, {list(_RULES)}[rule_no] AS rule_name,
       (SELECT count(*) FROM judged WHERE NOT passed[rule_no]) AS n_failing,
       (SELECT count(*) FROM judged WHERE first_failure = rule_no) AS n_dropped,
       (SELECT count(*) FROM judged WHERE first_failure > rule_no) AS n_left
FROM range(1, 11) rules(rule_no)
"""

_VALUE_COLUMNS = ", ".join(
    f"{name}::DOUBLE AS {name}" for name in ("quantity", *FEATURES)
)

TRAINING_SET = f"""
SELECT 'cycle' AS origin, entity, end_ts AS row_ts, end_ts, {_VALUE_COLUMNS} FROM {_filter_valid_rows(MERGED_CYCLE_ROWS)}
UNION ALL
SELECT 'snapshot', entity, snap_ts, end_ts, {_VALUE_COLUMNS}
FROM {_filter_valid_rows(_deduplicate_labels(label_rows(MERGED_CYCLE_ROWS, MERGED_SNAPSHOT_ROWS)))}
"""
