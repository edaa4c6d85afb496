"""DuckDB reference query for the backtest output, excluding predictions."""

from haulcast.plans.cleaning_sql import CLEAN_CYCLES, CLEAN_SNAPSHOTS

MONTHLY_BASELINES = f"""
WITH usable AS (
    SELECT * FROM (SELECT true AS is_cycle, * FROM ({CLEAN_CYCLES}) UNION ALL BY NAME SELECT * FROM ({CLEAN_SNAPSHOTS}))
    WHERE list_count(measures) = len(measures)),
cycles AS (
    SELECT *, date_trunc('month', timezone('America/Santiago', end_ts))::DATE AS month_start
    FROM usable WHERE is_cycle),
known AS (
    SELECT month_start, count(*) AS n_known, avg(quantity) AS baseline
    FROM (SELECT DISTINCT month_start FROM cycles)
    JOIN usable ON end_ts <= timezone('America/Santiago', month_start::TIMESTAMP) - INTERVAL 72 HOUR
    GROUP BY month_start HAVING count(DISTINCT (entity, end_ts)) >= 2)
SELECT entity, end_ts, month_start, n_known, baseline, quantity AS actual FROM cycles JOIN known USING (month_start)
"""
