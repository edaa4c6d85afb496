"""DuckDB SQL equivalents of the jobs that run the stored autoencoder without sampling noise."""

from haulcast.plans.common_sql import COMPLETE_ROWS
from haulcast.plans.scoring_sql import COLUMN_VALUE_MAP, SCALED_INPUTS, forward_pass_sql

_SMALL_ROWS = f"""
SELECT row_id AS item, quantity, model_name, model_version, {SCALED_INPUTS} AS signal
FROM (SELECT row_id, quantity, {COLUMN_VALUE_MAP}, 'vae_encoder' AS model_name FROM {COMPLETE_ROWS} WHERE quantity <= 2000)
JOIN model_store USING (model_name)"""

LATENT_MEANS = f"""
SELECT row_id, quantity, signal[1] AS z1, signal[2] AS z2, signal[3] AS z3, signal[4] AS z4, signal[5] AS z5
FROM {forward_pass_sql(_SMALL_ROWS)} JOIN feature_rows ON row_id = item
"""

_LATENT_ROWS = """
SELECT item, model_name, model_version, signal[1:5] AS signal
FROM (SELECT item, signal, 'vae_decoder' AS model_name FROM encoded) JOIN model_store USING (model_name)"""

AUTOENCODER_LOSSES = f"""
WITH encoded AS MATERIALIZED {forward_pass_sql(_SMALL_ROWS)},
decoded AS (
    SELECT item, list_transform(signal, lambda share: least(greatest(share, 1e-7), 0.9999999e0)) AS p
    FROM {forward_pass_sql(_LATENT_ROWS)})
SELECT item AS row_id,
       -0.5 * list_sum(list_transform(range(1, 6), lambda d: 1 + code[d + 5] - code[d] ** 2 - exp(code[d + 5]))) AS kl,
       -list_sum(list_transform(scaled, lambda y, d: y * ln(p[d]) + (1 - y) * ln(1 - p[d]))) AS nll,
       kl + nll AS loss
FROM (SELECT item, signal AS scaled FROM ({_SMALL_ROWS}))
JOIN (SELECT item, signal AS code FROM encoded) USING (item) JOIN decoded USING (item)
"""
