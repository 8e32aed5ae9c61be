-- Champion alias per model name: the numerically highest registered version.
WITH versions AS (
    SELECT DISTINCT model_name, CAST(version AS BIGINT) AS version, run_id, val_rmse, val_mae, val_r2
    FROM model_versions
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY version DESC) AS rn FROM versions
)
SELECT model_name, 'Champion' AS alias, version, run_id, val_rmse, val_mae, val_r2
FROM ranked WHERE rn = 1
