-- Lowest-loss checkpoint per training run and model.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, model
        ORDER BY val_loss, worker_index, epoch, checkpoint_id) AS r,
        count(*) OVER (PARTITION BY run_id, model) AS checkpoints
    FROM run_checkpoints
)
SELECT run_id, model, checkpoint_id, worker_index, epoch, val_loss, uri,
    metrics.mae AS mae, metrics.rmse AS rmse, metrics.accuracy AS accuracy, checkpoints
FROM ranked WHERE r = 1 AND val_loss IS NOT NULL
