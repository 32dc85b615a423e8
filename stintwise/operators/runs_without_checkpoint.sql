-- Training runs whose checkpoints all lack a validation loss.
SELECT run_id, model, 'no checkpoint with a validation loss' AS error
FROM run_checkpoints GROUP BY run_id, model HAVING count(val_loss) = 0
