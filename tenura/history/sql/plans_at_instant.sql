SELECT * EXCLUDE (n_changes, ended_by_delete)
FROM ${plan_history_from_changes}
WHERE valid_from <= TIMESTAMP '2025-10-01 12:00:00' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-10-01 12:00:00')
