-- The targets-only run returns all growth targets.
SELECT * FROM all_targets
