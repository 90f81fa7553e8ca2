-- The CSV snapshot reads back as all growth targets.
SELECT * FROM all_targets
