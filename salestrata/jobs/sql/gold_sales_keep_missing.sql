SELECT * FROM merged_history
UNION ALL
SELECT * EXCLUDE (missing, changed) FROM judged_versions WHERE missing
