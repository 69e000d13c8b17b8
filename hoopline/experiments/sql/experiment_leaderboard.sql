-- uses: binary_scores
SELECT
    run_id, run_name, test_share, shuffle, n_components,
    coalesce(n, 0) AS n,
    accuracy,
    f1,
    if(accuracy IS NULL, NULL, rank() OVER (ORDER BY accuracy DESC NULLS LAST))::INTEGER AS place,
    accuracy - first_value(accuracy) OVER (ORDER BY accuracy IS NULL, started_at, run_id) AS gain
FROM experiment_runs
LEFT JOIN binary_scores USING (run_id)
